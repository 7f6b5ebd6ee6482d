"""Bin packing for one shard: best-fit decreasing, refined by an exchange-based local search.

A bin is a list of item lengths. A bundle is zero, one or two items from a bin, and an exchange
swaps bundles between two bins. Moving load into the fuller bin increases the sum of squared loads
and eventually empties the least-loaded bins.
"""

from collections import defaultdict
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import combinations

Bin = list[int]
Bundle = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the bin where it leaves the least free space."""
    bins, bins_by_free_space = [], defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r free space
    for length in sorted(lengths, reverse=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            items = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, items = capacity, []
            bins.append(items)
        items.append(length)
        bins_by_free_space[free_space - length].append(items)
        free_space_mask |= 1 << (free_space - length)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items between partially filled bins until convergence, then drop empty bins."""
    while _ExchangePass(
        [items for items in bins if 0 < sum(items) < capacity], capacity
    ).run():
        pass
    return [items for items in bins if items]


def _bundles(items: Bin) -> dict[int, Bundle]:
    """Map each achievable total length to one bundle with that total."""
    distinct = sorted(set(items))
    equal_pairs = [(item, item) for item in distinct if items.count(item) > 1]
    bundles = [*combinations(distinct, 2), *equal_pairs, *zip(distinct), ()]
    return {sum(bundle): bundle for bundle in bundles}


class _ExchangePass:
    """Local search pass that fills each bin, fullest first, from emptier bins' indexed bundles."""

    def __init__(self, bins: list[Bin], capacity: int):
        self._donors = sorted(bins, key=sum)
        self._capacity = capacity
        self._bundles: dict[int, dict[int, Bundle]] = {}
        self._offers = defaultdict(
            list
        )  # Bundle total -> heap of donor indices (may be stale)
        self._totals = 0  # Bit t is set while the heap for total t is non-empty
        for donor in range(len(self._donors)):
            self._advertise(donor)

    def run(self) -> bool:
        """Run the pass and return whether any exchange was made."""
        exchanged = False
        while self._donors:
            receiver = self._donors.pop()
            self._bundles[len(self._donors)] = {}
            while self._exchange(receiver):
                exchanged = True
        return exchanged

    def _advertise(self, donor: int) -> None:
        previous, self._bundles[donor] = self._bundles.get(donor, {}), _bundles(
            self._donors[donor]
        )
        for total in self._bundles[donor].keys() - previous.keys():
            heappush(self._offers[total], donor)
            self._totals |= 1 << total

    def _best_offer(self, lower: int, upper: int) -> tuple[int, int] | None:
        """Return the largest available total in ``(lower, upper]`` and its least-loaded donor."""
        while (total := (self._totals & ((2 << upper) - 1)).bit_length() - 1) > lower:
            donor_heap = self._offers[total]
            while donor_heap and total not in self._bundles[donor_heap[0]]:
                heappop(donor_heap)
            if donor_heap:
                return total, donor_heap[0]
            self._totals ^= 1 << total
        return None

    def _exchange(self, receiver: Bin) -> bool:
        """Apply the exchange that adds the most load to the receiver, if one exists."""
        free_space = self._capacity - sum(receiver)
        receiver_bundles = _bundles(receiver)
        offers = {
            sent: self._best_offer(sent, sent + free_space) for sent in receiver_bundles
        }
        candidates = [(sent, *offer) for sent, offer in offers.items() if offer]
        if not candidates:
            return False
        sent, received, donor = min(
            candidates, key=lambda swap: (swap[0] - swap[1], swap[2])
        )
        _move_bundle(self._bundles[donor][received], self._donors[donor], receiver)
        _move_bundle(receiver_bundles[sent], receiver, self._donors[donor])
        self._advertise(donor)
        return True


def _move_bundle(bundle: Bundle, source: Bin, target: Bin) -> None:
    for item in bundle:
        source.remove(item)
        target.append(item)
