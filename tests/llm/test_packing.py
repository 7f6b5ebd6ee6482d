import math
import random
from collections import defaultdict
from itertools import accumulate, chain, combinations, permutations
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import PythonException

from slaterank.llm import jobs
from slaterank.llm.bin_search import best_fit_decreasing, improve_packing
from slaterank.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from slaterank.llm.tokenizing import read_vocabulary
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, read_texts

VOCABULARY_FILE = "byte_bpe_50k.json"


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_local_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([5, 4, 4, 3, 2, 2], 10)
    assert len(initial_bins) == 3
    assert sorted(map(sorted, improve_packing(initial_bins, 10))) == [
        [2, 3, 5],
        [2, 4, 4],
    ]


@pytest.mark.parametrize("shortest, longest", [(1, 100), (20, 50), (1, 9), (45, 60)])
def test_search_reaches_local_maximum_of_squared_bin_loads(shortest, longest):
    rng = random.Random(18)
    lengths = [rng.randint(shortest, longest) for _ in range(300)]
    bins = improve_packing(best_fit_decreasing(lengths, 100), 100)
    assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 100
    assert len(bins) <= len(best_fit_decreasing(lengths, 100))
    swap_candidates = [
        (
            sum(items),
            {sum(subset) for n in range(3) for subset in combinations(items, n)},
        )
        for items in bins
    ]
    for (load, out_sizes), (other_load, in_sizes) in permutations(swap_candidates, 2):
        gains = {in_size - out_size for out_size in out_sizes for in_size in in_sizes}
        assert not any(gain > 0 and other_load < load + gain <= 100 for gain in gains)


def test_splits_only_oversized_documents_and_packs_near_optimally(
    spark, mixed, library_ids
):
    texts, expected = read_texts(mixed), []
    for doc_id, ids in zip(texts, library_ids(VOCABULARY_FILE, texts.values())):
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(stop - 1024, 0)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    stop - start,
                    crc32(np.array(ids[start:stop], "<u4")),
                )
            )
    rows = jobs.sequence_packing(spark, mixed).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert validate_and_count_sequences(rows, 1024) <= 1.01 * math.ceil(
        sum(row.length for row in rows) / 1024
    )


def test_sharded_packing_outperforms_global_best_fit(spark):
    rng = random.Random(19)
    lengths = [rng.randint(200, 500) for _ in range(6000)] + [1024] * 50
    chunks_df = make_df(
        spark,
        "shard int, length bigint, offset string",
        [(n, k, "x") for n, k in enumerate(lengths)],
    )
    rows = pack_chunks(chunks_df, pieces_per_shard=1000).collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(lengths))
    assert validate_and_count_sequences(rows, 1024) < 0.98 * len(
        best_fit_decreasing(lengths, 1024)
    )


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    docs = make_documents(spark, ["one two three " * n for n in range(12)] + [None])
    packed_df = pack_chunks(
        tokenize_and_chunk(docs, read_vocabulary(VOCABULARY_FILE), 2, 16), 16
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert len(sequence.ids) <= 4 * 16
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(PythonException, match="between 1 and 1024"):
        pack_chunks(make_df(spark, "length bigint", [(length,)])).collect()
