"""Byte-level BPE using a backtracking search over Aho-Corasick matches instead of merges.

Two tokens are compatible if running BPE on their concatenated bytes yields the same two tokens.
Each piece has exactly one segmentation in which all adjacent tokens are compatible, and it matches
the standard BPE output (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). The
search tries the longest match first and backtracks from each position at most once, so it runs in
linear time.

Bytes are represented as Latin-1 characters because the automaton requires strings.
"""

from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from slaterank.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
)
from slaterank.llm.tokenizing import CachingEncoder

# Pre-tokenize into separately encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 1 << 18
_SENTINEL = -1


class BytePairCodec:
    """BPE encoder and decoder built from a rank file with a base64 token and its rank per line."""

    def __init__(self, rank_file: bytes):
        entries = [line.split() for line in rank_file.splitlines() if line]
        tokens = {int(rank): b64decode(token) for token, rank in entries}
        self._bytes = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )
        self._spellings = {
            rank: token.decode("latin-1") for rank, token in tokens.items() if token
        }
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

        self._ranks: dict[str, int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, token_text in sorted(self._spellings.items()):
            if len(token_text) > 1:
                self._halves[rank] = self._find_halves(token_text)
            self._ranks[token_text] = rank
            # Reverse tokens so that matches ending at a position are the tokens that start there.
            self._automaton.add_word(token_text[::-1], rank)
        if len(self._ranks) - len(self._halves) != 256:
            raise ValueError("the ranks must include each of the 256 bytes")
        self._automaton.make_automaton()
        self._shorter = {
            rank: self._longest_prefix(text) for text, rank in self._ranks.items()
        }

    def _find_halves(self, token_text: str) -> tuple[int, int]:
        """Find the pair of lower-rank tokens that merge into this token."""
        for split in range(1, len(token_text)):
            pair = self._ranks.get(token_text[:split]), self._ranks.get(
                token_text[split:]
            )
            if None not in pair and self._stay_apart(*pair):
                return pair
        raise ValueError(
            f"no merge of earlier tokens gives {token_text.encode('latin-1')}"
        )

    def _longest_prefix(self, token_text: str) -> int:
        prefixes = (token_text[:end] for end in range(len(token_text) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
            _SENTINEL,
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undo the merges at their boundary in reverse order to check whether a merge across it would
        apply first. Ties in rank go to the leftmost merge.
        """
        limit = float("inf")
        while (
            self._ranks.get(self._spellings[left] + self._spellings[right], limit)
            >= limit
        ):
            if left in self._halves and (left > right or right not in self._halves):
                limit, left = left, self._halves[left][1]
            elif right in self._halves:
                limit, right = right + 1, self._halves[right][0]
            else:
                return True
        return False

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode a piece into the same token ids as applying BPE merges in rank order."""
        # Positions are indexed from the end. The longest match at each position is reported first.
        longest_match = [_SENTINEL] * (len(piece) + 1)
        for pos, token in self._automaton.iter(piece[::-1].decode("latin-1")):
            if longest_match[pos] == _SENTINEL:
                longest_match[pos] = token

        token_texts = self._spellings
        longest_prefix = self._shorter
        is_compatible = self._compatible
        tokens = []
        is_dead_end = bytearray(len(longest_match))
        pos = len(piece) - 1
        token = longest_match[pos]
        while pos >= 0:
            if token == _SENTINEL:
                is_dead_end[pos] = True
                last_token = tokens.pop()
                pos = pos + len(token_texts[last_token])
                token = longest_prefix[last_token]
                continue
            next_pos = pos - len(token_texts[token])
            if is_dead_end[next_pos] or (
                tokens and not is_compatible(tokens[-1], token)
            ):
                token = longest_prefix[token]
            else:
                tokens.append(token)
                pos, token = next_pos, longest_match[next_pos]
        return tokens

    def encode_chunks(self, chunks: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        for chunk in chunks:
            ids = []
            for piece in self._pieces(chunk.decode()):
                ids += self.encode_piece(piece.encode())
            yield chunk, pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes. Null lists yield empty bytes, and unknown ids raise."""
        data, token_offsets = get_bytes_and_offsets(self._bytes.take(ids.flatten()))
        list_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return to_binary_array(data, token_offsets[list_offsets])


def encode_texts(
    docs: DataFrame, rank_file: bytes, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's text into an ``ids`` column, without special tokens.

    If ``round_trip`` is set, the same task also decodes the ids into a binary ``decoded`` column.
    """
    load_codec = _make_codec_loader(docs, rank_file)
    schema = {"ids": "array<int>"} | ({"decoded": "binary"} if round_trip else {})

    def encode(texts: pa.Array) -> pa.Array:
        codec, encoder = load_codec()
        flat_ids, offsets = encoder.encode(texts)
        ids = pa.ListArray.from_arrays(offsets, flat_ids.view(np.int32))
        columns = [ids, codec.decode(ids)] if round_trip else [ids]
        return pa.StructArray.from_arrays(columns, list(schema))

    encoded_df = docs.withColumn(
        "ids", map_texts(encode, ", ".join(map(" ".join, schema.items())))
    )
    return encoded_df.withColumns({name: col("ids")[name] for name in schema})


def decode_ids(df: DataFrame, rank_file: bytes) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column, which may not be valid UTF-8."""
    load_codec = _make_codec_loader(df, rank_file)

    def decode(ids: pa.Array) -> pa.Array:
        codec, _ = load_codec()
        return codec.decode(ids)

    return df.withColumn("decoded", arrow_udf(decode, "binary")("ids"))


def _make_codec_loader(
    df: DataFrame, rank_file: bytes
) -> Callable[[], tuple[BytePairCodec, CachingEncoder]]:
    def build_codec(ranks: bytes) -> tuple[BytePairCodec, CachingEncoder]:
        codec = BytePairCodec(ranks)
        return codec, CachingEncoder(codec.encode_chunks)

    return cache_per_worker(df.sparkSession, build_codec, rank_file)
