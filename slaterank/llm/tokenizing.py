"""Tokenization with a chunk-level cache, so frequent words are encoded only once.

Texts are split before each space that is followed by a non-whitespace character. The supported
tokenizers already split there, so concatenating the chunks' token ids gives the text's token ids.

For tokenizers that ignore case and whitespace, a word maps to the same chunk regardless of its
position in a line or sentence, which leaves far fewer distinct chunks to encode.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from slaterank.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    cache_per_worker,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_CHUNKS = 800_000
_MAX_CACHED_BYTES = 32
_CHUNKS_PER_CALL = 128

# Leading UTF-8 bytes of every character that some library treats as whitespace.
_MAY_START_SPACE = np.isin(
    np.arange(256), list(b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3")
)

_SEPARATOR = " ~"
_PROBE_CHUNKS = ["It's", " a ", " small\n", " test,", " 12", " (déjà", " vu)."]

# Pipeline config of a tokenizer that splits text into lowercase words, digits and punctuation runs.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_END_OF_WORD_SUFFIX = "</w>"
_PLAIN_WORD = re.compile(rb" [a-z]+")


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


class CachingEncoder:
    """Text encoder that caches the (chunk, packed token ids) pairs from ``encode_chunks``."""

    def __init__(
        self, encode_chunks: Callable[[list[bytes]], Iterable[tuple[bytes, bytes]]]
    ):
        self._encode_chunks = encode_chunks
        self._cache: dict[bytes, bytes] = {}

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and text offsets, appending ``end_id`` to each text if given."""
        data, text_offsets = get_bytes_and_offsets(texts)
        data, is_boundary = self._cut(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = to_binary_array(data, boundaries).dictionary_encode()
        unique_encodings = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        chunk_encodings = pa.array(unique_encodings, pa.large_binary()).take(
            chunks.indices
        )
        packed, chunk_offsets = get_bytes_and_offsets(chunk_encodings)
        ids = packed.view(ID_TYPE)
        offsets = (
            chunk_offsets[boundaries.searchsorted(text_offsets)] // ID_TYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cut(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes to encode and a boolean mask of chunk start offsets."""
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~_MAY_START_SPACE[data[spaces + 1]]]] = True
        return data, is_boundary

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        cached = list(map(self._cache.get, chunks))
        misses = [chunk for chunk, ids in zip(chunks, cached) if ids is None]
        encoded = dict(self._encode_chunks(misses))
        if len(self._cache) > _MAX_CACHED_CHUNKS:
            # Evict the newest entries, since frequent words tend to be cached first.
            while len(self._cache) > _MAX_CACHED_CHUNKS * 3 // 4:
                self._cache.popitem()
        self._cache.update(
            item for item in encoded.items() if len(item[0]) <= _MAX_CACHED_BYTES
        )
        return [
            encoded[chunk] if ids is None else ids for chunk, ids in zip(chunks, cached)
        ]


class WordEncoder(CachingEncoder):
    """``WordTokenizer`` cache that normalizes case and whitespace and splits off punctuation."""

    def _cut(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        next_is_ascii = data[1:] < 0x80
        is_upper = (data >= ord("A")) & (data <= ord("Z"))
        is_letter = is_upper | ((data >= ord("a")) & (data <= ord("z")))
        # Some combining accents compose with a lowercase letter but not with its uppercase form.
        is_upper[:-1] &= next_is_ascii
        data = data + is_upper * np.uint8(ord("a") - ord("A"))
        data[(data >= ord("\t")) & (data <= ord("\r"))] = ord(" ")
        is_boundary = np.append(data == ord(" "), False)
        is_boundary[1:-1] |= is_letter[:-1] & next_is_ascii & ~is_letter[1:]
        return data, is_boundary


class LibraryTokenizer:
    """Wrapper around ``tokenizers.Tokenizer`` that encodes special token strings as plain text."""

    def __init__(self, definition: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self._ids("".join(_PROBE_CHUNKS)) != [
            id_ for chunk in _PROBE_CHUNKS for id_ in self._ids(chunk)
        ]:
            raise ValueError(
                "the tokenizer must start a new piece at the space before each word"
            )
        self._separator_ids = self._ids(_SEPARATOR)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode_chunks(self, chunks: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Encode chunks, batching words with a separator to amortize the per-call overhead."""
        unbatched = [chunk for chunk in chunks if not chunk.startswith(b" ")]
        words = [chunk for chunk in chunks if chunk.startswith(b" ")]
        for batch in batched(words, _CHUNKS_PER_CALL):
            ids = np.array(
                self._ids(_SEPARATOR.encode().join([*batch, b""]).decode()), ID_TYPE
            )
            ends = (np.flatnonzero(ids == ids[-1:]) * ID_TYPE.itemsize).tolist()
            if len(self._separator_ids) == 1 and len(ends) == len(batch):
                packed, starts = ids.tobytes(), [
                    0,
                    *(end + ID_TYPE.itemsize for end in ends),
                ]
                yield from zip(
                    batch, [packed[start:end] for start, end in zip(starts, ends)]
                )
            else:
                unbatched += batch
        for chunk in unbatched:
            yield chunk, np.array(self._ids(chunk.decode()), ID_TYPE).tobytes()


class WordTokenizer(LibraryTokenizer):
    """A tokenizer that lowercases, drops whitespace and marks the last token of each word.

    Normalization and regex pre-tokenization cost more than the model and are no-ops for words
    matching ``[a-z]+``. Those words skip both steps; all other chunks use the full pipeline.
    """

    def __init__(self, definition: bytes):
        super().__init__(definition)
        self._model_only = Tokenizer(self._tokenizer.model)
        self._model_only.pre_tokenizer = WhitespaceSplit()
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [id_ for token, id_ in vocab.items() if token.endswith(_END_OF_WORD_SUFFIX)]
        ] = True

    @staticmethod
    def fits(definition: bytes) -> bool:
        config = json.loads(definition)
        model = config["model"]
        return (
            (config.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config.get("pre_tokenizer") or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and all(token["special"] for token in config.get("added_tokens", []))
            and model.get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
            and not model.get("continuing_subword_prefix")
            and all(letter in model["vocab"] for letter in ascii_lowercase)
            and all(
                letter + _END_OF_WORD_SUFFIX in model["vocab"]
                for letter in ascii_lowercase
            )
        )

    def encode_chunks(self, chunks: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        words, other_chunks = [], []
        for chunk in chunks:
            (words if _PLAIN_WORD.fullmatch(chunk) else other_chunks).append(chunk)
        for batch in batched(words, _CHUNKS_PER_CALL):
            (encoded,) = self._model_only.encode_batch_fast([b"".join(batch).decode()])
            ids = np.array(encoded.ids, ID_TYPE)
            ends = (
                (np.flatnonzero(self._ends_word[ids]) + 1) * ID_TYPE.itemsize
            ).tolist()
            packed = ids.tobytes()
            yield from zip(
                batch, [packed[start:end] for start, end in pairwise([0, *ends])]
            )
        yield from super().encode_chunks(other_chunks)


def build_encoder(definition: bytes) -> CachingEncoder:
    """Build the fastest encoder that exactly matches the JSON tokenizer ``definition``."""
    if WordTokenizer.fits(definition):
        return WordEncoder(WordTokenizer(definition).encode_chunks)
    return CachingEncoder(LibraryTokenizer(definition).encode_chunks)


def make_encoder_loader(
    spark: SparkSession, definition: bytes
) -> Callable[[], CachingEncoder]:
    """Return a loader that caches one encoder per worker process for the JSON ``definition``."""
    return cache_per_worker(spark, build_encoder, definition)
