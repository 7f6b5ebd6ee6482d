from base64 import b64decode, b64encode
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from slaterank.llm import jobs, tokenizing
from slaterank.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from slaterank.llm.tokenizing import CachingEncoder, read_vocabulary
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_texts

RANKS_FILE = "byte_bpe_50k.tiktoken"
FRAGMENTS = [*"ab.=-0 \n\t'sé  \x1c\x85", "  ", "the", "ing", "'ll", "漢", "\U0001f600"]


def build_reference_encoding(name):
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, read_vocabulary(name).splitlines())
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def rivals(request):
    return BytePairCodec(read_vocabulary(request.param)), build_reference_encoding(
        request.param
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        max_size=4,
    )
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(rivals, texts):
    codec, reference = rivals
    ids, offsets = CachingEncoder(codec.encode_chunks).encode(
        pa.array(texts, pa.string())
    )
    id_lists = pa.ListArray.from_arrays(offsets, ids)
    assert id_lists.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(id_lists).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("unit", ["a", "=", "0", "ab", "-=", "é"])
def test_tie_breaking_matches_tiktoken_on_repeated_patterns(rivals, unit):
    codec, reference = rivals
    for length in [*range(1, 140), 20_000]:
        assert codec.encode_piece(
            (unit * length).encode()
        ) == reference.encode_ordinary(unit * length)


def test_cache_is_bounded_and_does_not_affect_output(rivals, small, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_CACHED_CHUNKS", 100)
    codec, reference = rivals
    encoder = CachingEncoder(codec.encode_chunks)
    for text in read_texts(small).values():
        assert encoder.encode(pa.array([text]))[
            0
        ].tolist() == reference.encode_ordinary(text)
        assert len(encoder._cache) <= 100 + len(text.split())


def test_job_matches_tiktoken_and_round_trips(spark, mixed):
    reference = build_reference_encoding(RANKS_FILE)
    expected = []
    for doc_id, text in read_texts(mixed).items():
        ids = reference.encode_ordinary(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(jobs.bpe_round_trip(spark, mixed).collect(), expected)


def test_ids_can_be_decoded_in_a_separate_step(spark):
    ranks = read_vocabulary(RANKS_FILE)
    rows = decode_ids(
        encode_texts(make_documents(spark, EDGE_CASE_TEXTS), ranks), ranks
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    assert all(row.decoded.decode() == (row.text or "") for row in rows)


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        BytePairCodec(b64encode(b"a") + b" 0")
