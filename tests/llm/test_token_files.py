from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import xxhash64

from slaterank.llm import jobs, simple8b
from slaterank.llm.simple8b import BLOCK_VALUES, NO_ESCAPE, PackedIds
from slaterank.llm.token_files import read_frames, read_token_files, write_token_files
from slaterank.llm.tokenizing import read_vocabulary
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_with_ids, read_texts

VOCABULARY_FILE = "word_bpe_49k.json"


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    stretches=st.lists(st.tuples(st.integers(0, 32), st.integers(1, 900)), max_size=8),
    escape=st.sampled_from([None, NO_ESCAPE, 0, 15, 4095]),
)
def test_packed_ids_round_trip_in_full_and_per_block(stretches, escape):
    rng = np.random.default_rng(17)
    segments = [
        [*rng.integers(2**bits, size=n - 1), 2**bits - 1] for bits, n in stretches
    ]
    ids = np.concatenate([[], *segments]).astype(np.uint32)
    packed = PackedIds.of(ids, escape)
    assert packed.decode().tolist() == ids.tolist()
    for block, start in enumerate(range(0, len(ids), BLOCK_VALUES)):
        assert (
            packed.decode(block, block + 1).tolist()
            == ids[start : start + BLOCK_VALUES].tolist()
        )


def test_each_selector_packs_a_full_word():
    for selector, (count, width) in enumerate(
        zip(simple8b.COUNTS.tolist(), simple8b.WIDTHS.tolist())
    ):
        bits = min(width, 32)
        words, offsets = simple8b.pack(np.full(count, 2**bits - 1, np.uint32))
        assert words.tolist() == [selector << 60 | 2 ** (count * bits) - 1]
        assert offsets.tolist() == [0, 1]


def test_escaping_outlier_ids_improves_compression():
    ids = np.tile(np.array([1, 2, 3, 4, 5, 6, 7, 8, 9, 40_000], np.uint32), 1000)
    assert PackedIds.of(ids).n_words < 0.6 * PackedIds.of(ids, NO_ESCAPE).n_words


def test_token_files_contain_reference_ids_in_order(
    spark, mixed, library_ids, tmp_path
):
    texts = read_texts(mixed)
    expected = []
    stream = []
    for doc_id, ids in zip(texts, library_ids(VOCABULARY_FILE, texts.values())):
        expected.append((doc_id, len(stream), len(ids), crc32(np.array(ids, "<u4"))))
        stream += ids
    result = jobs.token_files(spark, mixed, output=str(tmp_path / "a b"))
    assert_same_rows(result.collect(), expected)

    paths = sorted(tmp_path.glob("a b/tokens/*.s8b"))
    assert [
        id_ for path in paths for *_, ids in read_frames(str(path)) for id_ in ids
    ] == stream
    assert len(paths) > 1 and sum(path.stat().st_size for path in paths) < 2.5 * len(
        stream
    )


def test_handles_edge_case_ids_orphan_files_and_corruption(
    spark, library_ids, tmp_path
):
    docs = make_documents_with_ids(
        spark, [(7, "b"), (None, "c"), (7, "a"), (7, "a"), (-1, None)]
    )
    write_args = docs, str(tmp_path), read_vocabulary(VOCABULARY_FILE), 2
    manifest = write_token_files(*write_args)
    (tmp_path / "tokens-000000-failed-attempt.s8b").write_bytes(b"half a file")
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, -1, 7, 7, 7]
    sorted_texts = [
        row.text or "" for row in docs.orderBy("doc_id", xxhash64("text")).collect()
    ]
    stored_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert stored_ids == library_ids(VOCABULARY_FILE, sorted_texts)

    with pytest.raises(FileExistsError):
        write_token_files(*write_args)
    corrupt_path = tmp_path / manifest.first().name
    corrupt_path.write_bytes(corrupt_path.read_bytes()[:8])
    with pytest.raises(PythonException, match="manifest"):
        read_token_files(spark, str(tmp_path)).collect()
