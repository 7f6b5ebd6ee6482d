"""Compare cached encoding with full-text encoding by `tokenizers`. All texts are synthetic."""

import json
from string import ascii_letters
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slaterank.llm.tokenizing import build_encoder, make_encoder_loader, read_vocabulary

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
FRAGMENTS = [
    *" \t\n\v\f\r\x00\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}.,'~=<@[`{7²asIJKZéİΣß漢\N{KELVIN SIGN}",
    *map(chr, [0x301, 0x307, 0x30C, 0x338]),
    *[
        "'s",
        "'LL",
        "'re",
        " word",
        " Word",
        "WORD",
        " ~",
        "</w>",
        "<|endoftext|>",
        "\U0001f600",
    ],
]


def build_encoder_and_reference(tokenizer_json):
    reference = Tokenizer.from_buffer(tokenizer_json)
    reference.encode_special_tokens = True
    return build_encoder(tokenizer_json), reference


def assert_same_ids(encoder, reference, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == expected


@pytest.fixture(scope="module", params=[WORD_VOCABULARY_FILE, "byte_bpe_50k.json"])
def rivals(request):
    return build_encoder_and_reference(read_vocabulary(request.param))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        max_size=4,
    )
)
def test_arbitrary_texts_match_reference_tokenizer(rivals, texts):
    assert_same_ids(*rivals, texts)


def test_letters_with_combining_marks_match_reference_tokenizer(rivals):
    accents = map(chr, range(0x300, 0x370))
    texts = [f"a {letter}{accent}b" for accent in accents for letter in ascii_letters]
    assert_same_ids(*rivals, texts)


def test_word_is_encoded_once_regardless_of_case_or_context(spark):
    encoder = make_encoder_loader(spark, read_vocabulary(WORD_VOCABULARY_FILE))()
    encoder._encode_chunks = Mock(wraps=encoder._encode_chunks)
    encoder.encode(pa.array(["So slate, Slate.\nSlate\tSLATE! slate's slate7 slate"]))
    (chunks,) = encoder._encode_chunks.call_args.args
    assert [chunk for chunk in chunks if b"slate" in chunk.lower()] == [b" slate"]


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["normalizer"]["normalizers"].pop(),
        lambda config: config["pre_tokenizer"]["pretokenizers"][0]["pattern"].update(
            Regex=r"\S+"
        ),
        lambda config: config["added_tokens"][-1].update(special=False),
    ],
    ids=["keeps case", "keeps punctuation in words", "has an added token"],
)
def test_modified_config_matches_reference_tokenizer(change):
    config = json.loads(read_vocabulary(WORD_VOCABULARY_FILE))
    change(config)
    assert_same_ids(
        *build_encoder_and_reference(json.dumps(config).encode()),
        ["A Slate, e.g. <|endoftext|> this."],
    )
