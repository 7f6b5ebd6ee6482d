import random

import pytest
from tokenizers import Tokenizer

from slaterank.llm.tokenizing import read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_texts, write_corpus


@pytest.fixture(scope="session")
def mixed(small, tmp_path_factory):
    """Write the sample documents plus edge-case, duplicate and very long texts with sparse ids."""
    rng = random.Random(1)
    long_text = "\n".join(generate_text(rng, 200) for _ in range(150))
    texts = [
        *read_texts(small).values(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " and more",
    ]
    doc_ids = [*rng.sample(range(-500, 500), len(texts) - 1), 2**62]
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]))
        for doc_id, text in zip(doc_ids, texts)
    ]
    return write_corpus(tmp_path_factory.mktemp("mixed"), rows)


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that runs `tokenizers` on full texts and appends the EOS id."""

    def encode(vocabulary_file, texts):
        tokenizer = Tokenizer.from_buffer(read_vocabulary(vocabulary_file))
        tokenizer.encode_special_tokens = True
        return [
            tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
        ]

    return encode
