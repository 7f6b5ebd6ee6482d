import random
from itertools import combinations

import numpy as np
import pytest

from slaterank.llm import near_dedup, set_sketch
from slaterank.llm.batches import lengths_to_offsets
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_documents_with_ids, generate_text


def brute_force_components(texts):
    words = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
        for w in words
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if labels[i] != labels[j] and a and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["the", "of", generate_text(rng, 1)])
    return " ".join(words)


def sketches_of(*hash_sets):
    return set_sketch.build_sketches(
        np.concatenate(hash_sets),
        lengths_to_offsets([len(hashes) for hashes in hash_sets]),
    )


def test_merged_sketches_equal_sketch_of_union():
    hashes = np.random.default_rng(1).integers(2**64, size=90_000, dtype=np.uint64)
    first, empty_sketch, second, union = sketches_of(
        hashes[:60_000], hashes[:0], hashes[40_000:], hashes
    )
    assert (
        set_sketch.merge_sketches(first, second) == union
    ).all() and not empty_sketch.any()


@pytest.mark.parametrize(
    "only_first, shared, only_second", [(1, 3, 0), (25, 150, 25), (700, 300, 0)]
)
def test_joint_estimate_is_unbiased_with_no_false_negatives(
    only_first, shared, only_second
):
    union_size = only_first + shared + only_second
    hashes = np.random.default_rng(2).integers(
        2**64, size=(1000, union_size), dtype=np.uint64
    )
    first = hashes[:, : only_first + shared]
    second = hashes[:, only_first:]
    sizes = (np.full(1000, hash_sets.shape[1]) for hash_sets in (first, second))
    estimate = set_sketch.JointEstimate(
        sketches_of(*first), sketches_of(*second), *sizes
    )
    assert estimate.similarity().mean() == pytest.approx(shared / union_size, abs=0.005)
    assert estimate.similarity().std() < 0.031
    assert (estimate.may_reach(0.75) == (shared / union_size >= 0.75)).all()


def test_components_near_threshold_match_brute_force(spark):
    rng = random.Random(6)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 64)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [apply_random_edits(rng, original, 2) for _ in range(150)] + edit_chain
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 30))}" for _ in range(120)]
    texts += [
        "a b c d e f g",
        "A B C D E F G H",
        "b c d e f g h i j",
        "a b",
        "a  B",
        "a b c",
        "",
        " ",
    ]
    rng.shuffle(texts)
    actual = near_dedup.find_near_duplicates(make_documents(spark, texts)).collect()
    assert_same_rows(actual, brute_force_components(texts))


def test_avoids_all_pairs_comparison_for_duplicates_and_shared_passages(
    spark, monkeypatch
):
    pair_counts, original_link = [], near_dedup._link

    def count_and_link(labels, pairs, *args):
        pair_counts.append(pairs.count())
        return original_link(labels, pairs, *args)

    monkeypatch.setattr(near_dedup, "_link", count_and_link)
    rng = random.Random(7)
    original = generate_text(rng, 100)
    passage = generate_text(rng, 70)
    texts = [original] * 1000 + [
        apply_random_edits(rng, original, 1) for _ in range(1000)
    ]
    texts += [f"{passage} {generate_text(rng, 20)}" for _ in range(1000)]
    result = near_dedup.find_near_duplicates(make_documents(spark, texts))
    assert sorted(row.doc_id for row in result.filter("kept").collect()) == [
        0,
        *range(2000, 3000),
    ]
    assert sum(pair_counts) < len(texts)


def test_keeps_one_row_per_component(spark):
    rows = [
        (None, "x y"),
        (3, "X y"),
        (3, "X y"),
        (4, "x y"),
        (4, "other"),
        (5, None),
        (6, ""),
        (7, "É"),
        (8, "é"),
    ]
    docs = make_documents_with_ids(spark, rows)
    deduped_df = near_dedup.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(), [(3, "X y"), *rows[4:]]
    )
