import random
import re
from collections import Counter

from pyspark.sql.functions import expr

from slaterank.llm import jobs
from slaterank.llm.quality import QualityRules, assess_quality, filter_quality
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_with_ids, generate_text, read_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compute_quality_stats(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_stats_match_python_reference(spark, mixed):
    rows = jobs.quality_rules(spark, mixed).collect()
    expected = [
        (doc_id, *compute_quality_stats(text))
        for doc_id, text in read_texts(mixed).items()
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert all(row.kept != row.base_failed for row in rows if not row.n_removed_lines)
    assert not any(row.kept and row.base_failed for row in rows)


def test_removes_per_host_boilerplate_and_drops_documents_with_too_little_content(
    spark,
):
    rng = random.Random(8)
    bodies = [generate_text(rng, 60) for _ in range(9)]
    boilerplate = generate_text(rng, 70)
    rows = [(n, f"{bodies[n]}\n\nPage {n},  ALL rights reserved") for n in range(3)]
    rows += [(3, f"page 7 all rights reserved!\n{generate_text(rng, 47)}")]
    rows += [(n, f"{boilerplate}\n{bodies[n]}") for n in range(4, 8)]
    # These lines are rare on another host: in-document repeats and duplicate rows don't count.
    other_host_rows = [
        (100, f"{bodies[8]}\n{boilerplate}" + "\nPage 1, all rights reserved" * 4)
    ] * 4
    docs = make_documents_with_ids(spark, rows + other_host_rows).withColumn(
        "site", expr("if(doc_id < 100, NULL, 'b')")
    )

    assessed_df = assess_quality(docs, host="site").select(
        "doc_id", "base_failed", "kept", "removed_lines"
    )
    expected = [(n, False, True, [2]) for n in range(3)] + [
        (n, False, False, [0]) for n in range(3, 8)
    ]
    assert_same_rows(assessed_df.collect(), expected + [(100, False, True, [])] * 4)
    filtered_rows = filter_quality(docs, host="site").select("doc_id", "text").collect()
    assert_same_rows(
        filtered_rows, [(n, f"{bodies[n]}\n") for n in range(3)] + other_host_rows
    )
    lenient_df = assess_quality(docs, QualityRules(max_line_share=0.5), "site")
    assert all(row.kept and not row.removed_lines for row in lenient_df.collect())
