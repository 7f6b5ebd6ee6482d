"""Generalized suffix arrays over integer sequences, using only joins, aggregations and windows.

Suffixes do not cross sequence boundaries. A suffix's ``rank`` is the number of strictly smaller
suffixes, so equal suffixes share a rank and are counted rather than collected in one partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    last,
    lead,
    struct,
    when,
    zeroifnull,
)

from slaterank.operators.joins import lookup, union_by_name
from slaterank.operators.ordering import with_running_aggregate
from slaterank.sources.scratch import materialize


def sort_suffixes(sequences: DataFrame) -> DataFrame:
    """Rank the suffixes of ``symbols``, one array per ``sequence``, by prefix doubling.

    Returns ``sequence``, ``offset``, ``length``, the first ``symbol``, ``rank`` and ``depth``. The
    longest common prefix (LCP) with the preceding suffix in sort order is at least ``depth`` and,
    unless that is 0, less than ``2 * depth``. A sequence leaves the loop once it has no tied ranks.
    """
    suffixes = sequences.selectExpr(
        "sequence", "size(symbols) AS size", "posexplode(symbols) AS (offset, symbol)"
    ).selectExpr(
        *("sequence", "offset", "size - offset AS length", "symbol"),
        *("0L AS rank", "0 AS depth", "true AS tied", "symbol AS next_rank"),
    )
    finished, depth = [], 0
    while True:
        suffixes = materialize(_refine_suffix_ranks(suffixes, depth))
        finished.append(suffixes.filter("NOT unfinished"))
        suffixes = suffixes.filter("unfinished")
        depth = max(2 * depth, 1)
        if suffixes.isEmpty():
            return union_by_name(finished).select(
                "sequence", "offset", "length", "symbol", "rank", "depth"
            )


def _refine_suffix_ranks(suffixes: DataFrame, depth: int) -> DataFrame:
    """Break ties on the first ``depth`` symbols using the rank of the remaining suffix."""
    next_depth = max(2 * depth, 1)
    groups = (
        suffixes.filter("tied")
        .groupBy("rank", "next_rank")
        .agg(count("*").alias("size"))
    )
    groups = with_running_aggregate(groups, ["rank"], "next_rank", "sum", "size")
    n_smaller = zeroifnull(col("running") - col("size"))
    refined = lookup(suffixes, groups, ["rank", "next_rank"]).withColumns(
        {
            "rank": col("rank") + n_smaller,
            "depth": when(n_smaller > 0, depth).otherwise(col("depth")),
            "tied": (zeroifnull("size") > 1) & (col("length") >= next_depth),
        }
    )
    sequence_window = Window.partitionBy("sequence")
    return refined.drop("size", "running").withColumns(
        {
            "next_rank": lead("rank", next_depth, -1).over(
                sequence_window.orderBy("offset")
            ),
            "unfinished": F.max("tied").over(sequence_window),
        }
    )


def build_lcp_array(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Compute ``lcp`` for each ``rank``: its common prefix length with the next smaller suffix.

    Most values are derived from the suffix one symbol longer. Only the irreducible values require
    symbol comparisons, and they sum to O(n log n) at worst (Kärkkäinen, Manzini and Puglisi,
    "Permuted longest-common-prefix array", 2009).
    """
    entries = suffixes.groupBy("rank", "symbol", "length", "depth").agg(
        count("*").alias("size"), F.min(struct("sequence", "offset")).alias("place")
    )
    predecessors = entries.selectExpr("rank + size AS rank", "place AS previous")
    sequence_window = Window.partitionBy("place.sequence").orderBy("place.offset")
    next_positions = expr("(place.offset + 1, previous.sequence, previous.offset + 1)")
    positions = expr("(place.offset + 0, previous.sequence, previous.offset + 0)")
    is_reducible = lag(next_positions).over(sequence_window).eqNullSafe(positions)
    suffix_pairs = entries.filter("depth > 1").join(predecessors, "rank")
    suffix_pairs = materialize(suffix_pairs.withColumn("follows", is_reducible))

    irreducible_positions = suffix_pairs.filter("NOT follows").selectExpr(
        "rank", "depth", "inline(array(place, previous))"
    )
    matches_expr = "zip_with(two[0], two[1], (a, b) -> a <=> b)"
    first_mismatches = (
        lookup(
            irreducible_positions,
            sequences.select("sequence", "symbols"),
            "sequence",
            "inner",
        )
        .selectExpr("rank", "slice(symbols, offset + 1, 2 * depth) AS prefix")
        .groupBy("rank")
        .agg(collect_list("prefix").alias("two"))
        .selectExpr("rank", f"array_position({matches_expr}, false) AS at")
    )
    mismatch_offset = last(expr("place.offset + at - 1"), ignorenulls=True).over(
        sequence_window
    )
    lcp = (mismatch_offset - col("place.offset")).cast("int").alias("lcp")
    short_lcps = suffixes.filter("depth <= 1").selectExpr(
        "rank", "symbol", "length", "depth AS lcp"
    )
    long_lcps = suffix_pairs.join(first_mismatches, "rank", "left").select(
        "rank", "symbol", "length", lcp
    )
    return long_lcps.unionByName(short_lcps.distinct())


def find_lcp_intervals(lcps: DataFrame, max_level: int) -> DataFrame:
    """For each ``level`` up to ``max_level``, split the suffix array wherever ``lcp < level``.

    Returns each ``rank`` and ``level`` with the ``first_rank`` of its interval. The minimum
    ``shared`` in an interval is the length of the longest prefix common to all its suffixes.
    """
    entries = lcps.withColumn(
        "level", explode(expr(f"sequence(1, least(length, {max_level}))"))
    )
    entries = entries.withColumn("opening", expr("if(lcp < level, rank, 0)"))
    intervals = with_running_aggregate(
        entries, ["level", "symbol"], "rank", "max", "opening"
    )
    return intervals.selectExpr(
        "rank",
        "level",
        "running AS first_rank",
        "if(lcp < level, length, lcp) AS shared",
    )
