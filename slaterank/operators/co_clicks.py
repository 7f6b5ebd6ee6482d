"""Item-item similarity between ads, based on co-clicks.

Generating all pairs of a user's ads is infeasible for a placeholder id or a bot that clicks most of
the catalogue. Instead, each user's ads are sorted by ascending clicker count, which is descending
order of their maximum possible similarity, and each ad scans its users' lists in two phases:

1. Probe the first page of each list, which for most users is the whole list. This yields initial
   neighbours, and the lowest-ranked one sets the cosine threshold.
2. Probe further pages only while an upper bound on the cosine can still beat that threshold.

Whole pages are shuffled to the ads that probe them. Pairs are generated and counted within each
task, and only top-k candidates are emitted. To tighten the bounds, each ad carries a bitmask of
which of the 64 most active users clicked it. The pages are the largest shuffle and compress worse
as their copies spread over more tasks, so they are encoded as packed decimals.

Heavy users (those with more than a page of ads) are counted exactly through bitsets, even when
their lists are only partly scanned. Ads with identical clicker sets share one search. The cost is
quadratic only where the bound cannot prune: among ads clicked mostly by heavy users, each ad by a
different combination of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    lit,
    ltrim,
    monotonically_increasing_id,
    nth_value,
    pmod,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from slaterank.operators.joins import lookup, build_bloom_splitter, union_by_name
from slaterank.operators.ordering import top_k, with_rank
from slaterank.parameters import NEIGHBOURS, SCORE_DECIMALS, check_at_least
from slaterank.session import ROWS_PER_TASK, get_target_parallelism
from slaterank.sources.scratch import materialize

PAGE_SIZE = 256  # ads per page of a user's list
_CLICKERS_PER_LANE = 10_000
_PAIRS_PER_TASK = ROWS_PER_TASK // 2  # a pair takes about twice the memory of a log row

# Maps each per-ad column to its alias on the neighbour side of a pair.
_NEIGHBOUR_COLUMN_ALIASES = {
    "ad_id": "neighbour_id",
    "n_clickers": "n_theirs",
    "n_numbered": "their_numbered",
    "first_word": "their_word",
}


def find_co_click_neighbours(
    clickers: DataFrame, n: int = NEIGHBOURS, min_shared: int = 2, page: int = PAGE_SIZE
) -> DataFrame:
    """Return each ad's ``n`` nearest neighbours by cosine similarity of their clicker sets.

    ``clickers`` holds distinct pairs of ``uuid`` and integer ``ad_id`` and should be materialized.
    Ads need ``min_shared`` common clickers to be neighbours. ``page`` only affects performance.
    """
    check_at_least("min_shared", min_shared, 1)
    check_at_least("page", page, 1)
    k = n + 1  # each ad also matches itself
    heavy_users = materialize(_index_heavy_users(clickers, page))
    maybe_heavy, light_clickers = build_bloom_splitter(heavy_users.select("uuid"))(
        clickers.select("uuid", "ad_id")
    )
    clickers = union_by_name([lookup(maybe_heavy, heavy_users, "uuid"), light_clickers])
    ads = materialize(_summarize_clicker_sets(clickers, min_shared))
    indexed_ads = top_k(ads, ["clicker_set"], ["ad_id"], k)
    # The first ad of each clicker set is the query ad for the whole set.
    indexed_ads = indexed_ads.withColumn("searches", col("rank_no") == 1).drop(
        "rank_no"
    )
    light_lists = materialize(
        _build_light_user_lists(clickers.filter("user_no IS NULL"), indexed_ads),
        compact=True,
    )
    heavy_lists = materialize(
        _build_heavy_user_lists(
            clickers.filter("user_no IS NOT NULL"), indexed_ads, page
        )
    )
    bit_sets = materialize(_build_bitsets(heavy_lists))

    def select_nearest(pairs: DataFrame) -> DataFrame:
        qualifying = pairs.filter(col("n_shared") >= min_shared)
        return top_k(qualifying, ["clicker_set"], _neighbour_sort_keys(), k)

    def generate_candidates(probes: DataFrame, n_pairs: int) -> DataFrame:
        return materialize(
            _prune_candidates(_count_co_occurrences(probes, n_pairs), k, min_shared)
        )

    # An ad with fewer than min_shared heavy users finds all its neighbours through light users.
    eligible_lists = heavy_lists.filter(col("n_numbered") >= min_shared)
    queries = eligible_lists.filter("searches").withColumn("n_pages", lit(1))
    n_pairs = _total(light_lists, "n_searching * n_ads")
    n_pairs += _total(queries, f"least(2L * place, {page})")
    probes = _build_light_user_probes(light_lists).unionByName(
        _build_heavy_user_probes(queries, eligible_lists, 0)
    )
    initial_top_k = materialize(
        select_nearest(_with_all_shared(generate_candidates(probes, n_pairs), bit_sets))
    )
    queries = materialize(
        _plan_remaining_probes(heavy_lists, bit_sets, initial_top_k, k, min_shared)
    )
    extra_pairs = generate_candidates(
        _build_heavy_user_probes(queries, eligible_lists, 1),
        _total(queries, "n_pages - 1") * page,
    )
    # Deduplicate by max count: a pair found in both phases may lack its light users in the second.
    merged_pairs = (
        _with_all_shared(extra_pairs, bit_sets)
        .unionByName(initial_top_k.drop("rank_no"))
        .groupBy("clicker_set", "neighbour_id", "scale")
        .agg(F.max("n_shared").alias("n_shared"))
    )
    neighbours = lookup(
        ads, select_nearest(merged_pairs), "clicker_set", "inner"
    ).filter("ad_id != neighbour_id")
    return top_k(neighbours, ["ad_id"], _neighbour_sort_keys(), n).selectExpr(
        "ad_id", "rank_no", "neighbour_id", "n_shared", "n_shared / scale AS cosine"
    )


def _index_heavy_users(clickers: DataFrame, page: int) -> DataFrame:
    """Assign a ``user_no`` to users who clicked more than ``page`` ads, most active first."""
    heavy_users = clickers.groupBy("uuid").count().filter(col("count") > page)
    sorted_users = heavy_users.orderBy(desc("count"), "uuid")
    return sorted_users.select("uuid", monotonically_increasing_id().alias("user_no"))


def _summarize_clicker_sets(clickers: DataFrame, min_clickers: int) -> DataFrame:
    """Compute each ad's ``n_clickers``, heavy-user count ``n_numbered`` and bitset ``first_word``.

    ``clicker_set`` is the lowest ``ad_id`` with the same clickers, matched by 128-bit fingerprint.
    """
    hash_exprs = [
        f"bit_xor(xxhash64({half}, uuid)) AS half_{half}" for half in range(2)
    ]
    ads = clickers.groupBy("ad_id").agg(
        count("*").alias("n_clickers"),
        count("user_no").alias("n_numbered"),
        expr(
            "bit_or(if(user_no < 64, shiftleft(1L, int(user_no % 64)), 0L)) AS first_word"
        ),
        expr(f"({', '.join(hash_exprs)}) AS fingerprint"),
    )
    ads = materialize(ads.filter(col("n_clickers") >= min_clickers))
    clicker_sets = ads.groupBy("fingerprint").agg(F.min("ad_id").alias("clicker_set"))
    return lookup(ads, clicker_sets, "fingerprint", "inner").drop("fingerprint")


def _build_light_user_lists(clickers: DataFrame, ads: DataFrame) -> DataFrame:
    """Pack each user's ``n_ads`` ads into one ``entries`` row, ``n_searching`` query ads first."""
    entries = lookup(
        clickers, ads.select("ad_id", "searches", _encode_entry()), "ad_id", "inner"
    )
    sorted_entries = sort_array(collect_list(struct("searches", "entry")), asc=False)
    by_user = entries.filter("uuid IS NOT NULL").repartition("uuid").groupBy("uuid")
    return by_user.agg(
        _pack_entries(sorted_entries["entry"]).alias("entries"),
        count("*").alias("n_ads"),
        count_if("searches").alias("n_searching"),
    ).drop("uuid")


def _build_heavy_user_lists(
    clickers: DataFrame, ads: DataFrame, page: int
) -> DataFrame:
    """Rank each heavy user's ads by clicker count, adding the rank ``place`` and its ``page``."""
    entries = materialize(lookup(clickers, ads, "ad_id", "inner"))
    ranked = with_rank(entries, ["uuid"], [col("n_clickers"), col("ad_id")])
    ranked = ranked.withColumnRenamed("rank_no", "place")
    return ranked.withColumn("page", expr(f"(place - 1) DIV {page}"))


def _build_bitsets(heavy_lists: DataFrame) -> DataFrame:
    """Build a sparse bitset of each ad's heavy users: the ``bits`` of each non-zero 64-bit ``word``."""
    words = heavy_lists.groupBy("ad_id", expr("user_no DIV 64 AS word"))
    return words.agg(expr("bit_or(shiftleft(1L, int(user_no % 64))) AS bits"))


def _encode_entry() -> Column:
    """Encode an ad's fields as hex digits: decimal numbers delimited by A, with B for a minus sign.

    Trailing zero fields are omitted, since the last two fields are zero for most ads.
    """
    fields = "n_clickers, ad_id, first_word, n_numbered - bit_count(first_word)"
    encoded = expr(f"replace(concat_ws('A', {fields}), '-', 'B')")
    return regexp_replace(encoded, "(A0)+$", "").alias("entry")


def _decode_entry(entry_col: str) -> dict[str, Column]:
    """Decode the output of ``_encode_entry`` back into columns."""
    tokens = split(expr(f"replace({entry_col}, 'B', '-')"), "A")
    fields = [
        zeroifnull(get(tokens, i).cast("bigint"))
        for i in range(len(_NEIGHBOUR_COLUMN_ALIASES))
    ]
    n_clickers, ad_id, first_word, n_remaining = fields
    n_heavy_users = n_remaining + bit_count(first_word)
    return {
        "ad_id": ad_id,
        "n_clickers": n_clickers,
        "n_numbered": n_heavy_users,
        "first_word": first_word,
    }


def _pack_entries(entries: Column) -> Column:
    """Pack an array of entries into one binary value, two digits per byte."""
    return unhex(array_join(entries, "F"))


def _unpack_entries(entries_col: str) -> Column:
    # Strip the zero that pads an odd number of digits; this is safe as no entry starts with zero.
    return split(ltrim(F.hex(entries_col), lit("0")), "F")


def _build_light_user_probes(light_lists: DataFrame) -> DataFrame:
    """Pair each query ad with the ``entries`` of every light-user list that contains it."""
    queries = explode(
        F.slice(_unpack_entries("entries"), 1, col("n_searching").cast("int"))
    )
    probes = light_lists.select(
        "entries", queries.alias("reader"), lit(True).alias("counts")
    )
    return probes.withColumns(_decode_entry("reader")).drop("reader")


def _build_heavy_user_probes(
    queries: DataFrame, heavy_lists: DataFrame, first_page: int
) -> DataFrame:
    """Pair each query ad with the ``entries`` of pages ``first_page`` through ``n_pages - 1``."""
    query_pages = queries.withColumn(
        "page", expr(f"explode(sequence({first_page}, n_pages - 1))")
    )
    page_entries = heavy_lists.filter(col("page") >= first_page).groupBy("uuid", "page")
    page_entries = page_entries.agg(
        _pack_entries(collect_list(_encode_entry())).alias("entries")
    )
    # Force a sort-merge join: Spark's size estimate misses the fan-out and could pick a broadcast.
    probes = lookup(query_pages, page_entries.hint("merge"), ["uuid", "page"], "inner")
    return probes.select(
        *_NEIGHBOUR_COLUMN_ALIASES, "entries", lit(False).alias("counts")
    )


def _count_co_occurrences(probes: DataFrame, n_pairs: int) -> DataFrame:
    """Count how often each query ad co-occurs with each ad in its ``entries``, as ``n_met``.

    ``n_shared`` excludes heavy users. ``n_pairs`` is the estimated number of co-occurrences.
    Popular ads are salted (``lane``) to spread their pairs across tasks.
    """
    n_salts = expr(f"ceil(n_clickers / {_CLICKERS_PER_LANE}D)")
    single_entries = transform(_unpack_entries("entries"), unhex)
    parts = when(n_salts == 1, array("entries")).otherwise(single_entries)
    n_partitions = max(
        get_target_parallelism(probes.sparkSession), n_pairs // _PAIRS_PER_TASK
    )
    return (
        probes.select(
            *_NEIGHBOUR_COLUMN_ALIASES, "counts", explode(parts).alias("part")
        )
        .withColumn("lane", pmod(xxhash64("part"), n_salts))
        .repartition(n_partitions, "ad_id", "lane")
        .select(
            *_NEIGHBOUR_COLUMN_ALIASES,
            "lane",
            "counts",
            explode(_unpack_entries("part")).alias("entry"),
        )
        .withColumns(
            {
                _NEIGHBOUR_COLUMN_ALIASES[name]: value
                for name, value in _decode_entry("entry").items()
            }
        )
        .groupBy(
            *_NEIGHBOUR_COLUMN_ALIASES, "lane", *_NEIGHBOUR_COLUMN_ALIASES.values()
        )
        .agg(count("*").alias("n_met"), count_if("counts").alias("n_shared"))
    )


def _prune_candidates(
    co_occurrences: DataFrame, wanted: int, min_shared: int
) -> DataFrame:
    """Drop pairs whose cosine upper bound is below the lower bounds of ``wanted`` other pairs.

    ``n_shared`` is exact (``complete``) if the first words determine it, else it omits heavy users.
    """
    known_shared = "n_shared + bit_count(first_word & their_word)"
    max_extra = "least(n_numbered - bit_count(first_word), their_numbered - bit_count(their_word))"
    bounded = co_occurrences.selectExpr(
        "*",
        "sqrt(double(n_clickers) * n_theirs) AS scale",
        f"greatest(n_met, {known_shared}) AS at_least",
        f"{known_shared} + {max_extra} AS at_most",
        f"{max_extra} = 0 AS complete",
    ).filter(col("at_most") >= min_shared)
    lower_bound_window = Window.partitionBy("ad_id", "lane").orderBy(desc("sure"))
    running_window = lower_bound_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        bounded.withColumn(
            "sure", expr(f"if(at_least >= {min_shared}, at_least / scale, 0)")
        )
        .withColumn(
            "to_beat", zeroifnull(nth_value("sure", wanted).over(running_window))
        )
        .filter(expr("at_most / scale") >= col("to_beat") - 2 * 10**-SCORE_DECIMALS)
        .withColumn("n_shared", expr("if(complete, at_most, n_shared)"))
        .select("ad_id", "neighbour_id", "scale", "n_shared", "complete")
    )


def _with_all_shared(pairs: DataFrame, bit_sets: DataFrame) -> DataFrame:
    """Add heavy users to ``n_shared`` by intersecting bitsets, scanning the one with fewer words.

    The query ad's ``ad_id`` is renamed to ``clicker_set``.
    """
    word_counts = bit_sets.groupBy("ad_id").count()
    with_counts = lookup(
        pairs.filter("NOT complete"), word_counts.toDF("ad_id", "own_words"), "ad_id"
    )
    with_counts = lookup(
        with_counts, word_counts.toDF("neighbour_id", "their_words"), "neighbour_id"
    )
    oriented = with_counts.selectExpr(
        *pairs.columns,
        "CASE own_words < their_words WHEN true THEN ad_id WHEN false THEN neighbour_id END AS one",
        "if(own_words < their_words, neighbour_id, ad_id) AS other",
    )
    words = lookup(oriented, bit_sets.toDF("one", "word", "bits"), "one")
    words = lookup(
        words, bit_sets.toDF("other", "word", "other_bits"), ["other", "word"]
    )
    n_shared = expr(
        "max(n_shared) + zeroifnull(sum(bit_count(bits & other_bits))) AS n_shared"
    )
    exact_counts = words.groupBy("ad_id", "neighbour_id", "scale").agg(n_shared)
    all_pairs = exact_counts.unionByName(pairs.filter("complete").drop("complete"))
    return all_pairs.withColumnRenamed("ad_id", "clicker_set")


def _plan_remaining_probes(
    heavy_lists: DataFrame,
    bit_sets: DataFrame,
    initial_top_k: DataFrame,
    wanted: int,
    min_shared: int,
) -> DataFrame:
    """Return the (query ad, heavy user) pairs that need more probing, with the ``n_pages`` to scan.

    An unseen candidate shares only heavy users with the query ad. It is searched for in the list of
    the least active of them, so the overlap is bounded by the users at least that active. The bound
    is evaluated on the first ad of pages 1, 2, 4 and so on.
    """
    page_heads = heavy_lists.filter("bit_count(page) = 1").groupBy("uuid", "page")
    page_heads = page_heads.agg(
        F.min(struct("n_clickers", "ad_id", "page")).alias("head")
    ).drop("page")
    preceding_window = (
        Window.partitionBy("ad_id")
        .orderBy("word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    words = bit_sets.withColumn(
        "n_earlier", zeroifnull(F.sum(bit_count("bits")).over(preceding_window))
    )
    thresholds = initial_top_k.filter(col("rank_no") == wanted).select(
        "clicker_set", struct(*_neighbour_sort_keys()).alias("to_beat")
    )
    max_shared = expr("n_earlier + bit_count(shiftleft(bits, int(63 - user_no % 64)))")
    queries = (
        heavy_lists.filter("searches")
        .withColumn("word", expr("user_no DIV 64"))
        .join(words, ["ad_id", "word"])
        .withColumn("n_shared", max_shared)
        .filter(col("n_shared") >= min_shared)
    )
    best_case_columns = {
        "neighbour_id": col("head.ad_id"),
        "scale": expr("sqrt(double(n_clickers) * head.n_clickers)"),
    }
    return (
        lookup(lookup(queries, thresholds, "clicker_set"), page_heads, "uuid", "inner")
        .withColumns(best_case_columns)
        .filter(
            col("to_beat").isNull() | (struct(*_neighbour_sort_keys()) < col("to_beat"))
        )
        .groupBy("uuid", "user_no", "clicker_set", *_NEIGHBOUR_COLUMN_ALIASES)
        .agg((2 * F.max("head.page")).alias("n_pages"))
    )


def _total(df: DataFrame, expression: str) -> int:
    return df.selectExpr(f"sum({expression})").first()[0] or 0


def _neighbour_sort_keys() -> list[Column]:
    distance = -F.round(col("n_shared") / col("scale"), SCORE_DECIMALS)
    return [distance.alias("distance"), col("neighbour_id")]
