"""Cluster documents whose word shingle sets meet a Jaccard similarity threshold.

1. Sketch every document, and collapse documents with identical shingle sets into one node.
2. Bucket the nodes by locality-sensitive hashing (LSH) on bands of registers. Compare each node
   with the most central node in its buckets, first by the joint estimate of their sketches and then
   on the full sets.
3. A bucket is resolved once all its nodes are connected. Nodes in unresolved buckets, which
   typically just share a passage, go through an exact prefix filter to avoid comparing all pairs.

There are no false positives. A match is missed only if the two sketches share no band or fail the
estimate. The false negative rate is three per million pairs at a similarity of 0.75, and five per
billion at 0.8.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
)
from xxhash import xxh3_128_digest

from slaterank.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    map_texts,
    iter_slices,
)
from slaterank.llm.documents import document_key
from slaterank.llm.set_sketch import (
    REGISTER_TYPE,
    NUM_REGISTERS,
    JointEstimate,
    build_sketches,
)
from slaterank.llm.words import Words, deduplicate_segments
from slaterank.operators.graph import connected_components, relabel
from slaterank.operators.joins import lookup
from slaterank.operators.ordering import top_k
from slaterank.parameters import check_at_least, check_fraction
from slaterank.sources.scratch import materialize

# Spark applies a window group limit before the shuffle only for limits up to this value.
_MAX_PIVOTS = 1000
_INITIAL_PIVOTS = 32

_SIGNATURE_SCHEMA = "n_shingles bigint, fingerprint binary, registers binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. Words are split on ASCII whitespace, and A to Z are lowercased. A text with
    fewer than ``words`` words is a single shingle, and one with no words has no shingles and never
    matches. Reduce ``registers_per_band`` if ``percent`` is well below the default.
    """

    words: int = 5
    percent: int = 75
    registers_per_band: int = 5

    def __post_init__(self):
        check_at_least("words", self.words, 1)
        check_at_least("registers_per_band", self.registers_per_band, 1)
        check_fraction("percent / 100", self.percent / 100)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and offsets."""
        words = Words.of(pc.ascii_lower(texts))
        hashes, is_shingle = words.windows(self.words)
        is_shingle[words.offsets[:-1][words.counts > 0]] = True
        offsets = words.offsets - np.flatnonzero(~is_shingle).searchsorted(
            words.offsets
        )
        return deduplicate_segments(hashes[is_shingle], offsets)

    def describe(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.shingle_sets(texts)
        registers = build_sketches(shingles, offsets).ravel()
        fields = {
            "n_shingles": np.diff(offsets),
            "fingerprint": [
                xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
            ],
            "registers": to_binary_array(
                registers, np.arange(len(offsets)) * NUM_REGISTERS
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def list_shingles(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.shingle_sets(texts)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    def plausible(self, first: pa.Array, second: pa.Array) -> pa.Array:
        """Estimate from sketches and set sizes whether each pair could meet the threshold."""
        sketches = [
            get_bytes_and_offsets(side.field("registers"))[0]
            .view(REGISTER_TYPE)
            .reshape(-1, NUM_REGISTERS)
            for side in (first, second)
        ]
        sizes = [side.field("n_shingles").to_numpy() for side in (first, second)]
        return pa.array(JointEstimate(*sketches, *sizes).may_reach(self.percent / 100))

    def linked(self, first: pa.Array, second: pa.Array) -> pa.Array:
        """Return whether the exact Jaccard similarity of each text pair meets the threshold."""

        def iter_shingle_sets(texts: pa.Array):
            for batch_slice in iter_slices(texts):
                shingles, offsets = self.shingle_sets(texts[batch_slice])
                yield from np.split(shingles, offsets[1:-1])

        def meets_threshold(a: np.ndarray, b: np.ndarray) -> bool:
            n_shared = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * n_shared >= self.percent * (len(a) + len(b) - n_shared)

        return pa.array(
            map(meets_threshold, iter_shingle_sets(first), iter_shingle_sets(second)),
            pa.bool_(),
        )


def find_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    that is the row's own id. Null ids sort last. Rows that share an id are matched only by their
    texts, and duplicate rows get the same result.
    """
    return _cluster_documents(docs, resemblance).selectExpr(
        "doc.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one copy of the row with the smallest id in each near-duplicate cluster."""
    representatives = (
        _cluster_documents(docs, resemblance)
        .filter("doc = leader")
        .select("doc")
        .distinct()
    )
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    unique_docs = top_k(keyed_docs, ["doc"], ["doc"], 1)
    return unique_docs.join(representatives, "doc", "left_semi").select("row.*")


def _cluster_documents(docs: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return each row's key (``doc``), ``n_shingles`` and cluster representative (``leader``)."""
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    signatures = keyed_docs.select(
        "doc", map_texts(resemblance.describe, _SIGNATURE_SCHEMA).alias("set")
    )
    sketches = materialize(signatures.select("doc", "set.*"))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("doc").alias("doc"), F.first("registers").alias("registers"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = materialize(_find_candidate_buckets(nodes, resemblance))
    candidates = nodes.join(members.select("node").distinct(), "node", "left_semi")
    candidates = materialize(
        keyed_docs.join(candidates.hint("shuffle_hash"), "doc").dropDuplicates(["doc"])
    )

    labels = candidates.selectExpr("node", "node AS component")
    labels = _link(labels, _pair_with_central_nodes(members), candidates, resemblance)
    unresolved_ids = (
        _filter_unresolved_buckets(members.join(labels, "node"))
        .select("node")
        .distinct()
    )
    unresolved_nodes = materialize(candidates.join(unresolved_ids, "node", "left_semi"))
    labels = _merge_linked_components(labels, unresolved_nodes, resemblance)

    labeled_nodes = nodes.join(labels, "node", "left")
    labeled_nodes = labeled_nodes.withColumn("component", coalesce("component", "node"))
    representatives = labeled_nodes.groupBy("component").agg(
        F.min("doc").alias("leader")
    )
    assignments = lookup(labeled_nodes, representatives, "component").select(
        "fingerprint", "leader"
    )
    clustered_docs = lookup(sketches, assignments, "fingerprint")
    return clustered_docs.selectExpr(
        "doc", "n_shingles", "coalesce(leader, doc) AS leader"
    )


def _find_candidate_buckets(
    nodes: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return a row for each ``node`` in each LSH ``bucket`` that has multiple nodes.

    A node's ``centrality`` is the total size of those buckets it belongs to.
    """
    band_bytes = resemblance.registers_per_band * REGISTER_TYPE.itemsize
    bands = sequence(lit(0), lit(NUM_REGISTERS // resemblance.registers_per_band - 1))
    node_buckets = nodes.withColumn("band", explode(bands)).selectExpr(
        "node",
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = lookup(
        node_buckets, shared_buckets.hint("shuffle_hash"), "bucket", "inner"
    )
    return members.select("bucket", "node", centrality.alias("centrality"))


def _pair_with_central_nodes(members: DataFrame) -> DataFrame:
    """Pair each node ``a`` with the most central node ``b`` in its buckets, dropping self-pairs."""
    bucket_centers = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("centre")
    )
    node_centers = (
        lookup(members, bucket_centers, "bucket")
        .groupBy("node")
        .agg(F.max("centre").alias("centre"))
    )
    return node_centers.selectExpr("node AS a", "centre.node AS b").filter("a != b")


def _link(
    labels: DataFrame, pairs: DataFrame, nodes: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Merge the components of pairs that pass the sketch estimate and then the exact comparison."""
    predicates = {
        "struct(registers, n_shingles)": resemblance.plausible,
        "text": resemblance.linked,
    }
    for input_expr, predicate in predicates.items():
        for side in "ab":
            node_inputs = nodes.selectExpr(
                f"node AS {side}", f"{input_expr} AS of_{side}"
            )
            pairs = lookup(pairs, node_inputs, side, "inner")
        pairs = pairs.filter(arrow_udf(predicate, "boolean")("of_a", "of_b")).select(
            "a", "b"
        )
    merged = connected_components(relabel(relabel(pairs, "a", labels), "b", labels))
    return materialize(relabel(labels, "component", merged))


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one component."""
    bucket_flags = members.groupBy("bucket").agg(
        expr("min(component) < max(component) AS mixed")
    )
    return lookup(
        members, bucket_flags.filter("mixed").select("bucket"), "bucket", "left_semi"
    )


def _merge_linked_components(
    labels: DataFrame, nodes: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Merge all components connected by a matching pair in ``nodes``.

    Each iteration selects pivots from every unresolved bucket, compares them with its members in
    other components, and removes them from the bucket. The first iteration picks the smallest sets,
    which are the most likely to match on a shared passage. Later iterations prioritize nodes
    outside the large components.
    """
    members = materialize(_bucket_by_rare_shingles(nodes, resemblance))
    priority_columns = []
    n_pivots = _INITIAL_PIVOTS
    while True:
        min_sizes = members.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
        eligible = (
            lookup(members, min_sizes, "bucket")
            .filter("reach >= smallest")
            .drop("smallest")
        )
        labels_with_size = lookup(
            labels, labels.groupBy("component").count(), "component"
        )
        unresolved = materialize(
            _filter_unresolved_buckets(eligible.join(labels_with_size, "node"))
        )
        if unresolved.isEmpty():
            return labels
        pivots = top_k(
            unresolved, ["bucket"], [*priority_columns, "n_shingles", "node"], n_pivots
        )
        pairs = (
            lookup(
                unresolved,
                pivots.select("bucket", struct("*").alias("p")),
                "bucket",
                "inner",
            )
            .filter(
                "component != p.component AND n_shingles <= p.reach AND p.n_shingles <= reach"
            )
            .selectExpr("least(node, p.node) AS a", "greatest(node, p.node) AS b")
        )
        labels = _link(labels, pairs.distinct(), nodes, resemblance)
        members = unresolved.join(pivots, ["bucket", "node"], "left_anti").select(
            *members.columns
        )
        priority_columns = ["count"]
        n_pivots = _MAX_PIVOTS


def _bucket_by_rare_shingles(
    nodes: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Bucket each ``node`` by every shingle that could be the rarest one it shares with a match.

    All other shared shingles must then be more frequent. This bounds the overlap and so gives an
    upper bound, ``reach``, on the other set's size. This is the prefix and positional filtering of
    Xiao, Wang, Lin and Yu (2008).
    """
    shingles = explode(map_texts(resemblance.list_shingles, "array<bigint>"))
    postings = nodes.select("node", "n_shingles", shingles.alias("bucket"))
    shared_buckets = postings.groupBy("bucket").count().filter("count > 1")
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "bucket")
    )
    percent = resemblance.percent
    return (
        lookup(postings, shared_buckets.hint("shuffle_hash"), "bucket", "inner")
        .withColumn("overlap", max_overlap.cast("bigint"))
        .filter(f"100 * overlap >= {percent} * n_shingles")
        .withColumn(
            "reach", expr(f"{100 + percent} * overlap DIV {percent} - n_shingles")
        )
        .select("bucket", "node", "n_shingles", "reach")
    )
