"""Clustering of exact and near duplicates with Order MinHash, verifying every edge by sequence alignment.

Two texts share an edge if, with their shingles aligned in order, matches / (matches + unmatched shingles
of both) reaches the threshold. This equals their Jaccard similarity as long as no passage has moved.
A cluster is a connected component of the resulting graph.

1. Collapse any number of exact duplicates into one node.
2. Bucket nodes by signature and align each with its bucket's most central member.
3. Buckets that still span several clusters may contain undiscovered edges. Pass their texts through
   an exact prefix filter (Xiao et al., "Efficient similarity joins for near duplicate detection",
   2008), which skips pairs within a cluster and pairs that only share boilerplate. A bitmap of each
   text's shingles then bounds a pair's matches (Sandes et al., "Bitmap filter", 2020).
4. Align each text's best candidate pair first, and the others only if their clusters have not merged.

No bucket is capped or expanded into all its pairs, and no edge within a bucket is lost. The trade-off
is a higher cost for very large groups of loosely similar texts: members that happen to share an edit
have their bitmaps compared, and beyond a few hundred words the bitmap filter prunes few of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.rules import alias_columns
from offerloom.llm.batches import Batches, slice_batches, lengths_to_offsets
from offerloom.llm.bloom import BloomFilter
from offerloom.llm.expressions import document_id, integer_divide, sanitize_text
from offerloom.llm.frames import stored, stored_briefly
from offerloom.llm.order_minhash import (
    OrderMinHasher,
    has_common_subsequence,
    label_occurrences,
    hash_shingles,
)
from offerloom.operators.identity import connected_components, replace_with_root
from offerloom.operators.joins import skew_join

# Text lengths within one length band differ by at most this factor.
_LENGTH_BAND = 1.02
_BITMAP_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Texts exactly at the `threshold` match on a signature with probability about threshold ** `signature_shingles`.
    With the defaults, three in a million such pairs match on none of the `signatures`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    signature_shingles: int = 4
    signatures: int = 24

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.signature_shingles, self.signatures) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the counts at least 1"
            )

    @property
    def matched_share(self) -> Fraction:
        """The minimum matches for a near duplicate, as a fraction of the two texts' combined shingle count."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return threshold / (1 + threshold)

    def longest_partner(self, matches: str) -> Column:
        """Return the maximum shingle count for a near duplicate of a text of `size`, given the SQL expression `matches`."""
        numerator, denominator = self.matched_share.as_integer_ratio()
        return integer_divide(
            F.expr(matches).cast("long") * denominator, numerator
        ) - F.col("size")


def _fingerprint() -> Column:
    return F.unhex(F.md5(sanitize_text())).alias("fingerprint")


def _row_key() -> Column:
    """Return a key that a row shares only with its duplicates."""
    return F.struct(document_id(), _fingerprint()).alias("key")


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, text `fingerprint` and signatures (as `buckets`)."""

    def compute_signatures(batches: Batches) -> Batches:
        hasher = OrderMinHasher(similarity.signatures, similarity.signature_shingles)
        for batch in slice_batches(batches, "text"):
            signatures = hasher.signatures(
                hash_shingles(batch["text"], similarity.shingle_words)
            )
            buckets = pa.FixedSizeListArray.from_arrays(
                signatures.ravel(), similarity.signatures
            )
            yield batch.drop_columns("text").append_column(
                "buckets", buckets.cast(pa.list_(pa.int64()))
            )

    texts = docs.select(document_id(), _fingerprint(), sanitize_text().alias("text"))
    return texts.mapInArrow(
        compute_signatures, "doc_id long, fingerprint binary, buckets array<long>"
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each `node` of every multi-node `bucket`, with the bucket size as `members`."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return skew_join(entries, shared_buckets, ["bucket"])


def _compute_centrality(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the `key` and centrality (`company`) of each `node` that shares a bucket.

    Centrality is the sum of a node's bucket sizes. An original text scores highest among its variants.
    """
    centrality = buckets.groupBy("node").agg(F.sum("members").alias("company"))
    return centrality.join(
        nodes.select("node", F.struct("doc_id", "fingerprint").alias("key")), "node"
    )


def _fetch_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up the `text` of each `node` in `nodes`. A Bloom filter keeps the other texts out of the shuffle."""
    texts = docs.select(_row_key(), sanitize_text().alias("text"))
    candidates = texts.filter(BloomFilter.of(nodes, "key").might_contain(F.col("key")))
    return candidates.dropDuplicates(["key"]).join(nodes, "key").select("node", "text")


def _pairs_with_leaders(buckets: DataFrame, centrality: DataFrame) -> DataFrame:
    """Pair each bucket member `a` with that bucket's most central member `b`."""
    leader = F.max(F.struct("company", "key", "node"))["node"]
    leaders = buckets.join(centrality, "node").groupBy("bucket").agg(leader.alias("b"))
    return (
        skew_join(buckets, leaders, ["bucket"])
        .selectExpr("node AS a", "b")
        .filter("a != b")
        .distinct()
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (`a`, `b`) whose aligned texts meet the similarity threshold."""
    (numerator, denominator), shingle_words = (
        similarity.matched_share.as_integer_ratio(),
        similarity.shingle_words,
    )

    def verify_pairs(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text_a", "text_b"):
            shingle_pairs = zip(
                hash_shingles(batch["text_a"], shingle_words),
                hash_shingles(batch["text_b"], shingle_words),
            )
            is_match = [
                has_common_subsequence(
                    a, b, -(-numerator * (len(a) + len(b)) // denominator)
                )
                for a, b in shingle_pairs
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_match))

    text_pairs = skew_join(
        skew_join(pairs, texts.toDF("b", "text_b"), ["b"]),
        texts.toDF("a", "text_a"),
        ["a"],
    )
    return text_pairs.mapInArrow(verify_pairs, "a long, b long")


def _merge_clusters(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the clusters connected by `links` and return each `node` with its updated `root`."""
    cluster_edges = replace_with_root(
        replace_with_root(links, "a", classes), "b", classes
    )
    return stored(
        replace_with_root(classes, "root", connected_components(cluster_edges))
    )


def _find_unresolved_nodes(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Return `node` and `root` for members of buckets that span several clusters and still have unverified pairs."""
    members = buckets.filter("members > 2").join(classes, "node")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(F.expr("min(root) != max(root)").alias("mixed"))
        .filter("mixed")
    )
    return (
        skew_join(members, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "root")
        .distinct()
    )


def _explode_labelled_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per occurrence-labelled `shingle`, with its text's `node`, `root` and `size`."""

    def label_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            labelled = [
                label_occurrences(hashes)
                for hashes in hash_shingles(batch["text"], similarity.shingle_words)
            ]
            shingle_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, labelled))),
                np.concatenate(labelled).view(np.int64),
            )
            yield batch.select(["node", "root"]).append_column(
                "shingles", shingle_lists
            )

    shingled = texts.mapInArrow(
        label_shingles, "node long, root long, shingles array<long>"
    )
    return shingled.selectExpr(
        "node", "root", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )


def _select_prefix_shingles(
    shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select the shingles that could be the rarest one a text shares with a near duplicate in another cluster.

    `reach` is the shingle's rank among the text's cross-cluster shingles, most frequent first. It is an upper
    bound on the matches of any pair with this as its rarest shared shingle. `matchable` counts all of the text's
    cross-cluster shingles, each of which flips one bit of its `bitmap`.
    """
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(*alias_columns(texts="count(*)", mixed="min(root) != max(root)"))
        .filter("mixed")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("texts"), "shingle")
    ranked = skew_join(shingles, shared_shingles, ["shingle"]).withColumn(
        "reach", F.row_number().over(frequency_window)
    )
    text_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = F.expr(f"pmod(shingle >> 6, {_BITMAP_WORDS})")
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    bitmap = F.array(
        *(
            F.bit_xor(F.when(word_index == n, bit_mask).otherwise(0)).over(text_window)
            for n in range(_BITMAP_WORDS)
        )
    )
    summary_cols = alias_columns(
        matchable=F.count("*").over(text_window), bitmap=bitmap
    )
    # The other text must have at least as many shingles as there are matches.
    in_prefix = similarity.longest_partner("reach") >= F.col("reach")
    return ranked.select(
        "shingle", "node", "root", "size", "reach", *summary_cols
    ).filter(in_prefix)


def _find_cross_cluster_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-cluster pairs (`a`, `b`) that share enough shingles to match, plus some false positives.

    Only texts outside a shingle's largest cluster probe for candidates, which avoids a self-join of that cluster.
    They probe only the length bands that their `reach` allows. `promise` is the bitmap upper bound on a pair's
    matches, as a fraction of its combined shingle count.
    """

    def get_length_band(size: Column) -> Column:
        return F.floor(F.log(_LENGTH_BAND, size))

    cluster_stats = prefixes.groupBy("shingle", "root").agg(
        *alias_columns(texts="count(*)", low="min(size)", high="max(size)")
    )
    shingle_aggs = alias_columns(
        main="max(struct(texts, root)).root", low="min(low)", high="max(high)"
    )
    min_size = F.greatest("low", F.floor(F.col("size") * similarity.threshold))
    max_size = F.least("high", similarity.longest_partner("reach"))
    probes = (
        skew_join(
            prefixes, cluster_stats.groupBy("shingle").agg(*shingle_aggs), ["shingle"]
        )
        .filter((F.col("root") != F.col("main")) & (min_size <= max_size))
        .withColumn(
            "band",
            F.explode(F.sequence(get_length_band(min_size), get_length_band(max_size))),
        )
    )
    prefix_index = prefixes.select(
        "shingle",
        get_length_band(F.col("size")).alias("band"),
        F.struct("*").alias("other"),
    )
    # Each bit that differs between two bitmaps implies a shingle that only one of the texts has.
    hamming_distance = sum(
        F.expr(f"bit_count(bitmap[{n}] ^ other.bitmap[{n}])")
        for n in range(_BITMAP_WORDS)
    )
    max_matches = integer_divide(
        F.col("matchable") + F.col("other.matchable") - hamming_distance, 2
    )
    candidates = skew_join(probes, prefix_index, ["shingle", "band"]).withColumn(
        "most", max_matches
    )
    can_match = F.col("other.size") <= similarity.longest_partner(
        "least(reach, other.reach, most)"
    )
    pair_cols = alias_columns(
        a="least(node, other.node)",
        b="greatest(node, other.node)",
        promise="most / (size + other.size)",
    )
    return (
        candidates.filter(can_match & (F.col("root") != F.col("other.root")))
        .select(*pair_cols)
        .distinct()
    )


def _select_best_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs (`a`, `b`) that have the highest `promise` for at least one of their nodes."""
    endpoints = pairs.withColumn("node", F.explode(F.array("a", "b")))
    best_pairs = endpoints.groupBy("node").agg(
        F.max(F.struct("promise", "a", "b")).alias("pair")
    )
    return best_pairs.select("pair.a", "pair.b").distinct()


def _filter_unmerged_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, classes.selectExpr(f"node AS {side}", f"root AS root_{side}"), [side]
        )
    return pairs.filter("root_a != root_b").select("a", "b")


def _verify_and_merge_pairs(
    classes: DataFrame, pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify the materialized candidate `pairs` and merge the clusters of those that match."""
    if pairs.isEmpty():
        return classes
    best_pairs = _select_best_pairs(pairs)
    classes = _merge_clusters(classes, _verified(best_pairs, texts, similarity))
    with stored_briefly(
        _filter_unmerged_pairs(pairs, classes).join(best_pairs, ["a", "b"], "left_anti")
    ) as remaining_pairs:
        return (
            classes
            if remaining_pairs.isEmpty()
            else _merge_clusters(classes, _verified(remaining_pairs, texts, similarity))
        )


def _find_connected_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cluster `root` of every `node` that shares a bucket with another."""
    with (
        stored_briefly(_find_shared_buckets(nodes)) as buckets,
        stored_briefly(_compute_centrality(buckets, nodes)) as centrality,
        stored_briefly(_fetch_texts(docs, centrality)) as texts,
    ):
        edges = _verified(_pairs_with_leaders(buckets, centrality), texts, similarity)
        singletons = centrality.selectExpr("node", "node AS root")
        clusters = stored(
            replace_with_root(singletons, "root", connected_components(edges))
        )
        with (
            stored_briefly(
                _explode_labelled_shingles(
                    texts.join(_find_unresolved_nodes(buckets, clusters), "node"),
                    similarity,
                )
            ) as shingles,
            stored_briefly(_select_prefix_shingles(shingles, similarity)) as prefixes,
            stored_briefly(_find_cross_cluster_pairs(prefixes, similarity)) as pairs,
        ):
            return _verify_and_merge_pairs(clusters, pairs, texts, similarity)


def _select_representatives(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each `fingerprint` to `keeper`, the key of its cluster's representative: the row with the smallest id."""
    deduplicated = sketches.groupBy("fingerprint").agg(
        *alias_columns(doc_id="min(doc_id)", buckets="first(buckets)")
    )
    with stored_briefly(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    ) as nodes:
        keys = nodes.select(
            "node", "fingerprint", F.struct("doc_id", "fingerprint").alias("key")
        )
        members = keys.join(_find_connected_components(docs, nodes, similarity), "node")
        representatives = members.groupBy("root").agg(
            F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("keeper")
        )
        assignments = skew_join(members, representatives, ["root"]).select(
            "node", "keeper"
        )
        return stored(
            keys.join(assignments, "node", "left").selectExpr(
                "fingerprint", "nvl(keeper, key) AS keeper"
            )
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its cluster of exact and near duplicates.

    The full `text` is compared, ignoring case and whitespace differences. A text shorter than one
    shingle matches only texts with the same words; all null, empty and blank texts form one
    cluster. Duplicate rows are preserved. Rows without an id are clustered like any other, and
    `class_id` is null only if no row in the cluster has an id. Other columns are dropped.
    """
    sketches = stored(_compute_sketches(docs, similarity))
    rows = skew_join(
        sketches.drop("buckets"),
        _select_representatives(docs, sketches, similarity),
        ["fingerprint"],
    )
    return rows.selectExpr("doc_id", "keeper.doc_id AS class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per `cluster_near_duplicates` cluster: one with the smallest id, nulls last."""
    with stored_briefly(_compute_sketches(docs, similarity)) as sketches:
        representatives = _select_representatives(docs, sketches, similarity)
    representative_keys = representatives.filter(
        "fingerprint = keeper.fingerprint"
    ).selectExpr("keeper AS key")
    rows = docs.select(_row_key(), F.struct("*").alias("document")).dropDuplicates(
        ["key"]
    )
    return rows.join(representative_keys, "key").select("document.*")
