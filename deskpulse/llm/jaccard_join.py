"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Based on Rong et al., "Efficient and scalable processing of string similarity join" (2013). Prefixes under the primary
ordering form the inverted index that generates candidate pairs. A pair must also share a prefix token under every
additional ordering before its sets are compared. Shingles are compared by their 64-bit hashes.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    count,
    explode,
    forall,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
    zip_with,
)

from deskpulse.llm.runtime import Store, scratch, stored
from deskpulse.llm.shingle_sets import build_shingle_sets
from deskpulse.operators.components import connected_components, renamed
from deskpulse.operators.joins import broadcast_if_small, join_lookup

# Longer posting lists are salted to spread them across tasks.
_POSTINGS_PER_SLICE = 1000


class SimilarityJoinResult(NamedTuple):
    """Distinct similar pairs in `links` (`source`, `target`, `similarity`), plus `members` (`doc_id`, `representative`)."""

    links: DataFrame
    members: DataFrame


def similarity_classes(
    documents: DataFrame, words: int = 5, threshold: float = 0.8, orders: int = 3
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) into the connected components of their similarity graph.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct shingles of `words`
    words, or its whole text if that is shorter. Two documents match if the Jaccard similarity of their sets is greater
    than or equal to `threshold`. Each `doc_id` is returned with its `n_shingles` and a `component_id`, the smallest id
    in its component.

    Near-duplicates are not expanded into all pairs. Each document is first compared with the most typical document for
    each of its prefix tokens. All remaining cross-group candidates are then verified, so no connection is missed.

    Null text and text without words produce an empty set and match nothing. Text is never truncated. Rows that share
    an id are treated as one document with the union of their sets, and rows with a null id are dropped. Other columns
    are ignored, and empty input gives an empty result.
    """
    min_similarity = Fraction(str(threshold))
    with scratch(documents.sparkSession) as store:
        sets = store(build_shingle_sets(documents, words, min_similarity, orders))
        nonempty_sets = sets.dropna(subset="digest")
        representatives = store(_select_representatives(nonempty_sets))
        postings = store(_build_inverted_index(nonempty_sets, representatives))

        leader_edges = _verify_candidate_pairs(
            store(_generate_leader_pairs(postings, min_similarity)),
            nonempty_sets,
            min_similarity,
        )
        groups = store(connected_components(leader_edges))
        grouped = store(
            renamed(
                _assign_singleton_groups(postings), "group", broadcast_if_small(groups)
            )
        )
        cross_edges = _verify_candidate_pairs(
            store(_generate_cross_group_pairs(grouped, min_similarity, store)),
            nonempty_sets,
            min_similarity,
        )
        merged_groups = connected_components(
            renamed(renamed(cross_edges, "source", groups), "target", groups)
        )

        members = join_lookup(
            sets.select("doc_id", "size", "digest"), representatives, "digest"
        )
        members = members.withColumn("group", coalesce("original", "doc_id")).drop(
            "digest", "original"
        )
        members = store(
            renamed(renamed(members, "group", groups), "group", merged_groups)
        )
        component_ids = members.groupBy("group").agg(
            F.min("doc_id").alias("component_id")
        )
        n_shingles = col("size").cast("long").alias("n_shingles")
        return stored(
            join_lookup(members, component_ids, "group").select(
                "doc_id", n_shingles, "component_id"
            )
        )


def find_similar_pairs(
    documents: DataFrame, words: int = 5, threshold: float = 0.8, orders: int = 3
) -> SimilarityJoinResult:
    """Return all similar pairs. See `similarity_classes` for the matching rules and edge cases.

    Documents with identical sets are represented by the one with the smallest id. A large group of distinct
    near-duplicates produces very many pairs; use `similarity_classes` if only the groups are needed.
    """
    min_similarity = Fraction(str(threshold))
    with scratch(documents.sparkSession) as store:
        sets = store(build_shingle_sets(documents, words, min_similarity, orders))
        nonempty_sets = sets.dropna(subset="digest")
        representatives = store(_select_representatives(nonempty_sets))
        candidates = _generate_cross_group_pairs(
            _assign_singleton_groups(
                store(_build_inverted_index(nonempty_sets, representatives))
            ),
            min_similarity,
            store,
        )
        members = join_lookup(
            sets.select("doc_id", "digest"), representatives, "digest"
        )
        return SimilarityJoinResult(
            stored(
                _verify_candidate_pairs(
                    store(candidates), nonempty_sets, min_similarity
                )
            ),
            stored(
                members.select(
                    "doc_id", coalesce("original", "doc_id").alias("representative")
                )
            ),
        )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each `similarity_classes` component, with all its columns.

    Rows that share that id are deduplicated by keeping the highest text hash. Rows with a null id belong to no
    component, so they are deduplicated by exact text.
    """
    components = similarity_classes(documents, words, threshold)
    canonical_ids = components.filter("doc_id = component_id").select("doc_id")
    max_hash_row = max_by(struct("*"), xxhash64("text")).alias("row")
    deduplicated = (
        documents.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(max_hash_row)
    )
    null_id_rows = documents.filter("doc_id IS NULL").dropDuplicates(["text"])
    return (
        deduplicated.join(canonical_ids, "doc_id", "left_semi")
        .select("row.*")
        .union(null_id_rows)
    )


def _select_representatives(sets: DataFrame) -> DataFrame:
    return sets.groupBy("digest").agg(F.min("doc_id").alias("original"))


def _assign_singleton_groups(postings: DataFrame) -> DataFrame:
    return postings.withColumn("group", col("doc_id"))


def _build_inverted_index(sets: DataFrame, representatives: DataFrame) -> DataFrame:
    """Index the distinct sets by prefix token. `rest` counts a set's tokens from this one on, in the primary ordering."""
    distinct_sets = sets.join(
        broadcast_if_small(representatives),
        col("doc_id") == col("original"),
        "left_semi",
    )
    postings = distinct_sets.select(
        "doc_id",
        "size",
        F.size("shared").alias("shared"),
        posexplode("prefix").alias("place", "token"),
    )
    return postings.select(
        "token", "doc_id", "size", (col("shared") - col("place")).alias("rest")
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_similarity: Fraction
) -> Column:
    """Check whether sets of these sizes with `overlap` tokens in common reach `min_similarity`."""
    overlap = overlap.cast("long")
    return min_similarity.denominator * overlap >= min_similarity.numerator * (
        size - overlap + other_size
    )


def _generate_leader_pairs(postings: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Pair each posting with its token's leader: the document with the fewest tokens rarer than that token."""
    leader_key = struct(
        col("size") - col("rest"), -col("rest"), "doc_id", "size", "rest"
    )
    leaders = postings.groupBy("token").agg(F.min(leader_key).alias("leader"))
    leader = col("leader")
    can_match = _meets_jaccard_threshold(
        least(col("rest"), leader["rest"]), col("size"), leader["size"], min_similarity
    )
    pairs = join_lookup(postings, leaders, "token", how="inner").filter(
        can_match & (col("doc_id") != leader["doc_id"])
    )
    return pairs.select(
        col("doc_id").alias("source"), leader["doc_id"].alias("target")
    ).distinct()


def _generate_cross_group_pairs(
    postings: DataFrame, min_similarity: Fraction, store: Store
) -> DataFrame:
    """Return candidate pairs from different groups that share a prefix token and pass the positional filter.

    For each token, only documents outside its largest group are on the probe side of the join.
    """
    group_stats = postings.groupBy("token", "group").agg(
        count("*").alias("n"), F.min("size").alias("smallest")
    )
    token_stats = group_stats.groupBy("token").agg(
        count("*").alias("groups"),
        F.max(struct("n", "group"))["group"].alias("largest"),
        F.min("smallest").alias("smallest"),
        ceil(F.sum("n") / _POSTINGS_PER_SLICE).alias("slices"),
    )
    cross_postings = join_lookup(
        postings, token_stats.filter("groups > 1"), "token", how="inner"
    )
    cross_postings = store(
        cross_postings.filter(
            _meets_jaccard_threshold(
                col("rest"), col("size"), col("smallest"), min_similarity
            )
        )
    )

    all_salts = explode(sequence(lit(0), col("slices") - 1))
    probes = (
        cross_postings.filter("group != largest")
        .withColumn("slice", all_salts)
        .alias("a")
    )
    salted_postings = cross_postings.withColumn(
        "slice", pmod(xxhash64("doc_id"), "slices")
    ).alias("b")
    pairs = probes.join(salted_postings, ["token", "slice"]).filter(
        "b.group = b.largest OR a.group < b.group"
    )
    pairs = pairs.filter(
        _meets_jaccard_threshold(
            least("a.rest", "b.rest"), col("a.size"), col("b.size"), min_similarity
        )
    )
    return pairs.select(
        col("a.doc_id").alias("source"), col("b.doc_id").alias("target")
    ).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the pairs that pass the prefix filter of every additional ordering and then the exact Jaccard check."""

    def select_join_side(side: str, *columns: str) -> DataFrame:
        return sets.select("doc_id", *columns).toDF(
            side, *(f"{side}_{column}" for column in columns)
        )

    pairs = broadcast_if_small(pairs).join(
        select_join_side("source", "other_prefixes"), "source"
    )
    pairs = pairs.join(
        select_join_side("target", "other_prefixes", "size", "shared"), "target"
    )
    prefix_overlaps = zip_with(
        "source_other_prefixes", "target_other_prefixes", arrays_overlap
    )
    pairs = pairs.filter(forall(prefix_overlaps, lambda x: x)).join(
        select_join_side("source", "size", "shared"), "source"
    )
    overlap = F.size(array_intersect("source_shared", "target_shared"))
    size = col("source_size")
    other_size = col("target_size")
    similarity = (overlap / (size - overlap + other_size)).alias("similarity")
    return pairs.filter(
        _meets_jaccard_threshold(overlap, size, other_size, min_similarity)
    ).select("source", "target", similarity)
