"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Identical texts are deduplicated into one *node*. Texts with too many exclusive shingles to match any other text
   are pruned, first using a cheap bound and then using exact counts.
2. The remaining nodes are partitioned into shards of bounded size, with similar nodes mostly co-located. Each shard is
   an inverted index that supports T-occurrence queries (``divide_skip``).
3. Each node queries its own shard and any other shard with which it shares a *signature*. Signatures are the node's
   rarest shingles, enough of them that any two similar sets must have one in common (prefix filtering).

No step introduces false negatives; shingles are compared by their 64-bit hashes. Words are split on ASCII whitespace,
and A-Z is lowercased. A text shorter than the shingle size has one shingle. A text that is null or has no words has no
shingles and matches nothing. Matching depends only on the text, so ``doc_id`` may be null or duplicated, and other
columns are ignored. Empty input gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stopclock.frames import join_lookup
from stopclock.llm.arrays import flatten_lists
from stopclock.llm.columns import sha256_digest, valid_utf8_text
from stopclock.llm.components import find_connected_components
from stopclock.llm.divide_skip import InvertedIndex
from stopclock.llm.scratch import workspace
from stopclock.llm.shingles import count_exclusive_shingles, shingle_set
from stopclock.storage.tables import materialize

# Node roles within a shard, in processing order. _ANCHOR queries the index and is added to it while there is capacity,
# _RESIDENT queries and is always added, _HOST is index-only, and _GUEST is query-only.
_ANCHOR, _RESIDENT, _HOST, _GUEST = range(4)
_LINK_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "overlap": pa.int64()}
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingling, threshold and sharding parameters for the similarity join.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity for two documents to match, as a percentage.
        shard_shingles: Approximate number of shingles indexed per shard. Does not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 75
    shard_shingles: int = 1 << 17

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and min_percent must be from 1 to 100"
            )


def find_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``text_digest`` and ``is_first`` for each row.
    ``component_id`` is the smallest id in the component, and ``is_first`` marks the row with that id, breaking ties by
    smallest digest. Nodes already known to be connected are not compared, so the cost of a large cluster of
    near-duplicates is linear in its size.
    """
    with workspace(documents.sparkSession) as save_result:
        rows, nodes, shingle_sets = _prepare_candidates(documents, settings)
        cross_shard = _cross_shard_signatures(shingle_sets)
        # A signature's anchor is its node with the highest typicality. Replicating it to every shard with that signature
        # connects most of a cross-shard cluster, so only the few remaining nodes need to query remote shards.
        anchors = cross_shard.where(col("anchor_shard") != col("shard")).select(
            col("anchor").alias("node"), "shard"
        )
        shard_rows = _local_shard_rows(shingle_sets).unionByName(
            _remote_shard_rows(shingle_sets, _assign_role(anchors, _ANCHOR))
        )
        roots = find_connected_components(
            _search_shards(shard_rows, settings).select("node", "other")
        )
        cross_component = _cross_component_signatures(cross_shard, roots)
        if not cross_component.isEmpty():
            remote_queries = _find_remote_shards(
                cross_component.where("is_stray"), cross_component
            ).where(col("shard") != col("home"))
            assignments = _assign_role(cross_component, _HOST, "root").unionByName(
                _assign_role(remote_queries, _GUEST, "root")
            )
            roots = find_connected_components(
                roots.union(
                    _search_shards(
                        _remote_shard_rows(shingle_sets, assignments), settings
                    ).select("node", "other")
                )
            )
        return save_result(
            _assign_component_ids(
                rows, nodes.join(_with_root(shingle_sets.select("node"), roots), "node")
            ),
            "components",
        )


def find_similar_pairs(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts and a mapping from each row to its text's representative.

    The first DataFrame has ``doc_id``, ``other_id`` and ``jaccard``, with each text represented by its smallest id. The
    second has each row's ``doc_id`` and ``representative_id``. The number of pairs is quadratic in cluster size, so
    prefer ``find_near_duplicates`` when only the clusters are needed.
    """
    with workspace(documents.sparkSession) as save_result:
        rows, nodes, shingle_sets = _prepare_candidates(documents, settings)
        cross_shard = _cross_shard_signatures(shingle_sets)
        remote_queries = _find_remote_shards(cross_shard, cross_shard).where(
            col("shard") > col("home")
        )
        shard_rows = _local_shard_rows(shingle_sets).unionByName(
            _remote_shard_rows(shingle_sets, _assign_role(remote_queries, _GUEST))
        )
        edges = _search_shards(shard_rows, settings, join_groups=False)
        representatives = rows.groupBy("text_digest", "n_shingles").agg(
            F.min("doc_id").alias("representative_id")
        )
        node_lookup = nodes.join(representatives, "text_digest").select(
            "node", struct("representative_id", "n_shingles")
        )
        edges = join_lookup(
            join_lookup(edges, node_lookup.toDF("node", "a"), ["node"]),
            node_lookup.toDF("other", "b"),
            ["other"],
        )
        id_columns = ("a.representative_id", "b.representative_id")
        jaccard = col("overlap") / (
            col("a.n_shingles") + col("b.n_shingles") - col("overlap")
        )
        pairs = edges.select(least(*id_columns), greatest(*id_columns), jaccard).toDF(
            "doc_id", "other_id", "jaccard"
        )
        members = join_lookup(
            rows, representatives.where(col("n_shingles") > 0), ["text_digest"]
        )
        members = members.select(
            "doc_id", coalesce("representative_id", "doc_id").alias("representative_id")
        )
        return save_result(pairs, "pairs"), save_result(members, "members")


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the first document of each component, with all columns. Rows with the same id and text are deduplicated."""
    representatives = find_near_duplicates(documents, settings).where("is_first")
    retained_keys = representatives.select(_row_key(col("text_digest")).alias("key"))
    keyed_rows = documents.select(
        _row_key(sha256_digest(valid_utf8_text())).alias("key"),
        struct("*").alias("row"),
    )
    return (
        keyed_rows.dropDuplicates(["key"])
        .join(retained_keys, "key", "left_semi")
        .select("row.*")
    )


def _row_key(text_digest: Column) -> Column:
    return concat(text_digest, concat_ws("", "doc_id").cast("binary"))


def _prepare_candidates(
    documents: DataFrame, settings: SimilaritySettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows, a ``text_digest`` to ``node`` mapping for candidate texts, and their sharded shingle sets."""
    rows = count_exclusive_shingles(documents, settings.shingle_words)
    size = col("n_shingles")
    is_candidate = (size > 0) & (
        100 * (size - col("min_private")) >= settings.min_percent * size
    )
    candidate_digests = materialize(
        rows.where(is_candidate).select("text_digest").distinct(), "suspects"
    )
    texts = documents.select(valid_utf8_text().alias("text")).withColumn(
        "text_digest", sha256_digest(col("text"))
    )
    texts = texts.dropDuplicates(["text_digest"]).join(
        candidate_digests, "text_digest", "left_semi"
    )
    shingled = texts.select(
        "text_digest",
        shingle_set(col("text"), settings.shingle_words).alias("shingles"),
    )
    shingled = materialize(
        shingled.withColumn("node", monotonically_increasing_id()), "shingles"
    )
    return (
        rows,
        shingled.select("text_digest", "node"),
        _assign_shards(_shared_shingle_sets(shingled, settings), settings),
    )


def _shared_shingle_sets(
    shingled: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the nodes that share enough shingles to match, keeping only their shared ``shingles``, rarest first."""
    postings = shingled.select("node", F.size("shingles").alias("size"), "shingles")
    postings = postings.select("node", "size", explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().where(col("count") > 1)
    shingle_sets = (
        join_lookup(postings, shared_shingles, ["shingle"], "inner")
        .groupBy("node", "size")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shingles"
            ),
            (F.sum(log("count")) / col("size")).alias("typicality"),
            # A MinHash weighted towards frequent shingles is the same for almost all near-duplicates in a cluster.
            min_by(
                "shingle", F.abs(col("shingle").cast("double")) / col("count")
            ).alias("family"),
        )
    )
    min_overlap = ceil(col("size").cast("long") * settings.min_percent / 100)
    shingle_sets = shingle_sets.withColumn("n_shared", F.size("shingles")).where(
        col("n_shared") >= min_overlap
    )
    signatures = F.slice("shingles", 1, (col("n_shared") - min_overlap + 1).cast("int"))
    return materialize(shingle_sets.withColumn("signatures", signatures), "sets")


def _assign_shards(shingle_sets: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Assign a ``shard`` by hashing the ``family`` key, salting keys that are too large for one shard."""
    (total_shingles,) = shingle_sets.agg(F.sum("n_shared")).first()
    num_shards = max(1, math.ceil((total_shingles or 0) / settings.shard_shingles))
    salt_counts = shingle_sets.groupBy("family").agg(
        ceil(F.sum("n_shared") / settings.shard_shingles).alias("parts")
    )
    skewed_keys = materialize(salt_counts.where(col("parts") > 1), "large-families")
    salt = pmod(xxhash64("node"), coalesce("parts", lit(1)))
    shard = pmod(pmod(xxhash64("family"), lit(num_shards)) + salt, lit(num_shards))
    return join_lookup(shingle_sets, skewed_keys, ["family"]).withColumn("shard", shard)


def _cross_shard_signatures(shingle_sets: DataFrame) -> DataFrame:
    """Return the postings of each ``signature`` that spans multiple shards, with that signature's ``anchor``."""
    postings = shingle_sets.select(
        "node", "shard", "typicality", explode("signatures").alias("signature")
    )
    signature_stats = postings.groupBy("signature").agg(
        (F.min("shard") < F.max("shard")).alias("crosses"),
        max_by("node", "typicality").alias("anchor"),
        max_by("shard", "typicality").alias("anchor_shard"),
    )
    cross_shard = join_lookup(
        postings, signature_stats.where("crosses"), ["signature"], "inner"
    )
    return materialize(cross_shard.drop("typicality", "crosses"), "crossing-signatures")


def _cross_component_signatures(cross_shard: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the postings of signatures that span multiple components.

    ``is_stray`` flags nodes outside the signature's largest component. Any pair of nodes from different components
    includes at least one flagged node, so only flagged nodes need to query other shards.
    """
    postings = _with_root(cross_shard.select("signature", "node", "shard"), roots)
    component_sizes = postings.groupBy("signature", "root").count()
    signature_stats = component_sizes.groupBy("signature").agg(
        max_by("root", "count").alias("largest"), count("*").alias("roots")
    )
    cross_component = join_lookup(
        postings, signature_stats.where(col("roots") > 1), ["signature"], "inner"
    )
    is_outside_largest = col("root") != col("largest")
    return materialize(
        cross_component.select(*postings.columns, is_outside_largest.alias("is_stray")),
        "disputed-signatures",
    )


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return join_lookup(nodes, roots, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )


def _find_remote_shards(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Join each query node to every ``shard`` containing its signature, renaming its own shard to ``home``."""
    signature_shards = postings.select("signature", "shard").distinct()
    return join_lookup(
        queries.withColumnRenamed("shard", "home"),
        signature_shards,
        ["signature"],
        "inner",
    )


def _assign_role(nodes: DataFrame, role: int, group_column: str = "node") -> DataFrame:
    return nodes.select(
        "node", "shard", col(group_column).alias("group"), lit(role).alias("role")
    )


def _local_shard_rows(shingle_sets: DataFrame) -> DataFrame:
    role = lit(_RESIDENT).alias("role")
    return shingle_sets.select(
        "node",
        "shard",
        col("node").alias("group"),
        role,
        "typicality",
        "size",
        "shingles",
    )


def _remote_shard_rows(shingle_sets: DataFrame, assignments: DataFrame) -> DataFrame:
    return join_lookup(
        assignments.distinct(),
        shingle_sets.select("node", "typicality", "size", "shingles"),
        ["node"],
        "inner",
    )


def _search_shards(
    shard_rows: DataFrame, settings: SimilaritySettings, join_groups: bool = True
) -> DataFrame:
    """Stream each shard's rows through its index. A task holds one index in memory, regardless of query volume."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, current_shard = None, None
        for batch in batches:
            edges, (values, offsets) = [], flatten_lists(batch["shingles"])
            records = zip(
                *(
                    batch[name].to_pylist()
                    for name in ("shard", "role", "node", "group", "size")
                )
            )
            for row_idx, (shard, role, node, group, size) in enumerate(records):
                if shard != current_shard:
                    index = InvertedIndex(settings.min_percent)
                    current_shard = shard
                shingles = values[offsets[row_idx] : offsets[row_idx + 1]].tolist()
                matches = (
                    [] if role == _HOST else list(index.search(group, size, shingles))
                )
                edges += [
                    {"node": node, "other": match.node, "overlap": match.overlap}
                    for match in matches
                ]
                if (
                    role in (_RESIDENT, _HOST)
                    or role == _ANCHOR
                    and index.postings < settings.shard_shingles
                ):
                    index.add(
                        node,
                        matches[0].group if matches and join_groups else group,
                        size,
                        shingles,
                    )
            yield pa.RecordBatch.from_pylist(edges, _LINK_SCHEMA)

    sorted_rows = shard_rows.repartition("shard").sortWithinPartitions(
        "shard", "role", desc("typicality"), "node"
    )
    return materialize(
        sorted_rows.mapInArrow(search_partition, from_arrow_schema(_LINK_SCHEMA)),
        "links",
    )


def _assign_component_ids(rows: DataFrame, text_roots: DataFrame) -> DataFrame:
    fallback_key = when(col("n_shingles") > 0, col("text_digest")).otherwise(
        _row_key(col("text_digest"))
    )
    rows = join_lookup(rows, text_roots.select("text_digest", "root"), ["text_digest"])
    rows = rows.withColumn(
        "component", coalesce(col("root").cast("string").cast("binary"), fallback_key)
    )
    sort_key = struct(
        col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_digest"
    )
    return join_lookup(
        rows,
        rows.groupBy("component").agg(F.min(sort_key).alias("first")),
        ["component"],
    ).select(
        "doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "text_digest",
        (sort_key == col("first")).alias("is_first"),
    )
