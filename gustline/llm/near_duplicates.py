"""Detect near-duplicate documents by the Jaccard similarity of their word shingles, using an LSH forest.

Texts with identical shingle sets are first collapsed into one node. Each node is then compared with its
longest-common-prefix neighbours in the forest, which connects nearly every cluster with a few comparisons per node.
Regions that still span several components are resolved exactly, so a link is missed only if its texts share no
region in any tree.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.batches import split_batches, to_list_array
from gustline.llm.columns import select_id_and_text, wrap_row
from gustline.llm.components import connected_components, with_component
from gustline.llm.forest import LSHForest, candidate_pairs, region_members
from gustline.llm.regions import find_remaining_links
from gustline.llm.shingles import (
    BATCH_BYTES,
    meets_jaccard_threshold,
    shingle_sets,
    shingle_table,
)
from gustline.operators.skew import (
    broadcast_if_small,
    lookup,
    transform_by_skew,
    salted_join,
)
from gustline.workspace import materialize

_SIGNATURE_SCHEMA = "node bigint, n_shingles bigint, digest binary, regions array<bigint>, paths array<bigint>"
# A row with a shingle set costs a task about as much as this many ordinary rows.
_ROWS_PER_SET = 500


def find_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (is its cluster's representative) per row.

    Two documents are linked if the Jaccard similarity of their full sets of ``width``-word shingles is at least
    ``percent``, ignoring ASCII case. A component's id is its smallest ``doc_id``. For a threshold well below 80,
    choose a forest with a low ``miss_rate`` at that threshold.

    A text with fewer than ``width`` words is a single shingle. Texts that are null or have no words are never
    linked. Rows with a null id are never linked and are always kept. Rows that share an id are treated as one
    document with the links of all its texts. Other columns are ignored.
    """
    texts = select_id_and_text(docs).withColumnRenamed("doc_id", "node")
    signatures = materialize(
        texts.mapInArrow(partial(_compute_signatures, width, forest), _SIGNATURE_SCHEMA)
    )
    valid_signatures = signatures.filter("node IS NOT NULL AND n_shingles > 0")
    representatives = valid_signatures.groupBy("digest", "regions", "paths").agg(
        F.min("node").alias("node")
    )

    members = region_members(representatives)
    pairs = candidate_pairs(members, forest)
    candidate_nodes = broadcast_if_small(materialize(members.select("node").distinct()))
    shingles = materialize(
        shingle_table(texts.join(candidate_nodes, "node", "semi").distinct(), width)
    )
    clusters = connected_components(_verify_candidate_pairs(pairs, shingles, percent))

    links = clusters.toDF("node", "peer").union(
        find_remaining_links(members, clusters, shingles, percent)
    )
    components = connected_components(
        links.union(_link_identical_sets(valid_signatures))
    )
    return with_component(signatures.select("node", "n_shingles"), components).select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("node").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, unchanged and deduplicated by non-null id and text."""
    id_counts = (
        find_near_duplicates(docs, width, percent, forest)
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = materialize(
        id_counts.filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    keyed = wrap_row(
        docs, doc_id=F.col("doc_id").cast("bigint"), text_key=F.xxhash64("text")
    )
    keyed = lookup(
        keyed, duplicates.filter("NOT kept").select("doc_id"), ["doc_id"], "anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    return transform_by_skew(
        keyed,
        None if repeated_ids.isEmpty() else broadcast_if_small(repeated_ids),
        lambda unique_rows: unique_rows,
        lambda repeated_rows: repeated_rows.dropDuplicates(["doc_id", "text_key"]),
    ).select("row.*")


def _compute_signatures(
    width: int, forest: LSHForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BATCH_BYTES):
        shingles = shingle_sets(batch["text"], width)
        regions, paths = (
            to_list_array(keys.ravel(), [forest.trees] * len(shingles))
            for keys in forest.keys(shingles)
        )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "n_shingles": pa.array(map(len, shingles), pa.int64()),
                "digest": pa.array(map(xxhash.xxh3_128_digest, shingles), pa.binary()),
                "regions": regions,
                "paths": paths,
            }
        )


def _link_identical_sets(signatures: DataFrame) -> DataFrame:
    """Link documents with identical shingle sets to the smallest id among them."""
    digest_groups = signatures.groupBy("digest").agg(
        F.min("node").alias("peer"), F.max("node").alias("last")
    )
    duplicate_digests = materialize(digest_groups.filter("peer < last").drop("last"))
    return lookup(
        signatures.select("digest", "node"), duplicate_digests, ["digest"]
    ).select("node", "peer")


def _verify_candidate_pairs(
    pairs: DataFrame, shingles: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold.

    The sets are large, so they are shuffled rather than broadcast. Salting handles skew from nodes in many pairs.
    """
    joined = pairs
    for join_key, shingles_col in (("node", "shingles"), ("peer", "others")):
        key_sizes = pairs.groupBy(join_key).agg(
            (F.count("*") * _ROWS_PER_SET).alias("count")
        )
        joined = salted_join(
            joined, shingles.toDF(join_key, shingles_col), [join_key], sizes=key_sizes
        )
    intersection_size = F.size(F.array_intersect("shingles", "others")).cast("bigint")
    total_size = F.size("shingles").cast("bigint") + F.size("others")
    return joined.filter(
        meets_jaccard_threshold(intersection_size, total_size, percent)
    ).select("node", "peer")
