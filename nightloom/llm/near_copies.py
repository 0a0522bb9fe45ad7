"""Near-duplicate clustering using DartMinHash signatures, LSH banding and exact verification.

1. Identical texts are deduplicated into one node. Each node's signature is split into bands, and nodes
   with a matching band share a bucket.
2. The smallest node in a bucket is its leader, and buckets with the same leader form a candidate group.
   Each group is partitioned into blocks of bounded size. A task computes exact similarities among a
   block's texts and the leader, and emits a spanning forest instead of all matching pairs.
3. In multi-block groups, nodes are pruned if they share too few shingles with all other components
   combined to match any of them.
4. If the rest of a group still has multiple components, nodes outside the largest are compared with every block.

Every pair of nodes in a bucket is therefore compared, transitively connected or proven dissimilar, with no cap
on bucket size. The cost is linear for a cluster of near-duplicates, and for texts that share only boilerplate.
A text is compared with its entire group only if almost all its shingles occur in other texts but it matches none.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    pmod,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from nightloom.folders import (
    new_checkpoint_path,
    materialize,
    materialize_measured,
    staging_folder,
)
from nightloom.llm.batches import counts_to_offsets, seeded_random_uint64, split_batches
from nightloom.llm.components import connected_components
from nightloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    doc_join_condition,
    materialize_lookup,
)
from nightloom.llm.darts import Cells
from nightloom.operators.keys import aggregate_by

# A text uses one unit of block capacity per this many shingles, which bounds memory use per block.
_SHINGLES_PER_UNIT = 2048


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and LSH parameters for near-duplicate detection.

    Attributes:
        shingle: Words per shingle. A-Z are lower-cased, and ASCII punctuation separates words.
        threshold: Minimum weighted Jaccard similarity to link two texts. Shingles are weighted by frequency.
        bands: Bands per signature.
        rows: Hash values per band. The defaults detect a pair with similarity 0.8 with probability 0.9993.
        block: Number of typical-length texts that a task compares at a time. Affects performance only.
    """

    shingle: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 8
    block: int = 256


def near_copy_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    Returns ``doc_id``, ``text_key``, ``class_id`` (the smallest id in the cluster), ``kept`` (true for
    the document with that id) and ``n_rows`` (the document's input row count).

    Null text is treated as empty. Texts with no words match only identical texts, and a text shorter than a
    shingle counts as one shingle. Rows with the same id and text are deduplicated into one output row; different
    texts with the same id share a cluster. Rows with a null id are not compared: they are kept and have a null
    ``class_id``. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    texts = select_keyed_text(docs)
    with staging_folder(spark, "near-copies") as staging_dir:
        signatures = materialize(
            _compute_signatures(texts, settings), f"{staging_dir}/signed"
        )
        nodes = (
            signatures.filter("doc_id IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("node"),
                first("size").alias("size"),
                first("bands").alias("bands"),
            )
        )
        candidate_groups, metrics = materialize_measured(
            _build_candidate_groups(nodes, settings.block),
            f"{staging_dir}/circles",
            [F.max("blocks").alias("blocks")],
        )
        candidate_ids = materialize_lookup(
            candidate_groups.selectExpr("node AS doc_id").distinct(),
            f"{staging_dir}/compared",
        )
        members = (
            texts.join(candidate_ids, "doc_id", "left_semi")
            .selectExpr("doc_id AS node", "text")
            .distinct()
        )
        members = materialize(members, f"{staging_dir}/members")

        roots = connected_components(
            _links(_assign_blocks(candidate_groups), members, settings),
            f"{staging_dir}/within",
        )
        if (metrics["blocks"] or 0) > 1:
            multi_block_groups = _with_component_labels(
                candidate_groups.filter("blocks > 1").drop("blocks"), roots
            )
            unresolved = _filter_unresolved_candidates(
                multi_block_groups, members, settings, f"{staging_dir}/unsettled"
            )
            tiles = _cross_component_tiles(
                _with_block_counts(unresolved, settings.block), settings.block
            )
            roots = _apply_root_merges(
                roots,
                connected_components(
                    _links(tiles, members, settings), f"{staging_dir}/across"
                ),
            )

        clusters = _with_component_labels(nodes.select("digest", "node"), roots)
        documents = signatures.groupBy(*DOC_KEY_COLUMNS, "digest").agg(
            count("*").alias("n_rows")
        )
        documents = documents.join(clusters, "digest", "left")
        result = documents.withColumn(
            "class_id", expr("if(doc_id IS NULL, NULL, label)")
        )
        result = result.selectExpr(
            *DOC_KEY_COLUMNS, "class_id", "doc_id <=> class_id AS kept", "n_rows"
        )
        return materialize(result, new_checkpoint_path(spark, "near-copy-classes"))


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return one full input row for each document that :func:`near_copy_classes` marks as ``kept``."""
    spark = docs.sparkSession
    clusters = near_copy_classes(docs, settings)

    def filter_docs(condition: str, join_type: str) -> DataFrame:
        doc_keys = materialize_lookup(
            clusters.filter(condition).select(*DOC_KEY_COLUMNS),
            new_checkpoint_path(spark, "near-copies"),
        )
        return docs.join(doc_keys, doc_join_condition(docs, doc_keys), join_type)

    unique_rows = filter_docs("NOT kept OR n_rows > 1", "left_anti")
    if clusters.filter("kept AND n_rows > 1").isEmpty():
        return unique_rows
    duplicate_rows = filter_docs("kept AND n_rows > 1", "left_semi").select(
        struct("*").alias("row")
    )
    deduplicated = duplicate_rows.groupBy(
        "row.doc_id", expr("coalesce(row.text, '')")
    ).agg(first("row").alias("row"))
    return unique_rows.union(deduplicated.select("row.*"))


def _compute_signatures(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return each row's document key, text digest, shingle count and one hash per LSH band."""

    def compute_band_hashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            cells = Cells.of_shingles(batch["text"], settings.shingle)
            signatures = cells.signatures(settings.bands * settings.rows)
            band_hashes = (
                seeded_random_uint64(signatures)
                .reshape(-1, settings.rows)
                .sum(axis=1)
                .view(np.int64)
            )
            band_lists = pa.ListArray.from_arrays(
                counts_to_offsets(np.full(len(batch), settings.bands)), band_hashes
            )
            yield batch.drop_columns("text").append_column(
                "size", pa.array(cells.sizes)
            ).append_column("bands", band_lists)

    schema = (
        "doc_id BIGINT, text_key INT, digest BINARY, size BIGINT, bands ARRAY<BIGINT>"
    )
    return texts.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
        compute_band_hashes, schema
    )


def _build_candidate_groups(nodes: DataFrame, block: int) -> DataFrame:
    """Pair each ``leader`` with every ``node`` in its shared buckets, including itself, and add the ``blocks`` count."""
    bucket_entries = nodes.select("node", "size", explode("bands").alias("bucket"))
    bucket_bounds = aggregate_by(
        bucket_entries,
        "bucket",
        F.min("node").alias("leader"),
        F.max("node").alias("last"),
    )
    groups = (
        bucket_entries.join(bucket_bounds.filter("leader < last"), "bucket")
        .select("leader", "node", "size")
        .distinct()
    )
    return _with_block_counts(
        groups.withColumn("units", ceil(col("size") / _SHINGLES_PER_UNIT)), block
    )


def _with_block_counts(groups: DataFrame, block: int) -> DataFrame:
    return groups.join(
        aggregate_by(groups, "leader", ceil(F.sum("units") / block).alias("blocks")),
        "leader",
    )


def _assign_blocks(groups: DataFrame) -> DataFrame:
    """Assign each node to one block per candidate group, replicating the leader to every block."""
    block_id = explode(
        when(col("node") == col("leader"), _all_block_ids("blocks")).otherwise(
            _hashed_block_ids("blocks")
        )
    )
    return groups.withColumn("tile", block_id).selectExpr(
        "leader", "tile", "node", "node AS label"
    )


def _filter_unresolved_candidates(
    groups: DataFrame,
    members: DataFrame,
    settings: NearDuplicateSettings,
    staging_dir: str,
) -> DataFrame:
    """Filter labelled candidate groups to the nodes that could still match a node in another component.

    That similarity is at most the number of shingles the node's component shares with others, divided by the node's size.
    """

    def explode_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            cells = Cells.of_shingles(batch["text"], settings.shingle)
            labels = np.repeat(batch["label"].to_numpy(), cells.sizes)
            yield pa.record_batch(
                {"label": labels, "cell": cells.hashes.view(np.int64)}
            )

    groups = materialize(groups, f"{staging_dir}/all")
    texts = members.join(groups.select("node", "label").distinct(), "node")
    component_cells = materialize(
        texts.mapInArrow(explode_cells, "label BIGINT, cell BIGINT").distinct(),
        f"{staging_dir}/cells",
    )
    exclusive_cells = (
        component_cells.groupBy("cell")
        .agg(F.min("label").alias("label"), count("*").alias("holders"))
        .filter("holders = 1")
    )
    count_deltas = component_cells.selectExpr("label", "1 AS cells").union(
        exclusive_cells.selectExpr("label", "-1 AS cells")
    )
    with_shared_counts = groups.join(
        aggregate_by(count_deltas, "label", F.sum("cells").alias("shared")), "label"
    )
    can_meet_threshold = col("shared") / col("size") >= settings.threshold
    return materialize(
        with_shared_counts.filter(can_meet_threshold).drop("shared"),
        f"{staging_dir}/rest",
    )


def _cross_component_tiles(groups: DataFrame, block: int) -> DataFrame:
    """Build tiles that pair each block of a group with each block of the nodes outside its largest component."""
    component_sizes = groups.groupBy("leader", "label").agg(
        F.sum("units").alias("units")
    )
    group_stats = aggregate_by(
        component_sizes,
        "leader",
        F.max(struct("units", "label"))["label"].alias("largest"),
        ceil((F.sum("units") - F.max("units")) / block).alias("outsider_blocks"),
    )
    members = groups.join(group_stats.filter("outsider_blocks > 0"), "leader")
    blocks_to_probe = when(
        col("label") != col("largest"), _all_block_ids("blocks")
    ).otherwise(array())
    target_block = _hashed_block_ids("blocks")[0]
    probe_block = _hashed_block_ids("outsider_blocks")[0]
    target_tiles = transform(
        _all_block_ids("outsider_blocks"),
        lambda probe_id: probe_id * col("blocks") + target_block,
    )
    probe_tiles = transform(
        blocks_to_probe, lambda target_id: probe_block * col("blocks") + target_id
    )
    return members.select(
        "leader",
        explode(array_union(target_tiles, probe_tiles)).alias("tile"),
        "node",
        "label",
    )


def _all_block_ids(block_count_column: str) -> Column:
    return expr(f"sequence(0L, {block_count_column} - 1)")


def _hashed_block_ids(block_count_column: str) -> Column:
    return array(pmod(xxhash64("node"), block_count_column))


def _links(
    tiles: DataFrame, members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compare the texts in each tile and emit edges from matching labels to the smallest label in their component."""

    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("label")
        labels = tile["label"].to_numpy()
        cells = Cells.of_shingles(tile["text"].combine_chunks(), settings.shingle)
        is_similar = cells.similarities() >= settings.threshold
        root_indices = np.arange(len(labels))
        while (
            (
                min_neighbor_roots := np.where(
                    is_similar, root_indices, len(labels)
                ).min(axis=1)
            )
            < root_indices
        ).any():
            root_indices = min_neighbor_roots[min_neighbor_roots]
        has_edge = labels != labels[root_indices]
        return pa.table(
            {"node": labels[has_edge], "root": labels[root_indices][has_edge]}
        )

    with_texts = tiles.join(members, "node").select("leader", "tile", "label", "text")
    return with_texts.groupBy("leader", "tile").applyInArrow(
        compute_tile_edges, "node BIGINT, root BIGINT"
    )


def _with_component_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the smallest node id in each row's component as ``label``."""
    return (
        rows.join(roots, "node", "left")
        .withColumn("label", coalesce("root", "node"))
        .drop("root")
    )


def _apply_root_merges(roots: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the updated node-to-root mapping after merging components."""
    relabelled = _with_component_labels(
        roots.selectExpr("node AS member", "root AS node"), merges
    )
    return relabelled.selectExpr("member AS node", "label AS root").unionByName(merges)
