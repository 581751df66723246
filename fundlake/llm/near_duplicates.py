"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprints within Hamming distance ``d`` differ in at most ``d`` of their blocks. Each fingerprint
is assigned to one bucket for every combination of all but ``d`` blocks, and only fingerprints in
the same bucket are compared (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm import batches
from fundlake.llm.words import WordBatch, bit_blocks, simhash
from fundlake.operators.components import connected_components
from fundlake.operators.joins import lookup_join
from fundlake.session import materialize

# Buckets with more fingerprints than this are split into tiles of about this size.
TILE_ROWS = 512


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. The
    component id is the smallest non-null id in the connected component, or null if all its ids are
    null. Null texts and texts without words have fingerprint zero and are linked like any other.
    Duplicate rows are preserved. Empty input returns no rows. Other columns are ignored.
    """
    hashed_df = docs.select(
        "doc_id", compute_fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    hashed_df = materialize(hashed_df, "fingerprints")
    components_df = _group_fingerprints(hashed_df, F.col("doc_id"), max_distance)
    component_ids_df = components_df.groupBy("root").agg(
        F.min("lowest").alias("component_id")
    )
    lookup_df = lookup_join(components_df, component_ids_df, ["root"]).select(
        "fingerprint", "component_id"
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return lookup_join(hashed_df, lookup_df, ["fingerprint"]).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    then arbitrarily.
    """
    # A scalar join key lets the join reuse the deduplication's partitioning, so texts shuffle once.
    row_key = F.concat_ws(" ", "doc_id", F.xxhash64("text")).alias("identity")
    fingerprint = compute_fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    hashed_df = materialize(docs.select("doc_id", row_key, fingerprint), "fingerprints")
    sort_key = F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "identity")
    components_df = _group_fingerprints(hashed_df, sort_key, max_distance)
    canonical_keys_df = components_df.groupBy("root").agg(
        F.min("lowest")["identity"].alias("identity")
    )
    deduplicated_df = docs.select(row_key, F.struct("*").alias("row")).dropDuplicates(
        ["identity"]
    )
    return deduplicated_df.join(canonical_keys_df, "identity", "left_semi").select(
        "row.*"
    )


def compute_fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles after ASCII lowercasing."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        hashes, offsets = WordBatch.split(pc.ascii_lower(texts)).shingle_hashes(
            shingle_words
        )
        return pa.array(simhash(hashes, offsets[:-1], offsets[1:]).view(np.int64))

    return batches.map_chunks(batches.sanitize_text(text), hash_texts, "long")


def find_hamming_components(
    distinct_df: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add a ``root`` column identifying the connected component of each distinct ``fingerprint``.

    Near-duplicates produce skewed buckets, where comparing all pairs would be quadratic. Skewed
    buckets are therefore split into tiles, and each tile emits only a spanning forest. This
    connects nearly all of a bucket. The few fingerprints outside its largest component are then
    compared with every tile, so no edge is missed. ``distinct_df`` is read several times.
    """
    masks = build_bucket_masks(distinct_df.count(), max_distance)
    bucketed_df = distinct_df.select(
        "fingerprint", F.explode(F.lit(masks)).alias("mask")
    ).select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
    )
    tile_counts_df = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("n_tiles")
    )
    skewed_df = materialize(tile_counts_df.where("n_tiles > 1"), "crowded-buckets")
    tile = F.pmod(F.xxhash64("bucket", "fingerprint"), F.coalesce("n_tiles", F.lit(1)))
    tiled_df = bucketed_df.join(skewed_df, "bucket", "left").withColumn(
        "cell", F.xxhash64("bucket", tile)
    )

    cells_df = (
        tiled_df.select("cell", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    edges_df = cells_df.mapInArrow(
        lambda rows: _iter_spanning_forests(rows, max_distance), "one long, other long"
    )
    components_df = _merge_components(
        distinct_df.withColumn("root", F.col("fingerprint")), edges_df
    )
    if skewed_df.isEmpty():
        return components_df
    members_df = tiled_df.where("n_tiles > 1").join(
        components_df.select("fingerprint", "root"), "fingerprint"
    )
    cross_edges_df = materialize(
        _find_cross_tile_links(materialize(members_df, "crowds"), max_distance),
        "strays",
    )
    return (
        components_df
        if cross_edges_df.isEmpty()
        else _merge_components(components_df, cross_edges_df)
    )


def build_bucket_masks(n_fingerprints: int, max_distance: int) -> np.ndarray:
    """Build bit masks so any two fingerprints within ``max_distance`` match under at least one.

    More blocks give more masks with more bits each. This uses the fewest blocks that keep bucket
    collisions between unrelated fingerprints rare. The block count does not affect the edges found.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("the distance must be between 0 and 8 bits")
    target_bits = min(math.log2(n_fingerprints + 1), 40)
    blocks_per_mask = next(
        n for n in count(1) if 64 * n / (n + max_distance) >= target_bits
    )
    blocks = [
        sum(1 << bit for bit in bits)
        for bits in bit_blocks(blocks_per_mask + max_distance)
    ]
    masks = [sum(subset) for subset in combinations(blocks, blocks_per_mask)]
    return np.array(masks, np.uint64).view(np.int64)


def _group_fingerprints(
    hashed_df: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with its minimum sort key (``lowest``) and its ``root``."""
    distinct_df = hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("lowest"))
    return find_hamming_components(
        materialize(distinct_df, "distinct-fingerprints"), max_distance
    )


def _merge_components(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Replace each ``root`` with the smallest root reachable through ``edges_df``."""
    root_mapping_df = connected_components(edges_df).toDF("root", "new_root")
    merged_df = df.join(root_mapping_df, "root", "left").withColumn(
        "root", F.coalesce("new_root", "root")
    )
    return materialize(merged_df.select(*df.columns), "components")


def _find_cross_tile_links(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the pairs of roots connected across the tiles of a skewed bucket."""
    sizes_df = members_df.groupBy("bucket", "root").count()
    largest_df = sizes_df.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("main")
    )
    probes_df = (
        lookup_join(members_df, largest_df, ["bucket"])
        .where(F.col("root") != F.col("main"))
        .withColumn(
            "tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tiles") - 1))
        )
        .select(F.xxhash64("bucket", "tile"), "fingerprint", "root")
        .toDF("cell", "stray", "stray_root")
    )
    is_match = (
        F.bit_count(F.col("stray").bitwiseXOR(F.col("fingerprint"))) <= max_distance
    )
    edges_df = probes_df.join(members_df, "cell").where(
        is_match & (F.col("stray_root") != F.col("root"))
    )
    return edges_df.select("stray_root", "root").distinct()


def _iter_spanning_forests(
    record_batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forests for batches sorted by cell.

    The last cell of each batch is buffered because it may continue in the next batch.
    """
    pending = np.empty((2, 0), np.int64)
    for batch in record_batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _build_spanning_forest(*complete, max_distance)
    yield _build_spanning_forest(*pending, max_distance)


def _build_spanning_forest(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each fingerprint to the first one in its component, using union-find within each cell."""
    indices = np.arange(len(cells))
    parent, left = indices.copy(), indices
    for gap in count(1):
        left = left[left + gap < len(cells)]
        left = left[cells[left] == cells[left + gap]]
        if not len(left):
            break
        distances = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[left + gap]).view(np.uint64)
        )
        matches = left[distances <= max_distance]
        while len(matches := matches[parent[matches] != parent[matches + gap]]):
            roots = parent[matches], parent[matches + gap]
            np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
    is_child = parent != indices
    return pa.record_batch(
        {"one": fingerprints[is_child], "other": fingerprints[parent[is_child]]}
    )
