"""SimHash near-deduplication by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments, each the key of one hash table. Two fingerprints within the
maximum Hamming distance must be within a much smaller radius in at least one segment. Each
fingerprint therefore probes the small Hamming ball around each of its segments and verifies the
candidates against the full distance. The search has no false negatives.

Fingerprints are deduplicated before the search. Skewed buckets are split into tiles of bounded
size, and tasks emit a spanning forest instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, count_if, lit, struct

from ledgerframe.llm.batches import (
    apply_batched,
    flag_run_starts,
    lengths_to_offsets,
    ranges,
)
from ledgerframe.llm.components import connected_components, spanning_links
from ledgerframe.llm.text import text_bytes, text_key
from ledgerframe.operators.keyed import repartition_by_key, summarize
from ledgerframe.sources.scratch import SizedCheckpoint, materialize

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SHINGLE_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 19


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's 64-bit SimHash fingerprint as a signed long.

    A bit is set if it is set in the XXH64 of more than half of the word shingles, after ASCII
    lowercasing and counting duplicates. A text with fewer than ``shingle_words`` words forms a
    single shingle; a null or blank text returns zero.
    """

    def fingerprint_batch(texts: pa.Array) -> list[int]:
        return [
            _compute_fingerprint(text.lower().split(), shingle_words)
            for text in texts.to_pylist()
        ]

    return apply_batched(fingerprint_batch, text_bytes(text), "long")


def near_duplicate_classes(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``fingerprint`` and ``component_id`` for each input row.

    Only ``doc_id`` and ``text`` are read. See :func:`group_fingerprints` for the components.
    """
    fingerprints_df = docs_df.select(
        "doc_id",
        text_key("text").alias("text_key"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(materialize(fingerprints_df).frame, max_distance)


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    If several rows share that id and text, only one is kept.
    """
    components_df = near_duplicate_classes(docs_df, shingle_words, max_distance)
    representatives_df = components_df.where("doc_id <=> component_id")
    canonical_df = summarize(
        representatives_df,
        ["doc_id", "fingerprint"],
        F.min("text_key").alias("text_key"),
    )
    # Join keys must be non-null for the join to reuse the window's shuffle.
    id_key = coalesce(col("doc_id").cast("string"), lit("")).alias("id_key")
    canonical_keys_df = materialize(canonical_df.select(id_key, "text_key")).for_join()

    keyed_df = docs_df.select(
        id_key, text_key("text").alias("text_key"), struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy(canonical_keys_df.columns).orderBy("text_key")
    )
    deduplicated_df = keyed_df.withColumn("copy_no", row_number).where("copy_no = 1")
    return deduplicated_df.join(canonical_keys_df, canonical_keys_df.columns).select(
        "row.*"
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Set ``component_id`` to the smallest ``doc_id`` in each fingerprint's connected component.

    Two ``fingerprint`` values are connected if their Hamming distance is at most ``max_distance``.
    All rows are returned, including duplicates; empty input gives empty output. A row with a null
    id adds no edges and gets the component of an identical fingerprint, or null if there is none.
    ``num_segments`` and ``tile_rows`` affect only performance; by default a segment has about as
    many possible values as there are fingerprints.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    by_fingerprint = fingerprints_df.dropna(subset=["doc_id", "fingerprint"]).groupBy(
        "fingerprint"
    )
    nodes = materialize(by_fingerprint.agg(F.min("doc_id").cast("long").alias("node")))
    num_segments = num_segments or _segment_count(nodes.rows, max_distance)
    roots = connected_components(_links(nodes, max_distance, num_segments, tile_rows))
    components_df = nodes.frame.join(roots.for_join(), "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS component_id"
    )
    return fingerprints_df.drop("component_id").join(
        components_df, "fingerprint", "left"
    )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        chunk = words[start : start + _SHINGLE_BATCH_SIZE + width - 1]
        shingles = map(b" ".join, zip(*(chunk[shift:] for shift in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _segment_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose a segment count targeting log2(num_fingerprints) bits each, with radii of at most 2."""
    count_by_size = FINGERPRINT_BITS // max(num_fingerprints.bit_length(), 20)
    return min(max(count_by_size, max_distance // 3 + 1, 2), max_distance + 1)


def _probe_masks(
    max_distance: int, num_segments: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (segment, segment mask, flip mask) for every point in each segment's Hamming ball.

    The sum of (radius + 1) over all segments is ``max_distance + 1``, so a pair outside every ball
    exceeds ``max_distance``.
    """
    for segment in range(num_segments):
        start, stop = (
            FINGERPRINT_BITS * segment // num_segments,
            FINGERPRINT_BITS * (segment + 1) // num_segments,
        )
        bits = [1 << bit for bit in range(start, stop)]
        for num_flips in range((max_distance - segment) // num_segments + 1):
            yield from (
                (segment, sum(bits), sum(flipped))
                for flipped in combinations(bits, num_flips)
            )


def _build_bucket_probes(
    nodes_df: DataFrame, max_distance: int, num_segments: int
) -> DataFrame:
    """Return one row per fingerprint and probed ``bucket``; ``stored`` flags its own buckets."""
    masks = np.array(list(_probe_masks(max_distance, num_segments)), np.uint64).view(
        np.int64
    )
    masks_sql = ", ".join(
        f"struct({segment}, {bits}L, {flips}L)" for segment, bits, flips in masks
    )
    probes_df = nodes_df.selectExpr(
        "*", f"inline(array({masks_sql})) AS (segment, bits, flips)"
    )
    # Each pair only needs to be found once, so probe from the higher segment value to the lower.
    return probes_df.where(
        "((fingerprint ^ flips) & bits) <= (fingerprint & bits)"
    ).selectExpr(
        "xxhash64(segment, (fingerprint ^ flips) & bits) AS bucket",
        "flips = 0 AS stored",
        "fingerprint",
        "node",
    )


def _links(
    nodes: SizedCheckpoint, max_distance: int, num_segments: int, tile_rows: int
) -> DataFrame:
    """Build an edge list with the same connected components as the full near-duplicate graph."""
    probes_df = _build_bucket_probes(
        repartition_by_key(nodes.frame, "fingerprint"), max_distance, num_segments
    )
    grid_sizes_df = probes_df.groupBy("bucket").agg(
        ceil(count("*") / tile_rows).alias("probe_parts"),
        ceil(count_if("stored") / tile_rows).alias("stored_parts"),
    )
    skewed_buckets_df = materialize(grid_sizes_df.where("probe_parts > 1")).for_join()
    # In a skewed bucket's grid, replicate each probe across one row of tiles and each stored entry
    # across one column.
    tile_assignments_sql = """
        CASE WHEN probe_parts IS NULL THEN array(struct(bucket AS tile, true AS probes, stored))
        ELSE concat(
            transform(sequence(0L, stored_parts - 1), part -> struct(
                xxhash64(bucket, pmod(xxhash64(fingerprint), probe_parts), part) AS tile,
                true AS probes, false AS stored)),
            transform(if(stored, sequence(0L, probe_parts - 1), array()), part -> struct(
                xxhash64(bucket, part, pmod(xxhash64(fingerprint), stored_parts)) AS tile,
                false AS probes, true AS stored)))
        END"""
    tiles_df = (
        probes_df.join(skewed_buckets_df, "bucket", "left")
        .where("stored_parts IS DISTINCT FROM 0")
        .selectExpr(f"inline({tile_assignments_sql})", "fingerprint", "node")
    )
    sorted_df = repartition_by_key(tiles_df, "tile").sortWithinPartitions("tile")
    return sorted_df.mapInArrow(
        partial(_link_tiles, max_distance), "node long, other long"
    )


def _link_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify pairs in a partition sorted by tile, carrying each batch's last tile into the next."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        pending = [rows.slice(last_tile_start)]
        yield _verify_candidate_pairs(rows.slice(0, last_tile_start), max_distance)
    yield from (_verify_candidate_pairs(rows, max_distance) for rows in pending)


def _verify_candidate_pairs(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each probe with its tile's stored entries and return a spanning forest of matches."""
    tile, probes, is_stored, fingerprint, node = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    probes = np.flatnonzero(probes)
    entries = np.flatnonzero(is_stored)
    entry_starts = np.searchsorted(tile[entries], tile[probes])
    entry_counts = np.searchsorted(tile[entries], tile[probes], "right") - entry_starts
    chunk_starts = np.flatnonzero(
        flag_run_starts(lengths_to_offsets(entry_counts)[:-1] // _PAIR_BATCH_SIZE)
    )

    left = right = np.empty(0, np.int64)
    for chunk in np.split(np.arange(len(probes)), chunk_starts[1:]):
        probe_idx = np.repeat(probes[chunk], entry_counts[chunk])
        entry_idx = entries[ranges(entry_starts[chunk], entry_counts[chunk])]
        distance = np.bitwise_count(
            (fingerprint[probe_idx] ^ fingerprint[entry_idx]).view(np.uint64)
        )
        is_match = (distance > 0) & (distance <= max_distance)
        left, right = spanning_links(
            np.append(left, node[probe_idx[is_match]]),
            np.append(right, node[entry_idx[is_match]]),
        )
    return pa.record_batch({"node": left, "other": right})
