"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

Covering LSH (Pagh, "Locality-sensitive hashing without false negatives", 2016) chooses its bit masks jointly,
so that any two fingerprints within the Hamming radius collide under at least one mask. There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.arrays import limit_batch_bytes, slice_by_size, run_starts
from ledgercast.llm.components import connected_components
from ledgercast.llm.rows import (
    apply_dedup_decisions,
    row_key,
    salted_join,
    find_duplicate_groups,
)
from ledgercast.sources.folders import materialize

SHINGLE_SEED = 42
SHINGLE_BATCH_SIZE = 2**15
COMPARISON_BATCH_SIZE = 2**21


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 512,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` and ``kept``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and the row with that id is kept. Texts that are null or have no words
    get fingerprint zero and are matched like any other. Null ids sort last, and ties between identical rows are
    broken so that exactly one is kept. Empty input returns no rows. ``max_bucket`` limits the work per task and
    does not affect results. Texts are never truncated, and other columns are ignored regardless of their names.
    """
    limit_batch_bytes(docs.sparkSession)
    hashed_df = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        simhash(F.col("text"), shingle_words).alias("fingerprint"),
        F.monotonically_increasing_id().alias("row"),
    )
    hashed_df = materialize(hashed_df, "fingerprints")
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "row")
    ).alias("first")
    groups = materialize(
        hashed_df.groupBy("fingerprint").agg(first_doc, F.count("*").alias("copies")),
        "classes",
    )

    components = connected_components(
        build_similarity_edges(groups.select("fingerprint"), max_distance, max_bucket)
    )
    matched = materialize(
        groups.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint"),
        "linked",
    )
    canonical = matched.groupBy("component").agg(F.min("first").alias("winner"))
    near_dups = salted_join(
        matched, canonical, ["component"], spread_by="fingerprint"
    ).select("fingerprint", "winner")
    exact_dups = (
        groups.filter("copies > 1")
        .join(matched, "fingerprint", "left_anti")
        .select("fingerprint", "first")
    )

    return salted_join(
        hashed_df,
        near_dups.union(exact_dups),
        ["fingerprint"],
        spread_by="row",
        how="left",
    ).select(
        "doc_id",
        "row_key",
        "fingerprint",
        F.coalesce("winner.doc_id", "doc_id").alias("component_id"),
        (F.coalesce("winner.row", "row") == F.col("row")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row that ``find_near_duplicates`` selects for each component, with all columns unchanged."""
    decisions = find_near_duplicates(docs, shingle_words, max_distance).select(
        "doc_id", "row_key", "kept"
    )
    return apply_dedup_decisions(docs, materialize(decisions, "verdicts"))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` is
    treated as a single shingle.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(values, pa.int64())

    return compute_fingerprints(text.cast("string"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SHINGLE_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed 64-bit masks extending ``base_mask``, such that any ``radius`` free bits are unset in some mask.

    Each free bit is assigned a vector in GF(2)^(radius + 1), and each non-zero vector v defines the mask of the bits
    whose vector is not orthogonal to v. For any ``radius`` vectors, some v is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not base_mask >> bit & 1
    ]
    return sorted(
        {
            base_mask
            + sum(
                bit
                for bit, u in zip(free_bits, cycle(vectors))
                if (u & v).bit_count() % 2
            )
            for v in vectors
        }
    )


def build_similarity_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Build edges (``a``, ``b``) over distinct fingerprints with the same components as all pairs within ``radius``.

    Buckets with more than ``max_bucket`` members are recursively split with covering masks over their free bits,
    until all are within the limit. Each bucket then emits at most one edge per member instead of all pairs.
    """
    if max_bucket < 2**radius:
        raise ValueError(
            f"max_bucket must be at least {2**radius} for a radius of {radius}"
        )
    oversized, masks, buckets = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        mask_map_sql = ", ".join(
            f"{mask}L, array({', '.join(f'{child}L' for child in build_covering_masks(radius, mask))})"
            for mask in masks
        )
        entries = oversized.select(
            "fingerprint", F.explode(F.expr(f"map({mask_map_sql})[mask]")).alias("mask")
        )
        entries = entries.withColumn("key", F.expr("fingerprint & mask"))
        entries = entries.distinct() if buckets else entries
        bucket_sizes, collisions = find_duplicate_groups(
            entries, ["mask", "key"], spread_by="fingerprint"
        )

        is_small = F.col("count") <= max_bucket
        buckets.append(
            collisions.filter(is_small)
            .groupBy("mask", "key")
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        masks = [
            row.mask
            for row in bucket_sizes.filter(~is_small)
            .select("mask")
            .distinct()
            .collect()
        ]
        if masks:
            oversized = materialize(
                collisions.filter(~is_small).select("fingerprint", "mask"),
                "crowded-buckets",
            )
    members = reduce(DataFrame.union, buckets).select(F.sort_array("members"))
    return members.mapInArrow(
        partial(_find_bucket_edges, radius=radius), "a long, b long"
    )


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch[0].flatten().to_numpy()
        sizes = batch[0].value_lengths().to_numpy()
        for size in map(int, np.unique(sizes)):
            starts = run_starts(sizes)[sizes == size]
            for part in slice_by_size(
                np.full(len(starts), size * size), COMPARISON_BATCH_SIZE
            ):
                members = values[starts[part, None] + np.arange(size)]
                roots = np.take_along_axis(
                    members, _label_bucket_components(members, radius), axis=1
                )
                yield pa.record_batch(
                    {"a": roots[roots != members], "b": members[roots != members]}
                )


def _label_bucket_components(members: np.ndarray, radius: int) -> np.ndarray:
    """Label each member with the lowest in-bucket index of its connected component. Buckets must be of equal size."""
    bits = members.view(np.uint64)
    size = members.shape[1]
    adjacency = np.bitwise_count(bits[:, :, None] ^ bits[:, None, :]) <= radius
    labels = adjacency.argmax(axis=2).astype(np.int32)
    while True:
        new_labels = np.where(adjacency, labels[:, None, :], size).min(axis=2)
        new_labels = np.take_along_axis(new_labels, new_labels, axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
