"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

The search is exact. Anchors and candidates are each hash-partitioned into blocks of bounded size, and every pair of
blocks is a *tile* that one task scores with ``subset_sums``. A tile emits only its top-k rows per anchor, so the cross
join is never materialized in Spark. Partitioning is independent of the label, so label skew does not affect it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.arrays import flatten_bytes, offsets_within_runs, run_indices
from ledgercast.llm.subset_sums import GROUP_SIZE, BitPlanes
from ledgercast.sources.folders import materialize

# Anchor and candidate batch sizes, which limit how many scores a tile holds in memory.
_ANCHORS_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 4096


@dataclass(frozen=True)
class MiningSettings:
    """Mining configuration. A negative scores from ``lowest_percent`` to ``highest_percent`` of its positive's score.

    Each component x is quantized to floor(``scale`` * x). The block sizes limit task memory and do not affect results.
    """

    positives: int = 5
    negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    scale: float = 256.0
    anchors_per_block: int = 2**16
    candidates_per_block: int = 2**18


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine triplets for the rows matching ``is_anchor`` in a DataFrame of ``vec_id``, ``embedding`` and ``label``.

    Rows are ranked by their integer inner product with the anchor, descending, with ties broken by the smaller id.
    An anchor's positives are the top-ranked rows with the same label and a different id. For each positive, return
    the top-ranked rows with a different label in its score band: ``anchor_id``, ``positive_id``, 1-based ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``. Fewer rows are returned if too few candidates qualify.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors,
    including empty ones, are zero-padded. Rows are not deduplicated. Other columns are ignored regardless of name,
    and empty input returns no rows. Raises ``ValueError`` if scores could overflow 64 bits.
    """
    valid_df = df.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        F.col("embedding").cast("array<double>"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    ).dropna()
    # NaN sorts above infinity, and null before any number.
    is_finite = "sort_array(embedding)[0] > double('-inf') AND array_max(embedding) < double('inf')"
    valid_df = valid_df.filter(f"if(size(embedding) = 0, true, {is_finite})")
    bounds_exprs = (
        "max(size(embedding))",
        "min(array_min(embedding))",
        "max(array_max(embedding))",
    )
    stats = valid_df.selectExpr(
        "count(*)", "count_if(is_anchor)", *bounds_exprs
    ).first()
    row_count, anchor_count, dimensions, *bounds = (stat or 0 for stat in stats)
    layout = BitPlanes.holding(
        dimensions, *(math.floor(settings.scale * bound) for bound in bounds)
    )

    schema = "vec_id long, label string, is_anchor boolean, planes binary"
    packed_df = valid_df.mapInArrow(
        partial(_quantize, layout=layout, scale=settings.scale), schema
    )
    packed_df = materialize(
        packed_df.withColumn("row", F.monotonically_increasing_id()), "bit-planes"
    )
    anchor_blocks = max(math.ceil(anchor_count / settings.anchors_per_block), 1)
    min_blocks = df.sparkSession.sparkContext.defaultParallelism / anchor_blocks
    tiles = _TileGrid(
        packed_df,
        layout,
        anchor_blocks,
        math.ceil(max(row_count / settings.candidates_per_block, min_blocks)),
    )

    anchors_df = packed_df.filter("is_anchor").selectExpr(
        "row AS anchor", "vec_id AS anchor_id", "label", "planes"
    )
    full_range = F.expr(
        f"array(struct(-{layout.score_limit}L AS low, {layout.score_limit}L AS high))"
    )
    positives_df = tiles.search(
        anchors_df.withColumn("bands", full_range), settings.positives, same_label=True
    )
    positives_df = positives_df.groupBy("anchor").agg(
        F.expr("sort_array(collect_list(struct(rank, id, score))) positives")
    )
    anchors_df = materialize(anchors_df.join(positives_df, "anchor"), "positives")
    bands = F.transform(
        "positives", lambda positive: _score_bounds(positive["score"], settings)
    )
    negatives_df = tiles.search(
        anchors_df.withColumn("bands", bands), settings.negatives, same_label=False
    )
    return negatives_df.join(anchors_df, "anchor").selectExpr(
        "anchor_id",
        "positives[band].id AS positive_id",
        "rank",
        "id AS negative_id",
        "positives[band].score AS positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _TileGrid:
    """A grid that pairs ``down`` blocks of ``candidates`` with ``across`` blocks of anchors."""

    candidates: DataFrame
    layout: BitPlanes
    across: int
    down: int

    def search(self, anchors_df: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return ``id``, ``score`` and ``rank`` of the top ``count`` candidates per ``anchor`` and score ``band``."""

        def group_by_tile(df: DataFrame, key: str, hash_axis: str, replica_axis: str):
            block_counts = {"across": self.across, "down": self.down}
            block_ids = F.explode(
                F.sequence(F.lit(0), F.lit(block_counts[replica_axis] - 1))
            )
            df = df.withColumn(
                hash_axis, F.pmod(F.hash(key), F.lit(block_counts[hash_axis]))
            ).withColumn(replica_axis, block_ids)
            return df.repartition(self.across * self.down, *block_counts).groupBy(
                *block_counts
            )

        queries_df = anchors_df.selectExpr(
            "anchor",
            "anchor_id",
            "label AS anchor_label",
            "planes AS anchor_planes",
            "bands",
        )
        candidates_df = self.candidates.select("row", "vec_id", "label", "planes")
        score_tile = partial(
            _score_tile, layout=self.layout, count=count, same_label=same_label
        )
        matches_df = (
            group_by_tile(queries_df, "anchor", "across", "down")
            .cogroup(group_by_tile(candidates_df, "row", "down", "across"))
            .applyInArrow(
                lambda left, right: score_tile(left, right),
                "anchor long, band long, id long, score long",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
        )
        return matches_df.withColumn("rank", rank).filter(F.col("rank") <= count)


class _TopKAccumulator:
    """Track the top-k scores and their candidate indices for each band. Ties go to the candidate seen first."""

    def __init__(self, num_bands: int, count: int, sentinel: int):
        self.scores = np.full((num_bands, count), sentinel)
        self.places = np.zeros((num_bands, count), np.int64)
        self._nothing = sentinel

    def offer(self, scores: np.ndarray, indices: np.ndarray) -> None:
        """Merge one row of scores per band into the running top-k. Modifies ``scores`` in place."""
        band_indices = np.arange(len(scores))
        count = self.scores.shape[1]
        merged_scores = [self.scores]
        merged_indices = [self.places]
        for _ in range(count):
            best = scores.argmax(axis=1)
            merged_scores.append(scores[band_indices, best, None])
            merged_indices.append(indices[best, None])
            scores[band_indices, best] = self._nothing
        order = np.argsort(-np.hstack(merged_scores), axis=1, kind="stable")[:, :count]
        self.scores = np.take_along_axis(np.hstack(merged_scores), order, axis=1)
        self.places = np.take_along_axis(np.hstack(merged_indices), order, axis=1)


def _score_tile(
    anchors: pa.Table,
    candidates: pa.Table,
    layout: BitPlanes,
    count: int,
    same_label: bool,
) -> pa.Table:
    """Return the top ``count`` candidates in a tile for each anchor and score band."""
    anchors, candidates = anchors.sort_by("anchor_label"), candidates.sort_by("vec_id")
    unique_labels = pc.unique(anchors["anchor_label"])
    sentinel = -layout.score_limit
    labels = pc.index_in(candidates["label"], unique_labels).fill_null(-1).to_numpy()
    ids = candidates["vec_id"].to_numpy()
    planes = _to_bit_planes(candidates["planes"], layout)
    matches = [np.empty((4, 0), np.int64)]
    for batch in (
        anchors.slice(start, _ANCHORS_AT_ONCE)
        for start in range(0, len(anchors), _ANCHORS_AT_ONCE)
    ):
        lookup_tables = layout.subset_sums(
            layout.unpack(_to_bit_planes(batch["anchor_planes"], layout))
        )
        anchor_labels = pc.index_in(batch["anchor_label"], unique_labels).to_numpy()
        anchor_ids = batch["anchor_id"].to_numpy()
        bands = batch["bands"].combine_chunks()
        band_counts = bands.value_lengths().to_numpy()
        low, high = (
            np.clip(bound.to_numpy(), sentinel, -sentinel)[:, None]
            for bound in bands.flatten().flatten()
        )
        top_k = _TopKAccumulator(band_counts.sum(), count, sentinel)
        candidate_indices = (
            np.flatnonzero(np.isin(labels, anchor_labels))
            if same_label
            else np.arange(len(ids))
        )
        for start in range(0, len(candidate_indices), _CANDIDATES_AT_ONCE):
            indices = candidate_indices[start : start + _CANDIDATES_AT_ONCE]
            scores = layout.scores(lookup_tables, planes[indices])
            label_match = anchor_labels[:, None] == labels[indices]
            scores[
                (
                    ~label_match | (anchor_ids[:, None] == ids[indices])
                    if same_label
                    else label_match
                )
            ] = sentinel
            scores = scores[run_indices(band_counts)]
            in_band = (scores >= low.astype(scores.dtype)) & (
                scores <= high.astype(scores.dtype)
            )
            top_k.offer(np.where(in_band, scores, sentinel), indices)
        band, rank = np.nonzero(top_k.scores > sentinel)
        anchor_keys = batch["anchor"].to_numpy()[run_indices(band_counts)[band]]
        band_offsets = offsets_within_runs(band_counts)[band]
        matches.append(
            np.stack(
                [
                    anchor_keys,
                    band_offsets,
                    ids[top_k.places[band, rank]],
                    top_k.scores[band, rank],
                ]
            )
        )
    return pa.table(list(np.hstack(matches)), ["anchor", "band", "id", "score"])


def _score_bounds(score: Column, settings: MiningSettings) -> Column:
    """Return the inclusive integer bounds of the configured percentage range of ``score``, using exact arithmetic."""

    def floor_percentage(percent: int) -> Column:
        scaled_score = score.cast("decimal(19,0)") * percent
        return ((scaled_score - F.pmod(scaled_score, F.lit(100))) / 100).cast("long")

    low = -floor_percentage(-settings.lowest_percent)
    high = floor_percentage(settings.highest_percent)
    return F.struct(low.alias("low"), high.alias("high"))


def _to_bit_planes(packed: pa.ChunkedArray, layout: BitPlanes) -> np.ndarray:
    return flatten_bytes(packed.combine_chunks())[0].reshape(
        -1, layout.bits, layout.groups
    )


def _quantize(
    batches: Iterator[pa.RecordBatch], layout: BitPlanes, scale: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["embedding"].value_lengths().to_numpy()
        vectors = np.zeros((len(batch), GROUP_SIZE * layout.groups), np.int64)
        vectors[run_indices(sizes), offsets_within_runs(sizes)] = np.floor(
            scale * batch["embedding"].flatten().to_numpy()
        )
        planes = pa.array(
            [vector.tobytes() for vector in layout.pack(vectors)], pa.binary()
        )
        yield batch.drop_columns("embedding").append_column("planes", planes)
