"""Joint training of tree ensembles for many models, using shared passes over the data.

MLlib runs a Spark job per level of every tree in every fit, and hyperparameter search on a large book needs thousands
of fits. Here a single job adds a level to all of them. Rows are hash-partitioned into blocks and binned once. Each pass
computes histograms per block, shuffles them by tree, and collects only the selected splits. Random sampling depends on
the seed and the block, so results are independent of the cluster. The samples differ from MLlib's.

At deep levels the histograms are larger than the data. If a model's blocks fit in a single task, its trees are
therefore distributed across tasks instead and grown to full depth in one job. Both strategies produce identical trees.
"""

import logging
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, SparkContext, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgercast.ml import histograms, vectors
from ledgercast.ml.fitting import ModelRows, Sample, build_model_metadata
from ledgercast.ml.histograms import Growth
from ledgercast.ml.trees import Ensemble, Tree
from ledgercast.ml.windows import TUNE
from ledgercast.sources.folders import ensure_checkpoint_dir

log = logging.getLogger(__name__)

JOINT_ROWS_SETTING = "spark.ledgercast.jointFitRows"
_JOINT_ROWS = 50_000

# Bin edges come from a model's first block, so it must hold all the model's rows or roughly MLlib's minimum sample.
_BLOCK_ROWS = 20_000
_BLOCKS_PER_TASK = 8

# Fixed overhead of growing one tree level, expressed as an equivalent row count.
_LEVEL_WISE_ROW_THRESHOLD = 5_000

# Node budget per batch of fits, and the minimum charged per tree. Trees use little of it, but each has fixed overhead.
_WAVE_NODES, _LEAST_NODES = 2**27, 2**10

# Each pass re-evaluates a fit's earlier boosting rounds. After this many, their predictions are stored with the rows.
_ROUNDS_WALKED = 12

_PICKLED_SCHEMA = "key long, value binary"

Item = TypeVar("Item")


@dataclass(frozen=True)
class Part:
    """The rows of a sample, optionally restricted to the given ``folds``."""

    model_id: int
    stage: str
    size: int
    folds: tuple[int, ...]
    stored: DataFrame = field(repr=False, compare=False)

    @classmethod
    def of(
        cls, sample: Sample, folds: Sequence[int] = (), num_folds: int = 1
    ) -> "Part":
        size = sample.size * (len(folds) or 1) // num_folds
        return cls(sample.model_id, sample.stage, size, tuple(folds), sample.stored)

    @property
    def blocks(self) -> int:
        return max(math.ceil(self.size / _BLOCK_ROWS), 1)


Fit = tuple[Part, Growth]

# The ensembles to apply to each part. All ensembles for a given part were trained on the same rows.
EnsemblesByPart = Mapping[Part, Sequence[Ensemble]]


def should_fit_jointly(spark: SparkSession, models: Iterable[ModelRows]) -> bool:
    """Return whether the models' combined training row count exceeds the threshold for joint fitting."""
    row_counts = {model.no_rows.model_id: model.sample(TUNE).size for model in models}
    return sum(row_counts.values()) > int(
        spark.conf.get(JOINT_ROWS_SETTING, str(_JOINT_ROWS))
    )


def fit_ensembles(
    requests: Iterable[tuple[Item, Sequence[Fit]]],
) -> Iterator[list[tuple[Item, list[Ensemble]]]]:
    """Yield each item's fitted ensembles, in batches to bound memory use. Fits must be all forests or all boosted."""
    batches, capacity = [], 0
    for item, fits in requests:
        num_nodes = sum(
            growth.trees * max(2 * min(2**growth.max_depth, part.size), _LEAST_NODES)
            for part, growth in fits
        )
        if num_nodes > capacity:
            batches.append([])
            capacity = _WAVE_NODES
        batches[-1].append((item, fits))
        capacity -= num_nodes
    for batch in batches:
        ensembles = iter(_fit_batch([fit for _, fits in batch for fit in fits]))
        yield [(item, [next(ensembles) for _ in fits]) for item, fits in batch]


def sums_by_round(
    applied: EnsemblesByPart,
) -> dict[tuple[Part, Ensemble], list[list[float]]]:
    """Sum the predictions and the absolute errors after each round, per part and boosted ensemble."""
    sums = {}
    for part, metrics in _sum_block_metrics(applied, histograms.sum_rounds).items():
        end_offsets = np.cumsum([len(ensemble.trees) for ensemble in applied[part]])
        for ensemble, round_sums in zip(
            applied[part], np.split(metrics.reshape(-1, 2), end_offsets)
        ):
            sums[part, ensemble] = round_sums.T.tolist()
    return sums


def count_joint_errors(applied: EnsemblesByPart) -> dict[Part, tuple[int, np.ndarray]]:
    """Return each part's row count and, for every pair of its forests, the number of rows both misclassify."""
    counts_by_part = {
        part: metrics.astype(int)
        for part, metrics in _sum_block_metrics(
            applied, histograms.count_misses
        ).items()
    }
    return {
        part: (int(counts[0]), counts[1:].reshape(len(applied[part]), -1))
        for part, counts in counts_by_part.items()
    }


@contextmanager
def estimates(applied: EnsemblesByPart, kept: Sequence[str]) -> Iterator[DataFrame]:
    """Yield a DataFrame of the ``kept`` columns with each ensemble's ``estimate`` and label ``position``.

    The DataFrame is only valid inside the ``with`` block.
    """
    parts = list(applied)
    schema = (
        StructType(list(parts[0].stored.select(*kept).schema))
        .add("position", "long")
        .add("estimate", "double")
    )
    with _broadcast_ensembles(applied) as ensembles_bc:
        yield _map_blocks(
            parts,
            kept,
            partial(histograms.predict, applied=ensembles_bc, kept=list(kept)),
            schema,
        )


def _fit_batch(fits: Sequence[Fit]) -> list[Ensemble]:
    fit_fns = [
        _fit_tree_wise if part.blocks <= _BLOCKS_PER_TASK else _fit_level_wise
        for part, _ in fits
    ]
    results = {
        fn: iter(fn([fit for fit, fit_fn in zip(fits, fit_fns) if fit_fn is fn]))
        for fn in dict.fromkeys(fit_fns)
    }
    ensembles = [next(results[fn]) for fn in fit_fns]
    log.info(
        "grew %d nodes",
        sum(len(tree.splits) for ensemble in ensembles for tree in ensemble.trees),
    )
    return ensembles


def _index_parts(fits: Sequence[Fit]) -> tuple[list[Part], list[int], list[Growth]]:
    """Return the distinct parts by descending block size, plus each fit's part index and growth parameters."""
    parts = sorted(
        dict.fromkeys(part for part, _ in fits),
        key=lambda part: -part.size / part.blocks,
    )
    index_by_part = {part: index for index, part in enumerate(parts)}
    return (
        parts,
        [index_by_part[part] for part, _ in fits],
        [growth for _, growth in fits],
    )


def _fit_tree_wise(fits: Sequence[Fit]) -> list[Ensemble]:
    parts, part_ids, growths = _index_parts(fits)
    edges, blocks = _build_binned_blocks(parts, growths[0])
    log.info(
        "growing %d ensembles on %d rows, tree by tree",
        len(fits),
        sum(part.size for part in parts),
    )
    num_tasks = max(4 * blocks.context.defaultParallelism, blocks.getNumPartitions())
    assignments = _assign_trees_to_tasks(fits, part_ids, num_tasks)
    keys_by_part = defaultdict(list)
    for task_id, part_id in assignments:
        keys_by_part[part_id].append((task_id, part_id))
    task_blocks = blocks.flatMap(
        lambda block: [(key, block) for key in keys_by_part[block[0]]]
    ).groupByKey(num_tasks, itemgetter(0))
    trees = task_blocks.flatMap(
        partial(histograms.grow_through, growths=growths, shares=assignments)
    )
    try:
        # Compute all partitions in parallel, then fetch them one at a time to stay below spark.driver.maxResultSize.
        trees.persist(StorageLevel.MEMORY_AND_DISK).count()
        nodes = dict(trees.toLocalIterator(prefetchPartitions=True))
    finally:
        trees.unpersist()
        blocks.unpersist()
    return [
        Ensemble(
            growth,
            edges[part_id],
            [
                Tree(growth, tree_id, *nodes[fit_id, tree_id])
                for tree_id in range(growth.trees)
            ],
        )
        for fit_id, (growth, part_id) in enumerate(zip(growths, part_ids))
    ]


def _assign_trees_to_tasks(
    fits: Sequence[Fit], part_ids: Sequence[int], num_tasks: int
) -> dict[tuple[int, int], list[tuple]]:
    """Map each (task, part) to its fits and trees, balancing load while keeping a fit's boosting rounds together."""
    work_units = []
    for fit_id, (part, growth) in sorted(
        enumerate(fits), key=lambda pair: part_ids[pair[0]]
    ):
        step = 1 if growth.is_forest else growth.trees
        cost = (part.size + _LEVEL_WISE_ROW_THRESHOLD) * (growth.max_depth + 1) * step
        work_units += [
            (cost, fit_id, range(start, start + step))
            for start in range(0, growth.trees, step)
        ]
    assignments = defaultdict(list)
    cumulative_costs = [0, *accumulate(cost for cost, *_ in work_units)]
    for prior_cost, (_, fit_id, tree_ids) in zip(cumulative_costs, work_units):
        assignments[
            prior_cost * num_tasks // cumulative_costs[-1], part_ids[fit_id]
        ].append((fit_id, tree_ids))
    return dict(assignments)


def _fit_level_wise(fits: Sequence[Fit]) -> list[Ensemble]:
    parts, part_ids, growths = _index_parts(fits)
    trees_by_fit = [
        [
            Tree(growth, tree_id)
            for tree_id in range(growth.trees if growth.is_forest else 1)
        ]
        for growth in growths
    ]
    active = [
        (fit_id, tree) for fit_id, trees in enumerate(trees_by_fit) for tree in trees
    ]
    (edges, blocks), unapplied_rounds = _build_binned_blocks(
        parts, growths[0]
    ), defaultdict(list)
    log.info(
        "growing %d ensembles on %d rows", len(fits), sum(part.size for part in parts)
    )
    try:
        while active:
            if any(
                len(unapplied_rounds[fit_id]) >= _ROUNDS_WALKED for fit_id, _ in active
            ):
                finished = defaultdict(dict)
                for fit_id, _ in active:
                    finished[part_ids[fit_id]][fit_id] = unapplied_rounds.pop(
                        fit_id, []
                    )
                ensure_checkpoint_dir(parts[0].stored.sparkSession)
                blocks = _apply_finished_trees(blocks, finished)
            state = defaultdict(dict)
            for fit_id, tree in active:
                state[part_ids[fit_id]].setdefault(
                    fit_id, (unapplied_rounds[fit_id], [])
                )[1].append((tree.number, tree.splits))
            best_splits, prev_active, active = (
                _find_level_splits(blocks, growths, dict(state)),
                active,
                [],
            )
            for fit_id, tree in prev_active:
                if tree.deepen(*best_splits[fit_id, tree.number]):
                    active.append((fit_id, tree))
                elif len(trees_by_fit[fit_id]) < tree.growth.trees:
                    unapplied_rounds[fit_id].append((tree.splits, tree.values))
                    trees_by_fit[fit_id].append(Tree(tree.growth, tree.number + 1))
                    active.append((fit_id, trees_by_fit[fit_id][-1]))
    finally:
        blocks.unpersist()
    return [
        Ensemble(growth, edges[part_id], trees)
        for growth, part_id, trees in zip(growths, part_ids, trees_by_fit)
    ]


def _find_level_splits(blocks: RDD, growths: Sequence[Growth], state: dict) -> dict:
    """Find the splits for all open nodes in a single pass, keyed by fit and tree."""
    with _scoped_broadcast(blocks.context, state) as state_bc:
        block_histograms = blocks.flatMap(
            partial(histograms.tally, growths=growths, growing=state_bc)
        )
        histograms_by_tree = block_histograms.groupByKey(
            math.ceil(blocks.getNumPartitions() / 2)
        )
        return histograms_by_tree.map(
            partial(histograms.choose, growths=growths)
        ).collectAsMap()


def _build_binned_blocks(
    parts: Sequence[Part], growth: Growth
) -> tuple[dict[int, list[np.ndarray]], RDD]:
    """Return each part's bin edges and a cached RDD of all binned blocks, partitioned round-robin."""
    stored = parts[0].stored
    block_offsets = [0, *accumulate(part.blocks for part in parts)]
    context = stored.sparkSession.sparkContext
    scales_df = _map_blocks(
        parts,
        [],
        partial(histograms.find_edges, max_bins=growth.max_bins),
        _PICKLED_SCHEMA,
        first_only=True,
    )
    scales = {part_id: pickle.loads(scale) for part_id, scale in scales_df.collect()}
    pack = partial(
        histograms.pack,
        scales=context.broadcast(scales),
        firsts=block_offsets,
        merge=growth.is_forest,
    )
    packed_rdd = _map_blocks(
        parts, [_labels_column(stored), "checksum"], pack, _PICKLED_SCHEMA
    ).rdd
    blocks = (
        packed_rdd.partitionBy(_num_tasks(context, block_offsets[-1]), int)
        .values()
        .map(pickle.loads)
    )
    return {part_id: edges for part_id, (edges, _) in scales.items()}, blocks.persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _apply_finished_trees(blocks: RDD, finished: dict) -> RDD:
    updated_blocks = blocks.map(partial(histograms.settle, finished=finished)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    updated_blocks.checkpoint()
    updated_blocks.count()
    blocks.unpersist()
    return updated_blocks


def _sum_block_metrics(
    applied: EnsemblesByPart, metric_fn: Callable[..., np.ndarray]
) -> dict[Part, np.ndarray]:
    """Evaluate each part's ensembles on its blocks with ``metric_fn`` and sum the metrics per part."""
    parts = list(applied)
    with _broadcast_ensembles(applied) as ensembles_bc:

        def evaluate_block(part_id: int, _: int, block: pa.Table) -> pa.Table:
            metrics = metric_fn(block, *ensembles_bc.value[part_id])
            return pa.table(
                {
                    "owner": np.full(len(metrics), part_id),
                    "position": np.arange(len(metrics)),
                    "figure": metrics,
                }
            )

        metrics_df = _map_blocks(
            parts,
            [_labels_column(parts[0].stored)],
            evaluate_block,
            "owner long, position long, figure double",
        )
        sums = (
            metrics_df.groupBy("owner", "position")
            .agg(F.sum("figure"))
            .toArrow()
            .sort_by("position")
        )
    part_ids, _, totals = (column.to_numpy() for column in sums.columns)
    return {part: totals[part_ids == part_id] for part_id, part in enumerate(parts)}


def _map_blocks(
    parts: Sequence[Part],
    columns: Sequence[Column | str],
    block_fn: Callable[[int, int, pa.Table], pa.Table],
    schema: StructType | str,
    first_only: bool = False,
) -> DataFrame:
    """Call ``block_fn`` on each block with its part index, block index and a table of its features and ``columns``."""
    stored = parts[0].stored
    spark = stored.sparkSession
    types = {
        "part": "int",
        "model_id": "long",
        "sample": "string",
        "blocks": "int",
        "folds": "array<long>",
    }
    records = (
        (part_id, part.model_id, part.stage, part.blocks, list(part.folds))
        for part_id, part in enumerate(parts)
    )
    parts_df = build_model_metadata(
        spark, (dict(zip(types, record)) for record in records), types
    )
    model_ids = {part.model_id for part in parts}
    stages = {part.stage for part in parts}
    df = (
        stored.filter(
            F.col("model_id").isin(*model_ids) & F.col("sample").isin(*stages)
        )
        .join(F.broadcast(parts_df), ["model_id", "sample"])
        .withColumn("block", F.pmod("row_hash", "blocks"))
    )
    if any(part.folds for part in parts):
        df = df.filter("size(folds) = 0 OR array_contains(folds, fold)")
    if first_only:
        df = df.filter("block = 0")

    def process_block(block: pa.Table) -> pa.Table:
        return block_fn(block["part"][0].as_py(), block["block"][0].as_py(), block)

    num_tasks = _num_tasks(
        spark.sparkContext, sum(1 if first_only else part.blocks for part in parts)
    )
    df = df.select(
        "part", "block", vectors.features_for_arrow(df).alias("features"), *columns
    )
    return (
        df.repartition(num_tasks, "part", "block")
        .groupBy("part", "block")
        .applyInArrow(process_block, schema)
    )


def _num_tasks(context: SparkContext, num_blocks: int) -> int:
    """Return a task count that is a multiple of two per core, to limit stragglers, capped at ``num_blocks``."""
    step = 2 * context.defaultParallelism
    return min(step * math.ceil(num_blocks / _BLOCKS_PER_TASK / step), num_blocks)


def _labels_column(stored: DataFrame) -> Column:
    return (
        (F.array("label") if "label" in stored.columns else F.col("labels"))
        .cast("array<double>")
        .alias("labels")
    )


def _broadcast_ensembles(applied: EnsemblesByPart) -> AbstractContextManager[Broadcast]:
    def to_payload(ensemble: Ensemble) -> tuple[int, histograms.Trees]:
        return ensemble.growth.label, [
            (tree.splits, tree.values) for tree in ensemble.trees
        ]

    context = next(iter(applied)).stored.sparkSession.sparkContext
    return _scoped_broadcast(
        context,
        [
            (ensembles[0].edges, list(map(to_payload, ensembles)))
            for ensembles in applied.values()
        ],
    )


@contextmanager
def _scoped_broadcast(context: SparkContext, value: Any) -> Iterator[Broadcast]:
    broadcast = context.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()
