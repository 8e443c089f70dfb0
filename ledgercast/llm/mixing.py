"""Interleave sources by target weight with Pfair scheduling, using only built-in Spark functions.

A source with weight w out of a total W is split into blocks. Block k (zero-based) is released at slot
floor(k W / w) and is due before slot ceil((k + 1) W / w). Each slot is assigned to the released block with the
earliest deadline. After any t slots, each source's block count differs from t w / W by less than one
(Baruah et al., 1996).

With integer weights the schedule repeats every W slots. Only one cycle is computed, truncated if the mixture is
shorter, and each document's position is derived from it arithmetically.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.operators.joins import join_lookup, join_null_safe
from ledgercast.sources.folders import materialize

# Weights of at least this size have a rounding error of at most 2.5%.
MIN_WEIGHT = 20
# The next two settings only control how work is distributed and never affect results.
BROADCAST_ROWS = 50_000
TASK_BITS = 15
RANK_BUCKET_BITS = 12
SCHEDULE_COLUMNS = (
    "target_share",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
)


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, resolution: int = 2000
) -> DataFrame:
    """Return an integer ``weight`` per ``source``, proportional to its document count raised to ``exponent``.

    Weights sum to about ``resolution``, scaled up if needed so that the smallest reaches ``MIN_WEIGHT`` and
    rounding preserves their proportions. Null is treated as a regular source.
    """
    sizes = materialize(
        docs.groupBy("source").agg(F.pow(F.count("*"), exponent).alias("size")),
        "sources",
    )
    total_size, min_size = (
        size or 1.0 for size in sizes.agg(F.sum("size"), F.min("size")).first()
    )
    weight = F.round(
        F.col("size") / total_size * max(resolution, MIN_WEIGHT * total_size / min_size)
    ).cast("long")
    return sizes.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int] | DataFrame,
    block_size: int = 8,
    total_blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign documents to positions in a mixture of ``total_blocks`` blocks, by default the size of the input.

    A block holds ``block_size`` documents from one ``source``, ordered by a hash of ``doc_id`` and ``seed``. An
    exhausted source restarts, so a document gets one row for each ``epoch`` in which it is used. Each row has the
    source's ``target_share``, its ``block`` with ``release``, ``deadline`` and ``slot``, and its zero-based,
    contiguous ``position`` in the mixture. These overwrite any input columns with the same names.

    No document is dropped: one that is unused, or whose source has no weight, gets a single row with null
    position columns. Null is treated as a regular source, and weights for sources without documents are ignored.
    Rows with duplicate or null IDs are ranked consecutively. Text is passed through unchanged, and empty input
    returns no rows.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    if not isinstance(weights, DataFrame):
        entries = [
            F.struct(F.lit(source).cast("string"), F.lit(weight))
            for source, weight in weights.items()
        ]
        weights = (
            docs.sparkSession.range(1)
            .select(F.inline(F.array(*entries)))
            .toDF("source", "weight")
        )
    passthrough_cols = [
        docs[f"`{name}`"]
        for name in docs.columns
        if name.lower() not in SCHEDULE_COLUMNS
    ]
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    hashed_docs = docs.select(
        "source",
        sort_key.alias("draw"),
        F.shiftright(sort_key, 64 - RANK_BUCKET_BITS).alias("bucket"),
        F.struct(*passthrough_cols).alias("doc"),
    )
    bucket_counts = materialize(
        hashed_docs.groupBy("source", "bucket").count(), "source-buckets"
    )

    sources, cycle_len, n_docs = _index_sources(bucket_counts, weights)
    n_slots = ceil(n_docs / block_size) if total_blocks is None else total_blocks
    schedule = materialize(
        _schedule_cycle(sources, cycle_len, min(max(n_slots, 1), cycle_len)), "cycle"
    )
    full_cycles, remaining_slots = divmod(n_slots, cycle_len)
    remainder_counts = (
        schedule.filter(F.col("offset") < remaining_slots).groupBy("lane").count()
    )
    n_blocks = F.col("weight") * full_cycles + F.coalesce("count", F.lit(0))
    sources = (
        sources.join(remainder_counts, "lane", "left")
        .withColumn("quota", n_blocks * block_size)
        .drop("count")
    )
    # The cycle length is an upper bound on the row counts of both tables.
    if cycle_len <= BROADCAST_ROWS:
        sources = F.broadcast(sources)
        schedule = F.broadcast(schedule)

    ranked = _rank_within_source(hashed_docs, bucket_counts, sources)
    sample_ids = F.when(
        F.col("rank") < F.col("quota"),
        F.sequence("rank", F.col("quota") - 1, "documents"),
    )
    samples = ranked.withColumn("use", F.explode_outer(sample_ids)).withColumn(
        "block", F.expr(f"use div {block_size}")
    )
    samples = samples.withColumn("turn", F.expr("block % weight"))
    samples = join_lookup(samples, schedule, ["lane", "turn"], spread_nulls_by="rank")
    return samples.select("doc.*", *_build_schedule_columns(cycle_len, block_size))


def _index_sources(
    bucket_counts: DataFrame, weights: DataFrame
) -> tuple[DataFrame, int, int]:
    """Return the weighted, non-empty sources indexed by ``lane``, the cycle length and their total document count."""
    sizes = bucket_counts.groupBy("source").agg(F.sum("count").alias("documents"))
    nonzero_weights = (
        weights.groupBy("source")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )
    sources = materialize(
        join_null_safe(sizes, nonzero_weights, ["source"], "inner"), "lanes"
    )
    cycle_len, n_docs, n_invalid = sources.selectExpr(
        "sum(weight)",
        "sum(documents)",
        "count_if(weight < 0 OR weight != floor(weight))",
    ).first()
    if n_invalid:
        raise ValueError("weights must be whole numbers, none below 0")
    index = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("source")) - 1
    return (
        sources.withColumns({"lane": index, "weight": F.col("weight").cast("long")}),
        int(cycle_len or 1),
        n_docs or 0,
    )


def _schedule_cycle(sources: DataFrame, cycle_len: int, n_slots: int) -> DataFrame:
    """Assign a source (``lane``) and block index (``turn``) to each ``offset`` in a cycle's first ``n_slots``.

    Blocks are prioritised by deadline, then by source index. They are repeatedly bisected by priority, and the
    slots are divided between the halves, until each slot's ``part`` equals the priority of a single block.
    Partitions are independent, so large ones run in separate tasks.
    """
    last = f"({n_slots} * weight - 1) div {cycle_len}"
    step = 2**TASK_BITS
    blocks = sources.withColumn(
        "start", F.explode(F.expr(f"sequence(0L, {last}, {step}L)"))
    )
    blocks = blocks.withColumn(
        "turn", F.explode(F.expr(f"sequence(start, least(start + {step - 1}, {last}))"))
    )
    deadline = F.expr(f"((turn + 1) * {cycle_len} + weight - 1) div weight")
    priority = (
        F.row_number()
        .over(Window.partitionBy(F.lit(0)).orderBy(deadline, "lane"))
        .cast("long")
        - 1
    )
    release = F.expr(f"turn * {cycle_len} div weight")
    blocks = materialize(
        blocks.select(
            "lane", "turn", release.alias("release"), priority.alias("priority")
        ),
        "turns",
    )

    events = sources.sparkSession.range(n_slots).selectExpr(
        "id AS offset", "bigint(NULL) AS priority"
    )
    events = events.union(blocks.select("release", "priority")).withColumn(
        "part", F.lit(0).cast("long")
    )
    n_bits = (blocks.count() - 1).bit_length()
    for bit in reversed(range(n_bits)):
        if bit + 1 >= min(n_bits, TASK_BITS):
            events = events.withColumn("task", F.col("part")).repartition("task")
        events = _split_by_priority_bit(events, bit)
    assigned_slots = events.filter("priority IS NULL").select(
        "offset", F.col("part").alias("priority")
    )
    return assigned_slots.join(blocks, "priority").select("offset", "lane", "turn")


def _split_by_priority_bit(events: DataFrame, bit: int) -> DataFrame:
    """Split each partition's blocks on a priority ``bit`` and assign each slot (null priority) to one half.

    The higher-priority half always goes first. It yields a slot only when it has no pending blocks, which is
    when its cumulative releases minus the cumulative slots reach a new minimum.
    """
    window = Window.partitionBy("task", "part").orderBy(
        "offset", F.col("priority").asc_nulls_last()
    )
    running_window, preceding_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    bit_value = F.getbit("priority", F.lit(bit))
    events = events.withColumn(
        "balance", F.sum(F.coalesce(1 - bit_value, F.lit(-1))).over(running_window)
    )
    is_idle_slot = F.col("balance") < F.least(
        F.min("balance").over(preceding_window), F.lit(0)
    )
    partition_id = 2 * F.col("part") + F.coalesce(bit_value, is_idle_slot.cast("byte"))
    return events.select("offset", "priority", "task", partition_id.alias("part"))


def _rank_within_source(
    hashed_docs: DataFrame, bucket_counts: DataFrame, sources: DataFrame
) -> DataFrame:
    """Rank each source's rows by hash (``draw``), sorting per bucket to avoid a single-task sort of the source."""
    running_count = F.sum("count").over(Window.partitionBy("source").orderBy("bucket"))
    join_key = F.concat_ws(":", "bucket", "source")
    offsets = bucket_counts.select(
        "source",
        join_key.alias("group"),
        (running_count - F.col("count")).alias("earlier"),
    )
    offsets = join_null_safe(offsets, sources, ["source"]).drop("source")
    # The window shuffles on the same key, so a sort-merge join adds no cost, whereas a broadcast could be large.
    joined_df = hashed_docs.withColumn("group", join_key).join(
        offsets.hint("merge"), "group"
    )
    rank = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("group").orderBy("draw"))
        - 1
    )
    return joined_df.withColumn("rank", rank)


def _build_schedule_columns(cycle_len: int, block_size: int) -> list[Column]:
    slot = f"block div weight * {cycle_len} + offset"
    expressions = (
        f"coalesce(weight, 0) / {cycle_len}",
        "use div documents",
        "block",
        f"block * {cycle_len} div weight",
        f"((block + 1) * {cycle_len} + weight - 1) div weight",
        slot,
        f"({slot}) * {block_size} + use % {block_size}",
    )
    return [
        F.expr(expression).alias(name)
        for name, expression in zip(SCHEDULE_COLUMNS, expressions, strict=True)
    ]
