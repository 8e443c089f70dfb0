"""Repair chat transcripts so that user and assistant turns alternate after an optional system prompt.

The search does not use the texts. Rows are reduced to role and fault, range-partitioned, sorted and split into
segments (the ``stretch`` column), so a very long conversation is spread across tasks. Each segment computes its
minimum-cost paths between states of the role automaton. A scan over these small summaries selects one path per
segment, from which each segment then reconstructs its edits.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgercast.llm import role_edits
from ledgercast.llm.arrays import (
    flatten_bytes,
    limit_batch_bytes,
    offsets_within_runs,
    run_indices,
)
from ledgercast.llm.role_edits import (
    AFTER_ASSISTANT,
    AFTER_USER,
    INSERT_COST,
    FORCE_DELETE,
    SegmentPath,
)
from ledgercast.operators.joins import join_null_safe
from ledgercast.sources.folders import materialize

FAULTS = ("blank", "duplicate", "truncated")

_ROW_KEY = ("conv_id", "turn", "role", "text_key")
_WHITESPACE = " \t\n\v\f\r"
_EDIT_COSTS = {
    "K": 0,
    "R": role_edits.REROLE_COST,
    "D": role_edits.DELETE_COST,
    "I": INSERT_COST,
}
_PATH_SEGMENT_TYPE = pa.struct(
    {
        **dict.fromkeys(
            ("stretch", "entry", "exit", "cost", "first_position"), pa.int64()
        ),
        "closing": pa.string(),
    }
)


def repair_conversations(turns: DataFrame, stretch_rows: int = 8192) -> "Repairs":
    """Find the minimum-cost repair of each conversation in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row gets the first fault that applies: *blank* (only ASCII whitespace), *duplicate* (same role and text as an
    earlier row) or *truncated* (does not end in ``.``, ``!`` or ``?``). Keeping a row is free, changing it to the
    expected role costs 2, inserting an empty turn 2 and deleting a row 3. Blank and duplicate rows must be deleted,
    and retaining a truncated row adds 1. The resulting role initials must match ``(s?(ua)+)?``. Ties are broken by
    choosing the edit script (``audit``) that sorts first in ASCII order.

    A null role or text is treated as a single space, and a null ``conv_id`` is a valid conversation key. Rows are
    ordered by turn (nulls first), then by role, text prefix and a digest of the full text. Repeated rows count as
    duplicates. Texts and conversations may be of any length. Extra columns are ignored regardless of their names,
    and empty input returns no rows. ``stretch_rows`` caps segment size to bound task memory and does not affect
    the results.
    """
    rows = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        *(f"coalesce(string({name}), ' ') AS {name}" for name in ("role", "text")),
    ).withColumn(
        "text_key", F.expr("concat(rpad(binary(text), 8, x'00'), unhex(md5(text)))")
    )
    metadata = (
        _deduplicate_turns(rows)
        .repartitionByRange(*_ROW_KEY)
        .sortWithinPartitions(*_ROW_KEY)
    )
    metadata = metadata.select("conv_id", F.struct(*metadata.columns[1:]).alias("row"))
    id_type, row_type = (sql_type for _, sql_type in metadata.dtypes)
    schema = f"conv_id {id_type}, rows array<{row_type}>, crossings binary"
    segments = metadata.mapInArrow(
        partial(_split_into_segments, stretch_rows=stretch_rows), schema
    )
    segments = materialize(
        segments.withColumn("stretch", F.monotonically_increasing_id()), "stretches"
    )

    sorted_segments = F.sort_array(F.collect_list(F.struct("stretch", "crossings")))
    best_path_udf = F.arrow_udf(
        _find_min_cost_paths, from_arrow_type(pa.list_(_PATH_SEGMENT_TYPE))
    )
    segment_paths = (
        segments.groupBy("conv_id")
        .agg(sorted_segments.alias("all"))
        .select(F.inline(best_path_udf("all")))
    )
    edit_script = F.concat(
        F.arrow_udf(_build_edit_scripts, "string")("symbol", "copies", "entry", "exit"),
        "closing",
    )
    last_state = F.when(F.col("closing") == "", F.col("exit")).otherwise(
        AFTER_ASSISTANT
    )
    segment_repairs = segment_paths.join(
        segments.select("stretch", "rows.symbol", "rows.copies"), "stretch"
    ).select(
        "stretch",
        "cost",
        "first_position",
        edit_script.alias("audit"),
        last_state.alias("last_state"),
    )
    return Repairs(rows, segments, materialize(segment_repairs, "repairs"))


@dataclass(frozen=True)
class Repairs:
    """Result of ``repair_conversations``, providing the report and the repaired turns."""

    rows: DataFrame
    stretches: DataFrame
    choices: DataFrame

    def report(self) -> DataFrame:
        """Return ``gaps``, fault counts, ``illegal``, and the repair's ``cost`` and ``audit`` for each ``conv_id``.

        ``gaps`` counts missing turn numbers between the first and last turn. ``illegal`` counts adjacent pairs whose
        role initials are not ``su``, ``ua`` or ``au``. ``audit`` is the edit script: each edit's initial, in order.
        """
        window = Window.partitionBy("conv_id").orderBy("stretch")
        turns = F.array_distinct(F.array_compact("rows.turn"))
        initials = F.array_join("rows.initial", "")
        segment_stats = self.stretches.select(
            "conv_id",
            "stretch",
            F.array_min(turns).alias("first_turn"),
            F.array_max(turns).alias("last_turn"),
            F.size(turns).alias("turns"),
            initials.alias("initials"),
            _sum_over_rows("copies").alias("size"),
            _sum_over_rows("copies * int(row.fault <=> 'blank')").alias("blank"),
            _sum_over_rows("copies - int(row.symbol != '-')").alias("must_go"),
            F.expr("size(filter(rows, row -> row.fault = 'truncated')) AS truncated"),
        )
        initials_with_previous = F.concat_ws(
            "", F.right(F.lag("initials").over(window), F.lit(1)), "initials"
        )
        boundary_columns = {
            "legal": F.regexp_count(initials_with_previous, F.lit("[sa](?=u)|u(?=a)")),
            "goes_on": F.lag("last_turn").over(window) == F.col("first_turn"),
        }
        return (
            segment_stats.join(self.choices, "stretch")
            .withColumns(boundary_columns)
            .groupBy("conv_id")
            .agg(
                F.expr(
                    "coalesce(max(last_turn) - min(first_turn) + 1 - sum(turns) + count_if(goes_on), 0) AS gaps"
                ),
                F.expr("sum(blank) AS blank"),
                F.expr("sum(must_go - blank) AS duplicate"),
                F.expr("sum(truncated) AS truncated"),
                F.expr("sum(size - legal) - 1 AS illegal"),
                F.expr("sum(cost) AS cost"),
                F.expr(
                    "array_join(sort_array(collect_list(struct(stretch, audit))).audit, '') AS audit"
                ),
            )
        )

    def edits(self) -> DataFrame:
        """Return one row per edit, showing what changed and why. No text is read or shuffled.

        ``step`` numbers each ``conv_id``'s edits from 0, and their ``cost`` sums to the report's. ``turn``, ``role``
        and ``fault`` describe the row before the ``edit`` and are null for inserts. Unlike the report's single
        ``audit`` string, the edits of a very long conversation are spread across tasks.
        """
        segments = self.stretches.drop("crossings").join(
            self.choices.select("stretch", "audit"), "stretch"
        )
        edit_counts = segments.select(
            "conv_id", "stretch", F.length("audit").alias("size")
        )
        step_offset = F.sum("size").over(
            Window.partitionBy("conv_id").orderBy("stretch")
        ) - F.col("size")
        with_offsets = segments.join(
            edit_counts.select("stretch", step_offset.alias("first_step")), "stretch"
        )
        columns = (
            "step long, edit string, turn long, role string, fault string, copy long"
        )
        exploded = with_offsets.mapInArrow(
            _explode_edits, f"conv_id {dict(self.rows.dtypes)['conv_id']}, {columns}"
        )
        fault = F.expr("if(copy > 0 AND NOT fault <=> 'blank', 'duplicate', fault)")
        base_cost = F.create_map(*map(F.lit, chain(*_EDIT_COSTS.items())))[
            F.col("edit")
        ]
        penalty = (
            F.expr("bigint(fault <=> 'truncated' AND edit != 'D')")
            * role_edits.TRUNCATED_COST
        )
        return (
            exploded.withColumn("fault", fault)
            .withColumn("cost", base_cost + penalty)
            .drop("copy")
        )

    def turns(self, together: bool = False) -> DataFrame:
        """Return the repaired turns: ``conv_id``, zero-based ``position``, ``role``, ``text``, ``edit`` and ``turn``.

        ``turn`` is the original turn number, or null for inserted rows. Texts are shuffled once and distributed
        evenly. With ``together``, that shuffle instead places each conversation in one partition, sorted by position.
        """
        id_type = dict(self.rows.dtypes)["conv_id"]
        edit_type = "struct<position: long, edit: string, role: string>"
        schema = f"conv_id {id_type}, turn long, role string, text_key binary, inserted_at long, placed {edit_type}"
        edits = (
            self.stretches.drop("crossings")
            .join(self.choices, "stretch")
            .mapInArrow(_assign_turn_positions, schema)
        )
        combined = edits.unionByName(self.rows, allowMissingColumns=True)
        repaired = (
            (combined.repartition("conv_id") if together else combined)
            .groupBy(*_ROW_KEY, "inserted_at")
            .agg(
                F.max("placed").alias("placed"),
                F.coalesce(F.max("text"), F.lit("")).alias("text"),
            )
            .where("placed IS NOT NULL")
            .withColumn("role", F.expr("if(placed.edit = 'K', role, placed.role)"))
            .select("conv_id", "placed.position", "role", "text", "placed.edit", "turn")
        )
        return (
            repaired.sortWithinPartitions("conv_id", "position")
            if together
            else repaired
        )

    def digests(self) -> DataFrame:
        """Compute ``repaired_sha256`` over the ``role:text`` lines of each ``conv_id`` with turns remaining.

        SHA-256 cannot be parallelized, so each conversation is streamed through a single task, one batch at a time.
        """
        limit_batch_bytes(self.rows.sparkSession)
        lines = self.turns(together=True).selectExpr(
            "conv_id", "binary(concat(role, ':', text)) AS line"
        )
        return lines.mapInArrow(
            _digest_lines, f"conv_id {lines.dtypes[0][1]}, repaired_sha256 string"
        )


def _deduplicate_turns(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and drop text, adding ``copies`` and the first copy's ``fault``, ``initial`` and ``symbol``."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    distinct = rows.groupBy(*_ROW_KEY, last_char.alias("ending")).agg(
        F.count("*").alias("copies")
    )
    distinct = materialize(distinct, "distinct-turns")
    min_turn = F.min(F.struct("turn"))["turn"].alias("turn")
    first_occurrences = distinct.groupBy("conv_id", "role", "text_key").agg(
        min_turn, F.lit(True).alias("is_first")
    )
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("is_first").isNull(), "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated")
    )
    initial = F.expr("if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x')")
    symbol = (
        F.when(fault.isNull(), initial)
        .when(fault == "truncated", F.upper(initial))
        .otherwise(FORCE_DELETE)
    )
    metadata_columns = (
        fault.alias("fault"),
        initial.alias("initial"),
        symbol.alias("symbol"),
    )
    return join_null_safe(distinct, first_occurrences, _ROW_KEY).select(
        *_ROW_KEY, "copies", *metadata_columns
    )


def _sum_over_rows(term: str) -> Column:
    return F.expr(f"aggregate(rows, 0L, (so_far, row) -> so_far + row.{term})")


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], stretch_rows: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch.slice(i, stretch_rows)
        for batch in batches
        for i in range(0, len(batch), stretch_rows)
    ):
        encode_paths = cache(
            lambda runs: np.array(role_edits.crossings(runs), np.int64).tobytes()
        )
        bounds = list(
            accumulate(
                (len(list(rows)) for _, rows in groupby(chunk["conv_id"].to_pylist())),
                initial=0,
            )
        )
        symbols, copies = (
            pa.ListArray.from_arrays(bounds, chunk["row"].field(name))
            for name in ("symbol", "copies")
        )
        yield pa.record_batch(
            {
                "conv_id": chunk["conv_id"].take(bounds[:-1]),
                "rows": pa.ListArray.from_arrays(bounds, chunk["row"]),
                "crossings": list(map(encode_paths, _runs(symbols, copies))),
            }
        )


def _runs(symbols: pa.ListArray, copies: pa.ListArray) -> Iterator[role_edits.Runs]:
    return (
        role_edits.run_length_encode(zip(*rows))
        for rows in zip(symbols.to_pylist(), copies.to_pylist())
    )


def _find_min_cost_paths(conversations: pa.Array) -> pa.Array:
    def select_segment_paths(segments: list[dict]) -> list[tuple]:
        tables = (
            np.frombuffer(segment["crossings"], np.int64).reshape(-1, 4).tolist()
            for segment in segments
        )
        best_path, final_inserts = role_edits.find_best_path(
            [list(map(SegmentPath._make, table)) for table in tables]
        )
        positions = accumulate((path.turns for path in best_path), initial=0)
        trailing_inserts = [""] * (len(best_path) - 1) + [final_inserts]
        return [
            (
                segment["stretch"],
                path.entry,
                path.exit,
                path.cost + INSERT_COST * len(inserts),
                position,
                inserts,
            )
            for segment, path, position, inserts in zip(
                segments, best_path, positions, trailing_inserts
            )
        ]

    return pa.array(
        map(select_segment_paths, conversations.to_pylist()),
        pa.list_(_PATH_SEGMENT_TYPE),
    )


def _build_edit_scripts(
    symbols: pa.Array, copies: pa.Array, entries: pa.Array, exits: pa.Array
) -> pa.Array:
    edit_scripts = map(
        cache(role_edits.audit_of),
        _runs(symbols, copies),
        entries.to_pylist(),
        exits.to_pylist(),
    )
    return pa.array(edit_scripts, pa.string())


def _explode_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode edit scripts into one row per edit, with the deduplicated source row and its ``copy`` index."""
    for batch in batches:
        rows, (opcodes, sizes) = batch["rows"].flatten(), flatten_bytes(batch["audit"])
        copies, inserted, segment_idx = (
            rows.field("copies").to_numpy(),
            opcodes == ord("I"),
            run_indices(sizes),
        )
        row_idx, copy_idx = np.zeros((2, len(opcodes)), np.int64)
        row_idx[~inserted], copy_idx[~inserted] = run_indices(
            copies
        ), offsets_within_runs(copies)
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"].take(segment_idx),
                "step": batch["first_step"].to_numpy()[segment_idx]
                + offsets_within_runs(sizes),
                "edit": opcodes.view("S1").astype(str),
                **{
                    name: rows.field(name).take(pa.array(row_idx, mask=inserted))
                    for name in ("turn", "role", "fault")
                },
                "copy": copy_idx,
            }
        )


def _assign_turn_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per non-delete edit, with its source row key, output position and expected role."""
    for batch in batches:
        rows, (opcodes, sizes) = batch["rows"].flatten(), flatten_bytes(batch["audit"])
        row_idx = np.zeros(len(opcodes), np.int64)
        row_idx[opcodes != ord("I")] = run_indices(rows.field("copies").to_numpy())
        retained = opcodes != ord("D")
        segment_idx = run_indices(sizes)[retained]
        inserted = opcodes[retained] == ord("I")
        turn_counts = np.bincount(segment_idx, minlength=len(batch))
        offsets = offsets_within_runs(turn_counts)
        source_rows = rows.take(pa.array(row_idx[retained], mask=inserted))
        positions = batch["first_position"].to_numpy()[segment_idx] + offsets
        # Derive roles by alternating backwards from each segment's final state.
        is_user = (batch["last_state"].to_numpy() == AFTER_USER)[segment_idx] == (
            turn_counts[segment_idx] - offsets
        ) % 2
        edit_fields = [
            positions,
            opcodes[retained].view("S1").astype(str),
            np.where(is_user, "user", "assistant"),
        ]
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"].take(segment_idx),
                **dict(zip(_ROW_KEY[1:], source_rows.flatten())),
                "inserted_at": pa.array(positions, mask=~inserted),
                "placed": pa.StructArray.from_arrays(
                    edit_fields, ["position", "edit", "role"]
                ),
            }
        )


def _digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digests = {}

    def flush_digests(conversations: list, id_type: pa.DataType) -> pa.RecordBatch:
        hex_digests = pa.array(
            [digests.pop(conv_id).hexdigest() for conv_id in conversations], pa.string()
        )
        return pa.record_batch(
            {
                "conv_id": pa.array(conversations, id_type),
                "repaired_sha256": hex_digests,
            }
        )

    for batch in batches:
        for conv_id, line in zip(
            batch["conv_id"].to_pylist(), batch["line"].to_pylist()
        ):
            if conv_id in digests:
                digests[conv_id].update(b"\n" + line)
            else:
                digests[conv_id] = hashlib.sha256(line)
        yield flush_digests(list(digests)[:-1], batch["conv_id"].type)
    if digests:
        yield flush_digests(list(digests), batch["conv_id"].type)
