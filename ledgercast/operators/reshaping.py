"""Reshape between long format (one row per quarter) and wide format (quarter encoded in the column name).

Pivot as late as possible: hundreds of columns slow down query planning and disable whole-stage code
generation. Wide projections are built as SQL strings so that they reach Spark in a single call.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.periods import Quarter, WideColumn, row_period
from ledgercast.schemas import TOTAL_TYPE


def pivot_periods(
    panel: DataFrame, keys: Sequence[str], value: Column, periods: Sequence[int]
) -> DataFrame:
    """Pivot a quarterly table to one row per key, with ``value`` in a column named after each period.

    A quarter without data is a single null, even if ``value`` has several fields. Each key has one value per period,
    so partial aggregation would not help: rows are shuffled unaggregated and sorted only once.
    Keys that only have rows outside ``periods`` still appear in the output.
    """
    if not periods:
        return panel.select(*keys).distinct()
    cells = panel.select(
        *keys,
        row_period().alias("period"),
        F.when(row_period().isin(*periods), value).alias("cell"),
    )
    partitioned = cells.repartition(*keys) if keys else cells
    return (
        partitioned.groupBy(*keys).pivot("period", list(periods)).agg(F.first("cell"))
    )


def to_wide(
    panel: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    quarters: Sequence[Quarter],
    base_year: int,
) -> DataFrame:
    """Pivot to one row per key and one column per feature and quarter, such as ``x_year_1_q3``. Nulls become 0."""
    pivoted = pivot_periods(
        panel, keys, F.struct(*features), [quarter.period for quarter in quarters]
    )
    types = dict(panel.dtypes)
    feature_exprs = [
        f"coalesce(`{quarter.period}`.{feature}, CAST(0 AS {types[feature]}))"
        f" AS {WideColumn(feature, base_year - quarter.year, quarter.number).name}"
        for feature in features
        for quarter in quarters
    ]
    return pivoted.selectExpr(*keys, *feature_exprs)


def get_latest_quarter(
    wide: DataFrame, base_year: int, ignore: Sequence[str] = ("adjustments",)
) -> Quarter | None:
    """Return the latest quarter in a wide table's columns. Plan data extends past actuals, so it is ignored."""
    columns = (
        parsed
        for parsed in map(WideColumn.parse, wide.columns)
        if parsed and parsed.feature not in ignore
    )
    return max(
        (Quarter(base_year - parsed.year_offset, parsed.quarter) for parsed in columns),
        default=None,
    )


def aggregate_by_year(
    wide: DataFrame,
    keys: Sequence[str],
    label_col: str,
    features: Mapping[str, str],
    year_offsets: Sequence[int],
) -> DataFrame:
    """Sum a wide table's quarterly columns by year, parsing the feature and year from the column names.

    ``features`` maps each value of the new ``label_col`` column to a monetary feature. The result has one row per
    key and label, with a ``yearly`` array holding a total for each of ``year_offsets``.
    """
    quarter_cols = defaultdict(list)
    for name in wide.columns:
        if parsed := WideColumn.parse(name):
            quarter_cols[parsed.feature, parsed.year_offset].append(f"`{name}`")

    def sum_by_year(feature: str) -> Column:
        sums = (
            " + ".join(quarter_cols[feature, offset]) or "0" for offset in year_offsets
        )
        return F.expr(
            f"CAST(array({', '.join(sums)}) AS array<{TOTAL_TYPE}>) AS yearly"
        )

    structs = [
        F.struct(F.lit(label).alias(label_col), sum_by_year(feature))
        for label, feature in features.items()
    ]
    return wide.select(*keys, F.inline(F.array(*structs)))


def fill_missing_years(
    yearly: DataFrame, keys: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Return one row per key for each of ``years``, with null values for missing years."""
    values = F.struct(
        *(name for name in yearly.columns if name not in (*keys, "ledger_year"))
    )
    by_year = F.map_from_entries(F.collect_list(F.struct("ledger_year", values)))
    return (
        yearly.groupBy(*keys)
        .agg(by_year.alias("by_year"))
        .withColumn("ledger_year", F.explode(F.lit(list(years)).cast("array<int>")))
        .withColumn("values", F.try_element_at("by_year", "ledger_year"))
        .select(*keys, "ledger_year", "values.*")
    )
