"""Definition and aggregation of quarterly features. To add a feature, add a ``Feature`` to the list::

refunds = Feature("refunds", F.least("net_revenue", F.lit(0)), total, levels=(CLIENT, PRODUCT))
aggregate_features_by_level(lines, [refunds], base_year=2025)
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.numeric import total
from ledgercast.functions.periods import QUARTER_COLUMNS, with_quarter

Level = tuple[str, ...]

OVERALL: Level = ()
CLIENT: Level = ("client_number",)
PRODUCT: Level = ("product_line_nm",)
CLIENT_PRODUCT: Level = (*CLIENT, *PRODUCT)


def last_value(value: Column) -> Column:
    """Return an aggregate expression for the latest non-null value by ``load_order``."""
    return F.max_by(value, F.when(value.isNotNull(), F.col("load_order")))


@dataclass(frozen=True, eq=False)
class Feature:
    """A feature definition: a row-level ``formula``, a quarterly ``aggregate``, and the ``levels`` to group by.

    The formula can be any column expression, including a pandas UDF, and the aggregate any Spark aggregate function.
    """

    name: str
    formula: Column
    aggregate: Callable[[Column], Column] = total
    levels: Sequence[Level] = (CLIENT_PRODUCT,)

    def column(self) -> Column:
        return self.aggregate(self.formula).alias(self.name)


def aggregate_quarterly_features(
    lines: DataFrame, features: Sequence[Feature], keys: Sequence[str]
) -> DataFrame:
    """Compute all features in a single aggregation, for each key and quarter present in ``lines``."""
    return (
        with_quarter(lines)
        .groupBy(*keys, *QUARTER_COLUMNS)
        .agg(*(feature.column() for feature in features))
    )


def aggregate_features_by_level(
    lines: DataFrame, features: Sequence[Feature], base_year: int
) -> DataFrame:
    """Compute each feature at each of its grouping levels, per ``year_offset`` and quarter, in a single pass.

    ``level_name`` concatenates the level's column names. Keys outside a row's level are null, as are features
    not defined at that level.
    """
    levels = list(
        dict.fromkeys(tuple(level) for feature in features for level in feature.levels)
    )
    keys = list(dict.fromkeys(key for level in levels for key in level))
    period_columns = ("year_offset", "ledger_quarter")

    def build_group_key(level: Level) -> Column:
        key_columns = (
            F.when(F.lit(key in level), F.col(key)).alias(key) for key in keys
        )
        return F.struct(F.lit(_level_name(level)).alias("level_name"), *key_columns)

    def mask_undefined_levels(feature: Feature) -> Column:
        is_defined = F.col("group.level_name").isin(
            [_level_name(level) for level in feature.levels]
        )
        return F.when(is_defined, F.col(feature.name)).alias(feature.name)

    return (
        with_quarter(lines)
        .withColumn("year_offset", base_year - F.col("ledger_year"))
        .withColumn("group", F.explode(F.array(*map(build_group_key, levels))))
        .groupBy("group", *period_columns)
        .agg(*(feature.column() for feature in features))
        .select("group.*", *period_columns, *map(mask_undefined_levels, features))
    )


def _level_name(level: Level) -> str:
    return "_".join(level) or "overall"
