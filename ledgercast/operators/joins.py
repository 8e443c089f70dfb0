"""Many-to-one joins against lookup tables with one row per key.

Full lookup tables never get a broadcast hint. Spark broadcasts a lookup if its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise. Adaptive query execution (AQE)
then splits skewed partitions across tasks, but only if both sides come directly from a shuffle. That is not
the case for a lookup that was just aggregated on the join key. Null-safe equality rehashes the keys, which
forces the required shuffle on the lookup side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.operators.frames import estimated_bytes

# A key is hot if it may exceed this fraction of the rows. There are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 0.001


def join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``rows``."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{aliases[key]}`" for key in keys)
    return rows.join(lookup.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Equi-join on ``keys``. Null keys never match.

    To avoid skew from many null keys, set ``spread_nulls_by`` to a column used to salt those rows.
    """
    not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    lookup = lookup.filter(not_null)
    if spread_nulls_by is None:
        return join_null_safe(rows, lookup, keys, how)
    salted = rows.withColumn(
        "_spread",
        F.when(F.expr(not_null), F.hash(*keys)).otherwise(F.hash(spread_nulls_by)),
    )
    return join_null_safe(
        salted, lookup.withColumn("_spread", F.hash(*keys)), [*keys, "_spread"], how
    ).drop("_spread")


def join_wide(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a left ``join_lookup`` without sorting ``rows``: sparse rows are far larger in memory than in a shuffle."""
    return join_lookup(
        rows, stored if fits_broadcast(stored) else stored.hint("shuffle_hash"), keys
    )


def join_within_clients(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``client_number`` and ``keys`` with low cardinality per client, such as zones and quarters.

    Spark requires both sides to be partitioned by all equi-join keys. Comparing ``keys`` with a range predicate
    instead lets tables bucketed by client be joined without a shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in ("client_number", *keys)}
    bound = F.struct(*(F.col(aliases[key]).alias(key) for key in keys))
    condition = (F.col("client_number") == F.col(aliases["client_number"])) & F.struct(
        *keys
    ).between(bound, bound)
    return rows.join(
        lookup.withColumnsRenamed(aliases).hint("merge"), condition, "left"
    ).drop(*aliases.values())


def join_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Run a left ``join_lookup`` that keeps tasks balanced under key skew, without relying on AQE.

    One pass over the key column finds the hot keys in bounded memory. Their few lookup rows are broadcast, while
    their input rows pass through the shuffle join with a null key, salted by ``salt_cols``.
    """
    (hot_keys,) = (
        rows.filter(F.col(key).isNotNull()).freqItems([key], HOT_KEY_FRACTION).first()
    )
    is_hot = F.col(key).isin(hot_keys)
    lookup_values = F.struct(*lookup.drop(key).columns)
    salted = rows.withColumns(
        {"_cold_key": F.when(~is_hot, F.col(key)), "_dealt": F.hash(*salt_cols)}
    )
    cold_lookup = lookup.select(
        F.col(key).alias("_cold_key"), lookup_values.alias("_cold")
    )
    hot_lookup = lookup.filter(is_hot).select(key, lookup_values.alias("_hot"))
    return (
        join_lookup(salted, cold_lookup, ["_cold_key"], spread_nulls_by="_dealt")
        .transform(join_lookup, F.broadcast(hot_lookup), [key])
        .withColumn("_found", F.coalesce("_hot", "_cold"))
        .select(*rows.columns, "_found.*")
    )


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether a table's estimated size is within Spark's auto-broadcast threshold."""
    threshold = (
        stored.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(stored) <= threshold
