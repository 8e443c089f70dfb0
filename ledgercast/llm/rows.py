"""Helpers for joining decisions back to their source rows while avoiding skew and minimizing shuffled text."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.sources.folders import materialize

NUM_SALTS = 1024
FILTER_WORDS_SETTING = "spark.ledgercast.idFilterWords"
FILTER_WORDS = 2**20


def temp_column_name(prefix: str) -> str:
    """Return a temporary column name that avoids collisions with the caller's columns."""
    return f"_{prefix}_{uuid.uuid5(uuid.NAMESPACE_OID, prefix).hex[:8]}"


def row_key(id_column: str = "doc_id", *content_columns: str) -> Column:
    """Combine the id with a hash of ``content_columns`` (default ``text``) to disambiguate null or duplicate ids."""
    return F.concat_ws(":", id_column, F.xxhash64(*(content_columns or ["text"])))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table, salting each join key to spread its rows over up to ``NUM_SALTS`` tasks.

    Lookup rows are replicated only for the salts in use, so a key with a single row adds no overhead.
    """
    salt = temp_column_name("salt")
    salted_df = df.withColumn(salt, F.pmod(F.hash(spread_by), F.lit(NUM_SALTS)))
    salted_lookup_df = (
        salted_df.select(*keys, salt).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, salt], how).drop(salt)


def find_duplicate_groups(
    df: DataFrame, keys: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized groups with more than one row, and their member rows, both with the group ``count``.

    Counts are joined back to the rows using 64 salts. The same aggregation records the salts in use as a bitmask.
    """
    salt = temp_column_name("salt")
    salted_df = df.withColumn(salt, F.pmod(F.hash(spread_by), F.lit(64)))
    groups = salted_df.groupBy(*keys).agg(
        F.count("*").alias("count"), F.expr(f"bit_or(shiftleft(1L, {salt})) AS used")
    )
    groups = materialize(groups.filter("count > 1"), "groups")
    salted_groups = groups.withColumn(salt, F.expr("explode(sequence(0, 63))")).filter(
        f"getbit(used, {salt}) = 1"
    )
    return groups.drop("used"), salted_df.join(
        salted_groups.hint("merge"), [*keys, salt]
    ).drop(salt, "used")


class IdBloomFilter:
    """A Bloom filter of ids, which lets rows that definitely have no match bypass a join.

    The filter is a table of at most ``spark.ledgercast.idFilterWords`` 64-bit words regardless of the number of
    ids, so it can be broadcast. It works well up to about ten ids per word. A saturated filter sends more false
    positives to the join, which is slower but never changes the result. Null is treated as a regular id.
    """

    def __init__(self, ids_df: DataFrame, id_column: str = "doc_id"):
        num_words = int(
            ids_df.sparkSession.conf.get(FILTER_WORDS_SETTING, str(FILTER_WORDS))
        )
        self._slot = F.pmod(
            F.xxhash64(F.col(id_column).cast("string")), F.lit(num_words)
        )
        self._bits = F.expr(
            " | ".join(
                f"shiftleft(1L, hash(string(`{id_column}`), {n}) & 63)"
                for n in range(3)
            )
        )
        ids_by_slot = ids_df.groupBy(self._slot.alias(temp_column_name("slot")))
        self._words = materialize(
            ids_by_slot.agg(F.bit_or(self._bits).alias(temp_column_name("word"))),
            "id-filter",
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by id into possible matches and definite non-matches."""
        slot, word = self._words.columns
        probed_df = df.join(F.broadcast(self._words), self._slot == F.col(slot), "left")
        might_match = F.col(word).bitwiseAND(self._bits).eqNullSafe(self._bits)
        return probed_df.filter(might_match).drop(slot, word), probed_df.filter(
            ~might_match
        ).drop(slot, word)


def drop_listed_docs(docs: DataFrame, exclusions_df: DataFrame) -> DataFrame:
    """Drop documents that match ``exclusions_df`` on ``doc_id`` and ``row_key``, preserving all columns."""
    key = temp_column_name("key")
    candidates_df, unmatched_df = IdBloomFilter(exclusions_df).split(docs)
    return unmatched_df.union(
        candidates_df.join(
            exclusions_df.select(F.col("row_key").alias(key)),
            row_key() == F.col(key),
            "left_anti",
        )
    )


def apply_dedup_decisions(
    df: DataFrame,
    decisions_df: DataFrame,
    id_column: str = "doc_id",
    *content_columns: str,
) -> DataFrame:
    """Return the rows retained by deduplication, preserving all columns.

    ``decisions_df`` must contain the id, ``row_key`` and ``kept`` for at least every row that has a duplicate. When
    rows share a row key, one is retained if any of them is marked ``kept``.
    """
    key = temp_column_name("key")
    candidates_df, unmatched_df = IdBloomFilter(
        decisions_df.filter(~F.col("kept")), id_column
    ).split(df)
    dropped_keys = (
        decisions_df.groupBy(F.col("row_key").alias(key))
        .agg(F.max("kept").alias("kept"))
        .filter(~F.col("kept"))
    )
    deduped_df = candidates_df.withColumn(
        key, row_key(id_column, *content_columns)
    ).dropDuplicates([key])
    return unmatched_df.union(
        deduped_df.join(
            dropped_keys, deduped_df[key] == dropped_keys[key], "left_anti"
        ).drop(key)
    )
