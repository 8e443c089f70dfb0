"""Helpers for building small test corpora. All text in these tests, including personal data and keys, is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
PAGE_SCHEMA = "page_id long, url string, html string"

SYLLABLES = {
    "north": "th er ing and sh wh ou nd".split(),
    "south": "ción ar os ñ ue ll do ía".split(),
    "east": "ко ва ни сто про ли ть ж".split(),
}

# Names that the operators use for their intermediate or output columns.
COLLIDING_COLUMNS = (
    "a b block bucket component count digest doc draw fingerprint group key kept lane length mask n_chars prediction "
    "prefix rank row row_key salt score sequence spans weight winner word"
).split()


def generate_text(seed: int, word_count: int, language: str = "north") -> str:
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows of ID, text, and optional language and source, and add ``COLLIDING_COLUMNS``."""
    return with_colliding_columns(create_df(spark, DOCUMENT_SCHEMA, rows))


def create_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_colliding_columns(create_df(spark, PAGE_SCHEMA, rows)).withColumn(
        "text", F.lit("own text")
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in COLLIDING_COLUMNS)
    )


def assert_columns_preserved(
    result_df: DataFrame, source_df: DataFrame, rows: list
) -> None:
    assert result_df.columns == source_df.columns
    assert all(row[name] == f"own {name}" for row in rows for name in COLLIDING_COLUMNS)


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.support.collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df: DataFrame, count_column: str) -> float:
    """Return the fraction of rows in the final stage's largest partition, counting non-null ``count_column`` values."""
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count(count_column))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))
