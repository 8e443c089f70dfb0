"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full-text hashes.

The two cheap steps prove most texts unique. Only the remaining candidates are reread and hashed in full.
No text is shuffled to find duplicates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.rows import (
    IdBloomFilter,
    apply_dedup_decisions,
    row_key,
    salted_join,
    find_duplicate_groups,
)
from ledgercast.sources.folders import materialize

Normaliser = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """Remove spaces, tabs, and line and page breaks. Null is treated as an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_whitespace,
    prefix_length: int = 64,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` expressions.

    Texts are duplicates if they are identical after ``normalise``; null is treated as empty. Each group keeps the
    longest original text, breaking ties by the smallest id (nulls last). Identical rows all count towards
    ``group_size``, and exactly one row per group is kept. Empty input returns no rows. Texts of any length are
    compared in full, and extra columns are ignored regardless of their names.
    """
    carry = carry or {}
    unique_rows, decisions = _split_unique_and_candidates(
        docs, normalise, prefix_length, list(carry.values())
    )
    singletons = unique_rows.withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    columns += [
        F.col(f"carried_{index}").alias(name) for index, name in enumerate(carry)
    ]
    return singletons.select(columns).union(decisions.select(columns))


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_whitespace, prefix_length: int = 64
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, leaving all columns unchanged."""
    _, decisions = _split_unique_and_candidates(docs, normalise, prefix_length, [])
    return apply_dedup_decisions(
        docs, materialize(decisions.select("doc_id", "row_key", "kept"), "verdicts")
    )


def _split_unique_and_candidates(
    docs: DataFrame, normalise: Normaliser, prefix_length: int, carry: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows proven unique by length or prefix, and deduplication decisions for the remaining rows."""
    text = F.coalesce("text", F.lit(""))
    normalised = F.coalesce(normalise(text), F.lit(""))
    base_cols = ["doc_id", F.monotonically_increasing_id().alias("row")]
    base_cols += [
        column.alias(f"carried_{index}") for index, column in enumerate(carry)
    ]

    blocking_keys = [
        F.octet_length(normalised).alias("length"),
        F.xxhash64(F.substring(normalised, 1, prefix_length)).alias("prefix"),
    ]
    fingerprints = materialize(docs.select(*base_cols, *blocking_keys), "outlines")
    _, same_length = find_duplicate_groups(fingerprints, ["length"], spread_by="row")
    _, same_prefix = find_duplicate_groups(
        same_length.drop("count"), ["length", "prefix"], spread_by="row"
    )
    candidate_filter = IdBloomFilter(same_prefix)

    candidates, _ = candidate_filter.split(docs)
    _, unique_rows = candidate_filter.split(fingerprints)
    digest_cols = [
        F.unhex(F.sha2(normalised, 256)).alias("digest"),
        F.length(text).alias("chars"),
        row_key().alias("row_key"),
    ]
    return unique_rows, _mark_canonical_rows(
        materialize(candidates.select(*base_cols, *digest_cols), "digests")
    )


def _mark_canonical_rows(digests: DataFrame) -> DataFrame:
    sort_key = F.struct(-F.col("chars"), F.isnull("doc_id"), "doc_id", "row_key", "row")
    groups = digests.groupBy("digest").agg(
        F.min(sort_key).alias("winner"), F.count("*").alias("group_size")
    )
    members = salted_join(digests, groups, ["digest"], spread_by="row")
    return members.withColumns(
        {"keep_id": F.col("winner.doc_id"), "kept": F.col("row") == F.col("winner.row")}
    )
