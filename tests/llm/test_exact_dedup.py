import hashlib
import random

import duckdb
from pyspark.sql import functions as F

from ledgercast.llm import exact_dedup, queries
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    sort_nulls_first,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_tuples

LONG_TEXT = generate_text(0, 200_000)

# Input doc_id and text, followed by the expected keep_id, group_size and kept.
CASES = [
    (1, "a b", 3, 4, False),
    (4, "a\t\x0bb", 3, 4, False),
    (3, " ab\n", 3, 4, True),
    (None, "\rab\x0c", 3, 4, False),
    (5, "a\xa0b", 5, 1, True),
    (6, "A b", 6, 1, True),
    (7, None, 9, 3, False),
    (8, "", 9, 3, False),
    (9, " ", 9, 3, True),
    (10, LONG_TEXT + "x", 10, 2, True),
    (11, LONG_TEXT + "y", 11, 1, True),
    (12, LONG_TEXT + "x", 10, 2, False),
    (13, "twice", 13, 2, True),
    (13, "twice", 13, 2, False),
    (1, "same id, other text", 1, 1, True),
    (None, "nameless", None, 1, True),
]


def test_reports_duplicate_status_for_every_row(spark):
    result_df = exact_dedup.find_exact_duplicates(
        documents(spark, [case[:2] for case in CASES])
    )
    assert collect_sorted_tuples(result_df) == sort_nulls_first(
        (case[0], *case[2:]) for case in CASES
    )


def test_drop_duplicates_returns_only_kept_rows(spark):
    docs_df = documents(spark, [case[:2] for case in CASES])
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert sort_nulls_first(row[:2] for row in rows) == sort_nulls_first(
        case[:2] for case in CASES if case[-1]
    )
    assert_columns_preserved(deduplicated_df, docs_df, rows)


def test_duplicates_match_pairwise_comparison(spark):
    rng = random.Random(3)
    texts = [
        rng.choice(["", "x" * 63, "x" * 64])
        + "".join(rng.choices("aé \n\xa0", k=n % 6))
        for n in range(400)
    ]
    rows = list(zip(rng.sample(range(-500, 500), 402), [*texts, None, None]))
    normalized = {
        doc_id: [char for char in text or "" if char not in " \t\n\v\f\r"]
        for doc_id, text in rows
    }
    expected = []
    for doc_id in normalized:
        group = [
            (-len(text or ""), other_id)
            for other_id, text in rows
            if normalized[other_id] == normalized[doc_id]
        ]
        expected.append((doc_id, min(group)[1], len(group), min(group)[1] == doc_id))
    assert collect_sorted_tuples(
        exact_dedup.find_exact_duplicates(documents(spark, rows))
    ) == sorted(expected)


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    texts = ["abcd", "abce", "xbcd", "abcde", "a b c d"]
    _, candidates_df = exact_dedup._split_unique_and_candidates(
        documents(spark, enumerate(texts)), exact_dedup.without_whitespace, 2, []
    )
    assert collect_sorted_tuples(candidates_df, "doc_id", "group_size") == [
        (0, 2),
        (1, 1),
        (4, 2),
    ]


def test_supports_custom_normalizer_and_passthrough_columns(spark):
    docs_df = documents(spark, [(1, "Ab"), (2, "aB"), (3, "a b")])
    result_df = exact_dedup.find_exact_duplicates(
        docs_df, F.lower, carry={"length": F.md5("text")}
    )
    assert collect_sorted_tuples(result_df, "keep_id", "length")[2] == (
        3,
        hashlib.md5(b"a b").hexdigest(),
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_book):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_book}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_copies(spark, medium_book), expected)
