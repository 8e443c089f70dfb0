import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgercast.errors import DataQualityError, MissingColumnsError
from ledgercast.features.matrices import build_product_csr_panel, pivot_product_csr
from ledgercast.functions.periods import Quarter
from ledgercast.operators import (
    cleaning,
    frames,
    grouping,
    planning,
    quality,
    reshaping,
)
from ledgercast.operators.closing import NOTHING_CLOSED, LedgerCalendar, closing_status
from ledgercast.operators.joins import join_lookup, join_null_safe
from tests.support import create_df, make_revenue_line, table, collect_sorted_tuples

FIRST_QUARTER_LINES = [make_revenue_line(2025, month, 10) for month in (1, 2, 3)]


@pytest.fixture
def letters(spark):
    return create_df(spark, "code string, number int", [("a", 1), ("b", 2), (None, 3)])


def create_account_lines_df(spark, lines):
    flagged_df = cleaning.flag_non_recurring(
        table(spark, "revenue_ledger", lines), table(spark, "nr_subgroups", [])
    )
    return cleaning.by_account(flagged_df)


def test_select_and_rename_columns(letters):
    assert frames.select_columns(letters, ["number", "code"]).columns == [
        "number",
        "code",
    ]
    assert frames.select_columns(
        letters, ["number", "absent", "code"], strict=False
    ).columns == ["code", "number"]
    assert frames.select_matching(letters, "^num").columns == ["number"]
    assert frames.normalize_column_names(
        letters.toDF("A. Code", "NUM"), {"a. CODE": "code"}
    ).columns == ["code", "num"]
    with pytest.raises(MissingColumnsError, match="absent, gone"):
        frames.select_columns(letters, ["code", "absent", "gone"])


def test_value_filters_never_match_null(spark, letters):
    excluded_codes_df = create_df(spark, "code string", [("a",), ("a",), (None,)])
    assert collect_sorted_tuples(
        frames.filter_by_values(letters, "code", ["a"]), "number"
    ) == [(1,)]
    assert collect_sorted_tuples(
        frames.drop_values(letters, "code", ["a"]), "number"
    ) == [(2,), (3,)]
    assert collect_sorted_tuples(
        frames.drop_values(letters, "code", excluded_codes_df), "number"
    ) == [(2,), (3,)]


def test_exclude_where_counts_excluded_rows(letters):
    observation = Observation()
    assert (
        len(frames.exclude_where(letters, F.col("code") == "a", observation).collect())
        == 2
    )
    assert observation.get == {"excluded_rows": 1}


def test_union_by_name_fills_missing_columns_with_null(spark, letters):
    other_df = create_df(spark, "extra int, code string", [(9, "z")])
    assert collect_sorted_tuples(frames.union_by_name([letters, other_df]))[-1] == (
        "z",
        None,
        9,
    )


def test_coerce_types_uses_default_for_invalid_integers(spark):
    raw_df = create_df(spark, "count string", [("1.9",), ("x",)])
    assert collect_sorted_tuples(
        frames.coerce_types(raw_df, {"count": "int"}, bad_integer=0)
    ) == [(0,), (1,)]


def test_null_safe_and_lookup_joins_differ_only_on_null_keys(letters):
    lookup_df = letters.withColumnRenamed("number", "found")
    assert collect_sorted_tuples(join_null_safe(letters, lookup_df, ["code"]))[0] == (
        None,
        3,
        3,
    )
    assert collect_sorted_tuples(join_lookup(letters, lookup_df, ["code"])) == [
        (None, 3, None),
        ("a", 1, 1),
        ("b", 2, 2),
    ]


def test_first_last_and_mode_per_group(spark):
    rows = [
        ("k", None, 1),
        ("k", "b", 2),
        ("k", "a", 3),
        ("k", "a", 4),
        ("k", "b", 5),
        ("idle", None, 6),
    ]
    df = create_df(spark, "key string, value string, load_order int", rows[::-1])
    assert collect_sorted_tuples(grouping.first_row_per_group(df, ["key"]))[1] == (
        "k",
        None,
        1,
    )
    assert collect_sorted_tuples(grouping.last_row_per_group(df, ["key"]))[1] == (
        "k",
        "b",
        5,
    )
    assert collect_sorted_tuples(grouping.first_non_null(df, ["key"])) == [
        ("idle", None),
        ("k", "b"),
    ]
    assert collect_sorted_tuples(grouping.group_modes(df, ["key"], ["value"])) == [
        ("idle", None),
        ("k", "a"),
    ]


@pytest.mark.parametrize(
    ("months", "quarter"), [(range(1, 9), 2), ((1, 2, 4, 5, 6), 2), ((1, 2, 2), 0)]
)
def test_latest_complete_quarter(spark, months, quarter):
    ledger_df = table(
        spark, "revenue_ledger", [make_revenue_line(2025, month, 1) for month in months]
    )
    assert collect_sorted_tuples(closing_status(ledger_df), "latest_full_quarter") == [
        (quarter,),
        (quarter,),
    ]
    assert LedgerCalendar.of(ledger_df).as_of == (
        Quarter(2025, quarter) if quarter else NOTHING_CLOSED
    )


def test_as_of_quarter_can_be_in_previous_year():
    calendar = LedgerCalendar(
        frozenset([(2024, 10), (2024, 11), (2024, 12), (2025, 1)])
    )
    assert (calendar.as_of, calendar.closed_years, calendar.latest_month) == (
        Quarter(2024, 4),
        [2024],
        1,
    )


def test_clean_ledger_raises_with_missing_column_name(spark):
    lookup_dfs = (
        table(spark, name, [])
        for name in ("department_zones", "nr_subgroups", "company_map")
    )
    with pytest.raises(
        MissingColumnsError, match="the ledger lacks the columns: duration_cd"
    ):
        cleaning.clean_ledger(
            table(spark, "revenue_ledger", []).drop("duration_cd"), *lookup_dfs
        )


def test_consolidation_drops_null_keys_only_when_requested(spark):
    cleaned_df = cleaning.clean_ledger(
        table(
            spark,
            "revenue_ledger",
            [
                make_revenue_line(2025, 1, 60),
                make_revenue_line(2025, 1, 40),
                make_revenue_line(2025, 1, None),
            ],
        ),
        table(
            spark,
            "department_zones",
            [{"department_code": "D1", "zone_name": "ORG_ORG_ACS"}],
        ),
        table(spark, "nr_subgroups", []),
        table(spark, "company_map", []),
    )
    assert collect_sorted_tuples(
        cleaning.consolidate(cleaned_df), "load_order", "industry", "net_revenue"
    ) == [(0, "Missing", 100)]
    assert cleaning.consolidate(cleaned_df, drop_null_keys=True).isEmpty()

    def collect_control_totals(drop_null_keys: bool) -> list[tuple]:
        return collect_sorted_tuples(
            quality.consolidation_totals(cleaned_df, drop_null_keys),
            "stage",
            "line_count",
            "net_revenue",
        )

    assert collect_control_totals(False) == [
        ("cleaned", 3, 100),
        ("consolidated", 1, 100),
    ]
    assert collect_control_totals(True) == [("cleaned", 3, 100)]


def test_overrides_apply_once_and_only_before_as_of_quarter(spark):
    key_schema = "sales_zone string, client_number string, product_line_nm string, ledger_year int, ledger_quarter int"
    revenue_rows = [(2024, 1, "Old", 100), (2025, 1, "Mid", 100), (2025, 2, "New", 100)]
    matrix_df = create_df(
        spark,
        f"{key_schema}, industry string, non_recurring_revenue int",
        [("Z", "C", "P", *row) for row in revenue_rows],
    )
    override_keys = [
        ("C", 2024, 4),
        ("C", 2025, 1),
        ("C", 2025, 2),
        ("C", 2025, 3),
        ("stranger", 2025, 1),
    ]
    overrides_df = create_df(
        spark,
        f"{key_schema}, adjustments int",
        [("Z", c, "P", y, q, 10) for c, y, q in override_keys],
    )
    adjusted_df = planning.apply_overrides(
        matrix_df, overrides_df, Quarter(2025, 2), ["industry"]
    )
    assert collect_sorted_tuples(
        adjusted_df,
        "ledger_year",
        "ledger_quarter",
        "industry",
        "adjusted_non_recurring_revenue",
    ) == [
        (2024, 1, "Old", 100),
        (2024, 4, "New", 10),
        (2025, 1, "Mid", 110),
        (2025, 2, "New", 100),
    ]


def test_reconciliation_detects_revenue_missing_from_matrix(spark):
    lines_df = create_account_lines_df(spark, FIRST_QUARTER_LINES)
    calendar = LedgerCalendar.of(lines_df)
    panel_df = build_product_csr_panel(
        lines_df.filter("ledger_month > 1"), calendar.as_of
    )
    wide_df = pivot_product_csr(panel_df, calendar)
    assert reshaping.get_latest_quarter(
        wide_df.withColumn("adjustments_year_0_q4", F.lit(0)), 2025
    ) == Quarter(2025, 1)

    check_df = quality.reconcile_csr(lines_df, wide_df, calendar)
    (failure,) = quality.report_check_result(check_df, "CSR revenue").failures
    assert (failure.product_line_nm, failure.difference) == ("Casualty", -10)
    assert collect_sorted_tuples(check_df, "all_passed") == [(False,)] * 5

    matrix_df = panel_df.withColumnRenamed("casualty_csr_revenue", "renewal_revenue")
    with pytest.raises(DataQualityError, match="renewals failed"):
        check_df = quality.reconcile_renewal(
            lines_df, matrix_df, cleaning.CLIENT_BOOK_KEYS, calendar.as_of
        )
        quality.report_check_result(check_df, "renewals", strict=True)


def test_forbidden_zone_check_raises_in_strict_mode(spark):
    zones_df = table(
        spark,
        "department_zones",
        [{"department_code": "D1", "zone_name": "ORG_BM Bermuda"}],
    )
    ledger_df = table(spark, "revenue_ledger", FIRST_QUARTER_LINES)
    assert quality.report_check_result(
        quality.forbidden_zone_check(ledger_df, zones_df, "Elsewhere"), "zones", True
    ).passed
    with pytest.raises(DataQualityError):
        quality.report_check_result(
            quality.forbidden_zone_check(ledger_df, zones_df), "zones", strict=True
        )
