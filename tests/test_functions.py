from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgercast.functions import ledger, numeric, plan, text
from ledgercast.functions.parsing import parse_as
from ledgercast.functions.periods import Quarter, WideColumn, forecast_calendar
from tests.support import create_df, collect_sorted_tuples, values


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-column function on a list of values."""

    def evaluate(column_fn, inputs, sql_type="string"):
        return values(
            create_df(spark, f"x {sql_type}", [(value,) for value in inputs]),
            column_fn(F.col("x")),
        )

    return evaluate


def test_codes_ignore_case_and_surrounding_whitespace(apply):
    whitespace = "\t\n\v\f\r" + "".join(
        filter(str.isspace, map(chr, range(0x20, 0x10000)))
    )
    codes = [
        " AUDIT ",
        "Audit\t",
        "audit\xa0",
        f"{whitespace}audit{whitespace}",
        "au dit",
        None,
    ]
    assert apply(text.normalize_code, codes) == ["audit"] * 4 + ["au dit", None]
    assert apply(lambda code: text.matches_code(code, "audit", "au.dit"), codes) == [
        True
    ] * 4 + [False, None]


def test_strip_token_add_prefix_and_relabel(apply):
    assert apply(lambda x: text.strip_token(x, "-US"), ["C1-US-US", "C1-us", None]) == [
        "C1",
        "C1-us",
        None,
    ]
    assert apply(lambda x: text.add_prefix(x, "D_"), [7, None], "int") == ["D_7", None]
    assert apply(
        lambda x: text.relabel_except(x, ["a"], "Other"), ["a", "A", None]
    ) == ["a", "Other", "Other"]


@pytest.mark.parametrize(
    ("sql_type", "cases"),
    [
        (
            "int",
            {
                "1.9": 1,
                "-1.9": -1,
                "007": 7,
                "x": None,
                " 1": None,
                "1\n": None,
                "9999999999": None,
            },
        ),
        (
            "double",
            {
                "0.375": 0.375,
                "nan": None,
                "1e3": None,
                ".5": None,
                "5.": None,
                "+5": None,
            },
        ),
        (
            "decimal(18,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "1,250": None,
                "9" * 17: None,
            },
        ),
        (
            "boolean",
            {"TRUE": True, "yes": False, "False": False, " true": False, None: False},
        ),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2025-02-30": None,
                "2025-1-5": None,
                "0000-01-01": None,
            },
        ),
        (
            "timestamp_ntz",
            {
                "2025-01-05 10:30:00": datetime(2025, 1, 5, 10, 30),
                "2025-01-05 25:00:00": None,
            },
        ),
    ],
)
def test_parsing_is_strict(apply, sql_type, cases):
    assert apply(lambda x: parse_as(x, sql_type), list(cases)) == list(cases.values())


def test_rounding_matches_numpy(apply):
    numbers = np.arange(-2000, 2001) / 1000
    rounded = apply(numeric.round_half_even, numbers.tolist(), "double")
    assert rounded == np.round(numbers, 2).tolist()
    assert "-0.0" not in map(str, rounded)


def test_log_bucket_is_monotonic(apply):
    buckets = apply(
        lambda x: numeric.log_bucket(x, 2),
        [-1e12, -5.0, -0.01, 0.0, 0.01, 5.0, 1e12],
        "double",
    )
    assert buckets == sorted(set(buckets)) and buckets[3] == 0


def test_signed_log_and_clamp(apply):
    assert apply(numeric.signed_log, [0.0, 100.0, -100.0], "double") == pytest.approx(
        [-6.9078, 4.6052, -4.6052], 1e-4
    )
    assert apply(
        lambda x: numeric.clamp_or_zero(x, 20.0), [50.0, -50.0, None], "double"
    ) == [20, -20, 0]


def test_row_sums_skip_nulls(apply):
    rows = [[1.0, None, 5.0], [None]]
    assert apply(numeric.row_sum, rows, "array<double>") == [6, 0]


@pytest.mark.parametrize(
    ("rows", "loss"),
    [
        ([(150.0, 100.0), (50.0, 100.0)], 0),
        ([(3.0, 0.0), (-4.0, 0.0)], 7),
        ([(-50.0, -100.0)], 0.5),
    ],
)
def test_bias_loss_measures_aggregate_error(spark, rows, loss):
    predictions_df = create_df(spark, "predicted double, actual double", rows)
    assert values(
        predictions_df, numeric.aggregate_bias_loss(F.col("predicted"), F.col("actual"))
    ) == [loss]


def test_client_size_and_renewal_label_thresholds_are_exclusive(apply):
    revenues = map(Decimal, ("-1", "10000", "10000.01", "250000", "250000.01"))
    assert apply(ledger.client_size, revenues, "decimal(28,2)") == [
        "small",
        "small",
        "medium",
        "medium",
        "large",
    ]
    assert apply(
        ledger.renewal_label, map(Decimal, ("0.50", "0.51")), "decimal(28,2)"
    ) == [0, 1]


def test_plan_year_is_derived_from_label_and_account(spark):
    rows = [
        ("FY25", "Renewal"),
        ("FY25", "PY Renewal"),
        ("FY24", None),
        ("FY24", "PY"),
        ("FY255", "PY"),
    ]
    labels_df = create_df(spark, "label string, account string", rows)
    assert values(
        labels_df, plan.plan_year(F.col("label"), F.col("account"), 2025)
    ) == [2025, 2024, None, 2023, None]


def test_parses_account_and_month_labels(apply):
    accounts = [
        "Expanded Renewal Recurring",
        "New Client Non Recurring",
        "Renewal Non-Recurring",
        None,
    ]
    expected_codes = ["Expanded services", "New business", "Renewal", "Unknown"]
    assert apply(plan.account_production_code, accounts) == expected_codes
    assert apply(plan.account_recurring_label, accounts) == [
        "Recurring",
        "Non Recurring",
        None,
        None,
    ]
    assert (
        apply(lambda x: plan.account_recurring_label(x, strict=False), accounts)[2]
        == "Recurring"
    )
    assert apply(plan.label_month, ["Mar 24", "December", "mar 24", "Q1 FY24", ""]) == [
        3,
        12,
        None,
        None,
        None,
    ]


def test_forecast_horizons_cross_year_boundary(spark):
    horizons_df = (
        spark.range(4)
        .selectExpr("int(id) AS horizon")
        .select(*forecast_calendar(Quarter(2025, 2)))
    )
    assert collect_sorted_tuples(horizons_df) == [
        (2025, "Q3"),
        (2025, "Q4"),
        (2026, "Q1"),
        (2026, "Q2"),
    ]


def test_wide_column_names_round_trip():
    column = WideColumn("multiyear_policy_dollar_value", 12, 3)
    assert WideColumn.parse(column.name) == column
    assert WideColumn.parse("client_number") is None
