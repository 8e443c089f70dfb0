"""End-to-end tests for the model jobs."""

import itertools

import numpy as np
import pytest

from ledgercast import cli
from ledgercast.plans.sql import load_statement, with_dependencies
from ledgercast.sources.folders import Location
from ledgercast.sources.formats import CSV
from ledgercast.sources.ledger_store import SourceWindow
from ledgercast.sources.prediction_report import read_report
from ledgercast.sources.published import PublishedTable
from tests.support import compute_roc_auc, run_sql, collect_sorted_tuples

ZONES = [{"department_code": "D1", "zone_name": "ACS"}]


class FailingWindow(SourceWindow):
    def roll_to(self, base_year):
        raise OSError("stopped for the test")


def read_published_table(folder, name):
    return PublishedTable(folder / name, CSV).read()


def renewal_from_the_command_line(spark, book: str, output: str):
    cli.main(["renewal", "--input", book, "--output", output, "--strict"])
    return read_report(Location(spark, output) / "prediction_report")


@pytest.mark.query(renewal_from_the_command_line, "medium_book")
def test_renewal_job_predicts_current_year(result, medium_book):
    report_pdf = result.rows.to_pandas()

    outcomes = """-- uses: zoned_lines, product_buckets
        SELECT client AS client_number, product_bucket AS product_line_nm, recurring,
            sum(if(ledger_year = 2024, amount, 0))::DOUBLE AS last_year,
            (sum(if(ledger_year = 2024 AND bucket = product_bucket, amount, 0)) > 0.5)::INT AS held_last_year,
            (sum(if(ledger_year = 2025 AND bucket = product_bucket, amount, 0)) > 0.5)::INT AS label
        FROM zoned_lines, product_buckets WHERE is_csr AND closed GROUP BY ALL"""
    outcomes = run_sql(with_dependencies(outcomes), medium_book).to_pandas()
    joined_pdf = report_pdf.merge(outcomes, validate="1:1")
    assert len(joined_pdf) == len(report_pdf) == len(outcomes) and set(
        joined_pdf["prediction_year"]
    ) == {2025}
    expected_sizes = np.select(
        [joined_pdf["last_year"] > 250_000, joined_pdf["last_year"] > 10_000],
        ["large", "medium"],
        "small",
    )
    assert (joined_pdf["client_size"] == expected_sizes).all() and joined_pdf[
        "prediction_probability"
    ].between(0, 1).all()
    assert (
        joined_pdf["prediction"]
        == (joined_pdf["prediction_probability"] >= joined_pdf["optimal_threshold"])
    ).all()
    assert (
        joined_pdf.groupby(["recurring", "product_line_nm", "client_size"])[
            "optimal_threshold"
        ]
        .nunique()
        .max()
        == 1
    )
    baseline_auc = compute_roc_auc(joined_pdf["label"], joined_pdf["held_last_year"])
    assert (
        compute_roc_auc(joined_pdf["label"], joined_pdf["prediction_probability"])
        > baseline_auc
        > 0.8
    )

    expected_months_pdf = run_sql(
        f"FROM ({load_statement('account_months')}) WHERE scope = 'zones'", medium_book
    ).to_pandas()
    actual_months_pdf = report_pdf.dropna(
        subset=["py_renewal_month", "cy_renewal_month"], how="all"
    )
    assert (
        len(actual_months_pdf.merge(expected_months_pdf)) == len(actual_months_pdf) > 0
    )
    for name in (
        "client_revenue",
        "feature_importance",
        "feature_percentiles",
        "renewal_tuning",
    ):
        assert not read_published_table(result.output, name).isEmpty()
