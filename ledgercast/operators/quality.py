"""Data quality checks for dropped, misallocated or restated revenue."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgercast import config
from ledgercast.errors import DataQualityError
from ledgercast.functions.ledger import is_csr, is_renewal, line_totals, product_bucket
from ledgercast.functions.numeric import coalesce_zero, total
from ledgercast.functions.periods import Quarter, booked_by
from ledgercast.functions.text import coalesce_false
from ledgercast.operators.cleaning import attach_zone, consolidate
from ledgercast.operators.closing import LedgerCalendar, monthly_totals
from ledgercast.operators.frames import drop_values, union_by_name
from ledgercast.operators.joins import join_lookup
from ledgercast.operators.lookups import build_zone_lookup
from ledgercast.operators.reshaping import aggregate_by_year

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """The result of a check, with the failing rows of its yearly or monthly summary."""

    name: str
    failures: list[Row]

    @property
    def passed(self) -> bool:
        return not self.failures


def report_check_result(
    check: DataFrame, name: str, strict: bool = False
) -> CheckResult:
    """Log whether all rows of a yearly or monthly check ``passed``. If ``strict``, raise on failure."""
    result = CheckResult(name, check.filter("NOT passed").collect())
    if result.passed:
        log.info("%s passed", name)
        return result
    message = f"{name} failed for {[row.asDict() for row in result.failures]}"
    if strict:
        raise DataQualityError(message)
    log.warning(message)
    return result


def control_totals(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Compute yearly line counts and revenue for each ledger stage, given as lines or ``monthly_totals``."""
    totals = (
        frame if "line_count" in frame.columns else monthly_totals(frame, by=())
        for frame in stages.values()
    )
    return union_by_name(
        _yearly_totals(monthly, F.lit(stage)) for stage, monthly in zip(stages, totals)
    )


def consolidation_totals(cleaned: DataFrame, drop_null_keys: bool = False) -> DataFrame:
    """Compute ``control_totals`` for the ``cleaned`` and ``consolidated`` stages in a single pass.

    The totals are independent: the first sums the input lines and the second sums the output bookings.
    """
    rows = consolidate(
        cleaned,
        drop_null_keys,
        control_by=("ledger_year", "ledger_month", "production_code"),
    )
    metrics = {
        "line_count": F.coalesce("input_lines", F.lit(1)),
        "csr_revenue": F.when(is_csr(), F.col("net_revenue")),
    }
    return _yearly_totals(
        rows.withColumns(metrics),
        F.expr("if(input_lines IS NULL, 'consolidated', 'cleaned')"),
    )


def _yearly_totals(monthly: DataFrame, stage: Column) -> DataFrame:
    return monthly.groupBy(stage.alias("stage"), "ledger_year").agg(
        F.sum("line_count").alias("line_count"),
        *(total(amount).alias(amount) for amount in ("net_revenue", "csr_revenue")),
        total("csr_revenue", F.col("ledger_month") <= 6).alias(
            "first_half_csr_revenue"
        ),
    )


def exclusion_totals(lines: DataFrame, condition: Column) -> DataFrame:
    """Return the monthly line counts and revenue kept and removed by an exclusion ``condition``."""
    is_excluded = F.col("excluded")
    return (
        lines.withColumn("excluded", coalesce_false(condition))
        .groupBy("ledger_year", "ledger_month")
        .agg(
            F.count_if(~is_excluded).alias("kept_lines"),
            F.count_if(is_excluded).alias("excluded_lines"),
            total("net_revenue", ~is_excluded).alias("kept_revenue"),
            total("net_revenue", is_excluded).alias("excluded_revenue"),
        )
    )


def add_department_revenue(departments: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each department's line count and revenue to ``departments``."""
    department_totals = lines.groupBy(
        F.col("fcs_department_cd").alias("department_code")
    ).agg(*line_totals())
    return join_lookup(departments, department_totals, ["department_code"]).fillna(0)


def dropped_revenue(lines: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Return the revenue dropped by the sales zone filter, with the reason, per department and year."""
    zones = build_zone_lookup(zone_map).selectExpr(
        "department_code AS fcs_department_cd", "zone_name", "true AS mapped"
    )
    reason = (
        F.when(F.col("fcs_department_cd").isNull(), "no_department")
        .when(F.col("mapped").isNull(), "unmapped")
        .when(F.col("zone_name").isNull(), "no_zone")
        .otherwise("other_zone")
    )
    return (
        lines.groupBy("fcs_department_cd", "ledger_year")
        .agg(*line_totals())
        .transform(join_lookup, zones, ["fcs_department_cd"])
        .transform(drop_values, "zone_name", config.SALES_ZONES)
        .withColumn("reason", reason)
        .select(
            "fcs_department_cd",
            "ledger_year",
            "zone_name",
            "reason",
            "line_count",
            "net_revenue",
        )
    )


def forbidden_zone_check(
    lines: DataFrame, zone_map: DataFrame, zone: str = config.EXCLUDED_ZONE
) -> DataFrame:
    """Check that no lines were booked in ``zone``, summarizing violations per year."""
    is_violation = F.col("zone_name") == zone
    return (
        attach_zone(lines, zone_map)
        .groupBy("ledger_year")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_violation).alias("violation_count"),
            total("net_revenue", is_violation).alias("violation_revenue"),
            F.min(F.when(is_violation, F.col("load_order"))).alias("first_violation"),
        )
        .withColumn("passed", F.col("violation_count") == 0)
    )


def find_restatements(stored: DataFrame, export: DataFrame, year: int) -> DataFrame:
    """Return the (revenue ID, month) pairs in ``year`` that a new export adds, removes or changes."""
    in_export = F.col("in_export")
    combined = union_by_name(
        lines.filter(F.col("ledger_year") == year).select(
            "revenue_id",
            "ledger_month",
            "net_revenue",
            F.lit(is_export).alias("in_export"),
        )
        for lines, is_export in ((stored, False), (export, True))
    )
    metrics = {
        "stored_lines": F.count_if(~in_export),
        "export_lines": F.count_if(in_export),
        "stored_revenue": total("net_revenue", ~in_export),
        "export_revenue": total("net_revenue", in_export),
    }
    change_type = F.expr(
        "CASE 0 WHEN stored_lines THEN 'added' WHEN export_lines THEN 'removed' ELSE 'changed' END"
    )
    return (
        combined.groupBy("revenue_id", "ledger_month")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .filter("stored_lines != export_lines OR stored_revenue != export_revenue")
        .select(
            "revenue_id", "ledger_month", change_type.alias("change_type"), *metrics
        )
        .withColumn(
            "difference",
            coalesce_zero(F.col("export_revenue") - F.col("stored_revenue")),
        )
    )


def month_movements(
    stored_totals: DataFrame,
    export: DataFrame,
    year: int,
    max_dropped_fraction: float = config.MAX_DROPPED_FRACTION,
) -> DataFrame:
    """Compare the stored monthly line counts and revenue for ``year`` with a new export that would replace them.

    ``stored_totals`` is the ledger's ``monthly_totals``. ``lost_lines`` sums the shortfall per department, so
    late-arriving lines in one department cannot mask missing lines in another. A month passes if it loses at most
    ``max_dropped_fraction`` of its lines.
    """
    in_export = F.col("in_export")
    month_keys = ("ledger_year", "ledger_month")
    combined = union_by_name(
        monthly.filter(F.col("ledger_year") == year).withColumn(
            "in_export", F.lit(is_export)
        )
        for monthly, is_export in (
            (stored_totals, False),
            (monthly_totals(export), True),
        )
    )
    department_totals = combined.groupBy(*month_keys, "fcs_department_cd").agg(
        F.expr("sum(if(in_export, 0, line_count)) AS lines_before"),
        F.expr("sum(if(in_export, line_count, 0)) AS lines_after"),
        total("net_revenue", ~in_export).alias("stored_revenue"),
        total("net_revenue", in_export).alias("export_revenue"),
    )
    return (
        department_totals.groupBy(*month_keys)
        .agg(
            F.expr("sum(lines_before) AS stored_lines"),
            F.expr("sum(lines_after) AS export_lines"),
            F.expr("sum(greatest(lines_before - lines_after, 0)) AS lost_lines"),
            F.expr("count_if(lines_after = 0) AS lost_departments"),
            *(
                total(amount).alias(amount)
                for amount in ("stored_revenue", "export_revenue")
            ),
        )
        .withColumn(
            "difference",
            coalesce_zero(F.col("export_revenue") - F.col("stored_revenue")),
        )
        .withColumn(
            "passed",
            F.col("lost_lines") <= F.col("stored_lines") * max_dropped_fraction,
        )
    )


def reconcile_renewal(
    lines: DataFrame, matrix: DataFrame, entity_keys: Sequence[str], as_of: Quarter
) -> DataFrame:
    """Check per year that a quarterly matrix exactly matches the ledger's renewal revenue in closed quarters."""
    is_closed = booked_by(as_of)
    ledger_totals = lines.groupBy("ledger_year").agg(
        total("net_revenue", is_renewal() & is_closed).alias("ledger_renewal"),
        total("net_revenue", is_renewal() & ~is_closed).alias("open_renewal"),
    )
    matrix_totals = matrix.groupBy("ledger_year").agg(
        total("renewal_revenue").alias("matrix_renewal"),
        F.count_distinct(F.struct(*entity_keys)).alias("entity_count"),
    )
    return (
        ledger_totals.join(matrix_totals, "ledger_year", "full")
        .fillna(0)
        .withColumn(
            "difference",
            coalesce_zero(F.col("matrix_renewal") - F.col("ledger_renewal")),
        )
        .select(*ledger_totals.columns, "matrix_renewal", "difference", "entity_count")
        .withColumn("passed", F.col("difference") == 0)
    )


def reconcile_csr(
    lines: DataFrame, wide_matrix: DataFrame, calendar: LedgerCalendar
) -> DataFrame:
    """Check per year and product that the wide renewal matrix exactly matches the CSR revenue in closed quarters."""
    years = calendar.closed_years
    keys = ("ledger_year", "product_line_nm")
    ledger_totals = (
        lines.filter(is_csr() & booked_by(calendar.as_of))
        .groupBy("ledger_year", product_bucket().alias("product_line_nm"))
        .agg(total("net_revenue").alias("ledger_csr"), F.count("*").alias("line_count"))
    )
    offsets = [calendar.as_of.year - year for year in years]
    by_year = F.map_from_arrays(F.lit(years).cast("array<int>"), "yearly")
    matrix_totals = (
        aggregate_by_year(
            wide_matrix, [], "product_line_nm", config.PRODUCT_CSR_COLUMNS, offsets
        )
        .select("product_line_nm", F.explode(by_year).alias("ledger_year", "revenue"))
        .groupBy(*keys)
        .agg(
            total("revenue").alias("matrix_csr"),
            F.count_if(F.col("revenue") != 0).alias("client_count"),
        )
    )
    # The aggregated data is small: five rows per year.
    year_has_data = (
        F.sum(F.expr("line_count + client_count")).over(
            Window.partitionBy("ledger_year")
        )
        > 0
    )
    comparison = (
        ledger_totals.join(matrix_totals, list(keys), "full")
        .fillna(0)
        .withColumn("year_in_use", year_has_data)
        .filter("year_in_use")
        .withColumn(
            "difference", coalesce_zero(F.col("matrix_csr") - F.col("ledger_csr"))
        )
        .select(*keys, "ledger_csr", "matrix_csr", "difference", "client_count")
        .withColumn("passed", F.col("difference") == 0)
    )
    summary = comparison.agg(
        F.collect_list(F.struct("*")).alias("rows"),
        F.bool_and("passed").alias("all_passed"),
    )
    return summary.select(F.inline("rows"), "all_passed")
