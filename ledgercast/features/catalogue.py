"""Features aggregated directly from a quarter's ledger lines: revenue mix, billing volumes and date lags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgercast import config
from ledgercast.features.definitions import OVERALL, Feature
from ledgercast.functions.ledger import is_accrual_journal
from ledgercast.functions.numeric import round_half_even
from ledgercast.functions.text import matches_code, coalesce_false, normalize_code

# Normalised codes for fee bases, policy durations and billing types.
FEE_BASES = ("fee in lieu of commission", "fee for services")
ANNUAL_POLICY = "annual policy"
MULTIYEAR_POLICY = "policy period is more than 1 year"
BILLING_TYPES = {
    "volume_of_original_billings": "original",
    "volume_of_other_billings": "other",
    "volume_of_endorsements": "endorsement",
    "volume_of_audits": "audit",
    "volume_of_cancellations": "cancellation",
    "volume_of_reportings": "reporting",
    "volume_of_installments": "installment",
    "volume_of_rewrites": "rewrite",
    "volume_of_reinstatements": "re-instatement",
}


def revenue_mix() -> list[Feature]:
    """Build revenue features by recurrence, production code, basis and policy duration. Non-fee revenue is commission."""
    code = F.col("production_code")
    duration = F.col("duration_cd")
    is_fee = coalesce_false(matches_code(F.col("basis_code"), *FEE_BASES))
    conditions = {
        "non_recurring_revenue": F.col("non_recurring_flag"),
        "renewal_revenue": code == config.RENEWAL,
        "new_business_revenue": code == config.NEW_BUSINESS,
        "expanded_services_revenue": code == config.EXPANDED_SERVICES,
        "fee_dollar_value": is_fee,
        "comm_dollar_value": ~is_fee,
        "annual_policy_dollar_value": matches_code(duration, ANNUAL_POLICY),
        "multiyear_policy_dollar_value": matches_code(duration, MULTIYEAR_POLICY),
    }
    revenue = F.col("net_revenue")
    return [
        Feature(name, F.when(condition, revenue))
        for name, condition in conditions.items()
    ]


def build_billing_volume_features() -> list[Feature]:
    """Build count features for accrual journals and each billing type. Lines with a null id are not counted."""
    normalized_type = normalize_code(F.col("billing_type"))
    line_id = F.col("revenue_id")
    conditions = {
        "volume_of_journals": is_accrual_journal(),
        **{
            name: normalized_type == billing_type
            for name, billing_type in BILLING_TYPES.items()
        },
    }
    return [
        Feature(name, F.when(condition, line_id), F.count)
        for name, condition in conditions.items()
    ]


def build_date_lag_features() -> list[Feature]:
    """Build features for the mean days between each date and the start of the booking quarter in that date's year."""

    def lag_days(date_column: str) -> Column:
        return F.expr(
            f"datediff({date_column}, make_date(year({date_column}), ledger_quarter * 3 - 2, 1))"
        )

    def rounded_mean(days: Column) -> Column:
        return round_half_even(F.avg(days))

    lags = {
        "avg_days_to_invoice": lag_days("invoice_date"),
        "avg_days_to_bill_effective": F.abs(lag_days("bill_effective_dt")),
        "avg_days_to_cv_effective": F.abs(lag_days("cv_effective_dt")),
        "avg_days_to_cv_exp": F.abs(lag_days("cv_expiration_dt")),
    }
    return [
        Feature(name, days, rounded_mean, (OVERALL,)) for name, days in lags.items()
    ]
