"""Parsers for the account, plan year and month labels in the planning data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgercast import config

# Month label prefixes.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Maps account name keywords to production codes; the first match takes precedence.
ACCOUNT_CODES = {
    "Expanded": config.EXPANDED_SERVICES,
    "New Client": config.NEW_BUSINESS,
    "Renewal": config.RENEWAL,
}


def account_production_code(account: Column) -> Column:
    """Map an account name to its ledger production code."""
    matches = [
        F.when(account.contains(keyword), code)
        for keyword, code in ACCOUNT_CODES.items()
    ]
    return F.coalesce(*matches, F.lit(config.UNKNOWN_PRODUCTION))


def account_recurring_label(account: Column, strict: bool = True) -> Column:
    """'Non Recurring' or 'Recurring' as the account name says, else null.

    A name with another spelling of 'Non', such as 'Non-Recurring', is null when ``strict`` and
    'Recurring' otherwise.
    """
    is_recurring = account.contains(config.RECURRING)
    if strict:
        is_recurring &= ~account.contains("Non")
    is_non_recurring = account.contains(config.NON_RECURRING)
    return F.when(is_non_recurring, config.NON_RECURRING).when(
        is_recurring, config.RECURRING
    )


def plan_year(year_label: Column, account: Column, current_year: int) -> Column:
    """Derive the calendar year a planning row applies to from a label such as 'FY24'.

    Prior-year ('PY') accounts hold the final figures for the year before the plan. Other accounts
    return null outside the current plan, since each older plan is superseded by the next plan's 'PY' rows.
    """
    year = F.regexp_extract(year_label, r"^FY([0-9]{2})\z", 1).try_cast("int") + 2000
    return F.when(account.contains("PY"), year - 1).when(year == current_year, year)


def label_month(time_label: Column) -> Column:
    """Parse the month number from a label such as 'Mar 24'. Return null for totals and other labels."""
    position = F.array_position(F.lit(list(MONTH_NAMES)), F.substring(time_label, 1, 3))
    return F.nullif(position, F.lit(0)).cast("int")
