"""Input table schemas, declared as ordered mappings of column name to SQL type."""

from collections.abc import Mapping

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Revenue line fields as (column, type, export header). Headers match the spelling in the export files.
_LINE_FIELDS = (
    ("revenue_id", "string", "REVENUE_ID"),
    ("ledger_year", "int", "Year"),
    ("ledger_month", "int", "Month"),
    ("client_number", "string", "Local Client ID"),
    ("duration_cd", "string", "Duration Code"),
    ("company_number", "string", "Company Number"),
    ("product_line_nm", "string", "Product Line Name"),
    ("product_line_cd", "string", "Product Line Code"),
    ("product_group_nm", "string", "Product Group Name"),
    ("product_group_cd", "string", "Product Group Code"),
    ("product_subgroup_nm", "string", "Product SubGroup Name"),
    ("product_subgroup_cd", "string", "Product SubGroup Code"),
    ("production_code", "string", "Production Code"),
    ("client_level3_cd", "string", "Level 3 Code"),
    ("client_level2_cd", "string", "Level 2 Code"),
    ("billing_type", "string", "Bill Type Code"),
    ("client_nm", "string", "Local Client Name"),
    ("country_cd", "string", "Reporting Country Code"),
    ("net_revenue", AMOUNT_TYPE, "Revenue in Local Currency"),
    ("fcs_department_nr", "string", "Local Revenue Department"),
    ("fcs_department_nm", "string", "RC Department Name"),
    ("fcs_department_cd", "string", "RC_DEPT"),
    ("entry_mode", "string", "Entry Mode"),
    ("basis_code", "string", "Basis Code"),
    ("accrual_type_us", "string", "Accrual Indicator - US only"),
    ("invoice_date", "date", "Invoice Date"),
    ("bill_effective_dt", "date", "Bill Efective Date"),
    ("cv_effective_dt", "date", "Coverage Effective Date"),
    ("cv_expiration_dt", "date", "Coverage Expiration Date"),
    ("country_cd_l1", "string", "Level 1 Country Code"),
    ("product_cd_l4", "string", "Level 4 Product Code"),
)
REVENUE_LINE = {name: sql_type for name, sql_type, _ in _LINE_FIELDS}
EXPORT_HEADERS = {header: name for name, _, header in _LINE_FIELDS}
LINE_DATES = tuple(
    name for name, sql_type in REVENUE_LINE.items() if sql_type == "date"
)

PLAN_LINE = {
    "plan_model": "string",
    "planning_year": "string",
    "country_code": "string",
    "client_code": "string",
    "department_code": "string",
    "product_code": "string",
    "time_label": "string",
    "account_name": "string",
    "master_actuals": AMOUNT_TYPE,
    "system_actuals": AMOUNT_TYPE,
    "manual_adjustments": AMOUNT_TYPE,
    "restatements": AMOUNT_TYPE,
    "projected": AMOUNT_TYPE,
    "nr_override": AMOUNT_TYPE,
    "nr_override_offset": AMOUNT_TYPE,
    "final_values": AMOUNT_TYPE,
}

PREDICTION_REPORT = {
    "client_number": "string",
    "client_name": "string",
    "product_line_nm": "string",
    "client_size": "string",
    "recurring": "boolean",
    "prediction_year": "int",
    "prediction": "double",
    "prediction_probability": "double",
    "optimal_threshold": "double",
    "py_renewal_month": "int",
    "cy_renewal_month": "int",
}

FORECAST_HISTORY = {
    "iteration": "int",
    "sales_zone": "string",
    "product_line_nm": "string",
    "forecast_quarter": "string",
    "forecast_year": "int",
    "product_zone_prediction": "double",
    "zone_prediction": "double",
    "us_prediction": "double",
}

# Header-to-column mappings for lookup tables stored as CSV. Column names are also accepted as headers.
LOOKUP_HEADERS = {
    "department_zones": {"RC_DEPT": "department_code", "ZONES": "zone_name"},
    "zone_overrides": {"RC#": "department_code", "Zone": "zone_name"},
    "nr_subgroups": {"NR Sub-Groups: Code": "product_subgroup_cd"},
    "company_map": {
        "Reporting Country Code": "country_cd",
        "Client Company Number": "company_number",
        "Client Industry": "industry",
        "Client Segment": "market_segment",
    },
}

_ZONE_MAP = {"load_order": "bigint", "department_code": "string", "zone_name": "string"}

INPUT_TABLES = {
    "revenue_ledger": {"load_order": "bigint", **REVENUE_LINE},
    "ledger_exports": {
        "file_id": "bigint",
        "file_name": "string",
        "exported_at": "timestamp",
        "file_text": "string",
    },
    "plan_extract": {"load_order": "bigint", **PLAN_LINE, "plan_zone": "string"},
    "plan_files": {"file_id": "bigint", "file_name": "string", "file_text": "string"},
    "company_map": {
        "load_order": "bigint",
        "country_cd": "string",
        "company_number": "string",
        "industry": "string",
        "market_segment": "string",
    },
    "department_zones": _ZONE_MAP,
    "zone_overrides": _ZONE_MAP,
    "nr_subgroups": {"product_subgroup_cd": "string"},
    "stored_predictions": dict.fromkeys(PREDICTION_REPORT, "string"),
    "forecast_history": FORECAST_HISTORY,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
