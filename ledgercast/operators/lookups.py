"""Deduplicate manually maintained mapping tables into lookups with one row per key, to prevent join fan-out."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast import config
from ledgercast.functions.text import strip_token
from ledgercast.operators.frames import union_by_name
from ledgercast.operators.grouping import (
    first_row_per_group,
    group_modes,
    last_row_per_group,
)

COMPANY_ATTRIBUTES = ("industry", "market_segment")


def build_zone_lookup(zone_map: DataFrame) -> DataFrame:
    """Map each ``department_code`` to its latest ``zone_name``, even if null, with the zone prefix stripped."""
    rows = zone_map.filter("department_code IS NOT NULL").select(
        "department_code", "zone_name", "load_order"
    )
    zone_name = strip_token(F.col("zone_name"), config.ZONE_PREFIX)
    return last_row_per_group(rows, ["department_code"]).select(
        "department_code", zone_name.alias("zone_name")
    )


def build_layered_zone_lookup(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Merge named zone maps, given highest priority first. ``layer`` records the source of each row."""
    combined = union_by_name(
        build_zone_lookup(zone_map).withColumns(
            {"layer": F.lit(name), "priority": F.lit(priority)}
        )
        for priority, (name, zone_map) in enumerate(layers.items())
    )
    return first_row_per_group(combined, ["department_code"], "priority").drop(
        "priority"
    )


def build_company_lookup(
    company_map: DataFrame, country: str = config.HOME_COUNTRY
) -> DataFrame:
    """Return the industry, segment and ``load_order`` from each company's latest row with both attributes set.

    The placeholder company is shared by unrelated clients, so its attributes are set to unknown.
    """
    is_placeholder = F.col("company_number") == config.PLACEHOLDER_COMPANY
    attributes = [
        F.when(is_placeholder, config.UNKNOWN_ATTRIBUTE)
        .otherwise(F.col(name))
        .alias(name)
        for name in COMPANY_ATTRIBUTES
    ]
    rows = company_map.filter(F.col("country_cd") == country).select(
        "company_number", *attributes, "load_order"
    )
    return last_row_per_group(rows.dropna(), ["company_number"])


def build_product_name_lookup(lines: DataFrame) -> DataFrame:
    """Map each product line code to its most frequent name. Renamed product lines have several in the ledger."""
    return group_modes(lines, ["product_line_cd"], ["product_line_nm"])
