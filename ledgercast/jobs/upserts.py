"""Upserts into the company lookup table and the feature table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.features.definitions import CLIENT_PRODUCT
from ledgercast.features.matrices import get_feature_names
from ledgercast.functions.periods import QUARTER_COLUMNS
from ledgercast.operators.joins import join_null_safe
from ledgercast.operators.lookups import build_company_lookup
from ledgercast.sources.folders import Location
from ledgercast.sources.keyed_tables import KeyedTable
from ledgercast.sources.published import PublishedTable


def get_company_table(folder: Location) -> KeyedTable:
    """Return the company lookup table, versioned by ``load_order`` to tolerate out-of-order and replayed batches."""
    return KeyedTable(folder, ["company_number"], version="load_order")


def upsert_company_batch(table: KeyedTable, company_map_df: DataFrame) -> None:
    """Upsert a batch's valid rows into a table returned by ``get_company_table``."""
    table.upsert(build_company_lookup(company_map_df))


class FeatureStore:
    """Quarterly features per client and product, partitioned by year. ``change_type`` records a row's last change."""

    def __init__(self, folder: Location):
        self.table = PublishedTable(folder, partition_by=("ledger_year",))

    def build(self, features_df: DataFrame) -> None:
        """Run the initial load if the table does not exist."""
        if not self.table.exists():
            self.table.replace(
                features_df.withColumn("change_type", F.lit("unchanged"))
            )

    def merge_year(self, features_df: DataFrame, year: int) -> None:
        """Insert, update and delete rows so the ``year`` partition matches ``features_df``. Other years are unchanged."""
        join_keys = (*CLIENT_PRODUCT, *QUARTER_COLUMNS)
        in_year = F.col("ledger_year") == year
        feature_values = F.struct(*get_feature_names(features_df, CLIENT_PRODUCT))
        existing_df = (
            self.table.read()
            .filter(in_year)
            .select(*join_keys, feature_values.alias("before"), "change_type")
        )
        change_type = (
            F.when(F.col("before").isNull(), "inserted")
            .when(F.col("before") != feature_values, "updated")
            .otherwise(F.col("change_type"))
        )
        merged_df = join_null_safe(
            features_df.filter(in_year), existing_df, join_keys
        ).withColumn("change_type", change_type)
        self.table.replace_partitions(merged_df.drop("before"), clear=[(year,)])
