"""Training windows: eight quarters of features, with labels from the following four quarters.

Each entity has three rows, one year apart. Models are tuned on ``tune`` rows, validated and then retrained on
``refit`` rows, and applied to ``score`` rows, whose labels are not yet known. Features are named by their lag
within the window (``x_p0`` is the latest quarter), so a name means the same in all three stages.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.config import PRODUCT_BUCKETS, PRODUCT_CSR_COLUMNS
from ledgercast.errors import MissingColumnsError
from ledgercast.features.matrices import get_feature_names
from ledgercast.functions.ledger import client_size, is_csr, renewal_label
from ledgercast.functions.numeric import row_sum, total
from ledgercast.functions.periods import Quarter, WideColumn, booked_by, row_period
from ledgercast.ml import vectors
from ledgercast.operators.cleaning import CLIENT_BOOK_KEYS
from ledgercast.operators.frames import use_all_cores
from ledgercast.operators.reshaping import get_latest_quarter, pivot_periods
from ledgercast.schemas import TOTAL_TYPE
from ledgercast.sources.folders import materialize

TUNE, REFIT, SCORE = "tune", "refit", "score"
YEARS_BACK = {TUNE: 2, REFIT: 1, SCORE: 0}
STAGES = tuple(YEARS_BACK)

# Stage name for the refit rows when they serve as the validation set for a model trained on the tune rows.
VALIDATE = "validate"

WINDOW_QUARTERS = 8
HORIZONS = (0, 1, 2, 3)

RENEWAL_MODEL = ("recurring", "product_line_nm", "client_size")


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame with a ``features`` array or vector column, together with the feature names.

    Using one array instead of hundreds of columns keeps query plans small and lets one expression process all features.
    """

    rows: DataFrame
    names: tuple[str, ...]

    def transform(self, func: Callable[..., DataFrame], *args) -> "FeatureTable":
        """Apply a DataFrame transformation that preserves the meaning of ``features``."""
        return replace(self, rows=func(self.rows, *args))

    def stages(self, *stages: str) -> "FeatureTable":
        """Filter the table to the given stages."""
        return self.transform(lambda df: df.filter(F.col("stage").isin(*stages)))

    def compress(self) -> "FeatureTable":
        """Convert the feature arrays to vectors, which omit the zeros of inactive quarters."""
        return self.transform(vectors.compress, len(self.names))

    def materialize(self) -> "FeatureTable":
        """Compute and store the table once, for steps that read it repeatedly."""
        return self.transform(materialize, "windows").transform(
            use_all_cores, "client_number"
        )

    def name_array(self) -> Column:
        """Return the feature names as a constant array column, for lookup by position."""
        return F.split(F.lit(",".join(self.names)), ",")

    def as_columns(self) -> DataFrame:
        """Expand the ``features`` array into one column per feature."""
        columns = self.rows.columns
        index = columns.index("features")
        feature_exprs = [
            f"features[{position}] AS {name}"
            for position, name in enumerate(self.names)
        ]
        return self.rows.selectExpr(
            *columns[:index], *feature_exprs, *columns[index + 1 :]
        )


def window_feature_names(features: Sequence[str]) -> tuple[str, ...]:
    """Return a window's feature names in their fixed order: by quarter, latest first, then by name."""
    return tuple(
        f"{name}_p{lag}" for lag in range(WINDOW_QUARTERS) for name in sorted(features)
    )


def window_periods(latest_quarter: Quarter, stage: str) -> range:
    """Return a stage's window periods, latest first, given that the ``score`` window ends at ``latest_quarter``."""
    end = latest_quarter.period - 4 * YEARS_BACK[stage]
    return range(end, end - WINDOW_QUARTERS, -1)


def forecast_windows(
    panel_df: DataFrame,
    keys: Sequence[str],
    as_of: Quarter,
    sql_type: str = "double",
    stages: Sequence[str] = STAGES,
) -> FeatureTable:
    """Build forecast windows from a quarterly table. ``labels`` holds the renewal revenue at each horizon."""
    features = get_feature_names(panel_df, keys)

    def build_labels(stage: str, end: int) -> list[Column]:
        targets_sql = ", ".join(
            _target_expr(end + 1 + horizon, "renewal_revenue") for horizon in HORIZONS
        )
        labels_sql = "NULL" if stage == SCORE else f"array({targets_sql})"
        return [F.expr(f"CAST({labels_sql} AS array<{TOTAL_TYPE}>) AS labels")]

    return _build_windows(
        panel_df,
        keys,
        features,
        ["renewal_revenue"],
        as_of,
        sql_type,
        build_labels,
        stages,
    )


def refit_labels(panel_df: DataFrame, keys: Sequence[str], as_of: Quarter) -> DataFrame:
    """Compute only the ``labels`` of each key's ``refit`` window."""
    first_period = window_periods(as_of, REFIT)[0] + 1
    labels = (
        total("renewal_revenue", row_period() == first_period + horizon)
        for horizon in HORIZONS
    )
    return panel_df.groupBy(*keys).agg(F.array(*labels).alias("labels"))


def labels_from_wide(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract the tune and refit labels and their source column names from a wide matrix, per row and horizon.

    The latest quarter is inferred from the column names, so a run can resume from a stored matrix alone.
    """
    latest_quarter = get_latest_quarter(wide_df, base_year=0)
    if latest_quarter is None:
        raise MissingColumnsError(
            "the matrix has no column for any feature and quarter"
        )

    def build_label_sql(stage: str, horizon: int) -> str:
        quarter = Quarter.of_period(
            window_periods(latest_quarter, stage)[0] + 1 + horizon
        )
        column = WideColumn("renewal_revenue", -quarter.year, quarter.number).name
        return f"'{column}' AS {stage}_column, {column} AS {stage}_label"

    period_sql = f"{-latest_quarter.year} AS latest_year_offset, {latest_quarter.number} AS latest_quarter"
    structs = (
        f"struct({h} AS horizon, {period_sql}, {build_label_sql(TUNE, h)}, {build_label_sql(REFIT, h)})"
        for h in HORIZONS
    )
    return wide_df.selectExpr(*keys, f"inline(array({', '.join(structs)}))")


def renewal_windows(
    panel_df: DataFrame,
    year: int,
    sql_type: str = "double",
    size_from_features: bool = False,
    stages: Sequence[str] = STAGES,
) -> FeatureTable:
    """Build the windows for predicting ``year`` from a quarterly table of client books with CSR revenue by bucket.

    Each window spans two calendar years. ``labels`` indicates, per product bucket, whether the client had revenue
    in ``target_year``. ``client_size`` is the size band in that year, or in the previous year for ``score`` rows.
    A churned client is therefore treated as small during training, which causes partial target leakage.
    Set ``size_from_features`` to take every stage's band from the window's last year instead.
    """
    products = list(PRODUCT_CSR_COLUMNS.values())

    def sum_trailing_year(end: int) -> Column:
        """Sum each product's revenue over the four quarters ending at period ``end``."""
        sums = (
            " + ".join(_target_expr(end - lag, product) for lag in range(4))
            for product in products
        )
        return F.expr(f"array({', '.join(sums)})")

    def build_labels(stage: str, end: int) -> list[Column]:
        has_labels = stage != SCORE
        band_revenue = sum_trailing_year(
            end + 4 if has_labels and not size_from_features else end
        )
        renewed = (
            F.transform(sum_trailing_year(end + 4), renewal_label)
            if has_labels
            else F.lit(None).cast("array<int>")
        )
        return [
            client_size(row_sum(band_revenue, TOTAL_TYPE)).alias("client_size"),
            F.lit(year - YEARS_BACK[stage]).alias("target_year"),
            renewed.alias("labels"),
        ]

    features = get_feature_names(panel_df, CLIENT_BOOK_KEYS)
    return _build_windows(
        panel_df,
        CLIENT_BOOK_KEYS,
        features,
        products,
        Quarter(year - 1, 4),
        sql_type,
        build_labels,
        stages,
    )


def explode_by_product(df: DataFrame) -> DataFrame:
    """Explode renewal windows into one row and ``label`` per product bucket, whether or not the client holds it."""
    products = F.posexplode(F.lit(list(PRODUCT_BUCKETS))).alias(
        "product", "product_line_nm"
    )
    return (
        df.select("*", products)
        .withColumn("label", F.expr("labels[product]"))
        .drop("labels", "product")
    )


def product_windows(
    csr_panel_df: DataFrame,
    year: int,
    sql_type: str = "double",
    stages: Sequence[str] = STAGES,
) -> FeatureTable:
    """Build compact per-product renewal windows with two features: client-level and product-level CSR revenue."""
    panel_df = csr_panel_df.withColumn(
        "client_csr", F.expr(" + ".join(PRODUCT_CSR_COLUMNS.values()))
    )
    windows = renewal_windows(panel_df, year, sql_type, stages=stages)
    names = window_feature_names(["client_csr", "product_csr"])

    def build_features_sql(bucket: str) -> str:
        sources = (
            name.replace("product_csr", PRODUCT_CSR_COLUMNS[bucket]) for name in names
        )
        return f"array({', '.join(f'features[{windows.names.index(source)}]' for source in sources)})"

    cases = " ".join(
        f"WHEN '{bucket}' THEN {build_features_sql(bucket)}"
        for bucket in PRODUCT_BUCKETS
    )
    product_df = explode_by_product(windows.rows).selectExpr(
        *CLIENT_BOOK_KEYS,
        "product_line_nm",
        "stage",
        "client_size",
        "target_year",
        f"CASE product_line_nm {cases} END AS features",
        "label",
    )
    return FeatureTable(product_df, names)


def size_bands(account_lines_df: DataFrame, as_of: Quarter) -> DataFrame:
    """Compute each client book's CSR revenue and size band for the two label years of the renewal models."""

    def aggregate_year(year: int) -> Column:
        revenue = total("net_revenue", F.col("ledger_year") == year)
        return F.struct(F.lit(year).alias("band_year"), revenue.alias("csr_revenue"))

    return (
        account_lines_df.filter(is_csr() & booked_by(as_of))
        .groupBy(*CLIENT_BOOK_KEYS)
        .agg(
            F.array(
                *(
                    aggregate_year(as_of.year - YEARS_BACK[stage])
                    for stage in (REFIT, TUNE)
                )
            ).alias("years")
        )
        .select(*CLIENT_BOOK_KEYS, F.inline("years"))
        .withColumn("client_size", client_size(F.col("csr_revenue")))
    )


def _target_expr(period: int, name: str) -> str:
    return f"coalesce(`{period}`.{name}, 0)"


def _build_windows(
    panel_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    targets: Sequence[str],
    latest_quarter: Quarter,
    sql_type: str,
    build_labels: Callable[[str, int], list[Column]],
    stages: Sequence[str],
) -> FeatureTable:
    """Build one row per key and stage with a single shuffle.

    ``build_labels`` derives a stage's label columns from ``targets``, which keep their full precision.
    """
    quarter_features = F.expr(
        f"array({', '.join(f'CAST({name} AS {sql_type})' for name in sorted(features))})"
    )
    feature_periods = [
        period for stage in stages for period in window_periods(latest_quarter, stage)
    ]
    last_label_period = min(max(feature_periods) + len(HORIZONS), latest_quarter.period)
    pivot_value = F.struct(
        F.when(row_period() <= max(feature_periods), quarter_features).alias(
            "features"
        ),
        *targets,
    )
    pivoted_df = pivot_periods(
        panel_df, keys, pivot_value, range(min(feature_periods), last_label_period + 1)
    )
    zeros_sql = f"array_repeat(CAST(0 AS {sql_type}), {len(features)})"

    def build_window(stage: str) -> Column:
        periods = window_periods(latest_quarter, stage)
        arrays_sql = ", ".join(
            f"coalesce(`{period}`.features, {zeros_sql})" for period in periods
        )
        features_col = F.expr(f"concat({arrays_sql}) AS features")
        return F.struct(
            F.lit(stage).alias("stage"), features_col, *build_labels(stage, periods[0])
        )

    return FeatureTable(
        pivoted_df.select(*keys, F.inline(F.array(*map(build_window, stages)))),
        window_feature_names(features),
    )
