"""Queries that run each training data preparation step separately so that its output can be inspected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.book import Book
from ledgercast.concurrency import run_concurrently
from ledgercast.features import matrices
from ledgercast.features.definitions import CLIENT_PRODUCT, PRODUCT
from ledgercast.features.matrices import ENTITY_KEYS
from ledgercast.functions.periods import QUARTER_COLUMNS, booked_by, row_period
from ledgercast.jobs.forecast import adjusted_forecast_matrix
from ledgercast.ml import cohorts, correlation, drift, sparsity, windows
from ledgercast.ml.categories import Indicators
from ledgercast.ml.families import constant_families
from ledgercast.ml.preparation import (
    RENEWAL_COHORT,
    PreparedInputs,
    prepare_forecast_inputs,
    prepare_renewal_inputs,
)
from ledgercast.ml.windows import HORIZONS, REFIT, SCORE, STAGES, FeatureTable
from ledgercast.operators.cleaning import filter_csr_lines
from ledgercast.operators.closing import history_quarters
from ledgercast.operators.frames import union_by_name
from ledgercast.operators.joins import join_wide
from ledgercast.operators.planning import HOLDING_KEYS
from ledgercast.operators.reshaping import to_wide
from ledgercast.plans.features import override_pivot
from ledgercast.schemas import TOTAL_TYPE
from ledgercast.sources.folders import materialize, output_folder
from ledgercast.sources.published import publish_parquet


def revenue_windows(
    book: Book, sql_type: str = "double", stages: Sequence[str] = STAGES
) -> FeatureTable:
    """Build windows of the eight revenue features for each client and product with closed CSR revenue."""
    as_of = book.calendar.as_of
    panel = book.revenue_mix(book.ledger.filter(booked_by(as_of)))
    return windows.forecast_windows(panel, CLIENT_PRODUCT, as_of, sql_type, stages)


def csr_windows(
    book: Book, sql_type: str = "double", stages: Sequence[str] = STAGES
) -> FeatureTable:
    """Build windows of CSR revenue for each client, recurring flag and product bucket."""
    as_of = book.calendar.as_of
    panel = matrices.build_product_csr_panel(book.by_account(book.ledger), as_of)
    return windows.product_windows(panel, as_of.year, sql_type, stages)


def forecast_training_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three windows for each client and product, with a column per feature, quarter and label."""
    labels = {f"label_h{horizon}": F.col("labels")[horizon] for horizon in HORIZONS}
    return (
        revenue_windows(Book(spark, folder), TOTAL_TYPE)
        .as_columns()
        .withColumns(labels)
        .drop("labels")
    )


def renewal_training_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's three windows with renewal label and model, even if the client does not hold the product."""
    return csr_windows(Book(spark, folder), TOTAL_TYPE).as_columns()


def stored_matrix_labels(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the wide forecast matrix with planner overrides and extract each horizon's labels from that table alone."""
    book = Book(spark, folder)
    overrides = override_pivot(spark, folder)
    as_of = book.zoned_calendar.as_of
    matrix = materialize(
        matrices.forecast_matrix(book.stored_summary), "matrix", small_splits=True
    )
    closed_quarters = [
        quarter for quarter in history_quarters(as_of.year) if quarter <= as_of
    ]
    wide_matrix = to_wide(
        matrix,
        ENTITY_KEYS,
        matrices.get_feature_names(matrix, ENTITY_KEYS),
        closed_quarters,
        as_of.year,
    )
    adjusted_matrix = join_wide(
        wide_matrix, materialize(overrides, "overrides"), HOLDING_KEYS
    )
    adjusted_matrix = adjusted_matrix.fillna(
        0, matrices.get_feature_names(overrides, HOLDING_KEYS)
    )
    published_matrix = publish_parquet(
        adjusted_matrix, output_folder(spark, output) / "adjusted_matrix_wide"
    )
    return windows.labels_from_wide(published_matrix.read(), ENTITY_KEYS)


def client_size_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Classify clients as small, medium or large in each of the two years before the as-of year."""
    book = Book(spark, folder)
    return windows.size_bands(book.by_account(book.ledger), book.calendar.as_of)


def forecast_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each forecast entity to its zone-and-product training cohort."""
    return _add_cohorts(
        _entity_quarters(Book(spark, folder)).select(*ENTITY_KEYS).distinct()
    )


def forecast_model_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List each forecast model with its entity count and the sum of its labels."""
    book = Book(spark, folder)
    as_of = book.zoned_calendar.as_of
    return cohorts.model_plan(
        _add_cohorts(windows.refit_labels(_entity_quarters(book), ENTITY_KEYS, as_of)),
        as_of,
    )


def approx_cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the client count at each forecast level, to size the models before building the matrix."""
    return cohorts.estimate_sizes(filter_csr_lines(Book(spark, folder).zoned))


def one_hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's one-hot indices, fitted per zone on the entities active in the refit window."""
    book = Book(spark, folder)
    is_active = F.bool_or(
        row_period().isin(*windows.window_periods(book.zoned_calendar.as_of, REFIT))
    )
    entities = _add_cohorts(
        _entity_quarters(book).groupBy(*ENTITY_KEYS).agg(is_active.alias("active"))
    )
    categorical_columns = ("model_industry", "market_segment", "cohort_product")
    index_columns = ("industry_slot", "segment_slot", "product_slot")
    encoder = Indicators.fit(
        entities.filter("active"), ["sales_zone"], categorical_columns
    )
    return encoder.attach_slots(entities, index_columns).select(
        *ENTITY_KEYS, *index_columns, "indicator_count"
    )


def constant_feature_families(spark: SparkSession, folder: str) -> DataFrame:
    """List each product's revenue features that are dropped for being constant in at least one past quarter."""
    book = Book(spark, folder)
    as_of = book.calendar.as_of
    panel = book.revenue_mix(book.ledger.filter(booked_by(as_of)))
    entities = panel.select(*CLIENT_PRODUCT).distinct()
    features = matrices.get_feature_names(panel, CLIENT_PRODUCT)
    return constant_families(panel, entities, PRODUCT, features, as_of.year)


def correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find highly correlated pairs of training features per product."""
    training = revenue_windows(Book(spark, folder)).stages(REFIT)
    pairs = correlation.find_correlated(training.rows, PRODUCT)
    features = (
        training.name_array()[F.col(member)].alias(f"feature_{member}")
        for member in "ab"
    )
    return pairs.select(*PRODUCT, F.inline("pairs")).select(
        *PRODUCT, *features, "correlation"
    )


def correlated_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the groups of correlated features per product."""
    training = revenue_windows(Book(spark, folder)).stages(REFIT)
    plan = correlation.plan_inputs(training, PRODUCT)
    groups = correlation.lineage(plan, PRODUCT, training.name_array()).filter(
        "group_number IS NOT NULL"
    )
    return groups.selectExpr(
        *PRODUCT,
        "group_number",
        "explode(sources) AS feature",
        "size(sources) AS group_size",
    )


def collapse_correlated(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each product's reduced training and scoring rows with their lineage, and return the group means."""
    output_dir = output_folder(spark, output)
    table = (
        revenue_windows(Book(spark, folder), TOTAL_TYPE)
        .stages(REFIT, SCORE)
        .materialize()
    )
    plan = materialize(
        correlation.plan_inputs(table.stages(REFIT), PRODUCT), "input-plan"
    )
    reduced = publish_parquet(
        correlation.collapse(table.rows, plan, PRODUCT), output_dir / "reduced_inputs"
    ).read()
    lineage = correlation.lineage(plan, PRODUCT, table.name_array())
    groups = (
        publish_parquet(lineage, output_dir / "reduced_lineage")
        .read()
        .filter("group_number IS NOT NULL")
    )
    values = PreparedInputs(reduced, groups).values(PRODUCT)
    return values.selectExpr(
        *CLIENT_PRODUCT, "stage", "group_number", "value AS group_value"
    )


def sparsity_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each training feature per product and report whether it is dropped, binned or log-transformed."""
    table = revenue_windows(Book(spark, folder)).stages(REFIT, SCORE)
    return _add_feature_names(
        sparsity.profile_features(table.rows, PRODUCT, F.col("stage") == REFIT), table
    )


def encoded_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the training and scoring values of the features retained by each product's sparsity rules."""
    table = revenue_windows(Book(spark, folder)).stages(REFIT, SCORE).materialize()
    rules = sparsity.profile_features(
        table.rows, PRODUCT, F.col("stage") == REFIT
    ).filter("encoding != 'drop'")
    values = PreparedInputs(table.rows, materialize(rules, "rules")).values(PRODUCT)
    encoded = sparsity.encode_value(F.col("value"), F.struct("encoding", "p99")).alias(
        "encoded_value"
    )
    return _add_feature_names(
        values.select(*CLIENT_PRODUCT, "stage", "position", "encoding", encoded), table
    )


def approx_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each training feature's distinct count and 99th percentile per product."""
    training = revenue_windows(Book(spark, folder)).stages(REFIT)
    return _add_feature_names(
        sparsity.estimate_profile(training.rows, PRODUCT), training
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's drift between training and scoring data per product."""
    table = revenue_windows(Book(spark, folder)).stages(REFIT, SCORE)
    profile = materialize(drift.band_profile(table, (*PRODUCT, "stage")), "profile")
    training, scoring = (
        profile.filter(F.col("stage") == stage) for stage in (REFIT, SCORE)
    )
    return drift.compare_profiles(training, scoring, PRODUCT)


def prepared_model_inputs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the final inputs of every forecast and renewal model, and return their catalogue.

    The catalogue has one row per cohort, phase and input, with its encoding, source features, and row count and
    mean for both training and scoring, computed from the written inputs.
    """
    book = Book(spark, folder)
    output_dir = output_folder(spark, output)
    as_of = book.zoned_calendar.as_of
    summary = book.stored_summary

    def publish_inputs(
        family: str, inputs: PreparedInputs, keys: Sequence[str]
    ) -> DataFrame:
        rows = publish_parquet(inputs.rows, output_dir / f"{family}_inputs").read()
        lineage = publish_parquet(
            inputs.lineage, output_dir / f"{family}_lineage"
        ).read()
        return (
            PreparedInputs(rows, lineage)
            .catalogue(keys)
            .withColumn("family", F.lit(family))
        )

    def publish_forecast_inputs() -> DataFrame:
        return publish_inputs(
            "forecast",
            prepare_forecast_inputs(adjusted_forecast_matrix(book), as_of),
            ["model"],
        )

    def publish_renewal_inputs() -> DataFrame:
        feature_windows = windows.renewal_windows(
            matrices.renewal_matrix(summary), as_of.year
        )
        return publish_inputs(
            "renewal",
            prepare_renewal_inputs(feature_windows.compress().materialize()),
            RENEWAL_COHORT,
        )

    catalogue = union_by_name(
        run_concurrently(spark, publish_forecast_inputs, publish_renewal_inputs)
    )
    detail_columns = catalogue.drop("family", "model", *RENEWAL_COHORT).columns
    return catalogue.select("family", "model.*", *RENEWAL_COHORT, *detail_columns)


def _entity_quarters(book: Book) -> DataFrame:
    """Return the forecast matrix rows with renewal revenue as the only feature."""
    holdings = book.holding_revenue.select(
        *HOLDING_KEYS, *QUARTER_COLUMNS, "renewal_revenue"
    )
    return matrices.join_client_attributes(holdings, book.booking_summary)


def _add_cohorts(entities: DataFrame) -> DataFrame:
    entities = materialize(entities, "entities")
    return cohorts.attach_cohorts(entities, cohorts.find_cohorts(entities))


def _add_feature_names(profile: DataFrame, table: FeatureTable) -> DataFrame:
    named_profile = profile.withColumn(
        "position", table.name_array()[F.col("position")]
    )
    return named_profile.withColumnRenamed("position", "feature")
