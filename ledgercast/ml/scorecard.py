"""Evaluation of published renewal probabilities against actual outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.operators.ranking import area_under_curve

# Maps each ROC AUC output column to the score expression it evaluates.
_AUC_SCORE_EXPRS = {"auc": "prediction_probability", "baseline_auc": "double(baseline)"}


def build_scorecard(outcomes_df: DataFrame, model_keys: Sequence[str]) -> DataFrame:
    """Compute the row count, actual and expected renewals, and both AUCs per model and overall (with null keys)."""
    groupings = (
        F.struct(
            *(F.when(F.lit(per_model), F.col(key)).alias(key) for key in model_keys)
        )
        for per_model in (True, False)
    )
    exploded_df = outcomes_df.withColumn("model", F.explode(F.array(*groupings)))
    totals_df = exploded_df.groupBy("model").agg(
        F.count("*").alias("scored_rows"),
        F.sum("label").alias("renewed_rows"),
        F.sum("prediction_probability").alias("expected_renewals"),
    )
    scores_df = exploded_df.selectExpr(
        "model",
        "label",
        f"posexplode(array({', '.join(_AUC_SCORE_EXPRS.values())})) AS (scorer, score)",
    )
    auc_cols = (
        F.expr(f"max(if(scorer = {index}, area, NULL)) AS {name}")
        for index, name in enumerate(_AUC_SCORE_EXPRS)
    )
    auc_df = (
        area_under_curve(scores_df, ["model", "scorer"], "score")
        .groupBy("model")
        .agg(*auc_cols)
    )
    return totals_df.join(auc_df, "model").select("model.*", "*").drop("model")
