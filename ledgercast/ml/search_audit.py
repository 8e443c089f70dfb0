"""Holdout evaluation of the hyperparameter search for revenue models.

A search reports the lowest of many losses, which is optimistically biased, and the bias grows with the number of
trials. Here the validation clients are split into two halves: each selects a trial and a round count, which are then
evaluated on the other. Each trial is fitted once for both halves and all budgets, since a smaller budget's trials are
a prefix of a larger one's.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.concurrency import map_concurrently
from ledgercast.ml.boosting import Boosting, BoostingSearch
from ledgercast.ml.fitting import build_model_metadata
from ledgercast.ml.joint import should_fit_jointly
from ledgercast.ml.revenue import (
    Curves,
    HorizonModel,
    Trial,
    horizon_models,
    run_trials_together,
)
from ledgercast.ml.windows import REFIT, TUNE

HALVES = ("a", "b")

_AUDIT_SCHEMA = {
    "horizon": "int",
    "trials": "int",
    "chosen_on": "string",
    "best_trial": "int",
    "rounds": "int",
    "search_loss": "double",
    "held_out_loss": "double",
    "untuned_loss": "double",
    "baseline_loss": "double",
    "held_out_rows": "bigint",
}


def assign_client_half(client_col: str, seed: int) -> Column:
    """Hash each client into one of the ``HALVES``, keeping all of its products together."""
    return F.lit(list(HALVES))[
        F.pmod(F.xxhash64(client_col, F.lit(seed)), F.lit(len(HALVES))).cast("int")
    ]


def audit_search(
    df: DataFrame, entity_keys: Sequence[str], client_col: str, search: BoostingSearch
) -> DataFrame:
    """Evaluate the best trial ``chosen_on`` each half against the other, per ``model``, horizon and ``trials`` budget.

    ``search_loss`` is the trial's loss on the selection half, and ``held_out_loss`` its loss on the holdout half. The
    holdout clients also give the ``untuned_loss`` (default hyperparameters) and the ``baseline_loss`` (repeating the
    previous year). Trials train on the ``tune`` rows, and the ``refit`` rows are split in half. Models without rows in
    both halves are skipped.
    """
    stage = F.col("stage")
    stage_half = F.concat_ws("-", "stage", assign_client_half(client_col, search.seed))
    sample_names = F.when(stage == TUNE, F.array(stage, stage_half)).when(
        stage == REFIT, F.array(stage_half)
    )
    models = horizon_models(
        df.withColumn("stage", F.explode(sample_names)), ["model"], entity_keys
    )
    finished = defaultdict(list)
    if should_fit_jointly(df.sparkSession, (model.rows for model in models)):
        pending = [
            (model, params)
            for model in models
            for params in _candidate_params(model, search)
        ]
        for model, params, curves in chain(
            *run_trials_together(pending, [f"{REFIT}-{half}" for half in HALVES])
        ):
            finished[id(model)].append((params, curves))

    def run_audit(model: HorizonModel) -> list[dict]:
        return model.for_each_name(_audit_model(model, search, finished[id(model)]))

    records = map_concurrently(df.sparkSession, run_audit, models)
    return build_model_metadata(
        df.sparkSession,
        chain(*records),
        {"model": dict(df.dtypes)["model"], **_AUDIT_SCHEMA},
    )


def _candidate_params(model: HorizonModel, search: BoostingSearch) -> list[Boosting]:
    """Return the default hyperparameters followed by the search candidates."""
    default_params = Boosting(rounds=search.max_rounds, seed=search.seed).for_rows(
        model.rows.sample(TUNE).size
    )
    return [default_params, *model.candidates(search)]


def _audit_model(
    model: HorizonModel,
    search: BoostingSearch,
    finished: list[tuple[Boosting, list[Curves]]],
) -> list[dict]:
    """Return one model's audit records, running its trials unless joint fitting has already ``finished`` them."""
    train_sample = model.rows.sample(TUNE)
    halves = [model.rows.sample(f"{REFIT}-{half}") for half in HALVES]
    if not all(half.size for half in halves):
        return []
    default_params, *candidates = _candidate_params(model, search)
    results = finished or model.run_trials(
        [default_params, *candidates], train_sample, halves
    )
    trials = {
        params: [Trial(params, *curves) for curves in curves_by_half]
        for params, curves_by_half in results
    }

    records = []
    for selection, holdout in permutations(range(len(HALVES))):
        reference_metrics = {
            "untuned_loss": trials[default_params][holdout].round_losses[-1],
            "baseline_loss": model.baseline_loss(
                model.rows.sample(f"{TUNE}-{HALVES[holdout]}"), halves[holdout]
            ),
            "held_out_rows": halves[holdout].size,
        }
        for budget in range(1, len(candidates) + 1):
            best_trial = min(
                (trials[params][selection] for params in candidates[:budget]),
                key=lambda trial: trial.loss,
            )
            trial_metrics = {
                "best_trial": candidates.index(best_trial.tried) + 1,
                "rounds": best_trial.best.rounds,
                "search_loss": best_trial.loss,
                "held_out_loss": trials[best_trial.tried][holdout].round_losses[
                    best_trial.best.rounds - 1
                ],
            }
            records.append(
                {
                    "horizon": model.horizon,
                    "trials": budget,
                    "chosen_on": HALVES[selection],
                    **trial_metrics,
                    **reference_metrics,
                }
            )
    return records
