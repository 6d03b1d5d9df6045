"""Churn model: the probability that a company billed in one quarter has no bills in the next."""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    explode,
    lit,
    log1p,
    sqrt,
    when,
)

from tallyhouse.functions.calendar import month_of, month_diff, utc_day
from tallyhouse.functions.money import total
from tallyhouse.models.evaluation import Evaluated
from tallyhouse.models.regression import fit_probability
from tallyhouse.plans.ledger import join_known_companies
from tallyhouse.session import materialize

_QUARTER = 3
_MEMORY_MONTHS = 12


def churn_risk(
    summary: DataFrame,
    societies: DataFrame,
    holdout_start: date,
    training_quarters: int = 8,
) -> Evaluated:
    """Score churn risk for companies billed in the quarter before the month ``holdout_start``.

    The model is trained on snapshots taken at the start of earlier quarters, whose labels are
    known before ``holdout_start``. Later bills only determine the holdout label ``went_silent``,
    which is used to compute the area under the ROC curve.

    Args:
        training_quarters: number of most recent quarters to train on. This bounds the training
            set; companies within a quarter are not sampled.
    """
    cutoffs = [
        month_of(holdout_start, -_QUARTER * lag) for lag in range(training_quarters + 1)
    ]
    activity = summary.groupBy("societyId", "month").agg(
        count("*").alias("n_bills"), utc_day(F.max("createdAt")).alias("last_day")
    )
    features = _features()
    snapshots = materialize(
        join_known_companies(activity, societies)
        .withColumn("cutoff", explode(array(*map(lit, cutoffs))))
        .withColumn("ago", month_diff("month", "cutoff"))
        .filter(col("ago").between(1 - _QUARTER, _MEMORY_MONTHS))
        .groupBy("societyId", "cutoff")
        .agg(
            (_bills(1, _QUARTER) > 0).alias("was_billed"),
            (_bills(1 - _QUARTER, 0) == 0).alias("went_silent"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter("was_billed")
    )
    is_holdout = col("cutoff") == cutoffs[0]
    model = fit_probability(
        snapshots.filter(~is_holdout), list(features), "went_silent"
    )
    risk = model.prediction.alias("risk")
    scores = snapshots.filter(is_holdout).select("societyId", "went_silent", risk)
    return Evaluated(
        scores, {"area_under_roc": _area_under_roc(scores), **model.metrics}
    )


def _bills(min_lag: int, max_lag: int) -> Column:
    """Count the bills from ``min_lag`` to ``max_lag`` months before the cutoff, inclusive."""
    return total("n_bills", where=col("ago").between(min_lag, max_lag))


def _features() -> dict[str, Column]:
    before_cutoff = col("ago") >= 1
    return {
        "last_month": log1p(_bills(1, 1)),
        "last_quarter": log1p(_bills(1, 3)),
        "quarter_before": log1p(_bills(4, 6)),
        "coming_quarter_last_year": log1p(_bills(10, 12)),
        "last_year": log1p(_bills(1, 12)),
        "months_billed": count_if(before_cutoff),
        "months_known": F.max("ago"),
        "quiet_for": sqrt(F.min(when(before_cutoff, date_diff("cutoff", "last_day")))),
    }


def _area_under_roc(scores: DataFrame) -> float | None:
    if scores.select("went_silent").distinct().count() < 2:
        return None
    labelled = scores.select("risk", col("went_silent").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )
