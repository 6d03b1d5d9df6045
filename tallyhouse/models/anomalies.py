"""Anomaly scores for bills, relative to each company's billing history.

A company's baseline consists of the mean and variance of its log amounts and log inter-arrival
times, the frequency of each billing entity, and the frequency of non-charge bills. Amount and
inter-arrival time (``rhythm``) use leave-one-out statistics, shrunk towards a global prior to
support companies with few bills. Each comparison yields a surprise: the log-likelihood ratio of
the company's most likely bill to this one. The score is the sum of the four surprises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    nullif,
    struct,
    unix_micros,
    var_pop,
    when,
)

from tallyhouse.functions.money import null_to_zero
from tallyhouse.functions.text import null_to_empty
from tallyhouse.operators.ordered import group_sum, previous, scan_in_order
from tallyhouse.operators.skew import (
    hot_keys_from_counts,
    salted_join,
    with_group_aggregates,
)
from tallyhouse.plans.ledger import companies
from tallyhouse.session import materialize

# Weight of the global prior, as a pseudo-count of bills.
_PRIOR_BILLS = 4

# Use a heavy-tailed Student's t so that a single outlier does not dominate the other signals.
_DEGREES_OF_FREEDOM = 6

_METRICS = ("amount", "rhythm")


def bill_anomaly_scores(summary: DataFrame, societies: DataFrame) -> DataFrame:
    """Return each counted bill's four surprises, their sum ``score`` and the top ``reason``."""
    bills = materialize(_with_company_stats(summary, societies))
    moments = (moment(f"log_{name}") for name in _METRICS for moment in (avg, var_pop))
    global_stats = bills.agg(*moments).first()
    n_charges = col("n_charges")
    n_non_charges = col("n_bills") - col("n_charges")
    n_same_kind = when(col("is_charge"), n_charges).otherwise(n_non_charges)
    surprises = {
        "amount": _deviation("amount", *global_stats[:2]),
        "rhythm": _deviation("rhythm", *global_stats[2:]),
        "entity": log(col("n_usual_entity") / col("n_same_entity")),
        "kind": log(greatest(n_charges, n_non_charges) / n_same_kind),
    }
    scored = _with_entity_frequency(bills).select(
        "bill_id",
        "societyId",
        "createdAt",
        "amount",
        *(
            F.round(surprise, 6).alias(f"{name}_surprise")
            for name, surprise in surprises.items()
        ),
    )
    terms = {name: col(f"{name}_surprise") for name in surprises}
    reasons = (
        struct(c.alias("size"), lit(name).alias("name")) for name, c in terms.items()
    )
    return scored.withColumns(
        {"score": sum(terms.values()), "reason": greatest(*reasons)["name"]}
    )


def _with_company_stats(summary: DataFrame, societies: DataFrame) -> DataFrame:
    """Return each bill's log metrics with their per-company count, sum and sum of squares."""
    entity = null_to_empty("billingId").alias("entity")
    bills = summary.select("bill_id", "societyId", entity, "createdAt", "amount")
    gap_seconds = (unix_micros("createdAt") - unix_micros("previous_at")) / 1e6
    log_metrics = {
        "amount": log1p(F.abs(nullif("amount", lit(0)))),
        "rhythm": log1p(gap_seconds),
    }
    is_charge = (col("amount") > 0).eqNullSafe(True)

    company_stats = {
        "n_bills": group_sum(lit(1)),
        "n_charges": group_sum(is_charge.cast("int")),
    }
    for name, value in log_metrics.items():
        company_stats[f"{name}_count"] = group_sum(value.isNotNull().cast("int"))
        company_stats[f"{name}_sum"] = group_sum(value)
        company_stats[f"{name}_squares"] = group_sum(value * value)

    with_stats = scan_in_order(
        bills,
        ["societyId"],
        ["createdAt", "bill_id"],
        {"previous_at": previous(col("createdAt"))},
        company_stats,
        lookup=companies(societies),
    )
    log_cols = {f"log_{name}": value for name, value in log_metrics.items()}
    return with_stats.withColumns({**log_cols, "is_charge": is_charge}).drop(
        "previous_at"
    )


def _with_entity_frequency(bills: DataFrame) -> DataFrame:
    """Add the company's bill counts for this bill's entity and for its most frequent entity."""
    keys = ["societyId", "entity"]
    counts = materialize(bills.groupBy(keys).agg(count("*").alias("n_same_entity")))
    frequencies = with_group_aggregates(
        counts, ["societyId"], {"n_usual_entity": F.max("n_same_entity")}
    )
    hot_keys = hot_keys_from_counts(counts, keys, col("n_same_entity"))
    return salted_join(bills, frequencies, keys, row_id="bill_id", hot=hot_keys)


def _deviation(
    name: str, global_mean: float | None, global_variance: float | None
) -> Column:
    """Return a metric's negative log-likelihood relative to the company's mode, or 0 if missing."""
    if not global_variance:
        return lit(0.0)
    value = col(f"log_{name}")
    weight = col(f"{name}_count") - 1 + _PRIOR_BILLS
    mean = (col(f"{name}_sum") - value + _PRIOR_BILLS * global_mean) / weight
    prior_squares = _PRIOR_BILLS * (global_variance + global_mean**2)
    variance = (
        col(f"{name}_squares") - value * value + prior_squares
    ) / weight - mean * mean
    squared_z = F.pow(value - mean, 2) / greatest(variance, lit(1e-4))
    return null_to_zero(
        (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(squared_z / _DEGREES_OF_FREEDOM)
    )
