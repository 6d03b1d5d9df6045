"""Dormancy projection using a Markov chain over the length of a company's zero-spend streak."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    count,
    element_at,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.money import null_to_zero
from tallyhouse.operators.series import monthly_window, zero_streak
from tallyhouse.plans.spend.trends import dense_totals
from tallyhouse.settings import LOOK_BACK_MONTHS


def dormancy_outlook(
    monthly: DataFrame,
    last_month: date,
    months_ahead: int = 24,
    max_state: int = LOOK_BACK_MONTHS,
) -> DataFrame:
    """Project the expected number of companies in each state for each month after ``last_month``.

    A company's state is its number of consecutive zero-spend months, capped at ``max_state``.
    Transition probabilities are estimated from all companies and months up to ``last_month``. A
    state with no observed outgoing transitions is treated as absorbing.
    """
    window = monthly_window("societyId")
    state = least(zero_streak(col("totalAmount"), window), lit(max_state))
    # A row with no next state holds the company's current state.
    has_next = col("next_state").isNotNull()
    n_transitions = F.sum(when(has_next, col("n"))).over(Window.partitionBy("state"))
    transition_counts = (
        dense_totals(monthly, last_month)
        .withColumn("state", state)
        .withColumn("next_state", lead("state").over(window))
        .groupBy("state", "next_state")
        .agg(count("*").cast("double").alias("n"))
        .withColumn("chance", col("n") / n_transitions)
    )
    states = range(max_state + 1)
    initial_counts = [
        null_to_zero(F.sum(when(~has_next & (col("state") == s), col("n"))))
        for s in states
    ]
    # The transition matrix fits in a single row: at most one entry per pair of states.
    chain = transition_counts.agg(
        array(initial_counts).alias("present"),
        sort_array(
            collect_list(when(has_next, struct("state", "next_state", "chance")))
        ),
    ).toDF("present", "moves")

    projection = aggregate(
        sequence(lit(1), lit(months_ahead)),
        array("present"),
        lambda acc, _: array_append(acc, _apply_transition(element_at(acc, -1))),
    )
    return (
        chain.select(posexplode(projection).alias("months_ahead", "companies"))
        .filter(col("months_ahead") > 0)
        .select(
            "months_ahead", posexplode("companies").alias("state", "expected_companies")
        )
    )


def _apply_transition(state_counts: Column) -> Column:
    """Advance the expected number of companies per state by one month."""

    def compute_next_count(current_count: Column, state: Column) -> Column:
        return aggregate(
            F.filter("moves", lambda transition: transition["next_state"] == state),
            when(array_contains("moves.state", state), 0.0).otherwise(current_count),
            lambda acc, transition: acc
            + state_counts[transition["state"]] * transition["chance"],
        )

    return transform(state_counts, compute_next_count)
