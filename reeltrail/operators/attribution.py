"""Multi-touch attribution using a Markov chain over the traffic sources in full visitor journeys.

Based on Anderl et al., "Mapping the customer journey" (2016). A source's removal effect is the
share of conversions (completed plays) that would be lost if every journey ended on reaching it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    flatten,
    inline,
    isnull,
    lead,
    lit,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from reeltrail.functions.columns import filled, null_as_false, sum_columns
from reeltrail.functions.kernels import MarkovChain
from reeltrail.functions.signals import is_event_type
from reeltrail.functions.times import period
from reeltrail.joins import fits_broadcast
from reeltrail.operators.timelines import (
    PRECEDING_ROWS_FRAME,
    SLICE_DURATION,
    EVENT_TIME_COLUMN,
    filter_timestamped_events,
)
from reeltrail.storage import IterationCheckpointer, materialize

# Source states are prefixed so that they cannot collide with these three reserved states.
START, WON, LOST = "start", "won", "lost"
_SOURCE_PREFIX = "via "

_TRANSITIONS_PER_TASK = 2_000
_STEPS_PER_CHECKPOINT = 5


def count_journey_transitions(events: DataFrame) -> DataFrame:
    """Count transitions (``moves``) from each ``origin`` to each ``target`` state over all journeys.

    A journey runs from `START` through the sources of a visitor's ad clicks before their first
    completed play, and ends in `WON` if there is such a play and in `LOST` if not.
    """
    user_window = Window.partitionBy("user_id").orderBy("slice")
    already_converted = F.max("wins").over(
        user_window.rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    slices = (
        _aggregate_time_slices(events)
        .withColumns(
            {
                "won_before": already_converted,
                "onward": lead("opening", default=LOST).over(user_window),
            }
        )
        .filter(~null_as_false(col("won_before")) & (col("opening") != WON))
    )

    def to_transitions(touch: Column) -> Column:
        state = touch["state"]
        target = coalesce(touch["target"], col("onward"))
        return array(
            _transition_struct(state, target, touch["moves"]),
            _transition_struct(state, state, touch["copies"]),
        )

    start_transition = when(
        isnull("won_before"), _transition_struct(lit(START), col("opening"), lit(1))
    )
    return (
        slices.select(
            inline(
                array_append(
                    flatten(transform("touches", to_transitions)), start_transition
                )
            )
        )
        .filter(col("moves") > 0)
        .groupBy("origin", "target")
        .agg(*sum_columns(["moves"]))
    )


def source_removal_effect(events: DataFrame, max_steps: int = 30) -> DataFrame:
    """Compute each source's removal effect on the probability of converting within ``max_steps``."""
    outgoing_total = F.sum("moves").over(Window.partitionBy("origin"))
    chain = materialize(
        count_journey_transitions(events).withColumn(
            "chance", col("moves") / outgoing_total
        )
    )
    # START has no incoming transitions, so removing it gives the baseline with all sources present.
    scenarios = chain.groupBy(col("origin").alias("state")).agg(
        F.sum("moves").alias("touches")
    )
    solve = _solve_with_broadcast if fits_broadcast(chain) else _solve_with_joins
    probabilities = materialize(solve(chain, scenarios, max_steps))

    baseline = (
        probabilities.filter(col("state") == START).select("chance_without").scalar()
    )
    removal_effect = 1 - try_divide("chance_without", "base_chance")
    return (
        probabilities.filter(col("state") != START)
        .withColumn("base_chance", baseline)
        .select(
            substr("state", lit(len(_SOURCE_PREFIX) + 1)).alias("utm_source"),
            "touches",
            "base_chance",
            "chance_without",
            F.round(removal_effect, 6).alias("removal_effect"),
        )
    )


def _aggregate_time_slices(events: DataFrame) -> DataFrame:
    """Pre-aggregate journeys by short time slice, so that no task sorts a visitor's full history.

    Each slice has its first state (``opening``), a conversion flag (``wins``) and its ``touches``
    up to the conversion. These hold, per state and next state (null for the slice's last touch),
    the transition count (``moves``) and the number of additional duplicate events (``copies``).
    """
    is_touch = is_event_type("ad_click") & filled("utm_source")
    state = (
        when(is_touch, concat(lit(_SOURCE_PREFIX), "utm_source"))
        .otherwise(WON)
        .alias("state")
    )
    journey_events = filter_timestamped_events(
        events.filter(is_touch | is_event_type("play_complete")), "user_id"
    )

    is_conversion = col("state") == WON
    slice_window = Window.partitionBy("user_id", "slice").orderBy(
        EVENT_TIME_COLUMN, ~is_conversion, "state"
    )
    touch_struct = when(~is_conversion, struct("state", "target", "moves", "copies"))
    return (
        journey_events.groupBy("user_id", EVENT_TIME_COLUMN, state)
        .count()
        .withColumn("slice", period(col(EVENT_TIME_COLUMN), SLICE_DURATION))
        .withColumns(
            {
                "won_before": F.max(is_conversion).over(
                    slice_window.rowsBetween(*PRECEDING_ROWS_FRAME)
                ),
                "target": lead("state").over(slice_window),
                "opening": first("state").over(slice_window),
            }
        )
        .filter(~null_as_false(col("won_before")))
        .groupBy("user_id", "slice", "opening", "state", "target")
        .agg(F.count("*").alias("moves"), F.sum(col("count") - 1).alias("copies"))
        .groupBy("user_id", "slice", "opening")
        .agg(
            F.max(is_conversion).alias("wins"),
            collect_list(touch_struct).alias("touches"),
        )
    )


def _transition_struct(
    origin: Column, target: Column, transition_count: Column
) -> Column:
    count = transition_count.cast("bigint")
    return struct(origin.alias("origin"), target.alias("target"), count.alias("moves"))


def _solve_with_broadcast(
    chain: DataFrame, scenarios: DataFrame, max_steps: int
) -> DataFrame:
    """Broadcast a chain that is known to be small and solve the removal scenarios in parallel."""
    transitions = chain.toArrow()
    broadcast_transitions = chain.sparkSession.sparkContext.broadcast(transitions)

    @arrow_udf("double")
    def conversion_probability(removed_states: pa.Array) -> pa.Array:
        solve = MarkovChain(broadcast_transitions.value).chance_to_reach
        probabilities = [
            solve(WON, START, state, max_steps) for state in removed_states.to_pylist()
        ]
        return pa.array(probabilities, pa.float64())

    # Repartition by compute cost: each scenario is a small row but needs a pass over all transitions.
    partitioned_scenarios = scenarios.repartition(
        1 + len(transitions) // _TRANSITIONS_PER_TASK
    )
    return partitioned_scenarios.withColumn(
        "chance_without", conversion_probability("state")
    )


def _solve_with_joins(
    chain: DataFrame, scenarios: DataFrame, max_steps: int
) -> DataFrame:
    """Solve all removal scenarios together with one join per step, for a chain of any size."""
    won_self_loop = chain.sparkSession.createDataFrame(
        [(WON, WON, 1.0)], ["origin", "target", "chance"]
    )
    transitions = (
        chain.filter(col("target") != LOST).drop("moves").unionByName(won_self_loop)
    )
    distribution = scenarios.select(
        "state", lit(START).alias("origin"), lit(1.0).alias("mass")
    )
    checkpointer = IterationCheckpointer()
    for step in range(1, max_steps + 1):
        distribution = (
            distribution.join(transitions, "origin")
            .filter(col("target") != col("state"))
            .groupBy("state", col("target").alias("origin"))
            .agg(F.sum(col("mass") * col("chance")).alias("mass"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            distribution = checkpointer.write(distribution)
    converted = distribution.filter(col("origin") == WON).select(
        "state", col("mass").alias("chance_without")
    )
    return scenarios.join(converted, "state", "left").fillna({"chance_without": 0.0})
