"""Availability metrics for production lines, sites and the whole fleet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.clock import micros_to_seconds
from shopfloor.functions.rules import (
    availability_columns,
    availability_percent,
    sum_as_decimal,
    sum_if,
)
from shopfloor.model import GAP, RUNNING, STATES, STOPPED
from shopfloor.operators.cumulative import with_running_aggregates, with_event_slice
from shopfloor.operators.intervals import edges
from shopfloor.operators.registry import join_production_lines
from shopfloor.workspace import materialize


def compute_availability_rollup(
    machine_totals: DataFrame, machines: DataFrame
) -> DataFrame:
    """Roll up availability by line, site and fleet, summing durations rather than averaging percentages.

    ``machine_totals`` comes from ``summarize_by_machine``. Machines without a site or line form their own groups.
    """
    level = F.when(F.grouping("site_id") == 1, "fleet").when(
        F.grouping("line_id") == 1, "site"
    )
    return (
        machine_totals.filter(F.col("last_us") > F.col("first_us"))
        .join(machines, "tag", "left")
        .rollup("site_id", "line_id")
        .agg(
            level.otherwise("line").alias("level"),
            F.count("*").alias("machines"),
            *[sum_as_decimal(f"{state}_us").alias(f"{state}_us") for state in STATES],
        )
        .select("level", "site_id", "line_id", "machines", *availability_columns())
    )


def rank_machines_by_downtime(
    machine_totals: DataFrame, machines: DataFrame, sites: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` machines by downtime at each site, with their share of the site's downtime."""
    machine_downtime = materialize(
        machine_totals.filter(F.col("stopped_us") > 0)
        .join(machines, "tag")
        .select("site_id", "tag", "running_us", "stopped_us")
    )
    site_downtime = machine_downtime.groupBy("site_id").agg(
        sum_as_decimal("stopped_us").cast("double").alias("site_stopped_us")
    )
    rank_window = Window.partitionBy("site_id").orderBy(F.desc("stopped_us"), "tag")
    return (
        machine_downtime.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= limit)
        .join(site_downtime, "site_id")
        .join(sites, "site_id")
        .select(
            "site_id",
            "position",
            "site_name",
            "tag",
            micros_to_seconds("stopped_us").alias("stopped_seconds"),
            (F.col("stopped_us") / F.col("site_stopped_us") * 100).alias(
                "site_share_percent"
            ),
            availability_percent(
                micros_to_seconds("running_us"), micros_to_seconds("stopped_us")
            ).alias("availability_percent"),
        )
    )


def compute_line_availability(spans: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute each line's availability and its peak number of concurrently stopped machines.

    A line is stopped while any of its machines is. A sweep over span boundaries counts the machines in each
    state. A line's time in a state is the sum of its exit timestamps minus the sum of its entry timestamps.
    """
    state_deltas = materialize(
        edges(join_production_lines(spans.filter(F.col("state") != GAP), machines))
        .groupBy("line_id", "at_us")
        .agg(
            *[
                sum_if(F.col("state") == s, F.col("step")).alias(f"{s}_step")
                for s in (RUNNING, STOPPED)
            ]
        )
    )
    state_counts = with_running_aggregates(
        with_event_slice(state_deltas, ["line_id"], "at_us"),
        ["line_id"],
        "at_us",
        F.col("slice"),
        sums={"running": F.col("running_step"), "stopped": F.col("stopped_step")},
    )
    state_after = _classify_line_state(F.col("running"), F.col("stopped"))
    state_before = _classify_line_state(
        F.col("running") - F.col("running_step"),
        F.col("stopped") - F.col("stopped_step"),
    )
    at_us = F.col("at_us").cast("decimal(20,0)")

    def sum_seconds_in_state(state: str) -> Column:
        elapsed_us = sum_if(state_before == state, at_us) - sum_if(
            state_after == state, at_us
        )
        return micros_to_seconds(elapsed_us.cast("long")).alias(f"{state}_seconds")

    percent = availability_percent(F.col("running_seconds"), F.col("stopped_seconds"))
    return (
        state_counts.groupBy("line_id")
        .agg(
            sum_seconds_in_state(RUNNING),
            sum_seconds_in_state(STOPPED),
            F.max("stopped").alias("peak_stopped"),
        )
        .withColumn("availability_percent", percent)
        .select(
            "line_id",
            "running_seconds",
            "stopped_seconds",
            "availability_percent",
            "peak_stopped",
        )
    )


def _classify_line_state(running_count: Column, stopped_count: Column) -> Column:
    return F.when(stopped_count > 0, STOPPED).when(running_count > 0, RUNNING)
