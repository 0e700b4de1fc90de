"""Combine measured machine time with manually entered orders, production reports and downtime notes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.clock import SECOND, floor_to_multiple, micros_to_seconds
from shopfloor.functions.rules import (
    availability_percent,
    sum_as_decimal,
    classify_live_status,
    running_fraction,
    sum_state_durations,
)
from shopfloor.functions.text import tidy_reason
from shopfloor.model import DEFAULT_THRESHOLDS, NO_DATA, RUNNING, STOPPED, Thresholds
from shopfloor.operators.cumulative import with_running_aggregates, as_of_join
from shopfloor.operators.intervals import edges, read_meters, time_within, top_cover
from shopfloor.operators.timeline import Timeline, interval_length_us
from shopfloor.workspace import materialize, materialize_with_metric

# Fallback reasons for stopped time: UNCLASSIFIED if its note has no reason, UNREPORTED if no note covers it.
UNCLASSIFIED = "unclassified"
UNREPORTED = "unreported"


def compute_order_oee(
    spans: DataFrame, orders: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute overall equipment effectiveness (availability * performance * quality) for each closed order.

    All four metrics are uncapped fractions, so an incorrect cycle time or reported quantity stays visible.
    """
    closed_orders = _to_intervals(orders, "order_id", "ideal_cycle_seconds")
    reported_quantities = (
        reports.select("report_id", "order_id", "good_qty", "scrap_qty")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum("good_qty").alias("good_qty"), F.sum("scrap_qty").alias("scrap_qty"))
    )
    running_seconds = micros_to_seconds("running_us")
    stopped_seconds = micros_to_seconds("stopped_us")
    total_qty = F.col("good_qty") + F.col("scrap_qty")
    return (
        time_within(spans, closed_orders, (RUNNING, STOPPED))
        .join(reported_quantities, "order_id", "left")
        .fillna(0, ["good_qty", "scrap_qty"])
        .select(
            "order_id",
            "tag",
            running_seconds.alias("running_seconds"),
            stopped_seconds.alias("stopped_seconds"),
            "good_qty",
            "scrap_qty",
            running_fraction(running_seconds, stopped_seconds).alias("availability"),
            F.try_divide(
                F.col("ideal_cycle_seconds").cast("double") * total_qty, running_seconds
            ).alias("performance"),
            F.when(total_qty > 0, F.col("good_qty") / total_qty).alias("quality"),
        )
        .withColumn(
            "oee", F.col("availability") * F.col("performance") * F.col("quality")
        )
    )


def compute_planned_stop_availability(spans: DataFrame, notes: DataFrame) -> DataFrame:
    """Compute availability excluding stopped time covered by planned-stop notes. Overlaps count once."""
    spans = materialize(spans.select("tag", "start_us", "end_us", "state"))
    note_deltas = (
        edges(_to_intervals(notes.filter("is_planned")))
        .groupBy("tag", "at_us")
        .agg(F.sum("step").alias("step"))
    )
    # A planned period starts when the open note count rises above zero and ends when it returns to zero.
    open_notes = F.col("open_notes")
    boundary_sign = (open_notes - F.col("step") > 0).cast("int") - (
        open_notes > 0
    ).cast("int")
    planned_downtime = (
        read_meters(spans, note_deltas, [STOPPED], open_notes=F.col("step"))
        .groupBy("tag")
        .agg(F.sum(boundary_sign * F.col("stopped_us")).alias("planned_us"))
    )
    running_seconds = micros_to_seconds("running_us")
    unplanned_seconds = micros_to_seconds(F.col("stopped_us") - F.col("planned_us"))
    return (
        spans.groupBy("tag")
        .agg(*sum_state_durations(interval_length_us()))
        .join(planned_downtime, "tag", "left")
        .fillna({"planned_us": 0})
        .select(
            "tag",
            running_seconds.alias("running_seconds"),
            micros_to_seconds("planned_us").alias("planned_stop_seconds"),
            unplanned_seconds.alias("unplanned_stop_seconds"),
            availability_percent(running_seconds, unplanned_seconds).alias(
                "availability_percent"
            ),
        )
    )


def sum_stopped_time_by_reason(spans: DataFrame, notes: DataFrame) -> DataFrame:
    """Sum ``stopped_us`` per tag and reason. Where notes overlap, use the most recently entered one.

    Note start and end times split each tag's history into indexed segments, each with a single reason.
    """
    stopped_spans = materialize(
        spans.filter(F.col("state") == STOPPED).select(
            "tag", "start_us", "end_us", "state"
        )
    )
    reason = F.coalesce(tidy_reason(F.col("reason")), F.lit(UNCLASSIFIED))
    note_edges = edges(
        _to_intervals(notes, F.struct("note_id", reason.alias("reason")).alias("claim"))
    )
    boundaries = (
        note_edges.select("tag", "at_us").distinct().withColumn("is_cut", F.lit(1))
    )
    boundaries = materialize(
        read_meters(stopped_spans, boundaries, [STOPPED], index=F.col("is_cut"))
    )
    segment_notes = top_cover(
        note_edges.join(boundaries, ["tag", "at_us"])
        .groupBy("tag", "claim")
        .agg(F.min("index").alias("low"), F.max("index").alias("high"))
    )
    # Add each boundary's cumulative stopped time to the segment it ends and subtract it from the one it starts.
    index = F.col("index")
    stopped_us = F.col("stopped_us")
    segment_deltas = boundaries.select(
        "tag",
        F.stack(F.lit(2), index - 1, stopped_us, index, -stopped_us).alias(
            "index", "stopped_us"
        ),
    )
    reason_deltas = F.stack(
        F.lit(2), F.col("claim.reason"), stopped_us, F.lit(UNREPORTED), -stopped_us
    )
    return (
        segment_deltas.join(segment_notes, ["tag", "index"])
        .select("tag", reason_deltas.alias("reason", "stopped_us"))
        .union(stopped_spans.select("tag", F.lit(UNREPORTED), interval_length_us()))
        .groupBy("tag", "reason")
        .agg(F.sum(stopped_us.cast("decimal(20,0)")).cast("long").alias("stopped_us"))
        .filter(stopped_us > 0)
    )


def compute_downtime_pareto(spans: DataFrame, notes: DataFrame) -> DataFrame:
    """Rank downtime reasons by measured stopped time, descending, with their shares and cumulative shares."""
    lost_us = F.col("lost_us")
    reason_totals, total_us = materialize_with_metric(
        sum_stopped_time_by_reason(spans, notes)
        .groupBy("reason")
        .agg(
            sum_as_decimal("stopped_us").alias("lost_us"),
            F.count("*").alias("machines"),
        ),
        F.sum(lost_us).cast("double"),
    )
    # Reasons are free text, so their cardinality can be as high as the number of notes.
    ranked_reasons = with_running_aggregates(
        reason_totals.withColumn("largest_first", F.struct(-lost_us, "reason")),
        [],
        "largest_first",
        floor_to_multiple(-lost_us, SECOND),
        sums={"position": F.lit(1), "so_far_us": lost_us},
    )
    return ranked_reasons.select(
        "reason",
        F.col("position").cast("int"),
        micros_to_seconds(lost_us).alias("stopped_seconds"),
        "machines",
        (lost_us.cast("double") / total_us * 100).alias("share_percent"),
        (F.col("so_far_us").cast("double") / total_us * 100).alias(
            "cumulative_percent"
        ),
    )


def join_reports_to_orders(reports: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate reports and add the ``tag`` of each report's order, or null if the order is unknown."""
    unique_reports = reports.select("report_id", "order_id", "reported_at").distinct()
    return unique_reports.join(
        orders.select("order_id", "tag"), "order_id", "left"
    ).drop("order_id")


def check_production_status(
    reports: DataFrame,
    orders: DataFrame,
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Join each production report to its machine's latest reading at or before it, and derive the status."""
    timeline = Timeline(readings.select("tag", "time", "value"))
    sliced_readings = timeline.sliced().select(
        "tag", F.unix_micros("time").alias("at_us"), "slice", "value"
    )
    tagged_reports = join_reports_to_orders(reports, orders).withColumn(
        "at_us", F.unix_micros("reported_at")
    )
    return as_of_join(
        timeline.with_slice(tagged_reports, F.col("at_us")), sliced_readings
    ).select(
        "report_id",
        "reported_at",
        "tag",
        F.timestamp_micros("fact.at_us").alias("reading_time"),
        "fact.value",
        classify_live_status(
            F.col("fact.value"), F.col("at_us") - F.col("fact.at_us"), thresholds
        ).alias("status"),
    )


def classify_production_reports(
    reports: DataFrame,
    orders: DataFrame,
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Classify each report by its machine's readings in an inclusive lookback window of one gap threshold.

    Counts are differences of cumulative counts, which avoids a range join between reports and readings.
    """
    tagged_reports = join_reports_to_orders(reports, orders)
    reported_at_us = F.unix_micros("reported_at")
    window_edges = edges(
        tagged_reports.withColumns(
            {
                "start_us": reported_at_us - thresholds.gap_us - 1,
                "end_us": reported_at_us,
            }
        )
    )
    above_threshold = (F.col("value") > thresholds.running_above_value).alias("above")
    timeline = Timeline(readings.select("tag", "time", above_threshold))
    reading_counts = timeline.counted().select(
        "tag", F.unix_micros("time").alias("at_us"), "above", "copies"
    )
    events = reading_counts.unionByName(
        window_edges.select("tag", "at_us").dropna().distinct(),
        allowMissingColumns=True,
    )
    cumulative_counts = with_running_aggregates(
        timeline.with_slice(events, F.col("at_us")),
        ["tag"],
        "at_us",
        F.col("slice"),
        sums={
            "readings": F.col("copies"),
            "running_readings": F.when(F.col("above"), F.col("copies")),
        },
    )
    count_aggs = [
        F.coalesce(F.sum(-F.col("step") * F.col(name)), F.lit(0)).alias(name)
        for name in ("readings", "running_readings")
    ]
    verdict = F.when(F.col("running_readings") > 0, RUNNING).when(
        F.col("readings") > 0, STOPPED
    )
    return (
        window_edges.join(
            cumulative_counts.filter(F.col("copies").isNull()), ["tag", "at_us"], "left"
        )
        .groupBy("report_id", "reported_at", "tag")
        .agg(*count_aggs)
        .withColumn("verdict", verdict.otherwise(NO_DATA))
    )


def _to_intervals(records: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``tag``, ``start_us``, ``end_us`` and ``extra_columns`` from records with a positive duration."""
    return records.filter(F.col("ended_at") > F.col("started_at")).select(
        "tag",
        F.unix_micros("started_at").alias("start_us"),
        F.unix_micros("ended_at").alias("end_us"),
        *extra_columns
    )
