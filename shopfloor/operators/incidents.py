"""Correlate stoppages and gaps that share a root cause: an upstream machine, a line's collector, or the network."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.clock import to_micros, floor_to_multiple, micros_to_seconds
from shopfloor.model import DEFAULT_THRESHOLDS, STOPPED, Thresholds
from shopfloor.operators.cumulative import (
    with_running_aggregates,
    as_of_join,
    get_event_slice,
)
from shopfloor.operators.graph import find_connected_components, find_roots
from shopfloor.operators.intervals import edges
from shopfloor.operators.registry import join_production_lines
from shopfloor.operators.timeline import Timeline, interval_length_us
from shopfloor.workspace import materialize

# Offsets from a grid cell to four of its eight neighbors; the other four are covered by symmetry.
_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
_SLICES_PER_CELL = 100


def find_stoppage_root_causes(episodes: DataFrame, machines: DataFrame) -> DataFrame:
    """Trace each stoppage upstream along the material flow to its root stoppage.

    A stoppage's parent is the stoppage of its upstream machine that was already in progress when it began.
    Parents always start strictly earlier, so chains terminate even if the machine topology has cycles.
    """
    stoppages = materialize(
        episodes.filter(F.col("state") == STOPPED).select("tag", "start_us", "end_us")
    )
    node = F.struct("tag", "start_us")
    upstream_lookups = stoppages.join(
        machines.filter(F.col("upstream_tag").isNotNull()), "tag"
    ).select(
        node.alias("node"),
        F.col("upstream_tag").alias("tag"),
        (F.col("start_us") - 1).alias("at_us"),
    )
    parent_edges = (
        as_of_join(upstream_lookups, stoppages.withColumnRenamed("start_us", "at_us"))
        .filter(F.col("fact.end_us") > F.col("node.start_us"))
        .select(
            "node",
            F.struct("tag", F.col("fact.at_us").alias("start_us")).alias("parent"),
        )
    )
    root = F.coalesce("root", "node")
    return (
        stoppages.withColumn("node", node)
        .join(find_roots(parent_edges), "node", "left")
        .select(
            "tag",
            F.timestamp_micros("start_us").alias("started_at"),
            micros_to_seconds(interval_length_us()).alias("seconds"),
            root["tag"].alias("root_tag"),
            F.timestamp_micros(root["start_us"]).alias("root_started_at"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
        )
    )


def find_collector_outages(
    readings: DataFrame,
    machines: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find gaps in each line's combined readings, and count the machines reporting before and after each.

    Only the readings at which a machine stops or resumes reporting matter. A machine covers its line from when
    it resumes until one gap threshold after it stops reporting. An outage ends when coverage rises from zero.
    """
    gap_us = thresholds.gap_us
    at_us = F.col("at_us")
    is_resume = F.col("resumes")
    boundaries = materialize(
        join_production_lines(
            _find_collection_boundaries(readings, gap_us), machines
        ).drop("tag")
    )
    coverage_deltas = boundaries.groupBy(
        "line_id", F.when(is_resume, at_us).otherwise(at_us + gap_us).alias("end_us")
    ).agg(
        F.sum(F.when(is_resume, 1).otherwise(-1)).alias("step"),
        F.max(F.when(~is_resume, at_us)).alias("start_us"),
    )
    coverage = with_running_aggregates(
        coverage_deltas,
        ["line_id"],
        "end_us",
        get_event_slice("end_us"),
        sums={"covering": F.col("step")},
        maxima={"start_us": F.col("start_us")},
    )
    outages = coverage.filter(
        (F.col("covering") == F.col("step")) & F.col("start_us").isNotNull()
    )

    # Bin the range join: the ranges before and after an outage are one threshold long, so each overlaps two bins.
    range_start_us = F.col("side_us")
    binned_ranges = (
        outages.withColumn("resumes", F.explode(F.lit([False, True])))
        .withColumn(
            "side_us",
            F.when(is_resume, F.col("end_us")).otherwise(F.col("start_us") - gap_us),
        )
        .withColumn(
            "cell",
            F.explode(
                F.array(
                    floor_to_multiple(range_start_us, gap_us),
                    floor_to_multiple(range_start_us, gap_us) + gap_us,
                )
            ),
        )
    )
    return (
        binned_ranges.join(
            boundaries.withColumn("cell", floor_to_multiple(at_us, gap_us)),
            ["line_id", "resumes", "cell"],
        )
        .filter(at_us.between(range_start_us, range_start_us + gap_us))
        .groupBy(
            "line_id",
            F.timestamp_micros("start_us").alias("outage_start"),
            F.timestamp_micros("end_us").alias("outage_end"),
            micros_to_seconds(interval_length_us()).alias("outage_seconds"),
        )
        .agg(
            F.count_if(~is_resume).alias("machines_before"),
            F.count_if(is_resume).alias("machines_after"),
        )
    )


def group_gaps_into_incidents(
    gaps: DataFrame, tolerance: timedelta = timedelta(seconds=15)
) -> DataFrame:
    """Group gaps into incidents, each identified by its earliest gap.

    Two gaps are linked if both their starts and their ends are within ``tolerance``, and an incident is a
    connected component of linked gaps. A database failure gives every machine nearly the same gap, so a pairwise
    self-join would be quadratic. Instead, gaps are binned on a (start, end) grid with cells one tolerance wide.
    All gaps in a cell are linked, so only the links between neighboring cells need to be found.
    """
    width_us = to_micros(tolerance)
    binned_gaps = materialize(
        gaps.withColumn(
            "node",
            _grid_cell_key(
                floor_to_multiple("start_us", width_us),
                floor_to_multiple("end_us", width_us),
            ),
        )
    )
    components = find_connected_components(_find_linked_cells(binned_gaps, width_us))
    labeled_gaps = materialize(
        binned_gaps.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    incidents = (
        labeled_gaps.groupBy("component", "tag")
        .agg(F.min("start_us").alias("start_us"))
        .groupBy("component")
        .agg(
            F.min(F.struct("start_us", "tag")).alias("earliest"),
            F.count("*").alias("incident_machines"),
        )
    )
    return labeled_gaps.join(incidents, "component").select(
        "tag",
        F.timestamp_micros("start_us").alias("gap_start"),
        F.timestamp_micros("end_us").alias("gap_end"),
        F.timestamp_micros("earliest.start_us").alias("incident_start"),
        F.col("earliest.tag").alias("incident_tag"),
        "incident_machines",
    )


def _find_collection_boundaries(readings: DataFrame, gap_us: int) -> DataFrame:
    """Return the timestamps at which a tag ``resumes`` or stops reporting, including its first and last reading."""
    points = Timeline(readings.select("tag", "time")).points()
    offline_intervals = points.filter(
        F.col("end_us").isNull() | (interval_length_us() > gap_us)
    )
    boundaries = (
        edges(offline_intervals)
        .select("tag", "at_us", (F.col("step") < 0).alias("resumes"))
        .dropna()
    )
    first_readings = readings.groupBy("tag").agg(
        F.min(F.unix_micros("time")).alias("at_us")
    )
    return boundaries.unionByName(first_readings.withColumn("resumes", F.lit(True)))


def _grid_cell_key(start_us: Column, end_us: Column) -> Column:
    return F.struct(start_us.alias("start_us"), end_us.alias("end_us"))


def _find_linked_cells(binned_gaps: DataFrame, width_us: int) -> DataFrame:
    """Return the pairs of neighboring cells that are connected by at least one pair of linked gaps.

    Each offset (``step``) points from a ``near`` cell to a ``far`` cell. End times are negated if the offset is
    negative on the end axis. After subtracting one tolerance on both axes, a far gap is linked to exactly those
    near gaps that are greater than or equal to it on both. Sorting by one axis and keeping a running maximum of
    the other shows whether such a gap exists.
    """

    def shift_cell(sign: Column | int) -> Column:
        return _grid_cell_key(
            F.col("node.start_us")
            + F.col("step")[0] * sign * F.lit(width_us).cast("long"),
            F.col("node.end_us")
            + F.col("step")[1] * sign * F.lit(width_us).cast("long"),
        )

    is_far = F.col("far")
    shift_us = is_far.cast("long") * width_us
    end_sign = F.when(F.col("step")[1] < 0, -1).otherwise(1)
    sweep_points = (
        binned_gaps.withColumn(
            "step", F.explode(F.lit([list(offset) for offset in _NEIGHBOR_OFFSETS]))
        )
        .withColumn("far", F.explode(F.lit([False, True])))
        .select(
            shift_cell(-is_far.cast("int")).alias("node"),
            "step",
            "far",
            (shift_us - F.col("start_us")).alias("latest_first"),
            (end_sign * F.col("end_us") - shift_us).alias("height"),
        )
        .groupBy("node", "step", "latest_first")
        .agg(
            F.max(F.when(~is_far, F.col("height"))).alias("near"),
            F.min(F.when(is_far, F.col("height"))).alias("far"),
        )
    )
    running_maxima = with_running_aggregates(
        sweep_points,
        ["node", "step"],
        "latest_first",
        floor_to_multiple("latest_first", max(width_us // _SLICES_PER_CELL, 1)),
        maxima={"near": F.col("near")},
    )
    return (
        running_maxima.filter(F.col("near") >= F.col("far"))
        .select("node", shift_cell(1).alias("other"))
        .distinct()
    )
