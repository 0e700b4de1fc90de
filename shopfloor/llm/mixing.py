"""Resample data sources to target weights using entropy balancing (Hainmueller, 2012).

Among all per-document sampling rates that meet every source's token target, this picks the ones closest in relative
entropy (KL divergence) to sampling each document once. The solution is an exponential tilt,

    rate = min(max_copies, exp(tilt * size)),

where a source's tilt is the Lagrange multiplier of its token constraint. Rates for long documents deviate most from 1,
since that meets the target with the fewest documents dropped or repeated. The tilts minimize the convex dual, whose
gradient is each source's sampled tokens minus its target. Each document has one source, so the Hessian is diagonal
and a Newton step for all sources is a single aggregation over the size histogram. Neither documents nor sources are
collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.columns import unpack_row, normalize_text, word_count
from shopfloor.llm.ranking import add_shuffle_keys, compute_bucket_offsets, with_rank
from shopfloor.workspace import materialize, materialize_with_metric

# Rates are fixed-point integers (millionths), so rounding them to copy counts is exact and reproducible.
_RATE_UNITS = 1_000_000
_MAX_NEWTON_STEPS = 100


def balance_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    size: Column | None = None,
    source: str = "source",
    identity: tuple[str, ...] = ("doc_id", "text"),
) -> DataFrame:
    """Add each document's ``size``, sampling ``rate`` and ``copies``, and its source's ``source_size`` and ``target``.

    ``size`` is a document's token count and defaults to the word count of ``text``. A total of ``budget`` times the
    corpus token count is allocated to sources according to ``weights``, a DataFrame of (``source``, ``weight``). Each
    target is capped at ``max_copies`` times its source's size, and the excess is redistributed to the other sources
    by weight. A source's sampled tokens differ from its target by at most half its longest document, plus a tolerance
    of about one token per million. ``seed`` and the ``identity`` columns determine which documents of the same size
    get the extra copies left over from rounding.

    Null is treated as a regular source. A source with no positive weight or no tokens gets no copies, and multiple
    weights for one source are summed. A null or negative size is treated as 0, and such a document is kept once if
    its source has a nonzero target. Duplicate rows count as separate documents. Empty input produces empty output.
    Input columns are preserved unless they share a name with one of the five added columns.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget cannot be negative, and at least one copy must be allowed"
        )
    size = F.greatest(
        (word_count(normalize_text("text")) if size is None else size).cast("long"),
        F.lit(0),
    )
    # Wrap the source in a struct to make joins on it null-safe.
    group_key = F.struct(
        F.struct(F.col(source).alias("name")).alias("source"), size.alias("size")
    )
    keyed_docs = add_shuffle_keys(docs, group_key, seed, identity)
    offsets = materialize(compute_bucket_offsets(keyed_docs))
    histogram = offsets.filter("before = 0").select(
        "group.source", "group.size", F.col("total").alias("documents")
    )

    tilts = _solve_tilts(
        histogram,
        _compute_source_targets(histogram, weights, budget, max_copies),
        max_copies,
    )
    rate_units = F.round(_sampling_rate(max_copies) * _RATE_UNITS).cast("long")
    expected = F.col("units") * F.col("documents")
    # Systematic rounding: emit a copy each time the cumulative rate, ordered by size, crosses a half-integer.
    cumsum = (
        F.sum(expected).over(Window.partitionBy("source").orderBy(F.desc("size")))
        - expected
        + _RATE_UNITS // 2
    )
    group_rates = (
        histogram.join(tilts, "source")
        .withColumn("units", rate_units)
        .withColumn("sum", cumsum)
        .select(
            F.struct("source", "size").alias("group"),
            "size",
            "source_size",
            "target",
            "units",
            "sum",
        )
    )
    ranked = with_rank(keyed_docs, offsets.join(group_rates, "group"), "lot", "tie")
    copies = F.expr(
        f"int((sum + (rank + 1) * units) DIV {_RATE_UNITS} - (sum + rank * units) DIV {_RATE_UNITS})"
    )
    sampling_plan = ranked.withColumns(
        {"rate": F.col("units") / _RATE_UNITS, "copies": copies}
    )
    return unpack_row(sampling_plan, "size", "source_size", "target", "rate", "copies")


def expand_copies(sampling_plan: DataFrame) -> DataFrame:
    """Repeat each row from ``balance_sources`` ``copies`` times, adding a zero-based ``copy`` index."""
    return sampling_plan.filter("copies > 0").withColumn(
        "copy", F.explode(F.expr("sequence(0, copies - 1)"))
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return (``source``, ``weight``) rows by cycling through ``pattern`` over the sorted sources, nulls last."""
    order = F.col("source").asc_nulls_last()
    sources = (
        docs.select(F.col(source).alias("source")).distinct().repartitionByRange(order)
    )
    sources = materialize(
        sources.withColumns({"group": F.lit(0), "stretch": F.spark_partition_id()})
    )
    weight = F.lit([float(value) for value in pattern])[
        (F.col("rank") % len(pattern)).cast("int")
    ]
    return with_rank(sources, compute_bucket_offsets(sources), order).select(
        "source", weight.alias("weight")
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: raise the tokens per unit weight until the budget is used."""
    tokens = F.col("size") * F.col("documents")
    source_stats = histogram.groupBy("source").agg(
        F.sum(tokens).alias("source_size"),
        F.max("size").alias("longest"),
        F.try_divide(F.sum(tokens * F.col("size").cast("double")), F.sum(tokens)).alias(
            "typical"
        ),
    )
    grouped_weights = weights.filter("weight > 0").groupBy(
        F.struct(F.col("source").alias("name")).alias("source")
    )
    joined = source_stats.join(
        grouped_weights.agg(F.sum("weight").cast("double").alias("weight")),
        "source",
        "left",
    )
    sources, total_tokens = materialize_with_metric(
        joined.fillna({"weight": 0.0}), F.sum("source_size")
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        uncapped_weight, used = sources.agg(
            F.sum(F.when(~is_capped, weight)), F.sum(F.when(is_capped, cap))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget * total_tokens - (used or 0)) / uncapped_weight)
            <= level
        ):
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    """Return a document's sampling rate given its source's tilt. Targets at zero or at the cap need no tilt."""
    return (
        F.when(F.col("target") == 0, 0.0)
        .when(F.col("size") == 0, 1.0)
        .when(F.col("target") >= F.col("source_size") * max_copies, float(max_copies))
        .otherwise(
            F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(math.log(max_copies))))
        )
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's tilt using Newton's method on the dual.

    The rate cap makes the gradient non-smooth, so each tilt is bracketed by ``low`` and ``high``. A step that would
    leave the bracket falls back to the geometric mean of the bounds.
    """
    tilt = F.col("tilt")
    low = F.col("low")
    high = F.col("high")
    gradient = F.col("gradient")
    source_cols = ["source", "source_size", "target"]
    # If all documents had the same size, the tilt would be log_ratio / size, so the extreme sizes bracket it.
    log_ratio = F.log(F.try_divide("target", "source_size"))
    bounds = [log_ratio, F.try_divide(log_ratio, "longest")]
    state = targets.select(
        *source_cols,
        F.try_divide(log_ratio, "typical").alias("tilt"),
        F.least(*bounds).alias("low"),
        F.greatest(*bounds).alias("high"),
    )

    tokens = _sampling_rate(max_copies) * F.col("size") * F.col("documents")
    curvature = F.when(
        tilt * F.col("size") < math.log(max_copies), tokens * F.col("size")
    )
    is_converged = F.abs(gradient) <= F.greatest(
        F.col("target") / _RATE_UNITS, F.lit(0.01)
    )
    candidate = tilt - F.try_divide(gradient, "hessian")
    next_tilt = F.when((low < candidate) & (candidate < high), candidate).otherwise(
        F.signum(tilt) * F.sqrt(low * high)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        next_state = (
            histogram.join(state, "source")
            .groupBy(*source_cols, "tilt", "low", "high")
            .agg(
                (F.sum(tokens) - F.col("target")).alias("gradient"),
                F.sum(curvature).alias("hessian"),
            )
            .withColumn("low", F.when(gradient < 0, tilt).otherwise(low))
            .withColumn("high", F.when(gradient > 0, tilt).otherwise(high))
            .withColumn("tilt", F.when(is_converged, tilt).otherwise(next_tilt))
        )
        state, num_unconverged = materialize_with_metric(
            next_state, F.count_if(~is_converged)
        )
        if num_unconverged == 0:
            return state.select(*source_cols, "tilt")
    raise ArithmeticError(
        f"The rates of {num_unconverged} sources did not converge in {_MAX_NEWTON_STEPS} steps"
    )
