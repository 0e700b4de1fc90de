"""Document quality rules, with failures recorded as a bitmask.

Text metrics and rules are evaluated once, producing a table with the metrics and one bit per failed rule. A policy is
just a pair of masks over those bits, so comparing policies or measuring a rule's impact never rescans the texts. The
rules are based on those in Rae et al. ("Scaling language models", 2021) that do not need a word list.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.columns import pack_row, unpack_row, normalize_text
from shopfloor.llm.text_measures import MEASURES, measure_texts
from shopfloor.llm.workers import make_arrow_udf
from shopfloor.sources.folder import Folder

# Maps each rule name to its SQL failure condition. A rule's position determines its bit in the mask.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "broken_encoding": "100 * n_broken_words > 5 * n_words",
    "mostly_not_words": "100 * n_lettered_words < 50 * n_words",
    "few_lettered_words": "100 * n_lettered_words < 80 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
}

_RULES_FILENAME = "_rules.json"


def rule_mask(names: Sequence[str]) -> int:
    """Return the bitmask for the named rules."""
    if unknown := set(names) - RULES.keys():
        raise ValueError(f"There are no such rules: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in names)


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerance`` of the ``warnings``."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerance: int = 1

    def keeps(self, failed_rules: Column) -> Column:
        n_warnings = F.bit_count(failed_rules.bitwiseAND(rule_mask(self.warnings)))
        return (failed_rules.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_warnings <= self.tolerance
        )


BASE_POLICY = Policy(1, ("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    (
        *BASE_POLICY.fatal,
        "many_symbols",
        "shouting",
        "one_word_dominates",
        "broken_encoding",
        "mostly_not_words",
    ),
    (
        "few_lettered_words",
        "odd_word_length",
        "repeated_lines",
        "mostly_bullets",
        "trailing_ellipses",
    ),
)


def evaluate_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a column for each metric in ``text_measures.MEASURES``, and the ``failed_rules`` bitmask.

    Null or empty texts score 0 on every metric and fail ``too_few_words``. Long texts are not truncated. All rows are
    preserved, including duplicates, and existing columns with the same names are replaced. Does not shuffle.
    """
    measure_udf = make_arrow_udf(
        docs.sparkSession,
        measure_texts,
        ", ".join(f"{name} BIGINT" for name in MEASURES),
    )
    metrics = pack_row(docs, measures=measure_udf(normalize_text(text))).select(
        "row", "measures.*"
    )
    return unpack_row(
        metrics.withColumn("failed_rules", _failed_rules_mask()),
        *MEASURES,
        "failed_rules",
    )


def write_quality_metrics(
    docs: DataFrame, path: str, keys: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Write and return the ``keys`` and quality metrics of ``docs``. Rule definitions are saved too, but texts are not."""
    evaluate_rules(docs, text).select(*keys, *MEASURES, "failed_rules").write.parquet(
        path
    )
    Folder(docs.sparkSession, path).write_record(_RULES_FILENAME, RULES)
    return read_quality_metrics(docs.sparkSession, path)


def read_quality_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read stored quality metrics, recomputing ``failed_rules`` from them if the rules have changed."""
    metrics = spark.read.parquet(path)
    stored_rules = Folder(spark, path).read_record(_RULES_FILENAME) or {}
    return (
        metrics
        if list(stored_rules.items()) == list(RULES.items())
        else metrics.withColumn("failed_rules", _failed_rules_mask())
    )


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add a ``kept`` flag for each document and the ``policy_version`` that produced it."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failed_rules")),
            "policy_version": F.lit(policy.version),
        }
    )


def keep_passing(
    docs: DataFrame, policy: Policy = CURRENT_POLICY, text: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, with only their original columns."""
    return (
        apply_policy(evaluate_rules(pack_row(docs, text=F.col(text))), policy)
        .filter("kept")
        .select("row.*")
    )


def ablate_rules(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """For each ``rule``, count the documents that fail it, those that fail only it, and the documents and words
    recovered by removing it from the policy. Empty input returns an empty DataFrame."""
    rules = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.lit(rule_mask([name])).alias("bit"))
            for name in RULES
        ]
    )
    failed_rules = F.col("failed_rules")
    rule_bit = F.col("bit")
    is_recovered = ~policy.keeps(failed_rules) & policy.keeps(
        failed_rules.bitwiseAND(F.bitwise_not(rule_bit))
    )
    return (
        _aggregate_by_failure_mask(metrics)
        .select("*", F.inline(rules))
        .groupBy("rule")
        .agg(
            _sum_where(failed_rules.bitwiseAND(rule_bit) != 0, "documents").alias(
                "failing"
            ),
            _sum_where(failed_rules == rule_bit, "documents").alias("failing_alone"),
            _sum_where(is_recovered, "documents").alias("regained_documents"),
            _sum_where(is_recovered, "words").alias("regained_words"),
        )
    )


def compare_policies(
    metrics: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count ``documents`` and ``words`` for each pair of old and new outcomes, with the union of their failed rules."""
    failed_rules = F.col("failed_rules")
    return (
        _aggregate_by_failure_mask(metrics)
        .groupBy(
            old_policy.keeps(failed_rules).alias("kept_before"),
            new_policy.keeps(failed_rules).alias("kept_now"),
        )
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("words").alias("words"),
            F.bit_or(failed_rules).alias("rules_seen"),
        )
    )


def _failed_rules_mask() -> Column:
    bits = [
        F.when(F.expr(condition), rule_mask([name])).otherwise(0).cast("long")
        for name, condition in RULES.items()
    ]
    return reduce(Column.bitwiseOR, bits)


def _aggregate_by_failure_mask(metrics: DataFrame) -> DataFrame:
    """Aggregate to one row per ``failed_rules`` value, at most a few thousand rows regardless of corpus size."""
    return metrics.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
