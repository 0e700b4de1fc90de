"""Predict the reason for a downtime note from the operator's remark with a naive Bayes classifier.

Reasons are free text, so there can be as many labels as notes. The model is therefore stored as two sparse tables,
and both training and inference use aggregations and joins.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.clock import elapsed_seconds, timestamp_literal
from shopfloor.functions.text import tidy_reason
from shopfloor.operators.registry import look_up
from shopfloor.workspace import materialize, materialize_with_metric

_SMOOTHING = 0.1

log = logging.getLogger(__name__)


def train_reason_model(labeled_notes: DataFrame, model_path: str) -> None:
    """Compute each term's document frequency per ``label`` and write the model to a new directory."""
    terms = (
        labeled_notes.select("label", F.explode(_extract_terms()).alias("term"))
        .groupBy("label", "term")
        .count()
    )
    terms.write.parquet(f"{model_path}/terms")
    terms = labeled_notes.sparkSession.read.parquet(f"{model_path}/terms")
    vocab_size = terms.select("term").distinct().count()
    log_unseen = F.log(_SMOOTHING / (F.sum("count") + _SMOOTHING * vocab_size))
    priors = labeled_notes.groupBy("label").agg(F.log(F.count("*")).alias("log_prior"))
    priors.join(
        terms.groupBy("label").agg(log_unseen.alias("log_unseen")), "label"
    ).write.parquet(f"{model_path}/labels")


def predict_reasons(notes: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_reason`` using a saved model. A note's existing reason is ignored.

    The prediction is the most likely of all labels. A word only raises the score of labels it co-occurred with in
    training, so it is enough to score those labels plus the best label by prior and metadata terms alone. Notes with
    the same in-vocabulary terms are scored once.
    """
    terms, labels = (
        notes.sparkSession.read.parquet(f"{model_path}/{name}")
        for name in ("terms", "labels")
    )
    most_frequent_label = labels.agg(
        F.max(F.struct("log_prior", "label"))["label"]
    ).first()[0]
    note_terms = notes.select("note_id", F.explode(_extract_terms()).alias("term"))
    known_terms = look_up(note_terms, terms.select("term").distinct(), ["term"])
    note_term_sets = materialize(
        known_terms.groupBy("note_id").agg(
            F.array_sort(F.collect_list("term")).alias("terms")
        )
    )

    term_sets = note_term_sets.select("terms").distinct()
    words = F.explode(F.filter("terms", lambda term: ~term.startswith("#"))).alias(
        "term"
    )
    word_matches = look_up(term_sets.select("terms", words), terms, ["term"])
    candidates = (
        word_matches.select("terms", "label")
        .distinct()
        .withColumn("term", F.explode("terms"))
    )
    seen_scores = (
        look_up(candidates, terms, ["label", "term"])
        .groupBy("terms", "label")
        .agg(_seen_terms_score())
    )
    scores = look_up(seen_scores, labels, ["label"]).select(
        "terms", _score_label(F.size("terms"))
    )
    argmax = F.max("scored")["label"].alias("predicted_reason")
    best_labels = (
        scores.unionByName(_best_label_by_metadata(term_sets, terms, labels))
        .groupBy("terms")
        .agg(argmax)
    )
    predictions = look_up(note_term_sets, best_labels, ["terms"])
    return notes.join(predictions.drop("terms"), "note_id", "left").fillna(
        {"predicted_reason": most_frequent_label}
    )


def backtest_stop_reasons(
    notes: DataFrame, model_path: str, cutoff: datetime
) -> DataFrame:
    """Train on the labeled notes that started before ``cutoff``, and predict a reason for all other notes."""
    notes = notes.withColumn("label", tidy_reason(F.col("reason")))
    is_train = F.col("label").isNotNull() & (
        F.col("started_at") < timestamp_literal(cutoff)
    )
    if notes.filter(is_train).isEmpty():
        log.warning(
            "no labeled note started before %s, so no reason can be suggested", cutoff
        )
        return notes.select(
            "note_id", "label", F.lit(None).cast("string").alias("predicted_reason")
        )
    train_reason_model(notes.filter(is_train), model_path)
    predictions, accuracy = materialize_with_metric(
        predict_reasons(notes.filter(~is_train), model_path).select(
            "note_id", "label", "predicted_reason"
        ),
        F.avg((F.col("label") == F.col("predicted_reason")).cast("double")),
    )
    log.info(
        "stop reasons: accuracy on the labeled notes from %s on is %s", cutoff, accuracy
    )
    return predictions


def _best_label_by_metadata(
    term_sets: DataFrame, terms: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the best ``scored`` label for each set of ``terms``, treating all of its words as unseen.

    The score then depends only on the metadata terms (``facts``) and the term count, so labels are scored once per
    distinct combination of the two.
    """
    keys = ["facts", "n_terms"]
    metadata_terms = F.filter("terms", lambda term: term.startswith("#"))
    keyed_sets = term_sets.withColumns(
        {"facts": metadata_terms, "n_terms": F.size("terms")}
    )
    pairs = (
        materialize(keyed_sets.select(*keys).distinct())
        .crossJoin(labels)
        .withColumn("term", F.explode_outer("facts"))
    )
    counts = look_up(
        pairs, terms.filter(F.col("term").startswith("#")), ["label", "term"], "left"
    )
    seen_scores = counts.groupBy(*keys, *labels.columns).agg(_seen_terms_score())
    best_labels = seen_scores.groupBy(*keys).agg(
        F.max(_score_label(F.col("n_terms"))).alias("scored")
    )
    return look_up(keyed_sets, best_labels, keys).select("terms", "scored")


def _seen_terms_score() -> Column:
    return F.sum(
        F.log1p(F.coalesce("count", F.lit(0)) / _SMOOTHING).cast("decimal(18,9)")
    ).alias("seen")


def _score_label(n_terms: Column) -> Column:
    """Compute a label's log score as if every term were unseen, then add the correction for ``seen`` terms."""
    score = F.col("log_prior") + n_terms * F.col("log_unseen") + F.col("seen")
    return F.struct(score.alias("score"), "label").alias("scored")


def _extract_terms() -> Column:
    """Extract the remark's distinct words, plus ``#`` metadata terms for the planned flag and the duration bucket."""
    remark = F.lower(F.coalesce("remark", F.lit("")))
    words = F.array_distinct(
        F.regexp_extract_all(remark, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    bucket = F.floor(F.log2(elapsed_seconds("started_at", "ended_at")))
    metadata = F.array(
        F.concat_ws("=", F.lit("#planned"), "is_planned"),
        F.concat_ws("=", F.lit("#length"), bucket),
    )
    return F.concat(words, metadata)
