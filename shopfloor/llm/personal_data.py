"""Information-theoretic sanitization of personal data (after Sánchez and Batet, "C-sanitized", 2016).

A document's protected entities are its identifiers plus any names or topics listed by the caller. Masking them is not
enough if another term, such as a rare surname or drug, almost always co-occurs with one. Corpus statistics estimate how
much of an entity's information a term discloses:

    disclosure = PMI(entity; term) / IC(entity) = ln(P(entity | term) / P(entity)) / -ln P(entity)

This is 0 for an unrelated term and 1 for one that never occurs without the entity. A term at or above the threshold is
generalized to its prefix if that prefix scores below the threshold, and is removed otherwise.

A term is a lowercased word with surrounding punctuation stripped. Probabilities are fractions of all documents. Term
counts are pre-aggregated in each task before the shuffle, and only documents with an entity are materialized or joined.

An entity co-occurs with every term in each text that contains it. They share at most entity_docs of the N documents, so
a term can reach the threshold only if term_docs <= entity_docs * (N / entity_docs) ** (1 - threshold). Sanitization
prunes all other pairs, and scores entities with identical sets of texts only once. Neither optimization affects results.
"""

import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.columns import WORD_PATTERN, pack_row, unpack_row, normalize_text
from shopfloor.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    normalize_entity,
    find_identifiers,
)
from shopfloor.llm.texts import as_list, split_words
from shopfloor.llm.workers import make_arrow_udf, map_batches, slice_batches
from shopfloor.workspace import materialize

PROTECTED = "protected"
GENERALIZED = "generalized"
REMOVED = "removed"
SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_CONTENTS_ARROW_TYPE = pa.struct(
    dict.fromkeys(["entities", "terms", "covered"], pa.list_(pa.string()))
)
_CONTENTS_TYPE = "entities ARRAY<STRING>, terms ARRAY<STRING>, covered ARRAY<STRING>"
# Prevents rounding error from pruning a term that lies exactly on the bound.
_ROUNDING_TOLERANCE = 1e-9
_WORD = re.compile(WORD_PATTERN)
_PUNCTUATION = string.punctuation + "¡¿«»‹›„“”‚‘’…–—"


@dataclass(frozen=True)
class DisclosureLimits:
    """Settings for which phrases to protect and when a term counts as revealing an entity.

    ``protected`` lists words or phrases to mask in addition to identifiers, matched case-insensitively. A term and an
    entity co-occur if one text contains both, at any distance, and every such pair is scored. If they co-occur in fewer
    than ``least_texts`` distinct texts, the estimate is smoothed to discount chance: each missing text is assumed to
    contain the term, and to contain the entity with its prior probability. By default, a word and an entity that occur
    in only one document reach the ``threshold`` in corpora of about a thousand documents or more. ``least_texts=1``
    disables smoothing. A generalized term keeps its first ``stem_length`` characters.
    """

    protected: tuple[str, ...] = ()
    threshold: float = 0.9
    least_texts: int = 2
    stem_length: int = 3


DEFAULT_LIMITS = DisclosureLimits()


def sanitize(
    docs: DataFrame, limits: DisclosureLimits = DEFAULT_LIMITS, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` column locating personal data in each full text, and a ``sanitized`` column with it redacted.

    Spans are (``kind``, ``start``, ``end``) in code points, ordered as identifiers by kind, then protected phrases, then
    generalized and removed terms. An entity is replaced by its kind, such as ``[EMAIL]``, a generalized term by ``Abc*``
    and a removed term by ``[REMOVED]``. Overlapping entities share one mask. Every occurrence of a revealing term is
    redacted in documents where it co-occurs with the entity.

    Texts without entities, including null and empty ones, have no spans and are unchanged. All rows are preserved.
    Duplicates count toward the probabilities, but count as one text for ``least_texts``. Existing ``spans`` and
    ``sanitized`` columns are replaced, and other columns are preserved. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    docs_with_entities = _filter_docs_with_entities(docs, limits, text)
    text_entities = _explode_entities(docs_with_entities)
    entities = _select_representative_entities(_aggregate_entities(text_entities))
    n_docs = max(docs.count(), 1)
    max_term_docs = (
        F.col("entity_docs")
        * (n_docs / F.col("entity_docs")) ** (1 - limits.threshold)
        * (1 + _ROUNDING_TOLERANCE)
    )
    cooccurrences = _build_cooccurrences(
        docs_with_entities,
        text_entities.join(entities, "entity"),
        _count_docs_per_term(docs, limits, text),
        max_term_docs,
    )
    revealing_pairs = materialize(
        _score_cooccurrences(cooccurrences, n_docs, limits).filter(
            F.col("disclosure") >= limits.threshold
        )
    )
    terms_by_text = cooccurrences.join(
        revealing_pairs, ["entity", "term"], "semi"
    ).groupBy("text_hash")
    terms_by_text = materialize(
        terms_by_text.agg(F.collect_set("term").alias("revealing"))
    )

    def redact_batch(texts: pa.Array, revealing_terms: pa.Array) -> pa.Array:
        pairs = zip(texts, revealing_terms, strict=True)
        results = [
            _redact_text(doc_text.as_py(), set(doc_terms.as_py() or ()), limits)
            for doc_text, doc_terms in pairs
        ]
        return pa.array(
            results, pa.struct({"spans": _SPANS_ARROW_TYPE, "sanitized": pa.string()})
        )

    redaction = F.arrow_udf(redact_batch, f"spans {SPANS_TYPE}, sanitized STRING")(
        normalize_text(f"row.{text}"), "revealing"
    )
    redacted_docs = (
        docs_with_entities.join(terms_by_text, "text_hash", "left")
        .select("row", redaction.alias("new"))
        .select("row", "new.*")
    )
    has_entities = make_arrow_udf(
        spark, partial(_has_entities, limits=limits), "boolean"
    )(normalize_text(text))
    clean_docs = pack_row(
        docs.filter(~has_entities),
        spans=F.array().cast(SPANS_TYPE),
        sanitized=F.col(text).cast("string"),
    )
    return unpack_row(clean_docs.unionByName(redacted_docs), "spans", "sanitized")


def compute_disclosure_scores(
    docs: DataFrame, limits: DisclosureLimits = DEFAULT_LIMITS, text: str = "text"
) -> DataFrame:
    """Return the ``disclosure`` score of each co-occurring ``entity`` and ``term``, for tuning the threshold.

    Each row includes the number of documents containing the entity, the term and both. The output contains unmasked
    entities, so it is as sensitive as the corpus itself.
    """
    docs_with_entities = _filter_docs_with_entities(
        docs.select(normalize_text(text).alias("text")), limits, "text"
    )
    text_entities = _explode_entities(docs_with_entities)
    text_entities = text_entities.join(_aggregate_entities(text_entities), "entity")
    n_docs = max(docs.count(), 1)
    return _score_cooccurrences(
        _build_cooccurrences(
            docs_with_entities,
            text_entities,
            _count_docs_per_term(docs, limits, text),
            F.lit(n_docs),
        ),
        n_docs,
        limits,
    )


def _filter_docs_with_entities(
    docs: DataFrame, limits: DisclosureLimits, text: str
) -> DataFrame:
    """Return the rows that contain at least one entity, along with their entities and terms."""
    extract_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_extract_entities_and_terms, limits=limits),
        _CONTENTS_TYPE,
    )
    rows = pack_row(docs, contents=extract_udf(normalize_text(text))).filter(
        "size(contents.entities) > 0"
    )
    return materialize(
        rows.select("row", "contents.*", F.xxhash64(f"row.{text}").alias("text_hash"))
    )


def _explode_entities(docs_with_entities: DataFrame) -> DataFrame:
    """Return one row per distinct text and ``entity`` in it, with the text's number of ``copies``."""
    exploded = docs_with_entities.select(
        "text_hash", F.explode("entities").alias("entity")
    )
    return materialize(
        exploded.groupBy("text_hash", "entity").agg(F.count("*").alias("copies"))
    )


def _aggregate_entities(text_entities: DataFrame) -> DataFrame:
    """Return each ``entity`` with its document count and a hash of the set of texts that contain it."""
    aggregations = F.sum("copies").alias("entity_docs"), F.bit_xor("text_hash").alias(
        "holders"
    )
    return materialize(text_entities.groupBy("entity").agg(*aggregations))


def _select_representative_entities(entities: DataFrame) -> DataFrame:
    """Keep one entity per set of texts, since the same terms reveal all of them (e.g. a whole address list)."""
    return materialize(
        entities.groupBy("holders", "entity_docs").agg(F.min("entity").alias("entity"))
    )


def _count_docs_per_term(
    docs: DataFrame, limits: DisclosureLimits, text: str
) -> DataFrame:
    partial_counts = map_batches(
        docs.select(normalize_text(text).alias("text")),
        partial(_count_terms_in_batches, limits=limits),
        "term STRING, docs BIGINT",
    )
    return materialize(
        partial_counts.groupBy("term").agg(F.sum("docs").alias("term_docs"))
    )


def _build_cooccurrences(
    docs_with_entities: DataFrame,
    text_entities: DataFrame,
    term_counts: DataFrame,
    max_term_docs: Column,
) -> DataFrame:
    """Join each ``text_entities`` row to the terms of its text that occur in at most ``max_term_docs`` documents."""
    text_entities = materialize(
        text_entities.select(
            "text_hash", "copies", "entity", "entity_docs", max_term_docs.alias("most")
        )
    )
    max_bounds = text_entities.groupBy("text_hash").agg(F.max("most").alias("most"))
    texts = (
        docs_with_entities.select("text_hash", "terms", "covered")
        .dropDuplicates(["text_hash"])
        .join(max_bounds, "text_hash")
    )
    texts = texts.select(
        "text_hash",
        "most",
        F.size("terms").alias("clear"),
        F.concat("terms", "covered").alias("all"),
    )
    terms = texts.select(
        "text_hash", "most", "clear", F.posexplode("all").alias("position", "term")
    )
    terms = terms.withColumn("is_clear", F.col("position") < F.col("clear")).join(
        term_counts, "term"
    )
    terms = materialize(
        terms.filter("term_docs <= most").select(
            "text_hash", "term", "term_docs", "is_clear"
        )
    )
    return text_entities.join(terms, "text_hash").filter("term_docs <= most")


def _score_cooccurrences(
    cooccurrences: DataFrame, n_docs: int, limits: DisclosureLimits
) -> DataFrame:
    """Score each entity-term pair, skipping terms that only occur inside entities and so are already masked."""
    pair_counts = (
        cooccurrences.groupBy("entity", "entity_docs", "term", "term_docs")
        .agg(
            F.sum("copies").alias("both_docs"),
            F.count("*").alias("texts"),
            F.bool_or("is_clear").alias("is_clear"),
        )
        .filter("is_clear")
    )
    prior = F.col("entity_docs") / n_docs
    # Give each missing text the mean weight of the observed ones, so that duplicating a text adds no evidence.
    pseudo_count = (
        F.greatest(limits.least_texts - F.col("texts"), F.lit(0))
        * F.col("both_docs")
        / F.col("texts")
    )
    information_content = -F.log(prior)
    pmi = (
        F.log(
            (F.col("both_docs") + pseudo_count * prior)
            / (F.col("term_docs") + pseudo_count)
        )
        + information_content
    )
    # An entity that occurs in every document has zero information content, so its disclosure is 0.
    disclosure = F.coalesce(F.try_divide(pmi, information_content), F.lit(0.0))
    return pair_counts.select(
        "entity",
        "term",
        "entity_docs",
        "term_docs",
        "both_docs",
        disclosure.alias("disclosure"),
    )


def _normalize_terms(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))


def _stem_terms(terms: pa.Array, length: int) -> pa.Array:
    """Return each term's prefix followed by ``*``, or an empty string if the term is too short to truncate."""
    stems = pc.utf8_replace_slice(
        pc.utf8_slice_codeunits(terms, 0, length), length, length, "*"
    )
    return pc.if_else(pc.greater(pc.utf8_length(terms), length), stems, "")


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch], limits: DisclosureLimits
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each term and stem within each batch slice."""
    for batch in slice_batches(batches, "text"):
        words = split_words(batch["text"])
        terms = _normalize_terms(words.vocabulary)
        for encoded_terms in (
            terms.dictionary_encode(),
            _stem_terms(terms, limits.stem_length).dictionary_encode(),
        ):
            doc_term_pairs = np.sort(
                words.owners << 32 | encoded_terms.indices.to_numpy()[words.ids]
            )
            doc_freqs = np.bincount(
                doc_term_pairs[np.diff(doc_term_pairs, prepend=-1) > 0] & 0xFFFFFFFF,
                minlength=len(encoded_terms.dictionary),
            )
            yield pa.record_batch({"term": encoded_terms.dictionary, "docs": doc_freqs})


def _find_mentions(text: str, limits: DisclosureLimits) -> list[Span]:
    phrase_matches = (
        _compile_phrase_pattern(limits.protected).finditer(text)
        if limits.protected
        else ()
    )
    return find_identifiers(text) + [
        Span(PROTECTED, *match.span()) for match in phrase_matches if match[0]
    ]


@lru_cache(maxsize=1)
def _compile_phrase_pattern(phrases: tuple[str, ...]) -> re.Pattern:
    longest_first = "|".join(map(re.escape, sorted(phrases, key=len, reverse=True)))
    return re.compile(rf"(?<!\w)(?:{longest_first})(?!\w)", re.IGNORECASE)


def _iter_mentions(texts: pa.Array, limits: DisclosureLimits) -> Iterator[list[Span]]:
    for row, matches_prefilter in enumerate(
        as_list(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    ):
        yield (
            _find_mentions(texts[row].as_py(), limits)
            if matches_prefilter or limits.protected
            else []
        )


def _has_entities(texts: pa.Array, limits: DisclosureLimits) -> pa.Array:
    return pa.array(map(bool, _iter_mentions(texts, limits)), pa.bool_())


class _TokenizedText:
    """The words of one text with their positions, terms and stems. Both are empty for words overlapping an entity."""

    def __init__(self, text: str, entity_spans: list[Span], limits: DisclosureLimits):
        self.matches = list(_WORD.finditer(text))
        self.mentions = [
            (
                bisect_right(self.matches, span.start, key=re.Match.end),
                bisect_left(self.matches, span.end, key=re.Match.start),
            )
            for span in entity_spans
        ]
        words = [match[0] for match in self.matches]
        for start, end in self.mentions:
            words[start:end] = [""] * (end - start)
        terms = _normalize_terms(pa.array(words, pa.string()))
        self.terms = as_list(terms)
        self.stems = as_list(_stem_terms(terms, limits.stem_length))


def _extract_entities_and_terms(texts: pa.Array, limits: DisclosureLimits) -> pa.Array:
    """Return each text's entities, its unmasked terms and stems, and those found only inside entities (``covered``)."""
    results = []
    for row, spans in enumerate(_iter_mentions(texts, limits)):
        if not spans:
            results.append(([], [], []))
            continue
        text = texts[row].as_py()
        tokenized = _TokenizedText(text, spans, limits)
        unmasked_terms = {*tokenized.terms, *tokenized.stems} - {""}
        entity_words = [
            match[0]
            for start, end in set(tokenized.mentions)
            for match in tokenized.matches[start:end]
        ]
        entity_words = _normalize_terms(pa.array(entity_words, pa.string()))
        masked_terms = (
            {
                *as_list(entity_words),
                *as_list(_stem_terms(entity_words, limits.stem_length)),
            }
            - unmasked_terms
            - {""}
        )
        results.append(
            (
                sorted({normalize_entity(text, span) for span in spans}),
                sorted(unmasked_terms),
                sorted(masked_terms),
            )
        )
    return pa.array(results, _CONTENTS_ARROW_TYPE)


def _redact_text(
    text: str, revealing_terms: set[str], limits: DisclosureLimits
) -> tuple[list[Span], str]:
    spans = _find_mentions(text, limits)
    if revealing_terms:
        spans += sorted(
            _find_revealing_spans(_TokenizedText(text, spans, limits), revealing_terms)
        )
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= position:
            mask = (
                f"{text[start : start + limits.stem_length]}*"
                if kind == GENERALIZED
                else f"[{kind.upper()}]"
            )
            parts += [text[position:start], mask]
        position = max(position, end)
    return spans, "".join([*parts, text[position:]])


def _find_revealing_spans(
    tokenized: _TokenizedText, revealing_terms: set[str]
) -> Iterator[Span]:
    for match, term, stem in zip(
        tokenized.matches, tokenized.terms, tokenized.stems, strict=True
    ):
        if term in revealing_terms:
            start = match.end() - len(match[0].lstrip(_PUNCTUATION))
            end = match.start() + len(match[0].rstrip(_PUNCTUATION))
            yield Span(
                GENERALIZED if stem and stem not in revealing_terms else REMOVED,
                start,
                end,
            )
