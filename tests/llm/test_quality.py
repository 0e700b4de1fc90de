"""Test quality metrics against a Python reference, and policies and rule ablations on the metrics table."""

from collections import Counter
from dataclasses import replace
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopfloor.llm import quality
from shopfloor.llm.queries import read_documents
from shopfloor.llm.text_measures import MEASURES, measure_texts
from shopfloor.sources.tables import table_path
from tests.builders import collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    collect_dicts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    find_words,
)

CLEAN_TEXT = generate_text("clean", 120)
CLEAN_LINES = CLEAN_TEXT.split("\n")

# Deliberately low-quality texts, keyed by the rule that each must fail.
FAILING_TEXTS_BY_RULE = {
    "too_few_words": generate_text("few", 19),
    "repeated_passages": f"{CLEAN_TEXT} {' '.join(CLEAN_LINES[:3])}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "shouting": CLEAN_TEXT.upper(),
    "one_word_dominates": CLEAN_TEXT.replace(" ", " buy "),
    "broken_encoding": CLEAN_TEXT.replace("ü", "\ufffd"),
    "mostly_not_words": " ".join(map(str, range(1000, 1100))),
    "few_lettered_words": f"{CLEAN_TEXT} {' '.join(map(str, range(1000, 1040)))}",
    "odd_word_length": CLEAN_TEXT.replace(" ", "abcdefgh "),
    "repeated_lines": CLEAN_TEXT + "\nread more\nshare" * 4,
    "mostly_bullets": "\n".join(f"• {line}" for line in CLEAN_LINES),
    "trailing_ellipses": CLEAN_TEXT.replace("\n", "...\n"),
}


def compute_reference_metrics(text):
    words = find_words(text)
    lines = [line for line in text.split("\n") if find_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_top_word": max(Counter(words).values(), default=0),
    }


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    text_with_two_warnings = FAILING_TEXTS_BY_RULE["mostly_bullets"].replace(
        "\n", "…\n"
    )
    docs = make_documents_df(
        spark,
        enumerate(
            [
                *FAILING_TEXTS_BY_RULE.values(),
                CLEAN_TEXT,
                generate_text("enough", 20),
                text_with_two_warnings,
            ]
        ),
    )
    return quality.write_quality_metrics(
        docs, str(tmp_path_factory.mktemp("quality") / "ledger")
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a a a b ", *"aé#\n \r\x0b\x1c\xa0"]), max_size=40
        ).map("".join),
        min_size=1,
    )
)
def test_metrics_match_python_reference(texts):
    for text, metrics in zip(
        texts, measure_texts(pa.array(["before", *texts])[1:]).to_pylist(), strict=True
    ):
        assert compute_reference_metrics(text).items() <= metrics.items()


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_edge_case_inputs_get_metrics_for_every_row_and_preserve_columns(spark, rows):
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "n_words", "measures", "kept"
    )
    actual = collect_dicts(quality.evaluate_rules(docs))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        assert (
            compute_reference_metrics(row["text"] or "") | {"measures": "my measures"}
        ).items() <= row.items()
    passing_df = quality.keep_passing(docs)
    assert passing_df.columns == docs.columns
    assert collect_rows(passing_df, "doc_id", "kept") == (
        [(14, "my kept")] if rows else []
    )


def test_each_rule_sets_its_own_bit(ledger):
    assert ledger.columns == ["doc_id", *MEASURES, "failed_rules"]
    assert list(FAILING_TEXTS_BY_RULE) == list(quality.RULES)
    bitmasks = [
        mask for _, mask in collect_sorted_rows(ledger, "doc_id", "failed_rules")
    ]
    assert all(
        bitmasks[rule_index] >> rule_index & 1
        for rule_index in range(len(FAILING_TEXTS_BY_RULE))
    )
    assert bitmasks[-3:-1] == [0, 0]


def test_policies_are_applied_and_compared_using_only_stored_metrics(ledger):
    def get_passing_ids(policy):
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                quality.apply_policy(ledger, policy).filter("kept"), "doc_id"
            )
        ]

    assert get_passing_ids(quality.BASE_POLICY) == list(range(2, 15))
    assert get_passing_ids(quality.CURRENT_POLICY) == list(range(7, 14))
    comparison_df = quality.compare_policies(
        ledger, quality.BASE_POLICY, quality.CURRENT_POLICY
    )
    assert collect_sorted_rows(
        comparison_df, "kept_before", "kept_now", "documents"
    ) == [(0, 0, 2), (1, 0, 6), (1, 1, 7)]


def test_ablation_matches_policy_with_rule_removed(ledger):
    policy = quality.CURRENT_POLICY
    failed_rules = F.col("failed_rules")

    def policy_without(rule):
        return replace(
            policy,
            fatal=tuple(set(policy.fatal) - {rule}),
            warnings=tuple(set(policy.warnings) - {rule}),
        )

    agg_exprs = [
        F.count_if(
            policy_without(rule).keeps(failed_rules) & ~policy.keeps(failed_rules)
        ).alias(rule)
        for rule in quality.RULES
    ]
    regained = dict(
        collect_rows(quality.ablate_rules(ledger), "rule", "regained_documents")
    )
    assert [regained] == collect_dicts(ledger.agg(*agg_exprs))
    assert (
        regained["shouting"],
        regained["mostly_bullets"],
        regained["repeated_lines"],
    ) == (1, 1, 0)


def test_changed_rule_is_reevaluated_from_stored_metrics(spark, tmp_path):
    metrics_df = quality.write_quality_metrics(
        make_documents_df(spark, [(1, generate_text(1, 30))]), f"{tmp_path}/ledger"
    )
    assert collect_rows(metrics_df, "failed_rules") == [(0,)]
    with mock.patch.dict(quality.RULES, too_few_words="n_words < 50"):
        assert collect_rows(
            quality.read_quality_metrics(spark, f"{tmp_path}/ledger"), "failed_rules"
        ) == [(1,)]


def test_empty_metrics_table_has_no_ablations_and_unknown_rule_raises(spark, tmp_path):
    assert (
        collect_rows(
            quality.ablate_rules(
                quality.write_quality_metrics(
                    make_documents_df(spark, []), f"{tmp_path}/ledger"
                )
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="whispering"):
        quality.rule_mask(["whispering"])


def test_policy_agrees_with_held_out_labels(spark, medium_plant):
    evaluated_df = quality.apply_policy(
        quality.evaluate_rules(read_documents(spark, medium_plant))
    )
    labeled_df = evaluated_df.join(
        spark.read.parquet(table_path(medium_plant, "labels")), "doc_id"
    )
    base_passing_df = labeled_df.filter(
        quality.BASE_POLICY.keeps(F.col("failed_rules"))
    )
    pass_rates = dict(
        collect_rows(
            base_passing_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
