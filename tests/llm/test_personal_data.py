"""Test PII detection against reference regexes, and term disclosure risk. All names and numbers are synthetic."""

import math
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopfloor.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from shopfloor.llm.personal_data import (
    DisclosureLimits,
    compute_disclosure_scores,
    sanitize,
)
from tests.builders import collect_rows
from tests.llm.corpora import (
    collect_dicts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PII_FRAGMENTS = [
    *"a.@-+ (1é",
    "x@y.z",
    "255",
    "256",
    "0007",
    "1.2.3",
    "4111 1111-1111 1111",
    "+1 (555) 010-9999",
    "0000000",
]

PII_ROWS = [
    (1, "Ask Zyxwell, the marquetarian, at z@example.org today"),
    (2, "(zyxwell) the marquetarian reads Z@example.org"),
    (
        3,
        f"z@example.org belongs to the marquetarian Zyxwell {generate_text(3, 40)} says Zyxwell.",
    ),
    (4, "the address once@example.org is that of Quorvin"),
]
CLEAN_ROWS = [(n, f"the market {generate_text(n, 30)}") for n in range(10, 206)]


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(digits):
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_reference(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_identifiers_are_leftmost_matches_that_pass_validation(text):
    assert find_identifiers(text) == find_pii_reference(text)
    assert re.search(PREFILTER_PATTERN, text) or not find_pii_reference(text)


@pytest.mark.parametrize("run", ["a", "7", "a@", "1.", "+1", "1 ", "@a.b"])
def test_long_repetitive_input_is_scanned_in_linear_time(run):
    start_time = time.process_time()
    find_identifiers(run * 300_000 + " a@b.c")
    assert time.process_time() - start_time < 5


def test_generalizes_or_removes_risky_terms_and_preserves_clean_texts(strained_spark):
    rows = {
        row["doc_id"]: row
        for row in collect_dicts(
            sanitize(make_documents_df(strained_spark, PII_ROWS + CLEAN_ROWS))
        )
    }
    assert rows[1]["sanitized"] == "Ask [REMOVED], the mar*, at [EMAIL] today"
    assert [tuple(span.values()) for span in rows[1]["spans"]] == [
        ("email", 34, 47),
        ("generalized", 17, 29),
        ("removed", 4, 11),
    ]
    assert rows[2]["sanitized"] == "([REMOVED]) the mar* reads [EMAIL]"
    assert rows[3]["sanitized"].endswith(f"{generate_text(3, 40)} says [REMOVED].")
    assert rows[4]["sanitized"] == "the address [EMAIL] is that of Quorvin"
    assert all(
        (rows[n]["sanitized"], rows[n]["spans"]) == (text, []) for n, text in CLEAN_ROWS
    )


def test_disclosure_is_mutual_information_over_information_content(spark):
    scores = collect_rows(
        compute_disclosure_scores(
            make_documents_df(
                spark, [*PII_ROWS, *CLEAN_ROWS[1:], (9, "a marquetarian")]
            )
        )
    )
    information_content = math.log(200 / 3)
    assert {term: (entity, *rest) for entity, term, *rest in scores if rest[2] > 1} == {
        term: (
            "email:z@example.org",
            3,
            doc_freq,
            3,
            pytest.approx(math.log(200 / doc_freq) / information_content),
        )
        for term, doc_freq in {
            "zyxwell": 3,
            "zyx*": 3,
            "marquetarian": 4,
            "mar*": 199,
            "the": 199,
        }.items()
    }
    single_cooccurrences = [row for row in scores if row[4] <= 1]
    assert {
        term
        for entity, term, *_ in single_cooccurrences
        if entity == "email:once@example.org"
    } == set("the address add* is that tha* of quorvin quo*".split())
    for _, _, entity_docs, term_docs, _, disclosure in single_cooccurrences:
        prior = entity_docs / 200
        assert disclosure == pytest.approx(
            math.log((1 + prior) / (term_docs + 1) / prior) / -math.log(prior)
        )


@pytest.mark.parametrize("copies", [1, 5])
def test_generalizes_unique_name_cooccurring_with_unique_email_in_large_corpus(
    spark, copies
):
    background_rows = [
        (n, f"the address is that of quota {n}") for n in range(10, 6000)
    ]
    sanitized_df = sanitize(
        make_documents_df(spark, [PII_ROWS[3]] * copies + background_rows)
    ).filter("sanitized != text")
    assert (
        collect_rows(sanitized_df, "sanitized")
        == [("the address [EMAIL] is that of Quo*",)] * copies
    )


@pytest.mark.parametrize("short_letters", [0, 3])
def test_removes_risky_term_regardless_of_distance_from_entity(spark, short_letters):
    bodies = [
        "the market " * (n + 1 if n < short_letters else n + 100) for n in range(10)
    ]
    docs = make_documents_df(
        spark,
        [
            *((n, f"Zyxwell, {body}z@example.org") for n, body in enumerate(bodies)),
            *CLEAN_ROWS,
        ],
    )
    assert dict(
        collect_rows(sanitize(docs).filter("doc_id < 10"), "doc_id", "sanitized")
    ) == {n: f"[REMOVED], {body}[EMAIL]" for n, body in enumerate(bodies)}


def test_term_inside_entity_mention_counts_as_cooccurrence(spark):
    rows = [
        (n, f"Ann Zyxwell {'the market ' * n}{'Zyxwell' * (n < 3)}") for n in range(10)
    ]
    scores_df = compute_disclosure_scores(
        make_documents_df(spark, rows + CLEAN_ROWS),
        DisclosureLimits(protected=("Ann Zyxwell",)),
    )
    assert collect_rows(
        scores_df.filter("term = 'zyxwell'"), "term_docs", "both_docs", "disclosure"
    ) == [(10, 10, 1.0)]


def test_removes_term_at_maximum_document_frequency_for_threshold(spark):
    # The email is in 10 of 200 documents, so a term can reach the threshold in at most 10 * 20 ** 0.1 = 13.5 of them.
    email_rows = [
        (n, f"Zyxwell Quorvin {'the ' * (n + 30)}z@example.org") for n in range(10)
    ]
    background_rows = [
        (-1, "Quorvin"),
        *[(-2, "Zyxwell Quorvin")] * 3,
        *CLEAN_ROWS[:186],
    ]
    sanitized_df = sanitize(
        make_documents_df(spark, email_rows + background_rows)
    ).filter("doc_id = 0")
    assert collect_rows(sanitized_df, "sanitized") == [
        (f"[REMOVED] Quorvin {'the ' * 30}[EMAIL]",)
    ]


def test_redacts_protected_topic_and_correlated_terms(spark):
    texts = [
        "Glim fever calls for blorvex",
        "no blorvex, so glim FEVER",
        "blorvex cures glim fever",
        "glim feverish",
    ]
    sanitized_df = sanitize(
        make_documents_df(spark, [*enumerate(texts), *CLEAN_ROWS]),
        DisclosureLimits(protected=("glim fever",)),
    )
    assert dict(
        collect_rows(sanitized_df.filter("doc_id IN (1, 3)"), "doc_id", "sanitized")
    ) == {
        1: "no [REMOVED], so [PROTECTED]",
        3: "glim feverish",
    }


def test_duplicate_texts_do_not_inflate_disclosure(spark):
    sanitized_df = sanitize(
        make_documents_df(spark, [PII_ROWS[3]] * 5 + CLEAN_ROWS)
    ).filter("doc_id = 4")
    assert (
        collect_rows(sanitized_df, "sanitized")
        == [("the address [EMAIL] is that of Quorvin",)] * 5
    )


def test_strictest_limits_remove_rare_term_after_single_cooccurrence(spark):
    sanitized_df = sanitize(
        make_documents_df(spark, [(1, "the Quorvin: q@example.org"), *CLEAN_ROWS]),
        DisclosureLimits(least_texts=1),
    )
    assert collect_rows(sanitized_df.filter("doc_id = 1"), "sanitized") == [
        ("the [REMOVED]: [EMAIL]",)
    ]


def test_entity_present_in_every_document_has_no_risky_terms(spark):
    sanitized_df = sanitize(make_documents_df(spark, PII_ROWS[:3])).filter("doc_id = 2")
    assert collect_rows(sanitized_df, "sanitized") == [
        ("(zyxwell) the marquetarian reads [EMAIL]",)
    ]


def test_edge_case_inputs_preserve_rows_and_columns(spark):
    long_text = generate_text("far", 50_000)
    masked_by_row = {
        (None, "😀 10.0.0.1@example.org, 4111 1111 1111 1111"): "😀 [EMAIL], [CARD]",
        (50, f"{long_text} +1 (555) 010-9999"): f"{long_text} [PHONE]",
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), *masked_by_row]),
        "spans",
        "contexts",
        "contents",
        "text_hash",
    )
    actual = collect_rows(sanitize(docs), "doc_id", "text", "sanitized", "contexts")
    assert Counter(actual) == Counter(
        (*row, masked_by_row.get(row, row[1]), "my contexts")
        for row in [*make_edge_case_rows(), *masked_by_row]
    )
    assert collect_rows(sanitize(make_documents_df(spark, []))) == []
