"""Check query plans for how often document text is shuffled, which results on small data would not reveal."""

import re

import pytest

from shopfloor.llm import bpe, mixing, near_duplicates, quality, sharding
from shopfloor.llm.pre_tokens import resolve_tokenizer_path
from shopfloor.workspace import materialize
from tests.llm.corpora import make_documents_df, generate_text

OPERATORS = {
    "quality": (quality.keep_passing, 0),
    "encoding": (
        lambda docs_df: bpe.encode_and_decode(
            docs_df, resolve_tokenizer_path("byte_bpe_50k.json")
        ),
        0,
    ),
    "keeping one of each class": (near_duplicates.drop_near_duplicates, 1),
    "mixing": (
        lambda docs_df: mixing.balance_sources(
            docs_df, mixing.assign_cyclic_weights(docs_df, [1])
        ),
        1,
    ),
    "sharding": (lambda docs_df: sharding.assign_shards(docs_df, 4), 2),
}


@pytest.mark.parametrize(("operator", "shuffles"), OPERATORS.values(), ids=OPERATORS)
def test_plan_has_expected_shuffle_count_and_no_cross_joins(
    strained_spark, capsys, operator, shuffles
):
    docs_df = materialize(
        make_documents_df(
            strained_spark, [(n, generate_text(n % 7, 30)) for n in range(10)]
        )
    )
    operator(docs_df).explain("formatted")
    plan = capsys.readouterr().out
    # Input columns are shuffled as "row", or as the "first" aggregate grouped by "keeper".
    assert (
        len(re.findall(r"\) Exchange\nInput .*\b(?:row|keeper#\d+, first)#", plan))
        == shuffles
    )
    assert not re.search("Cartesian|NestedLoop|Broadcast|SinglePartition.*row#", plan)
