"""Small test corpora. All texts, addresses and numbers are synthetic, and some are intentionally malformed."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

find_words = re.compile(r"[^\x20\x09-\x0D]+").findall


def generate_text(seed: object, n_words: int) -> str:
    """Generate seeded random text of two- or three-syllable words, twelve per line."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfklmnprstvç" for vowel in "aeiouü"
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    " leading and  double   spaces, trailing too  ",
    "it's we'll I'M ''s x'd 12345 3.14 a1b2 ...!!! |a|b|",
    "no\xa0break \xa0 thin\u2009 wide\u3000 next\x85 line\u2028 unit\x1f sep\x0b\x0c",
    "nul\x00byte \ufffd \ufeff e\u0301 İstanbul ß ǅ",
    "日本語のテキスト、한국어 👩\u200d👩\u200d👧 🇧🇷 𝒳",
    "a<|endoftext|>b  <|endoftext|> <|endoftext <s> </s><unk>",
    "▁marked▁ ▁ pieces▁▁ ▁",
    "x" * 30_000,
    " " * 5_000 + "ab" * 5_000 + "\n" * 300,
    generate_text("long", 60_000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source[0] if source else "web",
            "n_chars": len(text or ""),
        }
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(num_partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) for all edge-case texts, plus a duplicate row and duplicate, negative and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (5, EDGE_CASE_TEXTS[5]),
        (6, "same id, other text"),
        (-3, "below zero"),
        (None, "no id"),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with internal or output columns, a dotted column name, and a map column."""
    extra_columns = {
        name: F.lit(f"my {name}") for name in ("row", "group", "count", "a.b", *names)
    }
    return df.withColumns(
        extra_columns | {"labels": F.create_map(F.lit("k"), F.lit(1))}
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
