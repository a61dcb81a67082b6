"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nA b\r\n",
    "É é İ ß K 😀 日本語 no break \x00 \x1c \x85 é",
    "12 34 !?",
    "x" * 3000,
]


def random_words(seed: object, count: int) -> list[str]:
    """Generate ``count`` random words, nearly all distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def documents(
    spark: SparkSession, texts, ids=None, langs=None, sources=None
) -> DataFrame:
    """Create a documents DataFrame from ``texts``. Ids default to a sequence starting at 0."""
    nulls = [None] * len(texts)
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        zip(
            range(len(texts)) if ids is None else ids,
            texts,
            langs or nulls,
            sources or nulls,
        ),
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to the literal ``mine``."""
    return df.select("*", *(F.lit("mine").alias(name) for name in (*names, "a.b")))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def has_no_python_udfs(df: DataFrame, capsys) -> bool:
    df.explain()
    return not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
