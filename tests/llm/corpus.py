"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "two words",
    "no\u00a0break\u2003spaces\x85are\x1cletters here",
    "Éa éa ÉA İi ſs \U0001f600 \x00 zero",
    "123 456 !!!",
    "same " * 70,
    "x" * 5_000,
)

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "_metadata _salt bands bits block content copies count cuts digest group hash host ids kept "
    "key label lane line lines location n_words path pii position rank row rule score seed size "
    "slice start target token turn verdict"
).split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, records: Iterable[Sequence], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns declared in ``extra_ddl``."""
    return create_df(
        spark,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_ddl])),
        records,
    )


def make_invalid_utf8_document(spark: SparkSession) -> DataFrame:
    """Create one document whose text is "ab 1" followed by an invalid UTF-8 byte."""
    return spark.sql("SELECT 1L AS doc_id, string(X'61622031FF') AS text, 'aa' AS lang")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("mine")))


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnoé"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(_TO_LOWER)
