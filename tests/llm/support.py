"""Helpers for building small corpora to test the corpus operators. All text in these tests is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
DOCS_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"
# Names the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "row count size node peer position parent component kept score ids key rank part lines toxic _salt".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(_ASCII_LOWER))


def random_text(rng: random.Random, num_words: int, vocab_size: int = 100_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: list[tuple], ddl: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' columns."""
    return (
        create_df(spark, rows, ddl)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )
