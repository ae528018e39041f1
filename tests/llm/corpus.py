"""Small synthetic corpora and helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from airloom.sources.tables import create_local_table

# Names that collide with the operators' internal or output columns, or that need escaping.
CONFLICTING_COLUMNS = (
    "row text_hash fingerprint kept first firsts size cuts spans copies rate start end id count "
    "component_id held_out n_words n_tokens feature place col pos payload digest original a.b a`b"
).split()


def make_random_text(seed: int, n_words: int, alphabet: str = "aeioustnrlhd") -> str:
    """Generate random words separated by spaces, punctuation and line breaks."""
    rng = random.Random(seed)

    def make_word() -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(1, 8)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=n_words - 1)
    return (
        "".join(make_word() + separator for separator in separators) + make_word() + "."
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two WORDS",
    "same same same same same",
    "same same same same same",
    "line\nline\n\n \n \nline\r\nline\r\n",
    "ÉÈ é İ ß 日本語の文。 😀 no\u00a0break\u2003wide \u0085 \x00 \x1c",
    "it's  they'll   'd don't\n\n x<|endoftext|>y  <|endoftext|> 12ab3 #*$%&|<> ",
    make_random_text(99, 60_000),
    "x" * 30_000,
]


def table(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    """Create a three-partition DataFrame from rows and a DDL schema string."""
    return create_local_table(
        spark, list(rows), StructType.fromDDL(columns)
    ).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs and add the conflicting columns."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMNS``."""
    return rows.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate id and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (4, "other text"),
        (None, "unnamed"),
        (None, None),
    ]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace. If ``lower`` is set, lowercase ASCII letters only."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def decode_token_ids(data: bytes) -> list[int]:
    """Decode bytes as little-endian uint32 token ids."""
    return np.frombuffer(data, "<u4").tolist()


def uses_python_workers(rows: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
