"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Callable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import create_df, collect_records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "digest words count row label start end key size _key _RESULT _score a.b".split()
)
EDGE_CASE_TEXTS = [None, "", " \t\n", "?!", "\U0001f600\x00", "Ünï çödé İ ß 字"]

_SYLLABLES = [consonant + vowel for consonant in "klmnprstvz" for vowel in "aeiou"]


def generate_text(rng: Random, n_words: int) -> str:
    """Generate text from random words, where short words repeat most often."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    )


def corpus(
    spark: SparkSession, texts: Iterable[str | None], ids=None, sources=None
) -> DataFrame:
    """Create a three-partition DataFrame of documents, by default with IDs from 0 and a single source."""
    texts = list(texts)
    rows = zip(ids or range(len(texts)), texts, sources or ["web"] * len(texts))
    records = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in rows
    ]
    return create_df(spark, DOCUMENT_SCHEMA, records).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        record[name]
        for record in sorted(collect_records(df), key=lambda record: record["doc_id"])
    ]


def run_on_edge_cases(
    spark: SparkSession, operator: Callable, output_col: str, text: str
) -> dict:
    """Assert that an operator preserves all rows and columns of edge-case input, and return ``output_col`` by text."""
    texts = [*EDGE_CASE_TEXTS, text, text, text]
    input_df = add_conflicting_columns(
        corpus(spark, texts, ids=[1, 1, None, None, 2, 3, 4, 4, None])
    ).withColumn(output_col, F.lit("stale"))
    output_df = operator(input_df)
    records = collect_records(output_df)
    assert sorted(str(record["text"]) for record in records) == sorted(map(str, texts))
    assert all(
        record[name] == "own" for record in records for name in CONFLICTING_COLUMNS
    )
    assert len({name.lower() for name in output_df.columns}) == len(output_df.columns)
    results_by_text = {record["text"]: record[output_col] for record in records}
    assert all(
        record[output_col] == results_by_text[record["text"]] for record in records
    )
    empty_df = operator(input_df.limit(0))
    assert empty_df.isEmpty() and empty_df.dtypes == output_df.dtypes
    return results_by_text
