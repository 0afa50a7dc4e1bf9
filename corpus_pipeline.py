"""Build a training mix from raw documents, removing toxicity, duplicates, benchmark contamination and PII.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
corpus tables. All stages except the last preserve the ``documents`` schema.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import decontamination, jobs, mixing, near_duplicates, pii, toxicity
from loanbook.session import build_session
from loanbook.sources.scratch import materialize_step


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a tagger trained on the corpus labels. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, jobs.toxicity_tagger(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each duplicate cluster. All null and empty texts form one cluster."""
    return near_duplicates.drop_duplicates(
        docs, near_duplicates.find_duplicate_clusters(docs)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. All rows are kept, and null text stays null."""
    redacted = pii.redact(docs, jobs.personal_data_tagger(spark))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into equal-sized blocks at the target weights, one row per chunk. Skip texts with no words."""
    return mixing.plan_mix(docs, jobs.SOURCE_WEIGHTS).texts(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    A stage's output is deleted once the next one is written, so scratch storage holds at most two outputs.
    Every stage accepts null or duplicate ids, extra columns and empty input.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return jobs.read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage_fn) = stages
        return materialize_step(
            spark, lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into a training mix.")
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
