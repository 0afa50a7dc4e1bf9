"""Job entry points that run the operators, given a Spark session and the folder of corpus tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import (
    credentials,
    decontamination,
    mixing,
    near_duplicates,
    pii,
    quality,
    toxicity,
)
from loanbook.llm.crf import CRFModel
from loanbook.llm.main_text import extract_main_text
from loanbook.llm.pii_examples import generate_labelled_examples
from loanbook.llm.random_indexing import fit_word_vectors
from loanbook.llm.training import in_fold, join_labels

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# Labels excluded from each classifier's training, as (number of folds, held-out fold).
TOXICITY_HOLD_OUT = (5, 0)
QUALITY_HOLD_OUT = (3, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest of strong matches, all spans, and a linked credential count."""
    scanned_df = credentials.scan_credentials(read_table(spark, folder, "documents"))
    kinds = [
        pattern.kind for pattern in credentials.CREDENTIAL_PATTERNS if not pattern.weak
    ]
    summary_cols = _span_summary_columns(
        "secret_spans",
        F.filter("secret_spans", lambda span: span.kind.isin(kinds)),
        kinds,
    )
    return scanned_df.select(
        "doc_id", *summary_cols, _array_size("credentials").alias("n_credentials")
    )


def toxicity_tagger(spark: SparkSession, folder: str) -> CRFModel:
    """Fit the toxicity tagger on the labelled documents, excluding the held-out fold."""
    train_df = _load_training_texts(spark, folder, "toxic", TOXICITY_HOLD_OUT)
    return toxicity.fit_tagger(
        toxicity.spans_from_labels(train_df, toxicity.build_toxic_lexicon(train_df))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and the offsets of its toxic spans."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, folder, "documents"), toxicity_tagger(spark, folder)
    )
    offsets = F.transform(
        "toxic_spans", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return scored_df.select(
        *_prediction_columns(TOXICITY_HOLD_OUT),
        F.array_join(offsets, ",").alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    return mixing.plan_mix(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS
    ).usage()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    documents_df, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    leaked_items = F.array_join(
        F.sort_array(F.col("leaked_items").cast("array<string>")), ","
    )
    return decontamination.find_contamination(documents_df, benchmark_df).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("leaked_items").alias("n_items"),
        F.sha2(leaked_items, 256).alias("items_sha256"),
        (_array_size("hit_words") > 0).alias("contaminated"),
    )


def personal_data_tagger(spark: SparkSession) -> CRFModel:
    """Fit the PII tagger on the library's built-in labelled examples."""
    return pii.fit_tagger(generate_labelled_examples(spark))


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of pattern matches, and all spans."""
    findings_df = pii.find_personal_data(
        read_table(spark, folder, "documents"), personal_data_tagger(spark)
    )
    pattern_spans = F.filter("personal_spans", lambda span: span.method == "pattern")
    return findings_df.select(
        "doc_id",
        *_span_summary_columns(
            "personal_spans", pattern_spans, [pattern.kind for pattern in pii.PATTERNS]
        ),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    return near_duplicates.find_duplicate_clusters(
        read_table(spark, folder, "documents")
    ).drop("digest")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    documents_df = read_table(spark, folder, "documents")
    model = quality.fit_quality(
        _load_training_texts(spark, folder, "quality", QUALITY_HOLD_OUT),
        fit_word_vectors(documents_df),
    )
    return quality.score_quality(documents_df, model).select(
        *_prediction_columns(QUALITY_HOLD_OUT)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "template_chars",
    )


def _load_training_texts(
    spark: SparkSession, folder: str, label: str, hold_out: tuple[int, int]
) -> DataFrame:
    labels_df = read_table(spark, folder, "labels").filter(~in_fold(*hold_out))
    return join_labels(read_table(spark, folder, "documents"), labels_df, label)


def _prediction_columns(hold_out: tuple[int, int]) -> list[Column | str]:
    predicted = (F.col("score") >= 0.5).cast("int")
    return [
        "doc_id",
        in_fold(*hold_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")


def _span_summary_columns(
    spans_col: str, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a digest of the pattern-only ``base_spans``, followed by all spans as a string."""

    def count_kind(kind: str) -> Column:
        return _array_size(F.filter(base_spans, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return [
        *map(count_kind, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    ]
