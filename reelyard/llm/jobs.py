"""Jobs that run the operators on a directory of `documents`, `labels` and `benchmark` tables.

Each job reports on every row of `documents`. Jobs that fit a model hold out one fold of the
documents for evaluation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.llm import credentials, personal_data, quality_rules
from reelyard.llm.decontamination import find_contamination
from reelyard.llm.labels import held_out, filter_by_ids
from reelyard.llm.language import fit_profiles
from reelyard.llm.minhash import SimilarityConfig
from reelyard.llm.near_duplicates import group_near_duplicates
from reelyard.llm.packing import (
    PackingConfig,
    split_into_chunks,
    assign_chunks_to_sequences,
)
from reelyard.llm.quality_model import fit_quality_model
from reelyard.llm.spans import SpanScanner
from reelyard.llm.tables import read_table
from reelyard.llm.tokens import Vocabulary
from reelyard.llm.toxicity import fit_toxicity_model


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return each document's toxicity probability, predicted label and matched clause count."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(documents, _read_training_labels(spark, data_dir))
    assessed = documents.select("doc_id", model.assess("text").alias("assessed"))
    scored = assessed.select("doc_id", "assessed.*")
    return scored.select(
        *_prediction_columns(threshold), F.size("clauses").alias("n_clauses")
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, min_percent: int = 85
) -> DataFrame:
    """Label each document with the smallest ID in its near-duplicate group and whether it is kept."""
    documents = read_table(spark, data_dir, "documents")
    return group_near_duplicates(
        documents, SimilarityConfig(shingle_words, min_percent)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a digest of the matched item IDs."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    matches = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    n_matched_words = F.aggregate(
        "spans.words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return matches.select(
        "document.doc_id",
        "n_words",
        n_matched_words.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, _read_training_labels(spark, data_dir))
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.select(*_prediction_columns(threshold))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the core kinds."""
    documents = read_table(spark, data_dir, "documents")
    return _build_span_report(
        documents, personal_data.PII_SCANNER, personal_data.CORE_KINDS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using those labelled good as the reference corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    reference = filter_by_ids(
        documents, _read_training_labels(spark, data_dir).filter(F.col("quality") == 1)
    )
    results = quality_rules.apply_quality_rules(
        documents, quality_rules.fit_log_ratios(reference, documents)
    )
    return results.select(*results.drop("log_ratio").columns, "log_ratio")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on two thirds of the documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=3, fold=1)
    prediction = fit_profiles(documents.filter(~is_held_out)).identify("text")
    return documents.select("doc_id", prediction.alias("nearest")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("nearest.lang").alias("lang_pred"),
        "nearest.score",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed sequences and a checksum of its token IDs."""
    documents = read_table(spark, data_dir, "documents")
    config = PackingConfig()
    chunks = split_into_chunks(documents, Vocabulary.load(tokenizer), config.capacity)
    with_checksums = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_chunks_to_sequences(with_checksums, config.streams(documents), config)


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the core kinds."""
    documents = read_table(spark, data_dir, "documents")
    return _build_span_report(
        documents, credentials.CREDENTIAL_SCANNER, credentials.CORE_KINDS
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), held_out().alias("held_out"), F.col("score"), predicted]


def _build_span_report(
    documents: DataFrame, scanner: SpanScanner, core_kinds: Sequence[str]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return documents.select("doc_id", scanner.spans("text").alias("spans")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
