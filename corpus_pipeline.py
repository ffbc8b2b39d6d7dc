"""Turn raw documents into packed training sequences: `python corpus_pipeline.py TABLES OUT`.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input schema. Each result is checkpointed to shared storage,
so losing an executor only recomputes part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.llm.credentials import CREDENTIAL_SCANNER
from reelyard.llm.decontamination import drop_contaminated
from reelyard.llm.language import fit_profiles, keep_known_languages
from reelyard.llm.near_duplicates import drop_near_duplicates
from reelyard.llm.packing import pack_documents
from reelyard.llm.tables import read_table
from reelyard.llm.tokens import Vocabulary
from reelyard.session import build_session
from reelyard.storage.folders import write_table
from reelyard.storage.scratch import store


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match a language profile fitted on the `lang` labels.

    Null texts and texts without letters are dropped. Documents with a null `lang` are excluded
    from fitting but still filtered. If no document is labeled, every text with a letter is kept.
    """
    return keep_known_languages(docs, fit_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each cluster.

    Exact duplicate rows are removed too. Texts without words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item.

    Shorter items must match in full. The whole document is dropped because one that quotes a
    question often includes the answer. Null and empty texts are kept, and an empty benchmark
    drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and recompute `n_chars` for redacted rows.

    No rows are dropped. Rows without credentials, including null texts, are unchanged.
    """
    redacted_df = docs.select(
        F.struct("*").alias("row"),
        CREDENTIAL_SCANNER.redacted("text").alias("redacted"),
    )
    updated_row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(F.col("redacted") != F.col("row.text"), updated_row).otherwise(
        F.col("row")
    )
    return redacted_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each a position in a 2048-token sequence.

    A null or empty text produces one chunk containing only the end-of-document token.
    """
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = store(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="the folder to write pieces.parquet to")
    args = parser.parse_args()
    write_table(
        run(build_session(), args.data_dir), f"{args.output_dir}/pieces.parquet"
    )


if __name__ == "__main__":
    main()
