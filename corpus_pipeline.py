"""Five-stage pipeline that converts raw documents into a training stream of token ids.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output folder>

Each stage is materialized as Parquet and read back by the next, so losing an executor only reruns its own tasks.
All stages except the last preserve their input columns, including extra columns of any name. Every stage
processes texts without truncation and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.byte_bpe import encode_texts
from ledgerloom.llm.frames import resolve_tokenizer_path
from ledgerloom.llm.jaccard_join import drop_near_duplicates
from ledgerloom.llm.language_id import UNDETERMINED, identify_language, train_identifier
from ledgerloom.llm.mixing import mix_sources, with_file_order_index
from ledgerloom.llm.queries import BYTE_VOCABULARY, read_documents
from ledgerloom.llm.secret_scan import redact_secrets, train_tagger
from ledgerloom.session import build_session, freeing_shuffles
from ledgerloom.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents, drop those it rejects, and fill in missing labels.

    Texts that are null or have no letters are also dropped. If there are no labels, only those are dropped.
    Duplicate rows are kept or dropped together.
    """
    predictions_df = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), train_identifier(docs)
    )
    labelled_row = F.col("row").withField(
        "lang", F.coalesce("row.lang", F.nullif("lang_pred", F.lit(UNDETERMINED)))
    )
    return (
        predictions_df.filter(~F.col("rejected"))
        .select(labelled_row.alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster (nulls first).

    Texts without words are not clustered and are kept. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with [SECRET] and recompute `n_chars` for the redacted documents.

    No rows are dropped. Rows without credentials, including those with null or empty text, are unchanged.
    """
    redacted_df = redact_secrets(
        docs.select(F.struct("*").alias("row"), "text"), train_tagger(docs)
    )
    n_chars = F.when(F.col("text") != F.col("row.text"), F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort the documents into training order, upsampling small sources to their smoothed weights.

    No documents are dropped. Null is treated as its own source, and deadline ties are broken by source sort order.
    """
    return (
        mix_sources(docs.select(F.struct("*").alias("row"), "doc_id", "source"))
        .orderBy("position")
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and add its stream `position`. `round_trip` is true if its ids decode to its text.

    All rows are kept, including duplicates, and null or empty text yields no tokens. Extra columns are dropped.
    """
    encoded_df = encode_texts(
        with_file_order_index(docs),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        verify=True,
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "position", "doc_id", "lang", "source", n_tokens, "token_ids", "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", interleave_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents.parquet` in the folder `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    with freeing_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name).rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training stream of token ids."
    )
    parser.add_argument("input", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
