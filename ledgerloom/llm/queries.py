"""Queries that run each operator with its production settings. Each query takes (spark, path).

`path` is a directory containing `documents.parquet` (doc_id, text, lang, source) or `embeddings.parquet`
(vec_id, embedding). Vocabularies are read from TOKENIZER_DIR. Large outputs are reduced to checksums so that runs
are easy to compare.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import top_k_search
from ledgerloom.llm.byte_bpe import decode_ids, encode_texts, ids_to_bytes
from ledgerloom.llm.frames import sanitize_text, resolve_tokenizer_path
from ledgerloom.llm.jaccard_join import jaccard_components
from ledgerloom.llm.language_id import identify_language, train_identifier
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.pii import find_pii
from ledgerloom.llm.secret_scan import PATTERNS, find_secrets, train_tagger
from ledgerloom.llm.spans import format_spans
from ledgerloom.llm.token_counts import count_tokens
from ledgerloom.llm.token_shards import write_token_shards
from ledgerloom.sources.filesystem import escape_glob
from ledgerloom.sources.scratch import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 4096
QUERY_ID_MODULUS = 20
NUM_NEIGHBOURS = 20


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{path}/documents.parquet"))


def stored_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Write the corpus as grammar-compressed token shards, then read them back and summarize each document."""
    output_path = new_scratch_path(spark, "token-shards")
    vocab_path = resolve_tokenizer_path(WORD_VOCABULARY)
    store = write_token_shards(
        read_documents(spark, path), output_path, vocab_path, EOS_TOKEN_ID, by_word=True
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode the token ids back to text."""
    vocab_path = resolve_tokenizer_path(BYTE_VOCABULARY)
    return decode_ids(
        encode_texts(read_documents(spark, path), vocab_path), vocab_path
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_to_bytes(F.col("token_ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, path: str) -> DataFrame:
    """Cluster near-duplicate documents, using five-word shingles and a Jaccard similarity of at least 0.75."""
    return jaccard_components(read_documents(spark, path))


def secret_findings(spark: SparkSession, path: str) -> DataFrame:
    """Find credential spans in each document, using regex patterns and a tagger trained on this corpus."""
    docs = read_documents(spark, path)
    return _summarize_spans(
        find_secrets(docs, train_tagger(docs), name="found"), PATTERNS
    ).drop("found")


def document_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context window."""
    return count_tokens(
        read_documents(spark, path), resolve_tokenizer_path(PIECE_VOCABULARY)
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """For each vector whose id is divisible by 20, return the top 20 other vectors by quantized inner product."""
    vectors = top_k_search.quantize(
        spark.read.parquet(escape_glob(f"{path}/embeddings.parquet"))
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return top_k_search.search(
        top_k_search.build_index(vectors), queries, NUM_NEIGHBOURS
    )


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split. The rest are flagged as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_documents(spark, path).withColumn("held_out", held_out)
    predictions = identify_language(
        docs, train_identifier(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def personal_data_findings(spark: SparkSession, path: str) -> DataFrame:
    """Return the PII spans in each document, with a score per span."""
    findings = find_pii(read_documents(spark, path), name="found")
    summary = _summarize_spans(findings, ("email", "ip", "card", "phone"))
    return summary.withColumn("scores", F.col("found.score")).drop("found")


def source_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Return the document training order, upsampling small sources to their smoothed weights."""
    return mix_sources(read_documents(spark, path).select("doc_id", "source"))


def _summarize_spans(docs: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    """Summarize the `found` column: a count per base kind, a hash of those kinds' spans, and all spans as text."""
    kinds = list(base_kinds)

    def filter_by_kind(*selected_kinds: str):
        return F.filter("found", lambda span: span["kind"].isin(*selected_kinds))

    return docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        "found",
    )
