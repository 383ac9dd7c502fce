"""Queries that run the corpus operators on the stored tables with production settings and summarize the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tidemill.llm.corpus import read_corpus_table
from tidemill.llm.decontamination import find_contamination
from tidemill.llm.line_dedup import dedup_lines
from tidemill.llm.packing import pack_sequences
from tidemill.llm.pii import detect_pii
from tidemill.llm.quality import preferences_from_labels, score_quality
from tidemill.llm.search import build_index, search
from tidemill.llm.sharding import assign_shards
from tidemill.llm.simhash import cluster_near_duplicates
from tidemill.llm.token_files import read_token_store, write_token_store
from tidemill.llm.tokens import TOKEN_DTYPE, tokenizer_path
from tidemill.llm.toxicity import ToxicityModel, fit_on_labels, score_toxicity
from tidemill.storage import create_scratch_folder

_CORE_PII_TYPES = ("email", "ip", "card", "phone")
# Held-out test fold for each model, defined as a (divisor, remainder) of the doc_id checksum.
_QUALITY_FOLD, _TOXICITY_FOLD = (4, 2), (5, 0)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines within two edits, or 5%, of an earlier line; return each document's text and removed line count."""
    return dedup_lines(_read_documents(spark, sf_dir), edit_percent=5).drop("original")


def retrieval_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the 2048-token training sequences and a checksum of its token ids."""
    return build_packed_pieces(_read_documents(spark, sf_dir)).drop("ids")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its email, IP, card and phone spans."""

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detect_pii(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _CORE_PII_TYPES
        ],
        sha2(format_spans(filter_spans(*_CORE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, spans and matched items, and whether the overlap reaches 5%."""
    contamination_df = find_contamination(
        _read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    items_digest = sha2(array_join("items", ","), 256)
    item_cols = [
        size("items").cast("long").alias("n_items"),
        items_digest.alias("items_sha256"),
    ]
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated", "spans"
    )


def bm25_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the corpus-wide top 10 BM25 matches for the full text of every 20th document, including self-matches."""
    documents = _read_documents(spark, sf_dir)
    queries = documents.filter(col("doc_id") % 20 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search(build_index(documents), queries, k=10)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels. The decision threshold is 0.7."""
    labels = _read_training_labels(spark, sf_dir, "quality", _QUALITY_FOLD)
    scored_df = score_quality(
        _read_documents(spark, sf_dir),
        preferences_from_labels(labels),
        reject=labels,
        pass_mark=0.7,
    )
    return scored_df.select(
        "doc_id",
        _is_held_out(_QUALITY_FOLD),
        "score",
        col("kept").cast("int").alias("predicted"),
    )


def token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, read them back and return each document's offset and checksum."""
    store_dir = create_scratch_folder(spark, "tokens")
    write_token_store(
        _read_documents(spark, sf_dir),
        store_dir,
        tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a model trained on 80% of the labels."""
    scored_df = score_toxicity(
        _read_documents(spark, sf_dir), train_toxicity_model(spark, sf_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out(_TOXICITY_FOLD), "score", predicted, "spans"
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte, word and row count, co-locating identical texts."""
    return assign_shards(_read_documents(spark, sf_dir), shards=16).select(
        "doc_id",
        col("bytes").alias("size"),
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def simhash_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 4-word-shingle SimHash and its connected component's minimum id (Hamming distance <= 4)."""
    clusters_df = cluster_near_duplicates(
        _read_documents(spark, sf_dir), shingle_words=4, radius=4
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 word tokens and return one row per piece with its token ``ids``."""
    sequences_df = pack_sequences(
        documents, tokenizer_path("word_bpe_49k.json"), end_id=1, length=2048
    )
    pieces_df = sequences_df.select("sequence_id", "input_ids", inline("pieces"))
    token_ids = col("input_ids").substr(
        col("offset") * TOKEN_DTYPE.itemsize + 1, col("length") * TOKEN_DTYPE.itemsize
    )
    checksum = crc32(token_ids).alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        token_ids.alias("ids"),
    )


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model on the stored documents and labels, excluding the 20% held-out fold."""
    return fit_on_labels(
        _read_documents(spark, sf_dir),
        _read_training_labels(spark, sf_dir, "toxic", _TOXICITY_FOLD),
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def _is_held_out(fold: tuple[int, int]) -> Column:
    divisor, remainder = fold
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % divisor)
        .eqNullSafe(remainder)
        .alias("held_out")
    )


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, sf_dir, "labels")
    return labels.filter(~_is_held_out(fold)).select(
        "doc_id", col(label_col).alias("label")
    )
