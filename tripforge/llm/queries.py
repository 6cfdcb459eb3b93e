"""Queries that run each corpus operator over its full table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.decontamination import mark_contaminated
from tripforge.llm.jaccard_join import jaccard_join
from tripforge.llm.language import fit_language_model, identify_language
from tripforge.llm.line_dedup import remove_repeated_lines
from tripforge.llm.packing import pack_pieces
from tripforge.llm.quality import score_quality
from tripforge.llm.sharding import assign_shards, record_size, text_digest
from tripforge.llm.substring_dedup import remove_repeated_passages
from tripforge.llm.tables import read_corpus_table
from tripforge.llm.tokenizing import tokenize_into_chunks
from tripforge.llm.url_filter import apply_url_rules
from tripforge.sources.tables import create_small_df
from tripforge.sources.workspace import materialize

NUM_SHARDS = 40
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
MIN_QUALITY_SCORE = 0.3
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_removed")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    text = F.col("text")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        text_digest(text).alias("digest"),
    )
    records = materialize(records, "records")
    return assign_shards(records, NUM_SHARDS, F.col("size"), F.col("digest")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest matching URL rule and verdict; unmatched pages are allowed."""
    schema = {"host": "string", "path": "string", "verdict": "string"}
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_small_df(spark, schema, URL_RULES)).drop("url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 4096 tokens."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the chunks of ``docs`` with sequence assignments and a checksum in place of token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_into_chunks(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    is_held_out = _assign_fold(5) == 0
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return score_quality(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word windows; return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    remaining_words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s"), "")
    digest = F.sha2(F.array_join(remaining_words, " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and top item by containment."""
    docs = read_corpus_table(spark, data_dir, "documents")
    marked = mark_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "contaminated", "n_items", "item_id", "containment")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    is_held_out = _assign_fold(4) == 2
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_language(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
