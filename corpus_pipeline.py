"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the full output of the previous stage, and the data directory. All
stages except the last return exactly their input columns, regardless of how they are named.
Every stage accepts an empty DataFrame, and none imposes a limit on text length.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.batches import ARROW_BATCH_SIZE_CONF
from tripforge.llm.decontamination import mark_contaminated
from tripforge.llm.jaccard_join import drop_near_duplicates
from tripforge.llm.language import fit_language_model, identify_language
from tripforge.llm.line_dedup import remove_repeated_lines
from tripforge.llm.queries import packing_plan
from tripforge.llm.tables import read_corpus_table
from tripforge.sources.workspace import scratch_tables, session_setting

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.5
# Line deduplication has already removed a benchmark item's inner lines from all but the first
# document containing it. The remainder is still leakage, so partial matches must count.
MIN_CONTAINMENT = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` for one of the corpus languages.

    The model is trained on rows with a ``lang`` label and applied to all rows, labelled or not.
    Null texts and texts with no letters are dropped. If no row is labelled, all rows are dropped.
    """
    # Scoring runs lazily when the caller writes the result, so this config must remain set.
    spark.conf.set(*ARROW_BATCH_SIZE_CONF)
    scored_df = identify_language(_wrap_rows(docs), fit_language_model(docs))
    return _unwrap_rows(scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line and recompute ``n_chars``.

    Documents left with no words are dropped, including null and empty ones. Duplicate rows are kept.
    """
    cleaned_df = _unwrap_rows(
        remove_repeated_lines(_wrap_rows(docs), drop_emptied=True)
    )
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact or near duplicates.

    Null and empty texts are not considered similar to any other text and are kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a substantial part of a ``benchmark`` item. Null texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = mark_contaminated(_wrap_rows(docs), benchmark_df, MIN_CONTAINMENT)
    return _unwrap_rows(flagged_df.filter(~F.col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's token chunks to training sequences. A null text becomes one EOS token."""
    with session_setting(spark, *ARROW_BATCH_SIZE_CONF):
        return packing_plan(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output as Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "corpus-pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.result(final_stage(spark, docs, sf_dir))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct that protects the rest from overwrites."""
    row_struct = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", row_struct.alias("row"))


def _unwrap_rows(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
