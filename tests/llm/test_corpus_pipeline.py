"""End-to-end pipeline tests on the sample corpus with injected edge cases and conflicting columns."""

import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpus
from tests.samples import records
from tripforge.llm.tables import read_corpus_table
from tripforge.sources.workspace import materialize


def test_each_stage_drops_expected_docs_and_preserves_schema(spark, small_data):
    sample_df = read_corpus_table(spark, small_data, "documents")
    english_text = " ".join(
        row.text for row in sample_df.filter("lang = 'en'").collect()
    )
    words = [
        word
        for word in reversed(english_text.split())
        if word.islower() and word.isalpha()
    ]
    words = list(dict.fromkeys(words))
    text_a, text_b, text_c = (" ".join(words[i : i + 200]) for i in (0, 200, 400))
    benchmark_text = (
        pq.read_table(f"{small_data}/benchmark.parquet")["text"][0]
        .as_py()
        .replace("\n", " ")
    )
    injected_docs = [
        (1000, text_a),
        (1001, None),
        (1002, "12 34"),
        (1003, "совсем другой язык"),
        (1004, text_a),
        (1005, "\n".join(" ".join(words[i : i + 50]) for i in range(0, 200, 50))),
        (1006, f"{text_b} {benchmark_text}"),
        (None, text_c),
        (1000, text_a),
    ]
    injected_df = corpus.documents(spark, injected_docs).withColumn("n_chars", F.lit(0))
    docs_df = corpus.with_conflicting_columns(
        sample_df.unionByName(injected_df, True), "score", "contaminated", "n_lines"
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = {doc_id for doc_id, _ in injected_docs}
    removed_by_stage = {}

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, small_data), "test")
        rows = records(docs_df)
        assert docs_df.dtypes == expected_dtypes
        corpus.assert_conflicting_columns_preserved(rows)
        removed_by_stage[name] = remaining_ids - {row["doc_id"] for row in rows}
        remaining_ids -= removed_by_stage[name]
    assert removed_by_stage == {
        "language_id": {1001, 1002, 1003},
        "line_dedup": {1004},
        "near_duplicates": {1005},
        "decontamination": {1006},
    }
    assert len(rows) == len({row["doc_id"] for row in rows}) > 0.8 * sample_df.count()
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    packed_rows = records(corpus_pipeline.STAGES[-1][1](spark, docs_df, small_data))
    assert {row["doc_id"] for row in packed_rows} == {row["doc_id"] for row in rows}


def test_empty_corpus_produces_no_sequences(spark, small_data, tmp_path):
    empty_table = pq.read_table(f"{small_data}/documents.parquet").slice(0, 0)
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    shutil.copy(f"{small_data}/benchmark.parquet", tmp_path)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns[-2:] == ["sequence_id", "offset"] and packed_df.isEmpty()
