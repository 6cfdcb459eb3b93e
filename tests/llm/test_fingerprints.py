"""Test Order MinHash against its definition and check its sensitivity to edits."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.samples import records
from tripforge.llm.fingerprints import (
    CHARACTER_PATTERN,
    as_hex,
    fingerprint_similarity,
    order_minhash,
    with_fingerprints,
)
from tripforge.sources.tables import create_small_df


def compute_similarities(spark, pairs, **minhash_kwargs):
    pairs_df = create_small_df(spark, {"a": "string", "b": "string"}, pairs)
    fingerprints = (order_minhash(F.col(name), **minhash_kwargs) for name in "ab")
    return [
        value
        for (value,) in pairs_df.select(fingerprint_similarity(*fingerprints)).collect()
    ]


def spark_hashes(spark, dtypes, rows):
    """Return Spark's hash of each row. The reference implementation uses Spark only for this."""
    schema = {f"c{i}": dtype for i, dtype in enumerate(dtypes)}
    return [
        row[0]
        for row in create_small_df(spark, schema, rows)
        .select(F.hash(*schema))
        .collect()
    ]


def test_fingerprint_matches_reference_implementation(spark):
    text = generate_text(0, 200, vocabulary=5)
    token_hashes = [0, *spark_hashes(spark, ["string"], zip(text.split())), 0]
    kmers = [
        kmer % 2**32
        for kmer in spark_hashes(
            spark, ["int"] * 2, zip(token_hashes, token_hashes[1:])
        )
    ]
    occurrences = [(kmer, kmers[:i].count(kmer)) for i, kmer in enumerate(kmers)]
    hashes = spark_hashes(spark, ["bigint", "int"], occurrences)
    tuples = []
    for origin in range(-(2**31), 2**31, 2**28):
        min_indices = sorted(
            range(len(kmers)), key=lambda i: (hashes[i] - origin) % 2**32
        )[:3]
        tuples.append((origin << 32, [hashes[i] % 2**32 for i in sorted(min_indices)]))
    result_df = with_fingerprints(
        documents(spark, [(1, text)]), k=2, tuple_size=3, length=16
    )
    assert result_df.first().fingerprint == spark_hashes(
        spark, ["bigint", "array<bigint>"], tuples
    )


def test_similarity_decreases_with_edit_distance(spark):
    text = generate_text(0, 1000)
    edited_texts = [
        apply_random_edits(text, 1, num_edits) for num_edits in (0, 10, 60, 200)
    ]
    scores = compute_similarities(
        spark,
        [(text, other) for other in (*edited_texts, generate_text(1, 1000))],
        length=256,
    )
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.8 and scores[-1] == 0


def test_reordered_and_repeated_passages_reduce_similarity_despite_shared_kmers(spark):
    passages = [generate_text(seed, 200) for seed in range(20)]
    text = " ".join(passages)
    reordered_text = " ".join(random.Random(0).sample(passages, 20))
    reordered_score, repeated_score = compute_similarities(
        spark, [(text, reordered_text), (text, f"{text} {text}")], length=256
    )
    assert 0.3 < reordered_score < 0.7
    assert 0.15 < repeated_score < 0.35


def test_character_tokenization_supports_scripts_without_spaces(spark):
    text = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x5000), k=500)))
    assert (
        compute_similarities(spark, [(text, text[:-9])], unit=CHARACTER_PATTERN)[0]
        > 0.8
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = corpus.make_edge_case_docs()
    result_df = with_fingerprints(
        corpus.with_conflicting_columns(documents(spark, docs), "fingerprint")
    )
    rows = records(result_df.withColumn("hex", as_hex(F.col("fingerprint"))))
    assert corpus.to_multiset(rows, "doc_id", "text") == Counter(docs)
    pairs = {(tuple(corpus.ascii_words(row["text"])), row["hex"]) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    for row in rows:
        assert row["hex"] == "".join(
            f"{hash_value % 2**32:08x}" for hash_value in row["fingerprint"]
        )
    corpus.assert_conflicting_columns_preserved(rows)
    assert records(with_fingerprints(documents(spark, []))) == []
