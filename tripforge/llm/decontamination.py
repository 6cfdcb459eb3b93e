"""Detect benchmark items in documents using a size-partitioned MinHash containment search.

An item of 10 shingles in a document of 20,000 has a Jaccard similarity of 0.0005, too low for a
fixed-length MinHash signature to detect. So, as in LSH Ensemble (Zhu et al., 2016), the indexed
sets are partitioned by size, and each partition is tuned to its own bounds:

- Its upper bound sets the length of its items' bottom-k MinHash sketches. They are longer than the
  number of shingles that a matching document may be missing, so there are no false negatives.
- Its maximum sketch value is the hash cutoff for a document's sketch.
- Its lower bound prunes documents that are too small to contain any of its items.

Document-item pairs whose sketches share enough values are then verified on their exact shingles.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.documents import (
    doc_key,
    threshold_to_fraction,
    sanitized_text,
    join_doc_results,
)
from tripforge.llm.expressions import let, windows
from tripforge.operators.lookup import join_lookup
from tripforge.sources.workspace import scratch_tables

# A matching document shares at least this many sketch values, which boilerplate alone rarely does.
_MIN_SHARED_VALUES = 3
# A shingle found in more items than this, such as a common instruction, is only sketched if the
# item has too few others. Otherwise every document with that phrase would join to all those items.
_MAX_ITEMS_PER_VALUE = 16
_BROADCAST_ROWS = 500_000


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each item found in a document.

    ``items`` has ``item_id`` and ``text`` columns. Containment is the fraction of an item's
    distinct shingles that occur anywhere in the document; all pairs at or above ``threshold`` are
    returned. A shingle is ``shingle_words`` consecutive lower-cased alphanumeric tokens, so
    matching ignores case, punctuation and formatting.

    Null texts and texts with fewer words have no shingles and match nothing. IDs may be null or
    duplicated; rows with the same ID and text are deduplicated. Texts may have any length.
    """
    matches = _find_contained_items(
        docs, items, threshold_to_fraction(threshold), shingle_words
    )
    return matches.select("doc.doc_id", "item.item_id", "containment")


def mark_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Annotate every row of ``docs`` with a summary of its ``find_benchmark_items`` matches.

    Adds ``contaminated``, ``n_items``, and the ``item_id`` and ``containment`` of the item with the
    highest containment (null and 0 for a clean document). Ties are broken by the lowest ID.
    """
    matches = _find_contained_items(
        docs, items, threshold_to_fraction(threshold), shingle_words
    )
    summary = matches.groupBy("doc").agg(
        F.count("*").alias("n_items"),
        F.min(F.struct(-F.col("containment"), "item.item_id"))["item_id"].alias(
            "item_id"
        ),
        F.max("containment").alias("containment"),
    )
    return join_doc_results(
        docs,
        _broadcast_if_small(summary, matches.count()),
        lambda result: {
            "contaminated": result.isNotNull(),
            "n_items": F.coalesce(result["n_items"], F.lit(0)),
            "item_id": result["item_id"],
            "containment": F.coalesce(result["containment"], F.lit(0.0)),
        },
    )


def _find_contained_items(
    docs: DataFrame, items: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return ``doc``, ``item`` and ``containment`` for the pairs that meet the threshold."""
    keyed_docs = docs.select(doc_key(), "text")
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    with scratch_tables(docs.sparkSession, "decontamination") as scratch:
        unique_items = items.select(item_key, "text").dropDuplicates(["item"])
        sketches = scratch.store(_sketch_items(unique_items, threshold, width))
        candidates = scratch.store(_find_candidates(keyed_docs, sketches, width))
        return scratch.result(
            _verify_candidates(candidates, keyed_docs, sketches, width)
        )


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(sanitized_text()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _shingles(width: int) -> Column:
    return F.array_distinct(
        windows(_words(), width, lambda *words: F.concat_ws(" ", *words))
    )


def _shingle_hashes(width: int) -> Column:
    return windows(
        F.transform(_words(), lambda word: F.xxhash64(word)), width, F.xxhash64
    )


def _sketch_items(items: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Compute each item's size ``partition``, ``sketch`` and missing-shingle limit ``may_lack``."""
    miss_ratio = 1 - threshold

    def get_max_missing(size: Column) -> Column:
        scaled = size.cast("bigint") * miss_ratio.numerator
        return F.call_function("div", scaled, F.lit(miss_ratio.denominator)).cast("int")

    hashes = F.array_distinct(_shingle_hashes(width))
    item_hashes = items.select("item", F.explode(hashes).alias("value"))
    boilerplate_flags = item_hashes.groupBy("value").agg(
        (F.count("*") > _MAX_ITEMS_PER_VALUE).alias("is_stock")
    )
    ranked_hashes = (
        join_lookup(item_hashes, boilerplate_flags, ["value"])
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("is_stock", "value"))).alias("ranked")
        )
    )
    size = F.size("shingles")
    partition = F.ceil(F.log2(size))
    sketch_length = get_max_missing(F.pow(2, partition)) + _MIN_SHARED_VALUES
    return (
        items.select("item", _shingles(width).alias("shingles"))
        .join(ranked_hashes, "item")
        .select(
            F.monotonically_increasing_id().alias("number"),
            "item",
            "shingles",
            size.alias("size"),
            get_max_missing(size).alias("may_lack"),
            partition.alias("partition"),
            F.slice("ranked.value", 1, sketch_length).alias("sketch"),
        )
    )


def _find_candidates(docs: DataFrame, sketches: DataFrame, width: int) -> DataFrame:
    """Return candidate pairs of ``doc`` and item ``number`` whose sketches overlap enough."""
    partition_stats = (
        sketches.groupBy("partition")
        .agg(
            F.min(F.col("size") - F.col("may_lack")).alias("least_size"),
            F.max(F.array_max("sketch")).alias("reach"),
            F.sum(F.size("sketch")).alias("sketch_values"),
        )
        .collect()
    )

    def sketch_document(hashes: Column) -> Column:
        cutoffs = [
            F.when(F.size(hashes) >= stats.least_size, stats.reach)
            for stats in partition_stats
        ]
        max_cutoff = F.array_max(F.array(*cutoffs).cast("array<bigint>"))
        return let(
            max_cutoff, lambda cutoff: F.filter(hashes, lambda value: value <= cutoff)
        )

    inverted_index = sketches.select(
        "number",
        (F.size("sketch") - F.col("may_lack")).alias("needed"),
        F.explode("sketch").alias("value"),
    )
    index_row_count = sum(stats.sketch_values for stats in partition_stats)
    return (
        docs.select(
            "doc",
            F.explode(let(_shingle_hashes(width), sketch_document)).alias("value"),
        )
        .join(_broadcast_if_small(inverted_index, index_row_count), "value")
        .groupBy("doc", "number", "needed")
        .agg(F.size(F.collect_set("value")).alias("shared"))
        .filter("shared >= needed")
        .select("doc", "number")
    )


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, sketches: DataFrame, width: int
) -> DataFrame:
    """Compute exact containment from unhashed shingles and keep pairs that meet the threshold."""
    candidate_keys = _broadcast_if_small(
        candidates.select("doc").distinct(), candidates.count()
    )
    candidate_docs = docs.join(candidate_keys, "doc").dropDuplicates(["doc"])
    doc_shingles = candidate_docs.select(
        "doc", F.explode(_shingles(width)).alias("shingle")
    )
    item_shingles = candidates.join(sketches, "number").select(
        "doc", "number", F.explode("shingles").alias("shingle")
    )
    return (
        item_shingles.join(doc_shingles, ["shingle", "doc"], "left_semi")
        .groupBy("doc", "number")
        .count()
        .join(sketches, "number")
        .filter("count >= size - may_lack")
        .select("doc", "item", (F.col("count") / F.col("size")).alias("containment"))
    )


def _broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if ``max_rows`` is small enough, and a sort-merge join otherwise.

    ``df`` should have narrow rows, and ``max_rows`` is an upper bound on its row count. Benchmarks
    are small and contamination is rare, so the documents rarely need to be shuffled.
    """
    return df.hint("broadcast" if max_rows <= _BROADCAST_ROWS else "merge")
