"""Exact substring deduplication using sliding windows of words.

Windows are partitioned as in k-mer counting (Li et al., 2013; Deorowicz et al., 2015).
A window's minimiser is the minimum hash of its word n-grams, so identical windows have the same
minimiser. Adjacent windows usually share it too, and are shuffled to its bucket as one compressed
string, a super-k-mer. This shuffles about three times the input text, rather than one copy per
word in a window. Within each bucket, windows are sorted and compared word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.batches import CHUNK_BYTES, pieces, find_run_starts, rebatch_by_group
from tripforge.llm.documents import (
    DOC_KEY_DDL,
    doc_key,
    sanitized_text,
    unique_column_name,
    join_doc_results,
)
from tripforge.llm.expressions import let
from tripforge.llm.string_codec import StringCodec
from tripforge.llm.words import Words, window_hashes, window_starts
from tripforge.sources.workspace import ScratchTables, scratch_tables

# Cap the run length, since a text that repeats one phrase has the same minimiser throughout.
_WINDOWS_PER_STRING = 1024
# Limits the list of hot minimisers sent to every task to 32 MB.
_MAX_HOT_MINIMISERS = 1 << 22
_STRING_CACHE_SIZE = 50_000


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    minimiser_words: int = 4,
    bucket_strings: int = 4096,
) -> DataFrame:
    """Remove duplicate passages and add ``n_words``, ``n_removed`` and ``removed_spans``.

    Text is split on ASCII whitespace without normalisation. A word is removed if it is in a window
    of ``window_words`` words that also occurs at another position in any document. Duplicates are
    detected on the input and all occurrences are removed, so no tie-breaking is needed. Each span
    holds the 0-based ``start`` and exclusive ``end`` of the removed words. Remaining words keep
    their trailing whitespace. ``minimiser_words`` and ``bucket_strings`` only affect partitioning.

    Null text stays null and has no words; text shorter than a window is unchanged. Duplicate rows
    count as duplicate passages, and ids may be null. There is no limit on text length.
    """
    if window_words < 1 or minimiser_words < 1:
        raise ValueError("windows and minimisers need at least one word")
    texts = docs.select(doc_key(), sanitized_text())
    scheme = _MinimiserScheme(
        window_words, min(minimiser_words, window_words), StringCodec.fitted_to(texts)
    )
    with scratch_tables(docs.sparkSession, "substring-dedup") as scratch:
        hot_minimisers = _find_hot_minimisers(texts, scheme, bucket_strings, scratch)
        # Row order determines which copy is sent, so sort to keep task retries deterministic.
        super_kmers = texts.sortWithinPartitions("doc").mapInArrow(
            lambda batches: _compress_strings(
                scheme.super_kmers(batches, hot_minimisers), scheme.codec
            ),
            f"bucket bigint, {DOC_KEY_DDL}, start int, end int, words binary, is_repeated boolean",
        )
        # Redundant copies have no words to compare, so they can go to any partition.
        bucket = F.when(F.isnull("words"), F.xxhash64("doc", "start")).otherwise(
            F.col("bucket")
        )
        spans = scratch.result(
            super_kmers.withColumn("bucket", bucket)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(scheme.repeated_spans, f"{DOC_KEY_DDL}, start int, end int")
            .groupBy("doc")
            .agg(
                let(
                    F.sort_array(F.collect_set(F.struct("start", "end"))), _merge_spans
                ).alias("spans")
            )
        )
    return _remove_spans(docs, spans)


@dataclass(frozen=True)
class _MinimiserScheme:
    """Executor-side deduplication steps for a given window size and minimiser size."""

    window_words: int
    minimiser_words: int
    codec: StringCodec

    def minimiser_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial counts of super-k-mers (``strings``) per ``minimiser``."""
        for chunk in pieces(batches):
            words = Words.of(chunk["text"])
            starts, row_idx, positions = self._windows(words)
            min_hashes = self._minimisers(words.hashes())[starts]
            run_starts = find_run_starts(
                min_hashes, row_idx, positions // _WINDOWS_PER_STRING
            )
            minimisers, counts = np.unique(min_hashes[run_starts], return_counts=True)
            yield pa.record_batch({"minimiser": minimisers, "strings": counts})

    def super_kmers(
        self, batches: Iterator[pa.RecordBatch], hot_minimisers: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the span and ``words`` of each run of consecutive windows in the same bucket.

        To limit skew, a window whose minimiser is in ``hot_minimisers`` is bucketed by its own hash.
        """
        for chunk in pieces(batches):
            words = Words.of(chunk["text"])
            hashes = words.hashes()
            starts, row_idx, positions = self._windows(words)
            buckets = self._minimisers(hashes)[starts]
            is_hot = _isin_sorted(buckets, hot_minimisers)
            buckets[is_hot] = window_hashes(hashes, self.window_words).view(np.int64)[
                starts[is_hot]
            ]
            run_starts = find_run_starts(
                buckets, row_idx, positions // _WINDOWS_PER_STRING
            )
            lengths = np.diff(run_starts, append=len(starts)) + (self.window_words - 1)
            spans = _build_span_batch(
                chunk["doc"].take(row_idx[run_starts]), positions[run_starts], lengths
            )
            spans = spans.add_column(0, "bucket", pa.array(buckets[run_starts]))
            yield spans.append_column(
                "words", words.joined(starts[run_starts], lengths)
            )

    def repeated_spans(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the spans of duplicate windows. Input super-k-mers must be sorted by bucket."""
        for batch in rebatch_by_group(
            pieces(batches, "words", CHUNK_BYTES // 2), "bucket"
        ):
            yield batch.filter(batch["is_repeated"]).select(["doc", "start", "end"])
            super_kmers = batch.filter(pc.is_valid(batch["words"]))
            words = Words.of(self.codec.unpack(super_kmers["words"]))
            starts, row_idx, positions = self._windows(words)
            needs_check = ~super_kmers["is_repeated"].to_numpy(zero_copy_only=False)
            dup_idx = np.flatnonzero(
                self._occur_again(words, starts) & needs_check[row_idx]
            )
            run_starts = find_run_starts(
                row_idx[dup_idx], dup_idx - np.arange(len(dup_idx))
            )
            lengths = np.diff(run_starts, append=len(dup_idx)) + (self.window_words - 1)
            row_idx = row_idx[dup_idx[run_starts]]
            positions = positions[dup_idx[run_starts]]
            span_starts = super_kmers["start"].to_numpy()[row_idx] + positions
            yield _build_span_batch(
                super_kmers["doc"].take(row_idx), span_starts, lengths
            )

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's word offset in the batch, row index and word offset in that row."""
        starts, counts = window_starts(words.offsets, self.window_words)
        row_idx = np.repeat(np.arange(len(counts)), counts)
        return starts, row_idx, starts - words.offsets[row_idx]

    def _minimisers(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the minimiser at each word offset as a sliding minimum over doubling spans."""
        min_hashes = window_hashes(hashes, self.minimiser_words).view(np.int64)
        span = 1
        target_span = self.window_words - self.minimiser_words + 1
        while span < target_span:
            step = min(span, target_span - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        return min_hashes

    def _occur_again(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Flag duplicate windows by hash, then compare their words to rule out collisions."""
        is_duplicate = _is_duplicated(
            window_hashes(words.codes.astype(np.uint64), self.window_words)[starts]
        )
        candidates = np.flatnonzero(is_duplicate)
        if len(candidates):
            windows = np.lib.stride_tricks.sliding_window_view(
                words.codes, self.window_words
            )
            windows = windows[starts[candidates]]
            is_duplicate[candidates] = _is_duplicated(
                windows.view(f"V{windows[0].nbytes}").ravel()
            )
        return is_duplicate


def _build_span_batch(
    doc_keys: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    start = pa.array(starts, pa.int32())
    end = pa.array(starts + lengths, pa.int32())
    return pa.record_batch({"doc": doc_keys, "start": start, "end": end})


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Test membership in ``sorted_keys``, with one lookup per run of equal ``values``."""
    run_starts = find_run_starts(values)
    found = sorted_keys.searchsorted(
        values[run_starts], "right"
    ) > sorted_keys.searchsorted(values[run_starts])
    return np.repeat(found, np.diff(run_starts, append=len(values)))


def _find_hot_minimisers(
    texts: DataFrame,
    scheme: _MinimiserScheme,
    bucket_strings: int,
    scratch: ScratchTables,
) -> np.ndarray:
    """Return the sorted minimisers of common phrases whose buckets would overload a task."""
    oversized_buckets = scratch.store(
        texts.select("text")
        .mapInArrow(scheme.minimiser_counts, "minimiser bigint, strings bigint")
        .groupBy("minimiser")
        .agg(F.sum("strings").alias("strings"))
        .filter(F.col("strings") > bucket_strings)
    )
    total_strings = oversized_buckets.agg(F.sum("strings")).first()[0] or 0
    hot_buckets = oversized_buckets.filter(
        F.col("strings") >= total_strings / _MAX_HOT_MINIMISERS
    )
    return np.sort(hot_buckets.select("minimiser").toArrow()["minimiser"].to_numpy())


def _compress_strings(
    batches: Iterator[pa.RecordBatch], codec: StringCodec
) -> Iterator[pa.RecordBatch]:
    """Compress ``words``, flagging in-batch duplicates and nulling out redundant copies."""
    emitted: set[str] = set()
    for batch in batches:
        encoded = batch["words"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
        is_repeated = counts[codes] > 1
        is_redundant = is_repeated.copy()
        duplicates = encoded.dictionary.filter(counts > 1).to_numpy(
            zero_copy_only=False
        )
        is_redundant[first_idx[counts > 1]] = [
            string in emitted for string in duplicates
        ]
        if len(emitted) < _STRING_CACHE_SIZE:
            emitted.update(duplicates)
        compressed = codec.pack(pc.if_else(is_redundant, None, batch["words"]))
        batch = batch.drop_columns("words").append_column("words", compressed)
        yield batch.append_column("is_repeated", pa.array(is_repeated))


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent.

    Starts and ends can be sorted independently: a gap occurs where end n precedes start n + 1.
    """

    def pair_boundaries(ends: Column) -> Column:
        opening_spans = F.filter(
            spans, lambda span, i: (i == 0) | (F.get(ends, i - 1) < span["start"])
        )
        merged_ends = F.filter(
            ends,
            lambda end, i: F.coalesce(end < F.get(spans, i + 1)["start"], F.lit(True)),
        )
        return F.zip_with(
            opening_spans, merged_ends, lambda span, end: span.withField("end", end)
        )

    return let(F.sort_array(spans["end"]), pair_boundaries)


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Rebuild each text without the words covered by its ``spans``."""
    removed = F.col("removed_spans")
    words_col = unique_column_name(docs, "words")

    def rebuild_text(words: Column) -> Column:
        retained_segments = F.zip_with(
            F.array_prepend(removed["end"], 0),
            F.array_append(removed["start"], F.size(words)),
            lambda start, end: F.slice(words, start + 1, end - start),
        )
        return F.array_join(F.flatten(retained_segments), "")

    def build_span_columns(doc_result: Column) -> dict[str, Column]:
        words = F.regexp_extract_all(sanitized_text(), F.lit(r"\S+\s*"), 0)
        return {
            words_col: words,
            "removed_spans": F.coalesce(doc_result["spans"], F.array()),
        }

    zero = F.lit(0).cast("bigint")
    output_columns = {
        "text": F.when(
            F.size(removed) > 0, let(F.col(words_col), rebuild_text)
        ).otherwise(F.col("text")),
        "n_words": F.size(words_col).cast("bigint"),
        "n_removed": F.aggregate(
            removed, zero, lambda acc, span: acc + span["end"] - span["start"]
        ),
    }
    return (
        join_doc_results(docs, spans, build_span_columns)
        .withColumns(output_columns)
        .drop(words_col)
    )
