"""Compression-based language identification using byte-level prediction by partial matching (PPM).

Each language has a tree of byte contexts of every length up to the model order. A byte is encoded
in the longest context in which it was observed, after escaping from each longer context, using the
escape probabilities and exclusions of PPM method C (Moffat, 1990). The statistics are frozen after
training. The predicted language is the one that gives the text the shortest code length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.batches import (
    CHUNK_BYTES,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunk_slices,
    find_run_starts,
)
from tripforge.llm.documents import sanitized_text, unique_column_name
from tripforge.sources.workspace import scratch_tables

UNDETERMINED = "und"

_SPACE = ord(" ")
_LETTER_LOOKUP = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
# N-grams are ranked by log-scale frequency bucket, with a small hash as the tie-breaker.
_BUCKETS_PER_DOUBLING = 4
_TIE_BREAK_BUCKETS = 64


@dataclass(frozen=True)
class _Level:
    """Sorted contexts of a single length and the n-grams that extend them, with costs in bits."""

    ngrams: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """PPM model for a single language. N-grams are packed into integers in big-endian order."""

    levels: tuple[_Level, ...]

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build all levels from the ``counts`` of ``ngrams``, each ``order + 1`` bytes long.

        Every symbol seen in a context is also seen in its shorter suffixes, so an escape excludes
        exactly the symbols of the escaped context. The saving is folded into the escape cost.
        """
        levels: list[_Level] = []
        prev_counts = prev_totals = np.empty(0)
        for length in range(order + 1):
            level_ngrams, inverse = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            starts = find_run_starts(level_ngrams >> 8)
            num_symbols = np.diff(starts, append=len(level_ngrams))
            context_totals = np.add.reduceat(level_counts, starts) + num_symbols
            if levels:
                suffix_idx = levels[-1].ngrams.searchsorted(
                    _last_bytes(level_ngrams, length)
                )
                excluded_counts = np.add.reduceat(prev_counts[suffix_idx], starts)
                remaining_mass = 1 - excluded_counts / prev_totals[suffix_idx[starts]]
            else:
                remaining_mass = np.maximum(256 - num_symbols, 1) / 256
            level_totals = np.repeat(context_totals, num_symbols)
            symbol_bits = np.log2(level_totals / level_counts)
            escape_bits = np.log2(context_totals / num_symbols * remaining_mass)
            levels.append(
                _Level(
                    level_ngrams, symbol_bits, level_ngrams[starts] >> 8, escape_bits
                )
            )
            prev_counts = level_counts
            prev_totals = level_totals
        return cls(tuple(levels))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            idx, is_seen = _search_sorted(level.ngrams, suffixes)
            bits[pending[is_seen]] += level.symbol_bits[idx[is_seen]]
            pending = pending[~is_seen]
            idx, is_seen = _search_sorted(level.contexts, suffixes[~is_seen] >> 8)
            bits[pending[is_seen]] += level.escape_bits[idx[is_seen]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one context tree of ``order`` per language, sorted by name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits per language, and its normalized byte count."""
        data, offsets = _normalize_texts(texts)
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, bounds in _iter_ngrams(data, offsets, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams, inverse = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            codes = inverse.take(encoded.indices.to_numpy())
            text_idx = np.flatnonzero(np.diff(bounds))
            for lang_idx, tree in enumerate(self.trees.values()):
                bits_per_byte = tree.code_lengths(unique_ngrams).take(codes)
                bits[text_idx, lang_idx] += np.add.reduceat(
                    bits_per_byte, bounds[text_idx]
                )
        return bits, np.diff(offsets)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (``lang_pred``) and its ``score`` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.trees and has_letter.any():
            bits, num_bytes = self.code_lengths(texts.filter(has_letter))
            bits_with_baseline = np.column_stack([bits, 8.0 * num_bytes])
            odds = np.exp2(
                bits_with_baseline.min(axis=1, keepdims=True) - bits_with_baseline
            )
            labels[has_letter] = np.array(list(self.trees), object)[bits.argmin(axis=1)]
            scores[has_letter] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        columns = [pa.array(labels, pa.string()), pa.array(scores.round(9))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame, order: int = 4, max_ngrams: int = 1_000_000
) -> LanguageModel:
    """Train on the full ``text`` of all ``docs`` that contain a letter and a non-null ``lang``.

    Texts are lowercased and each run of non-letter ASCII characters is collapsed to one space, so
    markup and numbers carry no language signal. The model keeps at most ``max_ngrams`` n-grams,
    with an equal quota of the most frequent ones per language. Duplicate rows are all counted.
    """
    if not 0 <= order <= 6:
        raise ValueError(f"the order must be from 0 to 6, not {order}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                lang_counts = _count_ngrams(texts, order)
                yield from lang_counts.append_column(
                    "lang", pa.repeat(lang, len(lang_counts))
                ).to_batches()

    counts = (
        docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select(F.col("lang").cast("string"), sanitized_text())
        .mapInArrow(count_ngrams, "ngram bigint, uses bigint, lang string")
        .groupBy("lang", "ngram")
        .agg(F.sum("uses").alias("uses"))
    )
    top_ngrams = _select_top_ngrams(counts, max_ngrams)
    trees = {}
    for lang in sorted(top_ngrams["lang"].unique().to_pylist()):
        lang_ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], lang))
        ngrams = lang_ngrams["ngram"].to_numpy()
        frequencies = lang_ngrams["uses"].to_numpy()
        trees[lang] = ContextTree.from_counts(ngrams, frequencies, order)
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns to ``docs``, based on each row's full text.

    The score is the probability of the predicted language relative to the other languages and a
    uniform baseline of 8 bits per byte. It is near 0 for text unlike any of the training data.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. Ids and duplicate rows have no effect.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = [
            texts[bounds] for bounds in iter_chunk_slices(texts, 4 * CHUNK_BYTES)
        ] or [texts]
        return pa.concat_arrays(list(map(model.predict, chunks)))

    prediction_col = unique_column_name(docs, "language")
    predictions = docs.withColumn(prediction_col, predict(sanitized_text()))
    fields = {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    return predictions.withColumns(fields).drop(prediction_col)


def _select_top_ngrams(counts: DataFrame, max_ngrams: int) -> pa.Table:
    """Select each language's most frequent n-grams, up to an equal share of ``max_ngrams``.

    Cutoffs are computed from a histogram to avoid a full sort.
    """
    with scratch_tables(counts.sparkSession, "language") as scratch:
        bucket = F.floor(F.log2("uses") * _BUCKETS_PER_DOUBLING)
        rank = bucket * _TIE_BREAK_BUCKETS + F.pmod(
            F.xxhash64("ngram"), F.lit(_TIE_BREAK_BUCKETS)
        )
        ranked = scratch.store(counts).withColumn("rank", rank)
        histogram = ranked.groupBy("lang", "rank").count().toArrow().to_pandas()
        histogram = histogram.sort_values("rank", ascending=False)
        quota = max_ngrams // max(histogram["lang"].nunique(), 1)
        within_quota = histogram[histogram.groupby("lang")["count"].cumsum() <= quota]
        cutoffs = chain.from_iterable(
            within_quota.groupby("lang")["rank"].min().items()
        )
        min_rank = F.create_map(*map(F.lit, cutoffs)).cast("map<string, bigint>")[
            F.col("lang")
        ]
        return (
            ranked.where(F.col("rank") >= min_rank)
            .select("lang", "ngram", "uses")
            .toArrow()
        )


def _count_ngrams(texts: pa.Array, order: int) -> pa.Table:
    """Return each distinct ``ngram`` in ``texts`` with its occurrence count (``uses``)."""
    chunk_counts = [
        pc.value_counts(pa.array(ngrams))
        for bounds in iter_chunk_slices(texts)
        for ngrams, _ in _iter_ngrams(*_normalize_texts(texts[bounds]), order)
    ]
    partial_counts = pa.Table.from_struct_array(pa.concat_arrays(chunk_counts))
    totals = partial_counts.group_by("values", use_threads=False).aggregate(
        [("counts", "sum")]
    )
    return totals.select(["values", "counts_sum"]).rename_columns(["ngram", "uses"])


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte array of lowercased, space-terminated words, and the offsets of each text."""
    lowercased = pc.utf8_lower(texts)
    terminated = pc.binary_join_element_wise(
        lowercased, *pa.array(["", " "], lowercased.type)
    )
    data = _LETTER_LOOKUP[flatten_bytes(terminated)]
    is_space = data == _SPACE
    extra_spaces = np.flatnonzero(is_space & np.roll(is_space, 1))
    offsets = lengths_to_offsets(byte_lengths(terminated))
    return np.delete(data, extra_spaces), offsets - extra_spaces.searchsorted(offsets)


def _iter_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in bounded chunks with chunk-relative text offsets.

    N-grams at the start of a text are left-padded with spaces.
    """
    padded = np.concatenate([np.full(8, _SPACE, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, offset=1, strides=1)
    spaces = int.from_bytes(b" " * (order + 1))
    for start in range(0, len(data), CHUNK_BYTES):
        ngrams = _last_bytes(
            byte_windows[start : start + CHUNK_BYTES].astype(np.int64), order + 1
        )
        for length in range(1, order + 1):
            idx = offsets[:-1][np.diff(offsets) >= length] + (length - 1 - start)
            idx = idx[(idx >= 0) & (idx < len(ngrams))]
            ngrams[idx] = _last_bytes(ngrams[idx], length) | (
                spaces >> 8 * length << 8 * length
            )
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each value in ``sorted_keys`` and a mask of which values were found."""
    idx = np.minimum(sorted_keys.searchsorted(values), len(sorted_keys) - 1)
    return idx, sorted_keys[idx] == values
