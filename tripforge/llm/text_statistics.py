"""Language-agnostic document statistics that distinguish prose from menus, spam and noise."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.batches import lengths_to_offsets, iter_chunk_slices
from tripforge.llm.documents import sanitized_text
from tripforge.llm.words import Words

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "plain_word_share",
    "short_word_share",
    "upper_case_word_share",
    "letterless_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_line_share",
)

_PUNCTUATION = ".,;:?'\"()"


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` array column with each text's values in ``STATISTICS`` order.

    Values are always finite. Null text is treated as empty.
    """

    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        chunk_stats = [
            compute_text_statistics(texts[bounds]).ravel()
            for bounds in iter_chunk_slices(texts)
        ]
        offsets = pa.array(np.arange(len(texts) + 1) * len(STATISTICS), pa.int32())
        return pa.ListArray.from_arrays(offsets, np.concatenate([[], *chunk_stats]))

    return docs.withColumn("statistics", statistics_udf(sanitized_text()))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``STATISTICS``."""
    words = Words.of(texts)
    lines = pc.split_pattern(texts, "\n")
    line_counts = np.diff(lines.offsets.to_numpy())
    safe_word_counts = np.maximum(words.counts, 1)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return (
            np.diff(lengths_to_offsets(word_values)[words.offsets]) / safe_word_counts
        )

    def mean_from_vocab(vocab_values: pa.Array) -> np.ndarray:
        return mean_per_text(vocab_values.to_numpy(zero_copy_only=False)[words.codes])

    vocabulary = words.vocabulary
    trimmed = pc.utf8_trim(vocabulary, _PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(trimmed)
    is_short = pc.and_(is_alpha, pc.less_equal(pc.utf8_length(trimmed), 3))
    has_no_letter = pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
    repeats_previous = np.zeros(len(words.codes) + 1, bool)
    repeats_previous[1:-1] = words.codes[1:] == words.codes[:-1]
    repeats_previous[words.offsets] = False
    distinct_word_counts, top_word_counts = _distinct_and_mode_counts(
        words.codes, words.counts
    )
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()
    stats = {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(mean_from_vocab(pc.utf8_length(vocabulary))),
        "log_words_per_line": np.log1p(words.counts / line_counts),
        "plain_word_share": mean_from_vocab(is_alpha),
        "short_word_share": mean_from_vocab(is_short),
        "upper_case_word_share": mean_from_vocab(pc.utf8_is_upper(vocabulary)),
        "letterless_word_share": mean_from_vocab(has_no_letter),
        "sentence_end_share": mean_from_vocab(pc.ends_with(vocabulary, ".")),
        "distinct_word_share": distinct_word_counts / safe_word_counts,
        "top_word_share": top_word_counts / safe_word_counts,
        "stutter_share": mean_per_text(repeats_previous[:-1]),
        "distinct_line_share": _distinct_and_mode_counts(line_codes, line_counts)[0]
        / line_counts,
    }
    return np.column_stack([stats[name] for name in STATISTICS])


def _distinct_and_mode_counts(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split ``codes`` by ``lengths`` and return each segment's distinct count and mode frequency."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    keys, counts = np.unique(segment_ids << 32 | codes, return_counts=True)
    mode_counts = np.zeros(len(lengths), np.int64)
    np.maximum.at(mode_counts, keys >> 32, counts)
    return np.bincount(keys >> 32, minlength=len(lengths)), mode_counts
