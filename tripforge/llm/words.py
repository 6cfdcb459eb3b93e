"""Split batches of text into flat, dictionary-encoded word arrays and hash sliding windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripforge.llm.batches import byte_lengths, lengths_to_offsets, concat_ranges

# Odd multipliers: 2^64 divided by the golden ratio, and the first SplitMix64 mixing constant.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` on ASCII whitespace. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        flat_words = word_lists.flatten()
        empty_idx = np.flatnonzero(byte_lengths(flat_words) == 0)
        encoded = flat_words.dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        codes = np.delete(encoded.indices.to_numpy(), empty_idx)
        return cls(
            encoded.dictionary, codes, offsets - np.searchsorted(empty_idx, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, lower_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocabulary = pc.utf8_lower(self.vocabulary) if lower_case else self.vocabulary
        vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return a space-joined string for each word span given by ``starts`` and ``lengths``."""
        words = self.vocabulary.take(self.codes[concat_ranges(starts, lengths)]).cast(
            pa.string()
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), words), " "
        )


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of ``width``-word windows that fit within a text, and counts per text."""
    counts = np.maximum(np.diff(offsets) - (width - 1), 0)
    return concat_ranges(offsets[:-1], counts), counts


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word ``hashes`` in about ``log(width)`` passes."""
    rolling_hashes = _polynomial_hashes(hashes, width)
    mixed = (rolling_hashes ^ (rolling_hashes >> np.uint64(32))) * np.uint64(
        _HASH_MIX_MULTIPLIER
    )
    return mixed ^ (mixed >> np.uint64(29))


def _polynomial_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return hashes
    half = width // 2
    half_hashes = _polynomial_hashes(hashes, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(_ROLLING_HASH_BASE, half, 1 << 64))
        + half_hashes[half:]
    )
    return (
        combined[:-1] * np.uint64(_ROLLING_HASH_BASE) + hashes[width - 1 :]
        if width % 2
        else combined
    )
