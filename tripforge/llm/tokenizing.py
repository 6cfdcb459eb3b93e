"""Tokenize documents into chunks of token ids."""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripforge.llm.batches import (
    to_binary_array,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    pieces,
    concat_ranges,
)
from tripforge.llm.documents import sanitized_text
from tripforge.llm.words import Words

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 512
# A mix of words and whitespace, used to check whether words can be tokenized independently.
_PROBE_TEXT = " It's 12  o'clock,\tÉté\n\n(a.b) -- c\vd\fe\r\nend of the line "


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into chunks of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's last chunk can be shorter.
    ``tokenizer_file`` is a definition for the ``tokenizers`` library, which is read on the driver
    and broadcast. The tokenizer adds no special tokens, and truncation and padding are disabled.

    Null or empty text yields the single token ``eos_id``. Every row is tokenized regardless of id.
    """
    if max_tokens < 1:
        raise ValueError(f"a piece must hold at least one token, not {max_tokens}")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, which preserves the word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _Encoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in pieces(batches, piece_bytes=4 << 20):
            ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // max_tokens)
            row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(
                token_counts[row_idx] - chunk_idx * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_tokens,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(lengths)
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text())
    return texts.mapInArrow(tokenize_batches, PIECE_SCHEMA)


class _Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._by_word = self._ids(_PROBE_TEXT) == b"".join(
            map(self._ids, _PROBE_TEXT.split())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if self._by_word:
            words = Words.of(texts)
            encoded = self._vocabulary_ids(words.vocabulary).take(words.codes)
            bounds = words.offsets
        else:
            encoded = pa.array(map(self._ids, texts.to_pylist()), pa.large_binary())
            bounds = np.arange(len(texts) + 1)
        offsets = (
            lengths_to_offsets(byte_lengths(encoded))[bounds] // TOKEN_ID_DTYPE.itemsize
        )
        return flatten_bytes(encoded).view(TOKEN_ID_DTYPE), offsets

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()

    def _vocabulary_ids(self, vocabulary: pa.Array) -> pa.Array:
        words = vocabulary.to_numpy(zero_copy_only=False)
        encoded = np.array(list(map(self._known.get, words)), object)
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            word_idx = cache_misses[start : start + _WORDS_PER_CALL]
            encoded[word_idx] = ids = self._word_ids(words[word_idx].tolist())
            if len(self._known) < _WORD_CACHE_SIZE:
                self._known.update(zip(words[word_idx], ids, strict=True))
        return pa.array(encoded, pa.large_binary())

    def _word_ids(self, words: list[str]) -> np.ndarray:
        """Encode ``words`` in one call, which halves the cost, then split the token ids by word."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[::2]
        word_starts = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        ids = to_binary_array(
            np.array(encoding.ids, TOKEN_ID_DTYPE),
            token_starts.searchsorted(word_starts),
        )
        return ids.to_numpy(zero_copy_only=False)
