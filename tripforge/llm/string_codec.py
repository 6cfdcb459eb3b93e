"""Compress short strings individually so that each can be shuffled independently."""

from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DICTIONARY_BYTES = 128 << 10
_SAMPLE_TEXTS = 2000
_SAMPLE_CHARACTERS = 1000


@dataclass(frozen=True)
class StringCodec:
    """Zstandard codec with a shared dictionary; short strings compress poorly without one."""

    dictionary: bytes

    @classmethod
    def fitted_to(cls, texts: DataFrame) -> "StringCodec":
        """Train the dictionary on a sample of ``texts``. Any string round-trips regardless."""
        sample = texts.select(F.substring("text", 1, _SAMPLE_CHARACTERS)).limit(
            _SAMPLE_TEXTS
        )
        examples = [text.encode() for (text,) in sample.collect() if text]
        try:
            trained_dict = zstandard.train_dictionary(
                _DICTIONARY_BYTES, examples, k=200, d=8
            )
        except zstandard.ZstdError:
            # Not enough training data, so fall back to an empty dictionary.
            return cls(b"")
        return cls(trained_dict.as_bytes())

    def pack(self, strings: pa.Array) -> pa.Array:
        """Compress each string, preserving nulls."""
        shared_dict = zstandard.ZstdCompressionDict(self.dictionary)
        compress = zstandard.ZstdCompressor(
            dict_data=shared_dict, write_dict_id=False
        ).compress
        raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            [None if text is None else compress(text) for text in raw], pa.binary()
        )

    def unpack(self, compressed: pa.Array) -> pa.Array:
        """Decompress each value to a string. ``compressed`` must not contain nulls."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        raw = list(
            map(decompressor.decompress, compressed.to_numpy(zero_copy_only=False))
        )
        return pa.array(raw, pa.large_binary()).view(pa.large_string())
