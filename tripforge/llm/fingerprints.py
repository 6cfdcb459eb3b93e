"""Order MinHash fingerprints (Marçais et al., 2019), implemented as column expressions.

Standard MinHash treats a text as a set, so it cannot detect repeated or reordered passages. Order
MinHash numbers the k-mers by occurrence, selects the few smallest under each hash function, and
hashes them as a tuple in text order. The fraction of matching tuples decreases as the edit
distance increases.

Hash function ``j`` is a shared base hash of the numbered k-mer, rotated by ``j / length`` of its
range. A single sort therefore covers all functions: the smallest k-mers for each function are
those that follow its origin on the hash ring.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.expressions import count_below, indices, let, windows

WORD_PATTERN = r"\S+"
CHARACTER_PATTERN = r"(?s)."


def order_minhash(
    text: Column,
    k: int = 3,
    tuple_size: int = 2,
    length: int = 64,
    unit: str = WORD_PATTERN,
) -> Column:
    """Compute the fingerprint of the full ``text``: ``length`` hashes of ``tuple_size`` k-mers.

    A k-mer is ``k`` consecutive tokens matching the regex ``unit``; use ``CHARACTER_PATTERN`` for
    scripts without spaces. The text is padded at both ends, so every text has at least one k-mer
    and a fingerprint. Null is treated as empty. Identical texts have identical fingerprints, and
    hash ties are broken by position in the text. Runs in ``O(n log n)`` for ``n`` tokens.
    """
    if min(k, tuple_size, length) < 1:
        raise ValueError("k, tuple_size and length must be at least 1")
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(unit), 0)
    hashes = F.transform(tokens, lambda token: F.hash(token))
    padded = F.concat(F.array_repeat(F.lit(0), k - 1), hashes, F.array(F.lit(0)))
    by_kmer = F.sort_array(F.transform(windows(padded, k, F.hash), _pack_pair))
    ring = F.sort_array(let(by_kmer, _hash_kmer_occurrences))
    origins = F.array(
        *(F.lit(((j << 64) // length) - (1 << 63)) for j in range(length))
    )
    return let(
        ring,
        lambda arr: F.transform(
            origins, lambda origin: _tuple_hash(arr, origin, tuple_size)
        ),
    )


def with_fingerprints(docs: DataFrame, **options: int | str) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``; see ``order_minhash`` for ``options``.

    Rows are processed independently without a shuffle, so ids and duplicate rows have no effect.
    """
    return docs.withColumn("fingerprint", order_minhash(F.col("text"), **options))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of positions, from 0 to 1, at which two fingerprints match."""
    matches = F.zip_with(left, right, lambda a, b: a == b)
    return F.array_size(F.array_remove(matches, False)) / F.array_size(left)


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a string with eight lowercase hex digits per hash."""
    digits = F.transform(
        fingerprint, lambda value: F.lpad(F.hex(_low_bits(value)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _pack_pair(high: Column, low: Column) -> Column:
    """Pack two 32-bit integers into a long, which sorts much faster than a struct."""
    return F.shiftleft(high.cast("bigint"), 32).bitwiseOR(low)


def _high_bits(pair: Column) -> Column:
    return F.shiftrightunsigned(pair, 32)


def _low_bits(pair: Column) -> Column:
    return pair.bitwiseAND(0xFFFFFFFF)


def _hash_kmer_occurrences(by_kmer: Column) -> Column:
    """Rehash each k-mer with its occurrence number, given sorted (k-mer, position) pairs."""
    count = F.size(by_kmer)
    run_starts = F.filter(
        indices(count),
        lambda i: (i == 0)
        | (_high_bits(by_kmer[i]) != _high_bits(F.get(by_kmer, i - 1))),
    )

    def repeat_run_starts(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.array_repeat(
                start, F.coalesce(F.get(starts, i + 1), count) - start
            ),
        )

    return F.transform(
        F.flatten(let(run_starts, repeat_run_starts)),
        lambda start, i: _pack_pair(
            F.hash(_high_bits(by_kmer[i]), i - start), _low_bits(by_kmer[i])
        ),
    )


def _tuple_hash(ring: Column, origin: Column, tuple_size: int) -> Column:
    """Hash the ``tuple_size`` k-mers that follow ``origin`` on the hash ring, in text order."""

    def slice_ring(start: Column) -> Column:
        return F.array(
            *(ring[(start + offset) % F.size(ring)] for offset in range(tuple_size))
        )

    selected = let(count_below(ring, origin), slice_ring)
    by_position = F.sort_array(
        F.transform(
            selected, lambda pair: _pack_pair(_low_bits(pair), _high_bits(pair))
        )
    )
    return F.hash(origin, F.transform(by_position, _low_bits))
