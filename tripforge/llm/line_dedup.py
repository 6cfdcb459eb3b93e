"""Near-duplicate line removal using an exact set-similarity join.

Implements PPJoin (Xiao et al., 2008) with DataFrame operations. Each line's words are sorted by
ascending frequency. Two similar lines must then share a prefix word (prefix filter), have similar
sizes (length filter) and have enough words after the shared one (positional filter). A bitmap
filter (Sandes et al., 2020) prunes most remaining candidate pairs before exact verification.
"""

import math
import operator
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tripforge.llm.documents import (
    doc_key,
    threshold_to_fraction,
    unique_column_name,
    join_doc_results,
)
from tripforge.llm.expressions import count_below, indices, let, parity_bitmap
from tripforge.operators.lookup import join_lookup
from tripforge.sources.workspace import ScratchTables, scratch_tables, session_setting

# Number of hash bits used to count word frequencies. Bounds the lookup table sent to every task.
_SLOT_BITS = 19
# Lets each task aggregate all hash slots in flat arrays, cutting the counting pass by a third.
_VECTORIZED_AGG_CONF = {
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_SLOT_BITS),
}
_JOB_SETTINGS = {
    # Frequency buckets are sent to tasks as a subquery; a literal would be copied into every plan.
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
    # Use a shuffled hash join to avoid sorting the texts when AQE finds small build-side partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Hashes are truncated by a cast, and overflow checks would slow the filters' inner loop.
    "spark.sql.ansi.enabled": "false",
    # Store arrays of non-nullable elements as plain repeated values instead of a group per element.
    "spark.sql.parquet.writeLegacyFormat": "true",
}
# Hashes compress poorly, are too high-cardinality for a dictionary, and are never range-filtered.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
# Word counts map to log-scale frequency buckets from 0 to 63, stored in a token's high bits.
_BUCKETS_PER_DOUBLING = 2
_MAX_FREQUENCY_BUCKET = 63
_FREQUENCY_BUCKET_SHIFT = 25
# Half of the bitmap is reserved for the rarest words, up to this fraction of all occurrences.
_RARE_FRACTION = 0.4
# Number of prefix words probed per line in the first pass, which looks for any earlier match.
_INITIAL_PROBES = 3

_OTHER_WHITESPACE = "\t\v\f\r"
_LINE_SUMMARY_COLUMNS = ("line", "size", "rare_bits", "common_bits")


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    drop_emptied: bool = False,
    block_lines: int = 16_384,
) -> DataFrame:
    """Remove lines of ``docs`` that match an earlier line, adding ``n_lines`` and ``n_removed``.

    Lines are delimited by ``\\n``. Two lines match if the Jaccard similarity of their word sets
    (split on ASCII whitespace, not normalized) is at least ``threshold``. Lines are ordered by
    ``doc_id``, nulls first, then by position in the document; an earlier line counts as a match
    even if it is itself removed. Lines that share a prefix word are compared in blocks of about
    ``block_lines``, which only affects how work is distributed. With ``drop_emptied``, documents
    with no remaining words are dropped.

    Blank lines are always kept. Null text stays null; null and empty texts have zero lines.
    Different texts with the same id are ordered by hash. Rows with the same id and text are treated
    as one document, and each row receives its result. Text and line lengths are unlimited.
    """
    similarity = _SimilarityPredicates(threshold_to_fraction(threshold))
    texts = docs.select(doc_key(), "text")
    with scratch_tables(
        docs.sparkSession, "line-dedup"
    ) as scratch, _override_session_settings(docs, _JOB_SETTINGS):
        lines = scratch.store(_deduplicate_exact_lines(texts), **_PLAIN_PARQUET_OPTIONS)
        entries = _build_prefix_entries(
            lines, _Rarity.count(lines, scratch), similarity
        )
        candidate_entries = scratch.store(
            _filter_candidate_entries(entries, similarity, block_lines)
        )
        candidates = scratch.store(
            _with_word_hashes(texts, lines, candidate_entries, block_lines)
        )
        duplicates = _find_duplicate_lines(candidates, similarity, scratch)
        retained_lines = scratch.result(
            lines.join(duplicates, "line", "left_anti")
            .groupBy("doc")
            .agg(F.collect_list("line_no").alias("line_nos"))
        )
    return _rebuild_texts(docs, retained_lines, "inner" if drop_emptied else "left")


@dataclass(frozen=True)
class _SimilarityPredicates:
    """Join predicates, using integer arithmetic, for DataFrames aliased ``a`` and ``b``."""

    threshold: Fraction

    def prefix_length(self, size: Column) -> Column:
        """Return the maximum number of a line's words that a match may lack, plus one."""
        max_distance = 1 - self.threshold
        max_missing = F.call_function(
            "div",
            size * _long_lit(max_distance.numerator),
            _long_lit(max_distance.denominator),
        )
        return max_missing.cast("int") + 1

    def may_match(self) -> Column:
        """Apply the bitmap, length and positional filters to two entries for the same word."""
        sizes = F.col("a.size"), F.col("b.size")
        distance = _hamming_distance("rare_bits") + _hamming_distance("common_bits")
        num, denom = self.threshold.as_integer_ratio()
        return (
            (
                distance * _long_lit(denom + num)
                <= (sizes[0] + sizes[1]) * _long_lit(denom - num)
            )
            & (
                F.least(*sizes) * _long_lit(denom)
                >= F.greatest(*sizes) * _long_lit(num)
            )
            & self._is_enough(F.least("a.words_left", "b.words_left"))
        )

    def matches(self) -> Column:
        """Check the exact Jaccard similarity of the full word sets against the threshold."""
        return self._is_enough(F.size(F.array_intersect("a.words", "b.words")))

    def _is_enough(self, overlap: Column) -> Column:
        num, denom = self.threshold.as_integer_ratio()
        return overlap * _long_lit(denom + num) >= (
            F.col("a.size") + F.col("b.size")
        ) * _long_lit(num)


@contextmanager
def _override_session_settings(
    rows: DataFrame, values: Mapping[str, str]
) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in values.items():
            stack.enter_context(session_setting(rows.sparkSession, name, value))
        yield


def _long_lit(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _hamming_distance(name: str) -> Column:
    return F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}")))


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(f" {_OTHER_WHITESPACE}")) == ""


def _distinct_word_hashes(line: Column) -> Column:
    """Return the distinct 64-bit hashes of the words in ``line``."""
    # Other whitespace is rare, and splitting on a single literal character is by far the fastest.
    has_other_whitespace = reduce(operator.or_, map(line.contains, _OTHER_WHITESPACE))
    normalized = F.when(
        has_other_whitespace, F.regexp_replace(line, r"\s", " ")
    ).otherwise(line)
    word_hashes = F.transform(F.split(normalized, " "), lambda word: F.xxhash64(word))
    return F.array_except(word_hashes, F.array(F.xxhash64(F.lit(""))))


def _deduplicate_exact_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank ``line``'s first occurrence and the low 32 bits of its word ``hashes``.

    Exact duplicates need no pairwise comparison and are partially aggregated before the shuffle.
    """
    hashes = _distinct_word_hashes(F.col("first.text")).cast(
        ArrayType(IntegerType(), containsNull=False)
    )
    return (
        texts.select(
            "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
        )
        .filter(~_is_blank(F.col("text")))
        .select(
            F.xxhash64("text").alias("digest"),
            F.xxhash64(F.lit(1), "text").alias("second_digest"),
            F.struct("doc", "line_no", "text").alias("copy"),
        )
        .groupBy("digest", "second_digest")
        .agg(F.min("copy").alias("first"))
        .select("first.doc", "first.line_no", hashes.alias("hashes"))
        .withColumn("line", F.monotonically_increasing_id())
    )


def _slot(word_hash: Column) -> Column:
    return F.shiftrightunsigned(word_hash, 32 - _SLOT_BITS)


def _mask(bucket: Column, slot: Column) -> Column:
    """Return the XOR mask that sets the high bits of any hash in ``slot`` to ``bucket``."""
    high_bits = F.shiftright(slot, _SLOT_BITS + _FREQUENCY_BUCKET_SHIFT - 32)
    return F.shiftleft(
        bucket.cast("int").bitwiseXOR(high_bits), _FREQUENCY_BUCKET_SHIFT
    )


@dataclass(frozen=True)
class _Rarity:
    """Word frequency lookup: an array of each slot's ``_mask`` and the first common-word bucket.

    Words in the same slot share a frequency bucket, and a few collide on the full hash. This can
    add candidates but never drops a match, since the filters hold for any consistent word order.
    """

    masks: Column
    middle_grade: int

    @classmethod
    def count(cls, lines: DataFrame, scratch: ScratchTables) -> "_Rarity":
        """Build the lookup by counting the ``lines`` that contain each word."""
        bucket = F.least(
            F.log2(F.count("*")) * _BUCKETS_PER_DOUBLING, F.lit(_MAX_FREQUENCY_BUCKET)
        ).cast("int")
        # Every task shuffles a partial count for nearly every slot, so coalesce to one task per core.
        slot_frequencies = (
            lines.coalesce(lines.sparkSession.sparkContext.defaultParallelism)
            .select(F.explode("hashes").alias("word"))
            .groupBy(_slot(F.col("word")).alias("id"))
            .agg(bucket.alias("grade"), F.count("*").alias("uses"))
        )
        slots = (
            lines.sparkSession.range(1 << _SLOT_BITS)
            .join(slot_frequencies, "id", "left")
            .fillna(0)
        )
        entries = F.sort_array(
            F.collect_list(F.col("id") * (_MAX_FREQUENCY_BUCKET + 1) + F.col("grade"))
        )
        masks = F.transform(
            entries,
            lambda entry, slot: _mask(entry % (_MAX_FREQUENCY_BUCKET + 1), slot),
        )
        cutoff_bucket = F.percentile("grade", _RARE_FRACTION, F.col("uses"))
        with _override_session_settings(lines, _VECTORIZED_AGG_CONF):
            lookup = scratch.store(
                slots.agg(masks.alias("masks"), cutoff_bucket.alias("middle"))
            )
        return cls(
            lookup.select("masks").scalar(),
            int(lookup.select("middle").first()[0] or 0),
        )

    def token(self, word_hash: Column) -> Column:
        """Encode a word as an integer token that sorts by frequency bucket, then by hash."""
        # Non-nullable tokens are sorted as primitives, which is several times faster.
        return F.coalesce(word_hash.bitwiseXOR(self.masks[_slot(word_hash)]), F.lit(0))


def _build_prefix_entries(
    lines: DataFrame, frequencies: _Rarity, similarity: _SimilarityPredicates
) -> DataFrame:
    """Return one row per prefix ``token`` of each line, with the columns the filters need."""
    size = F.size("tokens")
    rare_count = F.col("rare_words")
    min_common_token = F.lit(frequencies.middle_grade << _FREQUENCY_BUCKET_SHIFT)
    entries = (
        lines.select(
            "line",
            F.sort_array(F.transform("hashes", frequencies.token)).alias("tokens"),
        )
        .withColumn("rare_words", count_below(F.col("tokens"), min_common_token))
        .withColumn("rare", F.slice("tokens", 1, rare_count))
        .withColumn("common", F.slice("tokens", rare_count + 1, size))
        .select(
            "line",
            size.alias("size"),
            parity_bitmap("rare").alias("rare_bits"),
            parity_bitmap("common").alias("common_bits"),
            "tokens",
        )
        .select("*", F.posexplode(F.slice("tokens", 1, similarity.prefix_length(size))))
        .withColumns(
            {"token": F.col("col"), "words_left": F.col("size") - F.col("pos")}
        )
    )
    # The filters run on every pair of entries for a token and are faster without null checks.
    columns = ("token", "words_left", *_LINE_SUMMARY_COLUMNS)
    return entries.select(*(F.coalesce(name, F.lit(0)).alias(name) for name in columns))


def _filter_candidate_entries(
    entries: DataFrame, similarity: _SimilarityPredicates, block_lines: int
) -> DataFrame:
    """Return the ``entries`` that pass the filters against an entry from another line.

    Entries for hot tokens (frequent enough to fill a block) join only to themselves here and pass
    through unfiltered; later joins split them into blocks.
    """
    min_hot_token = (
        int(math.log2(block_lines) * _BUCKETS_PER_DOUBLING) << _FREQUENCY_BUCKET_SHIFT
    )

    def join_key(side: str) -> Column:
        token = F.col(f"{side}.token")
        return F.when(
            token >= min_hot_token, F.xxhash64(token, f"{side}.line")
        ).otherwise(token)

    passes_filters = (F.col("a.token") >= min_hot_token) | (
        similarity.may_match() & ~_sides_equal("line")
    )
    join_condition = (join_key("a") == join_key("b")) & passes_filters
    return entries.alias("a").join(
        entries.alias("b").hint("merge"), join_condition, "left_semi"
    )


def _with_word_hashes(
    texts: DataFrame, lines: DataFrame, candidate_entries: DataFrame, block_lines: int
) -> DataFrame:
    """Return each candidate line with its prefix ``entries`` and 64-bit hashed ``words``."""
    block_counts = candidate_entries.groupBy("token").agg(
        F.ceil(F.count("*") / block_lines).alias("blocks")
    )
    entry = F.struct(F.hash("token").alias("draw"), "token", "words_left", "blocks")
    entries_by_line = (
        join_lookup(
            candidate_entries, block_counts.filter("blocks > 1"), ["token"], "left"
        )
        .fillna({"blocks": 1})
        .groupBy(*_LINE_SUMMARY_COLUMNS)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    candidates_by_doc = (
        lines.drop("hashes")
        .join(entries_by_line, "line")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("*")).alias("wanted"))
    )

    def hash_candidate_lines(text_lines: Column) -> Column:
        def add_word_hashes(line: Column) -> Column:
            return line.withField(
                "words", _distinct_word_hashes(text_lines[line["line_no"]])
            )

        return F.transform("wanted", add_word_hashes)

    return (
        texts.join(candidates_by_doc, "doc")
        .select(F.inline(let(F.split("text", "\n"), hash_candidate_lines)))
        .withColumn("place", F.struct("doc", "line_no"))
        .drop("doc", "line_no")
    )


def _find_duplicate_lines(
    candidates: DataFrame, similarity: _SimilarityPredicates, scratch: ScratchTables
) -> DataFrame:
    """Return each ``line`` in ``candidates`` that matches an earlier line.

    One match is enough, so the pairs in a near-duplicate cluster are never enumerated: a semi join
    stops at each line's first match, and only the few unmatched lines are checked exhaustively.
    """
    initial_matches = scratch.store(_find_initial_matches(candidates, similarity))
    unmatched = candidates.join(initial_matches, "line", "left_anti")
    return initial_matches.union(
        _find_remaining_matches(unmatched, candidates, similarity)
    )


def _find_initial_matches(
    candidates: DataFrame, similarity: _SimilarityPredicates
) -> DataFrame:
    """Return lines with an earlier match in the same block, probing only a few prefix words.

    Words are sampled by hash, so near duplicates tend to probe the same ones.
    """
    probes = _assign_blocks(candidates, F.slice("entries", 1, _INITIAL_PROBES))
    join_condition = _is_earlier_candidate(similarity) & similarity.matches()
    matches = probes.alias("a").join(
        probes.alias("b").hint("merge"), join_condition, "left_semi"
    )
    return matches.select("line").distinct()


def _find_remaining_matches(
    lines: DataFrame, candidates: DataFrame, similarity: _SimilarityPredicates
) -> DataFrame:
    """Return the ``lines`` that match an earlier line in ``candidates``, searching all blocks."""
    probes = lines.select("*", F.inline("entries")).withColumn(
        "block", F.explode(F.sequence(_long_lit(0), F.col("blocks") - 1))
    )
    index = _assign_blocks(candidates, F.col("entries"))
    pairs = (
        probes.alias("a")
        .join(index.alias("b"), _is_earlier_candidate(similarity))
        .select(F.col("a.line").alias("later"), F.col("b.line").alias("earlier"))
        .distinct()
    )
    for join_key, side in (("earlier", "b"), ("later", "a")):
        word_sets = candidates.select(
            F.col("line").alias(join_key), F.struct("size", "words").alias(side)
        )
        pairs = join_lookup(pairs, word_sets, [join_key])
    return (
        pairs.filter(similarity.matches())
        .select(F.col("later").alias("line"))
        .distinct()
    )


def _assign_blocks(lines: DataFrame, entries: Column) -> DataFrame:
    exploded = lines.select("*", F.inline(entries)).drop("entries", "draw")
    return exploded.withColumn("block", F.pmod(F.xxhash64("place"), "blocks")).drop(
        "blocks"
    )


def _is_earlier_candidate(similarity: _SimilarityPredicates) -> Column:
    is_earlier = F.col("b.place") < F.col("a.place")
    return (
        _sides_equal("token")
        & _sides_equal("block")
        & similarity.may_match()
        & ~_sides_equal("line")
        & is_earlier
    )


def _sides_equal(name: str) -> Column:
    return F.col(f"a.{name}") == F.col(f"b.{name}")


def _rebuild_texts(docs: DataFrame, retained_lines: DataFrame, how: str) -> DataFrame:
    """Rebuild each text from its blank lines and the ``line_nos`` in ``retained_lines``."""
    result_col = unique_column_name(docs, "outcome")

    def rebuild_text(line_nos: Column, text_lines: Column) -> Column:
        blank_line_nos = F.filter(
            indices(F.size(text_lines)), lambda line_no: _is_blank(text_lines[line_no])
        )
        return let(
            F.sort_array(F.concat(F.coalesce(line_nos, F.array()), blank_line_nos)),
            lambda output_line_nos: F.struct(
                F.array_join(
                    F.transform(output_line_nos, lambda line_no: text_lines[line_no]),
                    "\n",
                ).alias("text"),
                F.size(text_lines).alias("n_lines"),
                (F.size(text_lines) - F.size(output_line_nos)).alias("n_removed"),
            ),
        )

    def build_result_columns(doc_result: Column) -> dict[str, Column]:
        result = let(
            F.split("text", "\n"),
            lambda text_lines: rebuild_text(doc_result["line_nos"], text_lines),
        )
        return {result_col: F.when(F.col("text") != "", result)}

    defaults = {
        "text": F.col("text"),
        "n_lines": _long_lit(0),
        "n_removed": _long_lit(0),
    }
    columns = {
        name: F.coalesce(F.col(result_col)[name], value)
        for name, value in defaults.items()
    }
    return (
        join_doc_results(docs, retained_lines, build_result_columns, how)
        .withColumns(columns)
        .drop(result_col)
    )
