"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over word shingles.

Each tree assigns a text a label of ``LABEL_DIGITS`` MinHash digits. A tree is stored as its sorted
labels, so each node of the prefix trie is a contiguous range. Signatures are independent of the
threshold: a search starts from full labels and shortens the prefixes until recall is high enough.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets
from tripforge.llm.words import Words, window_hashes, window_starts

LABEL_DIGITS = 8

_DIGIT = np.dtype("<u2")

_log = logging.getLogger(__name__)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased ``width``-word shingles and each text's offset into them.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(texts)
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(
        words.hashes(lower_case=True), np.repeat(words.offsets[1:], pad_lengths), 0
    )
    starts, counts = window_starts(
        lengths_to_offsets(words.counts + pad_lengths), width
    )
    return window_hashes(padded, width)[starts], lengths_to_offsets(counts)


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest of ``trees`` prefix trees, plus a held-out tree for measuring recall."""

    trees: int = 32
    seed: int = 0

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each text's labels concatenated across all trees. Every text must have a shingle."""
        num_digits = (self.trees + 1) * LABEL_DIGITS
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 32, size=num_digits, dtype=np.uint32
        )
        hashes = shingles.astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(hashes)
        signatures = np.empty((len(offsets) - 1, num_digits), _DIGIT)
        for digit, multiplier in enumerate(multipliers | np.uint32(1)):
            min_hashes = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), offsets[:-1]
            )
            signatures[:, digit] = (min_hashes * multiplier) >> np.uint32(16)
        return to_binary_array(signatures.ravel(), np.arange(len(offsets)) * num_digits)

    def depths(
        self, nodes: DataFrame, threshold: float, target_recall: float
    ) -> list[int]:
        """Choose the prefix length to match in each tree, given ``nodes`` with a ``signature``.

        Prefixes are shortened one digit at a time, round-robin across trees, until both theoretical
        and empirical recall reach ``target_recall``. Theoretical recall assumes a pair exactly at
        ``threshold``; empirical recall uses the similar pairs the held-out tree finds in ``nodes``.
        """
        max_steps = self.trees * (LABEL_DIGITS - 1)
        cumulative_pairs = np.cumsum(
            self._similar_pairs_by_step(nodes, threshold, max_steps)
        )
        depths = np.full(self.trees, LABEL_DIGITS)
        for step in range(max_steps + 1):
            expected_recall = 1 - np.prod(1 - threshold**depths)
            measured_recall = (
                cumulative_pairs[step] / cumulative_pairs[-1]
                if cumulative_pairs[-1]
                else 1.0
            )
            if min(expected_recall, measured_recall) >= target_recall:
                _log.info(
                    "recall is %.6f in theory and %.6f as measured",
                    expected_recall,
                    measured_recall,
                )
                return depths.tolist()
            depths[step % self.trees] -= 1
        raise ValueError(
            f"{self.trees} trees are too few for a recall of {target_recall}"
        )

    def branches(self, nodes: DataFrame, depths: Sequence[int]) -> DataFrame:
        """Assign each ``node`` a ``branch`` (LSH bucket) per tree from its prefix at that depth.

        Singleton buckets yield no pairs and are pruned. Rows are range-partitioned by prefix and
        node, so a skewed bucket is spread across tasks.
        """
        prefixes = F.array(*(_prefix(tree, depth) for tree, depth in enumerate(depths)))
        return (
            nodes.select("node", F.explode(prefixes).alias("prefix"))
            .repartitionByRange("prefix", "node")
            .sortWithinPartitions("prefix")
            .select("node", F.xxhash64("prefix").alias("branch"))
            .mapInArrow(_drop_singleton_labels, "node bigint, branch bigint")
        )

    def _similar_pairs_by_step(
        self, nodes: DataFrame, threshold: float, max_steps: int
    ) -> np.ndarray:
        """Count similar adjacent pairs in the held-out tree by the step where they first collide."""
        num_trees = self.trees

        def find_first_collisions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                digits = flatten_bytes(batch["signature"]).view(_DIGIT)
                labels = digits.reshape(len(batch), -1, LABEL_DIGITS)[:, :num_trees]
                digit_matches = labels[1:] == labels[:-1]
                similar_pairs = digit_matches[
                    digit_matches.mean(axis=(1, 2)) >= threshold
                ]
                digits_to_drop = LABEL_DIGITS - np.logical_and.accumulate(
                    similar_pairs, axis=2
                ).sum(axis=2)
                step = (
                    (digits_to_drop - 1) * num_trees + np.arange(num_trees) + 1
                ).min(axis=1)
                yield pa.record_batch({"step": np.clip(step, 0, max_steps + 1)})

        held_out_label = _prefix(num_trees, LABEL_DIGITS).alias("label")
        collisions = (
            nodes.select(held_out_label, "node", "signature")
            .repartitionByRange("label", "node")
            .sortWithinPartitions("label", "node")
            .select("signature")
            .mapInArrow(find_first_collisions, "step bigint")
        )
        pair_counts = np.zeros(max_steps + 2, np.int64)
        for step, count in collisions.groupBy("step").count().collect():
            pair_counts[step] = count
        return pair_counts


def _prefix(tree: int, depth: int) -> Column:
    """Return the first ``depth`` digits of the label in ``tree``, followed by the tree index."""
    start = tree * LABEL_DIGITS * _DIGIT.itemsize
    digits = F.substring("signature", start + 1, depth * _DIGIT.itemsize)
    return F.concat(digits, F.lit(tree.to_bytes(2)))


def _drop_singleton_labels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop singleton buckets, keeping each batch's first and last row as buckets can span batches."""
    for batch in filter(len, batches):
        branch = batch["branch"].to_numpy()
        same_branch = np.concatenate([[True], branch[1:] == branch[:-1], [True]])
        yield batch.filter(same_branch[1:] | same_branch[:-1])
