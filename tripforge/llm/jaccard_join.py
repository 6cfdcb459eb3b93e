"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

An LSH forest generates candidates, which are grouped into blocks of bounded size. Each pair of
blocks that share a branch forms a tile, and a single task computes the exact similarities within
it. A tile returns at most one row per text, so the pairs in a large cluster of near-duplicates are
counted across many tasks without being materialized as rows.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.batches import (
    ARROW_BATCH_SIZE_CONF,
    lengths_to_offsets,
    pieces,
    find_run_starts,
    rebatch_by_group,
)
from tripforge.llm.components import connected_components
from tripforge.llm.documents import (
    DOC_KEY_DDL,
    doc_key,
    threshold_to_fraction,
    sanitized_text,
    unique_column_name,
)
from tripforge.llm.lsh_forest import LSHForest, shingle_hashes
from tripforge.operators.lookup import join_lookup
from tripforge.sources.workspace import ScratchTables, scratch_tables, session_setting

# A text occupies one block slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 1024
_MIN_BLOCK_SLOTS = 96
_SHINGLES_PER_PRODUCT = 2048


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    target_recall: float = 0.9999,
    forest: LSHForest = LSHForest(),
    block_texts: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each row of ``docs``.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``threshold``. A shingle is ``shingle_words`` lowercased, whitespace-delimited words. There are
    no false positives, and each true link is found with probability at least ``target_recall``.
    A class is a cluster (connected component) of documents, identified by its minimum ``doc_id``.
    ``block_texts`` limits memory use per task.

    A text with fewer than ``shingle_words`` words is a single shingle. A null, empty or blank text
    has no links and forms a singleton cluster. Repeated rows count as exact duplicates. Rows with
    a null or duplicate id are linked as usual; ``class_id`` is null only if every id in the
    cluster is null. There is no limit on text length.
    """
    settings = (threshold, shingle_words, target_recall, forest, block_texts)
    return _cluster_docs(docs, *settings).select(
        "doc.doc_id", F.col("first.doc_id").alias("class_id"), "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    target_recall: float = 0.9999,
    forest: LSHForest = LSHForest(),
    block_texts: int = 512,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the lowest id in each ``jaccard_join`` cluster.

    Ties on ``doc_id`` are broken by the lowest text hash, then arbitrarily.
    """
    settings = (threshold, shingle_words, target_recall, forest, block_texts)
    key = unique_column_name(docs, "doc")
    canonical = (
        _cluster_docs(docs, *settings)
        .filter("doc = first")
        .select(F.col("doc").alias(key))
    )
    distinct_docs = docs.withColumn(key, doc_key()).dropDuplicates([key])
    return distinct_docs.join(canonical.distinct(), key).drop(key)


def _cluster_docs(
    docs: DataFrame,
    threshold: float,
    width: int,
    target_recall: float,
    forest: LSHForest,
    block_texts: int,
) -> DataFrame:
    """Return each row's ``doc``, ``n_links``, ``class_size`` and canonical doc (``first``)."""
    exact_threshold = threshold_to_fraction(threshold)
    texts = docs.select(doc_key(), sanitized_text())
    spark = docs.sparkSession
    with scratch_tables(spark, "jaccard-join") as scratch, session_setting(
        spark, *ARROW_BATCH_SIZE_CONF
    ):
        signatures = scratch.store(
            texts.mapInArrow(
                partial(_compute_signatures, width=width, forest=forest),
                f"{DOC_KEY_DDL}, digest binary, shingles bigint, signature binary",
            )
        )
        nodes = scratch.store(_deduplicate_texts(signatures))
        depths = forest.depths(nodes, threshold, target_recall)
        branches = scratch.store(forest.branches(nodes, depths))
        home_blocks = scratch.store(
            _assign_home_blocks(nodes, branches, block_texts, scratch)
        )
        links = scratch.store(
            _verify_tiles(
                _build_tiles(texts, home_blocks, branches, width), exact_threshold
            )
        )
        clusters = _build_clusters(nodes, links, scratch)
        return scratch.result(
            signatures.join(clusters, "digest", "left").select(
                "doc",
                F.coalesce("first", "doc").alias("first"),
                F.coalesce("class_size", F.lit(1)).alias("class_size"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
            )
        )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int, forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    """Compute each text's digest and LSH signature; both are null for texts with no words."""
    for chunk in pieces(batches, piece_bytes=1 << 20):
        shingles, offsets = shingle_hashes(chunk["text"], width)
        counts = np.diff(offsets)
        nonempty_offsets = np.unique(offsets)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(nonempty_offsets)
        ]
        take_indices = pa.array(np.cumsum(counts > 0) - 1, mask=counts == 0)
        yield pa.record_batch(
            {
                "doc": chunk["doc"],
                "digest": pa.array(digests, pa.binary()).take(take_indices),
                "shingles": counts,
                "signature": forest.signatures(shingles, nonempty_offsets).take(
                    take_indices
                ),
            }
        )


def _first_doc() -> Column:
    return F.min(F.struct(F.isnull("doc.doc_id"), "doc"))["doc"]


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    """Collapse identical word sequences into one row with a ``node`` id and a ``copies`` count."""
    return (
        signatures.filter("shingles > 0")
        .groupBy("digest")
        .agg(
            _first_doc().alias("doc"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
            F.first("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _assign_home_blocks(
    nodes: DataFrame, branches: DataFrame, block_texts: int, scratch: ScratchTables
) -> DataFrame:
    """Assign each node in ``branches`` a ``home`` block, aiming to co-locate near-duplicates.

    A node's parent is the minimum node it shares a branch with, and its leader is its grandparent.
    Nodes with the same leader are hash-partitioned into enough blocks to meet the size limit, or
    more if that helps give every task a tile.
    """
    branch_mins = branches.groupBy("branch").agg(F.min("node").alias("via"))
    parents = (
        join_lookup(branches, branch_mins, ["branch"])
        .groupBy("node")
        .agg(F.min("via").alias("via"))
    )
    members = join_lookup(parents, parents.toDF("via", "leader"), ["via"]).join(
        nodes, "node"
    )
    members = scratch.store(members.drop("signature"))
    num_slots = F.sum(F.ceil(F.col("shingles") / _SHINGLES_PER_SLOT))
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parallel_blocks = F.least(
        num_slots / _MIN_BLOCK_SLOTS, F.lit(math.sqrt(2 * num_partitions))
    )
    num_blocks = F.ceil(F.greatest(num_slots / block_texts, parallel_blocks))
    block_counts = members.groupBy("leader").agg(num_blocks.alias("blocks"))
    home_block = F.xxhash64("leader", F.pmod(F.xxhash64("digest"), "blocks"))
    return join_lookup(members, block_counts, ["leader"]).select(
        "node", "doc", "copies", home_block.alias("home")
    )


def _build_tiles(
    texts: DataFrame, home_blocks: DataFrame, branches: DataFrame, width: int
) -> DataFrame:
    """Replicate each node's shingle set once per block that contains one of its candidates.

    Two nodes are compared only in the ``tile`` for their home blocks, so no link is counted twice.
    """
    branches_with_home = branches.join(home_blocks.select("node", "home"), "node")
    branch_blocks = branches_with_home.groupBy("branch").agg(
        F.collect_set("home").alias("homes")
    )
    candidate_blocks = (
        join_lookup(branches, branch_blocks, ["branch"])
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_set("homes"))).alias("visits"))
    )

    def with_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            shingles, offsets = shingle_hashes(chunk["text"], width)
            sets = [
                np.unique(hashes)
                for hashes in np.split(shingles.view(np.int64), offsets[1:-1])
            ]
            set_offsets = pa.array(
                lengths_to_offsets([len(hashes) for hashes in sets]), pa.int32()
            )
            shingle_lists = pa.ListArray.from_arrays(set_offsets, np.concatenate(sets))
            yield chunk.drop_columns("text").append_column("shingles", shingle_lists)

    home, candidate = F.col("home"), F.col("visited")
    return (
        texts.join(home_blocks.join(candidate_blocks, "node"), "doc")
        .dropDuplicates(["doc"])
        .select("node", "copies", "home", "visits", "text")
        .mapInArrow(
            with_shingle_sets,
            "node bigint, copies bigint, home bigint, visits array<bigint>, shingles array<bigint>",
        )
        .withColumn("visited", F.explode("visits"))
        .select(
            F.xxhash64(F.least(home, candidate), F.greatest(home, candidate)).alias(
                "tile"
            ),
            (home <= candidate).alias("is_row"),
            (home >= candidate).alias("is_column"),
            "node",
            "copies",
            "shingles",
        )
    )


def _verify_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify the candidates in each tile using exact Jaccard similarity.

    Returns one row per tile and linked ``node``, with its number of ``links`` and the minimum node
    reachable from it within the tile (``least``).
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            bounds = pairwise([*find_run_starts(batch["tile"].to_numpy()), len(batch)])
            tile_links = [
                _find_tile_links(batch[start:stop], threshold) for start, stop in bounds
            ]
            yield pa.concat_batches(tile_links)

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node")
    return sorted_tiles.mapInArrow(verify, "node bigint, least bigint, links bigint")


def _find_tile_links(tile: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    node_ids, copies, is_row, is_column = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("node", "copies", "is_row", "is_column")
    )
    sizes = np.diff(tile["shingles"].offsets.to_numpy()).astype(np.int64)
    overlaps = _count_shared_shingles(
        tile["shingles"].flatten(), sizes, is_row, is_column
    )
    np.fill_diagonal(overlaps, 0)
    a, b = np.nonzero(overlaps)
    numer, denom = threshold.as_integer_ratio()
    is_similar = (
        overlaps[a, b].astype(np.int64) * (denom + numer)
        >= (sizes[a] + sizes[b]) * numer
    )
    adjacency = np.zeros(overlaps.shape, bool)
    adjacency[a[is_similar], b[is_similar]] = True
    adjacency |= adjacency.T
    columns = {
        "node": node_ids,
        "least": node_ids[_find_component_roots(adjacency)],
        "links": adjacency @ copies,
    }
    return pa.record_batch(columns).filter(adjacency.any(axis=1))


def _count_shared_shingles(
    shingles: pa.Array, sizes: np.ndarray, is_row: np.ndarray, is_column: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each row text and column text using binary matrix products."""
    text_ids = np.repeat(np.arange(len(sizes)), sizes)
    codes = shingles.dictionary_encode().indices.to_numpy()
    on_both_sides = (
        np.bincount(codes, is_row[text_ids]) * np.bincount(codes, is_column[text_ids])
        > 0
    )
    is_shared = on_both_sides & (np.bincount(codes) > 1)
    shared_idx = np.flatnonzero(is_shared[codes])
    shared_idx = shared_idx[np.argsort(codes[shared_idx])]
    text_ids = text_ids[shared_idx]
    chunk_ids, positions = np.divmod(
        (np.cumsum(is_shared) - 1)[codes[shared_idx]], _SHINGLES_PER_PRODUCT
    )

    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    for start, stop in pairwise([*find_run_starts(chunk_ids), len(chunk_ids)]):
        texts, local_idx = np.unique(text_ids[start:stop], return_inverse=True)
        incidence = np.zeros((len(texts), positions[stop - 1] + 1), np.float32)
        incidence[local_idx, positions[start:stop]] = 1
        rows, columns = is_row[texts], is_column[texts]
        overlaps[np.ix_(texts[rows], texts[columns])] += (
            incidence[rows] @ incidence[columns].T
        ).astype(np.int32)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each row of a symmetric adjacency matrix to the lowest row index in its component."""
    src, dst = np.nonzero(adjacency)
    roots = np.arange(len(adjacency))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    return roots


def _build_clusters(
    nodes: DataFrame, links: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return the canonical doc (``first``), cluster size and ``n_links`` for each ``digest``."""
    edges = links.select(F.col("node").alias("a"), F.col("least").alias("b"))
    members = scratch.store(
        nodes.join(connected_components(edges, scratch), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            "digest",
            "doc",
            "copies",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    clusters = members.groupBy("component").agg(
        _first_doc().alias("first"), F.sum("copies").alias("class_size")
    )
    clustered = join_lookup(members, clusters, ["component"])
    return clustered.select("digest", "first", "class_size", "n_links")
