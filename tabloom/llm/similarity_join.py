"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Exact duplicate texts are collapsed into one node.
2. The Chosen Path recursion assigns nodes to buckets, and each bucket is compared by brute force on MinHash
   signatures. Potentially similar nodes form candidate clusters.
3. Exact shingle comparison within each candidate cluster yields the links and the final clusters.

Pairs are never shuffled: each task emits a link count per node, plus one edge per node to preserve connectivity. In
a large bucket or candidate cluster, nodes near the center skip pairwise comparison with each other. In a sparse
candidate cluster, only the parts that share a bucket are compared; see ``tiling``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from tabloom.llm.chosen_path import (
    SIGNATURE_LENGTH,
    decode_signatures,
    encode_signatures,
    find_candidate_buckets,
)
from tabloom.llm.components import connected_components
from tabloom.llm.corpus import (
    join_annotations,
    map_batches,
    valid_utf8_text,
    store,
    text_digest,
)
from tabloom.llm.tiling import (
    LINKS_SCHEMA,
    CoreStrategy,
    required_block_count,
    build_tiles,
    tile_slices,
)
from tabloom.llm.words import RaggedArray, TokenizedTexts, shingles

BLOCK_NODES = 1024
BLOCK_SHINGLES = 500_000
MATMUL_COLUMNS = 2048
ROUNDING_MARGIN = 1e-9


def _shingles(texts: pa.Array, width: int) -> RaggedArray:
    return shingles(TokenizedTexts.of(pc.utf8_lower(texts)), width)


def _build_nodes(texts: DataFrame, width: int) -> DataFrame:
    """Return one node per distinct text that has words, with its MinHash signature, row count and minimum ID."""

    def compute_signatures(batch: pa.RecordBatch) -> list:
        shingle_sets = _shingles(batch["text"], width)
        rows = np.flatnonzero(sizes := shingle_sets.sizes())
        signatures = encode_signatures(
            RaggedArray.of_sizes(shingle_sets.values, sizes[rows])
        )
        return [
            batch["doc_id"].take(rows),
            batch["digest"].take(rows),
            sizes[rows],
            signatures,
        ]

    sketches = map_batches(
        texts,
        compute_signatures,
        "doc_id long, digest binary, length long, tokens binary",
    )
    deduplicated = sketches.groupBy("digest", "length", "tokens").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return store(deduplicated.withColumn("node", monotonically_increasing_id()))


def _signature_core(min_matches: float) -> CoreStrategy:
    """Define the core as the nodes that match the median signature in at least ``min_matches`` positions."""

    def decode(payload: bytes) -> np.ndarray:
        return np.frombuffer(payload, np.uint16)

    return CoreStrategy(
        lambda sample: np.sort(list(map(decode, sample)), axis=0)[
            len(sample) // 2
        ].tobytes(),
        lambda payload, center: (decode(payload) == decode(center)).sum()
        >= min_matches,
    )


def _jaccard(left: bytes, right: bytes) -> float:
    left_set = np.frombuffer(left, np.uint64)
    right_set = np.frombuffer(right, np.uint64)
    intersection_size = len(np.intersect1d(left_set, right_set, assume_unique=True))
    return intersection_size / (len(left_set) + len(right_set) - intersection_size)


def _majority_shingles(sample: list[bytes]) -> bytes:
    """Return the shingles that occur in more than half of the sampled sets."""
    values, counts = np.unique(
        np.frombuffer(b"".join(sample), np.uint64), return_counts=True
    )
    return values[2 * counts > len(sample)].tobytes()


def _clique_core(threshold: float) -> CoreStrategy:
    """Define the core as the sets within half the maximum Jaccard distance of the center.

    Jaccard distance is a metric, so these sets form a clique by the triangle inequality.
    """
    min_similarity = (1 + threshold) / 2 + ROUNDING_MARGIN
    return CoreStrategy(
        _majority_shingles,
        lambda payload, center: _jaccard(payload, center) >= min_similarity,
    )


def _connected_core(threshold: float) -> CoreStrategy:
    """Define the core as the sets linked to the most representative one. They share a cluster but may not be a clique."""

    def select_representative(sample: list[bytes]) -> bytes:
        majority = _majority_shingles(sample)
        return max(sample, key=lambda payload: _jaccard(payload, majority))

    return CoreStrategy(
        select_representative,
        lambda payload, center: _jaccard(payload, center) >= threshold,
    )


def _component_roots(
    num_nodes: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest index in each node's connected component. Pairs that are already connected are not compared."""
    roots = np.arange(num_nodes)
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            if (is_neighbor := is_linked(frontier.pop(), unvisited)).any():
                roots[unvisited[is_neighbor]] = root
                frontier += unvisited[is_neighbor].tolist()
                unvisited = unvisited[~is_neighbor]
    return roots


def _cluster_candidates(
    nodes: DataFrame, buckets: DataFrame, threshold: float
) -> DataFrame:
    """Connect the nodes in each bucket whose MinHash similarity is at most four standard errors below the threshold."""
    min_matches = SIGNATURE_LENGTH * threshold - 4 * math.sqrt(
        SIGNATURE_LENGTH * threshold * (1 - threshold)
    )

    def compare_signatures(batch: pa.RecordBatch) -> list[np.ndarray]:
        members = batch["members"].flatten()
        ids = members.field("node").to_numpy()
        all_signatures = decode_signatures(members.field("payload"))
        root_ids = ids.copy()
        for tile in tile_slices(batch):
            signatures = all_signatures[tile]
            roots = _component_roots(
                len(signatures),
                lambda i, others: (signatures[others] == signatures[i]).sum(axis=1)
                >= min_matches,
            )
            root_ids[tile] = ids[tile][roots]
        return [ids[ids != root_ids], root_ids[ids != root_ids]]

    groups = buckets.selectExpr(
        "node",
        "path AS group",
        f"1 / {BLOCK_NODES} AS load",
        f"ceil(size / {BLOCK_NODES}) AS blocks",
    )
    members = groups.join(
        nodes.selectExpr("node", "copies", "tokens AS payload"), "node"
    )
    tiles, cores = build_tiles(members, _signature_core(min_matches))
    return connected_components(
        map_batches(tiles, compare_signatures, "node long, other long").union(
            cores.drop("links")
        )
    )


def _threshold_similarity_matrix(sets: RaggedArray, threshold: float) -> np.ndarray:
    """Return a boolean matrix of the pairs that meet the Jaccard threshold, excluding self-pairs.

    Intersection sizes come from a matrix product over only the shingles that occur in more than one set.
    """
    order = np.argsort(sets.values)
    values = sets.values[order]
    rows = sets.owners()[order]
    is_repeat = np.append(False, values[1:] == values[:-1])
    is_shared = is_repeat | np.roll(is_repeat, -1)
    rows = rows[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)))
    for chunk in np.split(
        np.arange(len(rows)), np.flatnonzero(np.diff(columns // MATMUL_COLUMNS)) + 1
    ):
        incidence = np.zeros((len(sets), MATMUL_COLUMNS), np.float32)
        incidence[rows[chunk], columns[chunk] % MATMUL_COLUMNS] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, 0)
    return (
        intersections / (np.add.outer(sets.sizes(), sets.sizes()) - intersections)
        >= threshold
    )


def _links(
    texts: DataFrame,
    members: DataFrame,
    buckets: DataFrame,
    width: int,
    threshold: float,
    core_strategy: CoreStrategy,
) -> DataFrame:
    """Return a row per node and tile or core, with a connected node and ``links``, its count of similar documents there."""

    def encode_shingles(batch: pa.RecordBatch) -> list:
        sets = _shingles(batch["text"], width).distinct()
        return [
            *batch.drop_columns("text").columns,
            [sets[row].tobytes() for row in range(len(sets))],
        ]

    def compare_shingles(batch: pa.RecordBatch) -> list[np.ndarray]:
        members = batch["members"].flatten()
        ids, blocks, copies = (
            members.field(name).to_numpy() for name in ("node", "block", "copies")
        )
        root_ids = ids.copy()
        link_counts = np.zeros_like(ids)
        for tile, is_diagonal in zip(tile_slices(batch), batch["diagonal"].to_pylist()):
            sets = [
                np.frombuffer(payload, np.uint64)
                for payload in members.field("payload")[tile].to_pylist()
            ]
            is_similar = _threshold_similarity_matrix(
                RaggedArray.of_sizes(
                    np.concatenate(sets), np.array(list(map(len, sets)))
                ),
                threshold,
            )
            root_ids[tile] = ids[tile][
                _component_roots(len(sets), lambda i, others: is_similar[i, others])
            ]
            # Count pairs within a block only in its diagonal tile, to avoid double counting.
            link_counts[tile] = (
                is_similar
                & (is_diagonal | np.not_equal.outer(blocks[tile], blocks[tile]))
            ) @ copies[tile]
        return [ids, root_ids, link_counts]

    load = greatest(lit(1 / BLOCK_NODES), col("length") / BLOCK_SHINGLES).alias("load")
    block_counts = store(
        members.groupBy("component").agg(required_block_count(load).alias("blocks"))
    )
    candidates = members.join(block_counts, "component").select(
        "digest", "doc_id", "node", "copies", "component", load, "blocks"
    )
    candidate_texts = join_annotations(
        texts, candidates, {name: col(name) for name in ("digest", "doc_id")}, "inner"
    )
    deduplicated = candidate_texts.select(
        "node", "copies", "component", "load", "blocks", "text"
    ).distinct()
    schema = (
        "node long, copies long, group long, load double, blocks long, payload binary"
    )
    tiles, cores = build_tiles(
        store(map_batches(deduplicated, encode_shingles, schema)),
        core_strategy,
        buckets,
    )
    return store(map_batches(tiles, compare_shingles, LINKS_SCHEMA).union(cores))


def _cluster_similar_texts(
    docs: DataFrame,
    width: int,
    threshold: float,
    recall: float,
    core_strategy: CoreStrategy,
) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``leader`` (the cluster's smallest ID and its digest) for each linked text.

    ``n_links`` assumes that every core selected by ``core_strategy`` is a clique.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    texts = docs.select(
        col("doc_id").cast("long"),
        text_digest().alias("digest"),
        valid_utf8_text().alias("text"),
    )
    sketches = _build_nodes(texts, width)
    nodes = sketches.drop("tokens")
    buckets = find_candidate_buckets(sketches, threshold, recall)
    members = store(
        nodes.join(_cluster_candidates(sketches, buckets, threshold), "node")
    )
    links = _links(texts, members, buckets, width, threshold, core_strategy)
    linked_nodes = store(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(links), "node", "left")
        .selectExpr(
            "doc_id",
            "digest",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .where("n_links > 0")
    )
    leaders = store(
        linked_nodes.groupBy("component").agg(
            F.min(struct(isnull("doc_id"), "doc_id", "digest"))
        )
    )
    return linked_nodes.join(leaders.toDF("component", "leader"), "component").select(
        "digest", "n_links", "leader"
    )


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, recall: float = 0.99
) -> DataFrame:
    """Add ``class_id``, the cluster ID, and ``n_links``, the number of other rows with similarity at least ``threshold``.

    A cluster is a connected component of the similarity graph, identified by its smallest non-null ``doc_id``. Shingles
    are ``width`` lowercased, whitespace-delimited words, compared by 64-bit hash; a shorter text is a single shingle.
    Every link is verified exactly, and a pair at the threshold is found with probability at least ``recall``.

    Null texts and texts without words have no links. Duplicate rows count as copies and link to each other.
    Text is never truncated, empty input produces empty output, and added columns replace existing ones of the same name.
    """
    clusters = _cluster_similar_texts(
        docs, width, threshold, recall, _clique_core(threshold)
    )
    annotations = clusters.selectExpr("digest", "leader.doc_id AS class_id", "n_links")
    return join_annotations(docs, annotations, {"digest": text_digest()}).withColumns(
        {
            "class_id": coalesce("class_id", "doc_id"),
            "n_links": coalesce("n_links", lit(0)),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, recall: float = 0.99
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, choosing one with the smallest ID. See ``cluster_near_duplicates``."""
    clusters = store(
        _cluster_similar_texts(
            docs, width, threshold, recall, _connected_core(threshold)
        )
    )
    singletons = join_annotations(
        docs, clusters.select("digest"), {"digest": text_digest()}, "left_anti"
    )
    leader_keys = clusters.where("digest = leader.digest").select(
        "digest", "leader.doc_id"
    )
    leader_docs = join_annotations(
        docs,
        leader_keys,
        {"digest": text_digest(), "doc_id": col("doc_id")},
        "left_semi",
    )
    return singletons.union(leader_docs.dropDuplicates(["text"]))
