"""Clusters near-duplicate embeddings using one HNSW index per shard.

Every vector queries every shard. Each shard is written once with its index to shared storage, so
disk usage and shuffle size do not grow with the number of shards it is paired with. A task loads
two shards and searches in both directions, so an edge is missed only if both searches miss it.
Before each search, the task measures recall against brute force and doubles the beam width until
it meets the target. Edges are verified by cosine similarity in double precision, and the task
emits only node degrees and a spanning forest instead of the full edge list.
"""

import math
import pickle
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earnscope.llm.components import DisjointSetForest, connected_components
from earnscope.llm.files import create_file, open_file
from earnscope.llm.hnsw import HnswIndex
from earnscope.llm.rows import id_col, quoted_col
from earnscope.llm.skew import salted_join
from earnscope.workspace import (
    ScratchDir,
    checkpoint,
    join_path,
    release,
    scratch_table,
    shared_dir,
    ship_package,
)

MIN_SHARDS = 4
# With more shard pairs than this, each task searches several pairs sequentially.
MAX_TASKS = 100_000
AUDIT_ID_STEP = 100
AUDIT_QUERIES = 200

_SEARCH_RESULT_SCHEMA = (
    "degrees array<struct<id:bigint,links:bigint>>,"
    " forest array<struct<node:bigint,parent:bigint>>,"
    " audits array<struct<queries_from:int,shard:int,beam:int,recall:double>>"
)


@dataclass(frozen=True)
class VectorSearchConfig:
    """Similarity threshold and search settings. ``min_recall`` applies per search direction."""

    min_cosine: float = 0.95
    min_recall: float = 0.95
    first_beam: int = 16
    shard_rows: int = 16_384

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine <= 1 and self.min_recall <= 1 and self.first_beam > 0
        ):
            raise ValueError(f"Out of range: {self}")


class NearDuplicateResult(NamedTuple):
    """Near-duplicate groups, plus the beam width and measured recall of every search."""

    groups: DataFrame
    audits: DataFrame


class _Shard(NamedTuple):
    number: int
    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    graph: HnswIndex


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    search: VectorSearchConfig = VectorSearchConfig(),
) -> NearDuplicateResult:
    """Group near-duplicate vectors into connected components by cosine similarity.

    ``groups`` has ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row. The
    component id is the smallest id in the component, and that row is kept. Identical vectors match
    each other and are indexed once. Cost scales with the number of rows times the number of shards.

    A vector matches nothing if it is null, empty or zero, or has a null or non-finite element. The
    threshold is inclusive, and vectors of different dimensions never match. A row with a null id
    matches nothing, has no component and is kept. Duplicate rows count as identical vectors and are
    all returned. Other columns are ignored. Empty input produces an empty result.
    """
    values = F.col("values")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall(values, lambda value: F.abs(value) < math.inf)
        & F.exists(values, lambda value: value != 0)
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(half), values).alias(half) for half in ("high", "low"))
    )
    rows = scratch_table(
        embeddings.select(
            id_col(key, "vec_id"),
            quoted_col(vector).cast("array<double>").alias("values"),
        ).withColumn("digest", F.when(is_valid, digest))
    )
    distinct_vectors = scratch_table(
        rows.where(F.col("digest").isNotNull())
        .groupBy("digest", "values")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    search_results = _search_all_shards(distinct_vectors, search)

    degrees = (
        search_results.select(F.inline("degrees"))
        .groupBy("id")
        .agg(F.sum("links").alias("links"))
    )
    components = connected_components(search_results.select(F.inline("forest")))
    assignments = (
        distinct_vectors.join(degrees, "id", "left")
        .join(components.toDF("id", "root"), "id", "left")
        .selectExpr(
            "digest", "copies - 1 + coalesce(links, 0) links", "coalesce(root, id) root"
        )
    )
    component_id = F.coalesce("root", "vec_id")
    groups = salted_join(
        rows.drop("values"), assignments, ["digest"], ["vec_id"]
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
    result = NearDuplicateResult(
        scratch_table(groups), scratch_table(search_results.select(F.inline("audits")))
    )
    release(rows, distinct_vectors, search_results, components)
    return result


def _search_all_shards(
    distinct_vectors: DataFrame, search: VectorSearchConfig
) -> DataFrame:
    """Return a checkpointed DataFrame with one row of search results per shard pair."""
    spark = distinct_vectors.sparkSession
    ship_package(spark)
    n_shards = max(MIN_SHARDS, math.ceil(distinct_vectors.count() / search.shard_rows))
    shard_dir = ScratchDir(spark, shared_dir(spark), "graphs")
    with ExitStack() as cleanup:
        cleanup.callback(shard_dir.delete)
        shards = scratch_table(
            _write_shards(distinct_vectors, n_shards, shard_dir.path)
        )
        cleanup.callback(release, shards)
        return checkpoint(_search_shard_pairs(shards, n_shards, shard_dir.path, search))


def _write_shards(
    distinct_vectors: DataFrame, n_shards: int, shard_dir: str
) -> DataFrame:
    """Write one file per ``shard`` and ``dimensions``. Hashing spreads clusters across shards."""

    def write_shard(rows: pa.Table) -> pa.Table:
        shard = _build_shard(rows)
        with create_file(
            _shard_path(shard_dir, shard.number, shard.vectors.shape[1])
        ) as file:
            file.write(pickle.dumps(shard))
        return rows.select(["shard", "dimensions"])[:1]

    shard_id = F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int")
    return (
        distinct_vectors.withColumns(
            {"dimensions": F.size("values"), "shard": shard_id}
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard", "dimensions")
        .applyInArrow(write_shard, "shard int, dimensions int")
    )


def _search_shard_pairs(
    shards: DataFrame, n_shards: int, shard_dir: str, search: VectorSearchConfig
) -> DataFrame:
    """Search each shard against itself and all lower-numbered shards, shuffling only shard ids."""
    result_schema = to_arrow_schema(StructType.fromDDL(_SEARCH_RESULT_SCHEMA))

    def load_shard(shard_id: int, dimensions: int) -> _Shard:
        with open_file(_shard_path(shard_dir, shard_id, dimensions)) as file:
            return pickle.load(file)

    def search_pair(rows: pa.Table) -> pa.Table:
        left_id, right_id, dimensions = (rows[name][0].as_py() for name in pair_columns)
        left = load_shard(left_id, dimensions)
        right = left if left_id == right_id else load_shard(right_id, dimensions)
        return pa.Table.from_pylist([_link_shards(left, right, search)], result_schema)

    pair_columns = "partner", "shard", "dimensions"
    n_tasks = min(math.comb(n_shards + 1, 2), MAX_TASKS)
    return (
        shards.withColumn("partner", F.explode(F.sequence(F.lit(0), "shard")))
        # The partner shard may have no vectors of this dimension.
        .join(
            shards.toDF("partner", "dimensions"), ["partner", "dimensions"], "left_semi"
        )
        .withColumn(
            "task", F.expr(f"int((shard * (shard + 1L) div 2 + partner) % {n_tasks})")
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", *pair_columns)
        .applyInArrow(search_pair, _SEARCH_RESULT_SCHEMA)
    )


def _shard_path(shard_dir: str, shard_id: int, dimensions: int) -> str:
    return join_path(shard_dir, f"{shard_id:07d}-{dimensions}.graph")


def _build_shard(rows: pa.Table) -> _Shard:
    rows = rows.flatten().sort_by("digest.low")
    shard_id = rows["shard"][0].as_py()
    dimensions = rows["dimensions"][0].as_py()
    values = (
        rows["values"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    # Scale first so that squaring very large or small elements does not overflow or underflow.
    vectors = _l2_normalize(values / np.abs(values).max(axis=1, keepdims=True))
    ids = rows["id"].to_numpy()
    copies = rows["copies"].to_numpy()
    return _Shard(shard_id, ids, copies, vectors, HnswIndex(vectors))


def _link_shards(
    left: _Shard, right: _Shard, search: VectorSearchConfig
) -> dict[str, list]:
    """Return node degrees, a spanning forest and recall audits for the edges between two shards.

    Pass the same shard twice to search within it.
    """
    seen_bitmap = np.zeros(len(left.ids) * len(right.ids) // 8 + 1, np.uint8)
    left_degrees = np.zeros_like(left.ids)
    right_degrees = np.zeros_like(right.ids)
    forest, audits = DisjointSetForest(), []
    for source, target in (
        [(left, right)] if left is right else [(left, right), (right, left)]
    ):
        beam_width, recall = _tune_beam_width(source, target, search)
        audits.append((source.number, target.number, beam_width, recall))
        for a, b in _find_verified_edges(source.vectors, target, search, beam_width):
            if left is right:
                a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            elif source is right:
                a, b = b, a
            pairs = np.unique(a.astype(np.int64) * len(right.ids) + b)
            pairs = pairs[seen_bitmap[pairs // 8] >> pairs % 8 & 1 == 0]
            np.add.at(seen_bitmap, pairs // 8, (1 << pairs % 8).astype(np.uint8))
            a, b = np.divmod(pairs, len(right.ids))
            np.add.at(left_degrees, a, right.copies[b])
            np.add.at(right_degrees, b, left.copies[a])
            forest.add(left.ids[a], right.ids[b])
    ids = np.append(left.ids, right.ids)
    degrees = np.append(left_degrees, right_degrees)
    return {
        "degrees": list(zip(ids[degrees > 0].tolist(), degrees[degrees > 0].tolist())),
        "forest": list(zip(*forest.stars().tolist())),
        "audits": audits,
    }


def _find_verified_edges(
    queries: np.ndarray, target: _Shard, search: VectorSearchConfig, beam_width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    # Traverse up to twice the cosine distance to find matches only reachable through non-matches.
    for a, b in target.graph.within(
        queries, 2 * search.min_cosine - 1 - 1e-4, beam_width
    ):
        is_match = np.vecdot(queries[a], target.vectors[b]) >= search.min_cosine
        yield a[is_match], b[is_match]


def _tune_beam_width(
    source: _Shard, target: _Shard, search: VectorSearchConfig
) -> tuple[int, float]:
    """Double the beam width until recall meets the target, and return the width and its recall.

    Recall is measured on two query sets. The first is the source vectors whose id is a multiple of
    100. Few of those may have a neighbour, so the second is synthetic probes placed just inside the
    similarity threshold of random target vectors.
    """
    rng = np.random.default_rng([source.number, target.number])
    centres = rng.choice(target.vectors, AUDIT_QUERIES)
    noise = rng.standard_normal(centres.shape)
    orthogonal = _l2_normalize(noise - np.vecdot(noise, centres)[:, None] * centres)
    probes = _l2_normalize(
        centres + 0.99 * math.tan(math.acos(search.min_cosine)) * orthogonal
    )
    query_sets = [
        (queries, _count_exact_neighbors(queries, target.vectors, search.min_cosine))
        for queries in (source.vectors[source.ids % AUDIT_ID_STEP == 0], probes)
    ]

    def measure_recall(
        queries: np.ndarray, exact_counts: np.ndarray, beam_width: int
    ) -> float:
        queries = queries[exact_counts > 0]
        exact_counts = exact_counts[exact_counts > 0]
        found_counts = np.zeros(len(queries))
        for query_indices, _ in _find_verified_edges(
            queries, target, search, beam_width
        ):
            np.add.at(found_counts, query_indices, 1)
        return float(np.mean(found_counts / exact_counts)) if len(queries) else 1.0

    beam_width = search.first_beam
    while True:
        worst_recall = min(
            measure_recall(*query_set, beam_width) for query_set in query_sets
        )
        if worst_recall >= search.min_recall or beam_width >= len(target.ids):
            return beam_width, worst_recall
        beam_width *= 2


def _count_exact_neighbors(
    queries: np.ndarray, vectors: np.ndarray, min_cosine: float
) -> np.ndarray:
    batches = np.array_split(queries, len(queries) // AUDIT_QUERIES + 1)
    return np.concatenate(
        [(batch @ vectors.T >= min_cosine).sum(axis=1) for batch in batches]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
