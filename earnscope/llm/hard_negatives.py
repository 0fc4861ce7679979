"""Mines training triplets for embedding models: an anchor, a positive and a hard negative.

A hard negative has a different label from the anchor and scores nearly as high as the positive,
but not so high that it is likely to be mislabelled.

The search is exact. Candidates are written once, in shards. Each task searches one block of anchors
with similar directions against one stripe (a strided subset) of the shards, one shard at a time,
using :class:`~earnscope.llm.shared_lists.BandedTopKSearch`. Only the anchors and each stripe's
top-k matches are shuffled.
"""

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnscope.llm.files import create_file, open_file
from earnscope.llm.rows import id_col, quoted_col
from earnscope.llm.shared_lists import HIGHEST, LOWEST, VectorBatch, BandedTopKSearch
from earnscope.runtime import choose_partition_count
from earnscope.workspace import (
    ScratchDir,
    join_path,
    keeps_only_result,
    scratch_table,
    shared_dir,
    ship_package,
)

# Target number of vector components per candidate shard, and the maximum per anchor block.
COMPONENT_BATCH_SIZE = 2**20
MIN_ANCHORS_PER_BLOCK = 256

_MATCH_SCHEMA = "anchor_id bigint, band bigint, found_id bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Number of positives and negatives to mine, and the score band that defines a hard negative.

    Components are quantized by multiplying by ``scale`` and rounding down, so scores are exact
    integers. A negative scores between ``least_percent`` and ``most_percent`` of its positive's
    score, inclusive.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError(
                "Positives, negatives and the scale must each be at least 1."
            )
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError(
                "The percentages must rise from 0 at least to 100 at most."
            )


@keeps_only_result
def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    components_at_once: int = COMPONENT_BATCH_SIZE,
) -> DataFrame:
    """Return triplets as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Candidates are ranked by descending inner product with the anchor, with ties going to the
    smaller id. An anchor's positives are the top-ranked other rows with the same label. Each
    positive is paired with the top-ranked rows that have a different label and fall in its score
    band, with ``rank`` starting at 1. A positive whose band is empty produces no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded.
    Shorter or empty vectors are zero-padded, and a vector large enough to overflow the scores
    raises an error. Rows are deduplicated by id, keeping the first in label and vector order. Other
    columns are ignored. Empty input produces an empty result.
    """
    spark = embeddings.sparkSession
    rows = scratch_table(
        _quantize_embeddings(embeddings, is_anchor, mining.scale, key, vector, label)
    )
    n_rows, n_anchors, width = rows.selectExpr(
        "count(*)", "count_if(is_anchor)", "greatest(max(size(vector)), 1)"
    ).first()
    batch_size = max(1, components_at_once // width)
    n_blocks = max(
        choose_partition_count(n_anchors, MIN_ANCHORS_PER_BLOCK),
        math.ceil(n_anchors / batch_size),
    )
    # Partition anchors by the signs of their leading components to tighten each block's clusters.
    sign_bits = F.expr(
        "aggregate(slice(vector, 1, 62), 0L, (code, x) -> 2 * code + int(x > 0))"
    )
    partitioned_anchors = rows.filter("is_anchor").repartitionByRange(
        n_blocks, sign_bits, "vec_id"
    )
    anchors = scratch_table(
        partitioned_anchors.withColumn("block", F.spark_partition_id())
    )

    shard_dir = ScratchDir(spark, shared_dir(spark), "candidates")
    try:
        search = _Search.over(rows, shard_dir.path, n_rows, width, batch_size, n_blocks)
        unbounded_band = {
            "low": F.array(F.lit(LOWEST + 1)),
            "high": F.array(F.lit(HIGHEST)),
        }
        positives = search.best(
            anchors.withColumns(unbounded_band), mining.positives, same_label=True
        )
        banded_anchors = anchors.join(_compute_score_bands(positives, mining), "vec_id")
        negatives = search.best(banded_anchors, mining.negatives, same_label=False)
    finally:
        shard_dir.delete()
    positive_pairs = positives.selectExpr(
        "anchor_id",
        "rank - 1 AS band",
        "found_id AS positive_id",
        "score AS positive_score",
    )
    return negatives.join(positive_pairs, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _Search:
    """Top-k search over candidate shard files, with one task per anchor block and shard stripe."""

    folder: str
    shards: list[int]
    width: int
    n_stripes: int
    n_blocks: int

    @classmethod
    def over(
        cls,
        rows: DataFrame,
        shard_dir: str,
        n_rows: int,
        width: int,
        batch_size: int,
        n_blocks: int,
    ) -> "_Search":
        """Write the rows to shards, hashed by id so duplicates and skewed labels spread evenly."""

        def write_shard(table: pa.Table) -> pa.Table:
            buffer = io.BytesIO()
            batch = _to_vector_batch(table, width)
            downcast = batch.vectors.astype(
                np.min_scalar_type(-np.abs(batch.vectors).max() - 1)
            )
            np.savez(buffer, ids=batch.ids, labels=batch.labels, vectors=downcast)
            with create_file(join_path(shard_dir, f"{table['shard'][0]}.npz")) as file:
                file.write(buffer.getvalue())
            return table.select(["shard"])[:1]

        ship_package(rows.sparkSession)
        n_stripes = choose_partition_count(n_rows)
        n_shards = n_stripes * (n_rows // (n_stripes * batch_size) + 1)
        sharded = rows.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
        )
        written = (
            sharded.groupBy("shard").applyInArrow(write_shard, "shard bigint").collect()
        )
        return cls(
            shard_dir, sorted(row.shard for row in written), width, n_stripes, n_blocks
        )

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` candidates, with ``rank``, per anchor and ``low``-``high`` band."""

        def search_stripe(table: pa.Table) -> pa.Table:
            n_bands = pc.max(pc.list_value_length(table["low"])).as_py()
            low = _pad_to_matrix(table["low"], n_bands, 1)
            high = _pad_to_matrix(table["high"], n_bands, 0)
            searcher = BandedTopKSearch(
                _to_vector_batch(table, self.width), low, high, k, same_label
            )
            for shard in self.shards[
                table["task"][0].as_py() % self.n_stripes :: self.n_stripes
            ]:
                with open_file(join_path(self.folder, f"{shard}.npz")) as file:
                    searcher.walk(VectorBatch(**np.load(file)))
            return pa.table(
                list(searcher.found()), ["anchor_id", "band", "found_id", "score"]
            )

        first_task = F.col("block") * self.n_stripes
        matches = (
            anchors.withColumn(
                "task",
                F.explode(F.sequence(first_task, first_task + self.n_stripes - 1)),
            )
            .repartitionById(self.n_blocks * self.n_stripes, "task")
            .groupBy("task")
            .applyInArrow(search_stripe, _MATCH_SCHEMA)
        )
        band_window = Window.partitionBy("anchor_id", "band").orderBy(
            F.desc("score"), "found_id"
        )
        return scratch_table(
            matches.withColumn("rank", F.row_number().over(band_window)).filter(
                F.col("rank") <= k
            )
        )


def _quantize_embeddings(
    embeddings: DataFrame,
    is_anchor: Column,
    scale: int,
    key: str,
    vector: str,
    label: str,
) -> DataFrame:
    """Return the valid rows, deduplicated by id, with integer vectors and hashed labels."""
    projected = embeddings.select(
        id_col(key, "vec_id"),
        quoted_col(label).alias("label"),
        quoted_col(vector).cast("array<double>").alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    squared_norm_bound = (
        f"aggregate(row.vector, 0D, (sum, x) -> sum + pow(abs(x) * {scale} + 1, 2))"
    )
    overflow_error = (
        "raise_error(concat('The scores of vector ', vec_id, ' could overflow.'))"
    )
    return (
        projected.filter(f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}")
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .selectExpr(
            "vec_id",
            "xxhash64(row.label) AS label",
            f"if({squared_norm_bound} < {2**62}, transform(row.vector, x -> floor(x * {scale})), {overflow_error})"
            " AS vector",
            "row.is_anchor",
        )
    )


def _compute_score_bands(positives: DataFrame, mining: MiningConfig) -> DataFrame:
    """Return each anchor's integer ``low`` and ``high`` score bounds, per positive by rank."""

    def build_bounds_expr(rounding: str, percent: int) -> str:
        scaled_score = f"CAST(one.score AS decimal(19)) * {percent} / 100"
        return f"transform(ranked, one -> bigint({rounding}({scaled_score})))"

    return (
        positives.groupBy("anchor_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("ranked"))
        .selectExpr(
            "anchor_id AS vec_id",
            f"{build_bounds_expr('ceil', mining.least_percent)} AS low",
            f"{build_bounds_expr('floor', mining.most_percent)} AS high",
        )
    )


def _to_vector_batch(table: pa.Table, width: int) -> VectorBatch:
    vectors = _pad_to_matrix(table["vector"], width, 0)
    return VectorBatch(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors)


def _pad_to_matrix(lists: pa.ChunkedArray, width: int, fill_value: int) -> np.ndarray:
    """Convert integer lists to matrix rows, padding each to ``width`` with ``fill_value``."""
    matrix = np.full((len(lists), width), fill_value, np.int64)
    has_value = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(lists).to_numpy()
    return matrix
