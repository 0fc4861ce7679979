"""Splits a corpus into contiguous shards of nearly equal size in bytes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnscope.llm.prefix_sums import with_prefix_sums
from earnscope.llm.rows import id_col, row_hash, unique_column_name, utf8_bytes
from earnscope.llm.skew import salted_join
from earnscope.workspace import keeps_only_result, scratch_table

# Per-record storage overhead: an id and a length field.
RECORD_OVERHEAD_BYTES = 16


@keeps_only_result
def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    text: str = "text",
    group: Column | None = None,
    overhead: int = RECORD_OVERHEAD_BYTES,
    whole_groups: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``tag`` for every row.

    Rows are sorted by id, and their cumulative byte range is split into ``n_shards`` equal parts.
    Each row is assigned to the shard containing its midpoint, so shard sizes deviate from the mean
    by at most the size of the largest row. ``slot`` is the zero-based position within the shard.

    Rows with the same ``group`` are placed right after the group's first row, so a group is only
    split if it spans a shard boundary. With ``whole_groups``, each group is assigned as a unit by
    its own midpoint, and shard sizes can deviate from the mean by the size of the largest group.

    Null texts are treated as empty, and null ids sort first. Duplicate rows each get their own
    slot. With few rows or one very large text, some shards may be empty. Other columns are ignored.
    An empty input gives an empty result.
    """
    if n_shards < 1 or overhead < 1:
        raise ValueError(
            "The number of shards and a record's overhead must be positive."
        )
    row_key = row_hash(key, text)
    sizes_df = scratch_table(
        docs.select(
            id_col(key),
            (F.length(utf8_bytes(text)).cast("bigint") + overhead).alias("size"),
            F.crc32(utf8_bytes(text)).alias("text_crc32"),
            row_key.alias("tag"),
            F.xxhash64(row_key if group is None else group).alias("group"),
        )
    )
    (total_bytes,) = sizes_df.agg(F.sum("size")).first()

    min_ids_df = sizes_df.groupBy("group").agg(F.min("doc_id").alias("leader"))
    keyed_df = scratch_table(salted_join(sizes_df, min_ids_df, ["group"], ["tag"]))
    order_by = ["leader", "group", "doc_id", "tag"]
    offsets_df = with_prefix_sums(
        keyed_df, order_by, {"start": F.col("size"), "position": F.lit(1)}
    )

    # Midpoints are doubled to keep the arithmetic in integers.
    if whole_groups:
        group_midpoints_df = offsets_df.groupBy("group").agg(
            F.expr("2 * min(start) + sum(size) AS middle")
        )
        midpoints_df = scratch_table(
            salted_join(offsets_df, group_midpoints_df, ["group"], ["position"])
        )
    else:
        midpoints_df = offsets_df.withColumn("middle", F.expr("2 * start + size"))
    shard = F.expr(
        f"cast(middle as decimal(20)) * {n_shards} div {2 * (total_bytes or 1)}"
    )
    sharded_df = midpoints_df.withColumn("shard", shard.cast("int"))
    # Only one row per shard, so this is small enough to broadcast.
    shard_starts_df = F.broadcast(
        sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    )
    slot = (F.col("position") - F.col("first")).alias("slot")
    return sharded_df.join(shard_starts_df, "shard").select(
        "doc_id", "size", "text_crc32", "shard", slot, "tag"
    )


def write_shards(
    docs: DataFrame,
    assignments: DataFrame,
    output_dir: str,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Write all columns of ``docs`` to a new ``output_dir`` as Parquet, partitioned by ``shard``.

    ``assignments`` is the output of :func:`assign_shards`. Reading a shard's files in name order
    gives its rows in slot order, and large shards are written by multiple tasks. Rows with the same
    id and text all use the earliest of their assignments. An existing ``shard`` column is replaced.
    """
    tag_col = unique_column_name(docs, "tag")
    location_col = unique_column_name(docs, "place")
    locations_df = (
        assignments.groupBy("tag")
        .agg(F.min(F.struct("shard", "slot")))
        .toDF(tag_col, location_col)
    )
    (
        docs.join(locations_df, row_hash(key, text) == F.col(tag_col))
        .withColumn("shard", F.col(location_col).shard)
        .repartitionByRange(location_col)
        .sortWithinPartitions("shard", location_col)
        .drop(tag_col, location_col)
        .write.partitionBy("shard")
        .parquet(output_dir)
    )
