"""Operations on spans: half-open position intervals within documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,end:int>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) rows into sorted ``spans`` per ``tag``.

    Each tag identifies one document, so the size of its group is bounded by the document length.
    """
    tag_window = Window.partitionBy("tag").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        tag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens_run", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens_run").over(tag_window))
        .groupBy("tag", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("tag")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join each document's merged ``spans`` on ``tag``, defaulting to an empty array."""
    joined = docs.join(merge_spans(spans), "tag", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array().cast(SPANS_TYPE)))


def total_span_length(spans: Column) -> Column:
    """Return the total number of positions covered by the merged ``spans``."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )


def gaps(spans: Column, length: Column) -> Column:
    """Return the complement of the merged ``spans`` in ``[0, length)``; some gaps may be empty."""
    starts = F.concat(F.array(F.lit(0)), spans.end)
    ends = F.concat(spans.start, F.array(length))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
