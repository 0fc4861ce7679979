"""Detects and removes documents that contain items from an evaluation benchmark."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnscope.llm.passages import PassageFinder, MatchConfig
from earnscope.llm.prefix_sums import with_prefix_sums
from earnscope.llm.rows import (
    ROW_OVERHEAD_BYTES,
    id_col,
    map_rows,
    row_hash,
    unique_column_name,
    utf8_bytes,
)
from earnscope.runtime import create_local_df
from earnscope.workspace import keeps_only_result, scratch_table

BLOCK_BYTES = 16 * 2**20

_LEAK_SCHEMA = "doc_id bigint, tag binary, item_id bigint, first_word int, n_words int, similarity double"


@keeps_only_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rule: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the best matching passage for each document row and benchmark item it contains.

    The columns are ``doc_id``, ``tag``, ``item_id``, ``first_word``, ``n_words`` and
    ``similarity``; see :mod:`earnscope.llm.passages` for the matching rules. ``benchmark`` has
    ``item_id`` and ``text``. It is split into blocks of ``block_bytes``, each broadcast for one
    scan of the corpus, so it can be any size and the corpus is never shuffled.

    Texts and items that are null or have no words match nothing. Long texts are searched in full,
    chunk by chunk. Ties go to the earliest passage. Ids are only labels and may be null or
    duplicated. Other columns are ignored. Empty input produces an empty result.
    """
    items = scratch_table(
        benchmark.select(id_col("item_id", "item_id"), utf8_bytes("text").alias("text"))
    )
    item_bytes = F.length("text") + ROW_OVERHEAD_BYTES
    blocked_items = with_prefix_sums(
        items.distinct(), ["item_id", "text"], {"before": item_bytes}
    ).withColumn("block", F.expr(f"before div {block_bytes}"))
    leak_dfs = [create_local_df(docs.sparkSession, [], _LEAK_SCHEMA)]
    for (block,) in sorted(blocked_items.select("block").distinct().collect()):
        rows = (
            blocked_items.filter(F.col("block") == block)
            .select("item_id", "text")
            .collect()
        )
        leak_dfs.append(_scan(docs, PassageFinder(rows, rule), key, text))
    return reduce(DataFrame.union, leak_dfs)


def build_contamination_report(
    docs: DataFrame, leaks: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and maximum ``similarity`` per row.

    ``leaks`` is the output of :func:`find_leaks`. Clean documents have no items and similarity 0.
    """
    leaks_by_doc = leaks.groupBy("tag").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("best"),
    )
    hashed_docs = docs.select(id_col(key), row_hash(key, text).alias("tag"))
    return hashed_docs.join(leaks_by_doc, "tag", "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("best", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` not flagged by :func:`find_leaks`, preserving all columns."""
    tag_column = unique_column_name(docs, "tag")
    return docs.join(
        leaks.select("tag").toDF(tag_column),
        row_hash(key, text) == F.col(tag_column),
        "left_anti",
    )


def _scan(docs: DataFrame, finder: PassageFinder, key: str, text: str) -> DataFrame:
    broadcast_finder = docs.sparkSession.sparkContext.broadcast(finder)

    def find_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, tag, content in rows:
            for passage in broadcast_finder.value.find(content):
                yield doc_id, tag, *passage

    texts = docs.select(id_col(key), row_hash(key, text), utf8_bytes(text))
    leaks = scratch_table(map_rows(texts, find_passages, _LEAK_SCHEMA))
    broadcast_finder.destroy()
    return leaks
