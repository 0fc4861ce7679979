"""Convert a stream of full-record upserts into a changelog of inserts and retractions.

The current version of each record is held in Spark's keyed state, so a micro-batch only touches
the records it contains. Adjacent keys share a state row, which avoids most calls into Python.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from earnscope.workspace import ship_package

KEYS_PER_STATE_ROW = 1_024

_STATE_SCHEMA = "keys array<bigint>, times array<bigint>, serials array<bigint>, contents array<string>"
_CHANGE_SCHEMA = "content string, times int"


def build_changelog(
    messages_df: DataFrame,
    key: str,
    event_time: Column,
    sequence_id: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Emit ``columns`` with ``times`` = 1 for each new version and -1 for the one it replaces.

    Messages with the same integer ``key`` are ranked by latest ``event_time`` (null is earliest),
    then by highest ``sequence_id``. Stale and duplicate messages produce no rows.
    """
    ship_package(messages_df.sparkSession)
    serialized_df = messages_df.select(
        F.expr(f"{key} div {KEYS_PER_STATE_ROW}").alias("group"),
        F.col(key).alias("key"),
        F.coalesce(F.unix_micros(event_time), F.lit(-(2**63))).alias("time"),
        sequence_id.alias("serial"),
        F.to_json(F.struct(*columns)).alias("content"),
    )
    changes_df = (
        serialized_df.mapInPandas(_deduplicate_batches, serialized_df.schema)
        .groupBy("group")
        .applyInPandasWithState(
            _update_state,
            _CHANGE_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    content = F.from_json("content", messages_df.select(*columns).schema).alias(
        "content"
    )
    return changes_df.select(content, "times").select("content.*", "times")


def _deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest message per key in each batch to reduce shuffle volume for hot keys."""
    for batch in batches:
        yield batch.sort_values(["time", "serial"]).drop_duplicates("key", keep="last")


def _update_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = (
        {key: tuple(version) for key, *version in zip(*state.get)}
        if state.exists
        else {}
    )
    current = dict(previous)
    for batch in batches:
        for _, key, *version in batch.itertuples(index=False):
            current[key] = max(current.get(key, ()), tuple(version))
    state.update((list(current), *map(list, zip(*current.values()))))
    changed_keys = [key for key in current if current[key] != previous.get(key)]
    inserts = [(current[key][-1], 1) for key in changed_keys]
    retractions = [(previous[key][-1], -1) for key in changed_keys if key in previous]
    if changed_keys:
        yield pd.DataFrame(inserts + retractions, columns=["content", "times"])
