"""Join helpers that handle skewed join keys."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from earnscope.functions.terms import quoted
from earnscope.runtime import create_local_df

BROADCAST_THRESHOLD_BYTES = 32 * 2**20
ROWS_PER_SALT = 500_000
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def join_on_key(base_df: DataFrame, *other_dfs: DataFrame, key: str) -> DataFrame:
    """Left-join ``other_dfs`` to ``base_df`` on a shared unique key."""
    for other_df in other_dfs:
        duplicate_columns = sorted(set(base_df.columns) & set(other_df.columns) - {key})
        if duplicate_columns:
            raise ValueError(
                f"Columns occur in more than one table: {', '.join(duplicate_columns)}"
            )
        base_df = base_df.join(other_df, key, "left")
    return base_df


def salted_join(
    left_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], key: str
) -> DataFrame:
    """Left-join a large lookup table, salting hot join keys to spread them across tasks.

    ``key`` is the row ID column, which is hashed to assign the salt. Only the lookup rows for hot
    keys are replicated.
    """
    join_key_hash = F.xxhash64(*on).alias("_fingerprint")
    hot_key_counts = (
        left_df.groupBy(join_key_hash)
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_key_counts:
        return left_df.join(lookup_df, list(on), "left")
    hot_keys_df = create_local_df(
        left_df.sparkSession,
        [
            (key_hash, math.ceil(count / ROWS_PER_SALT))
            for key_hash, count in hot_key_counts
        ],
        "_fingerprint bigint, _salts bigint",
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.select("*", join_key_hash).join(
            F.broadcast(hot_keys_df), "_fingerprint", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_fingerprint", "_salts")

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = with_salt(left_df, F.pmod(F.xxhash64(key), n_salts))
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], "left").drop("_salt")


def broadcast_or_salted_join(
    left_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    key: str,
    lookup_bytes: int,
) -> DataFrame:
    """Left-join a lookup table, using a broadcast join if it is small and a salted join if not."""
    if lookup_bytes <= BROADCAST_THRESHOLD_BYTES:
        return left_df.join(F.broadcast(lookup_df), list(on), "left")
    return salted_join(left_df, lookup_df, on, key)


def look_up_values(
    df: DataFrame, lookup_df: DataFrame, output_columns: Mapping[str, str], key: str
) -> DataFrame:
    """Map column values to e.g. ranks or codes using a stored (field, value, figure) lookup table.

    ``output_columns`` maps each input column to the new column that receives its ``figure``. Fields
    with the largest lookups are joined first, so columns added by broadcast joins are not shuffled.
    """
    columns = [*df.columns, *output_columns.values()]
    value_type = lookup_df.schema["value"].dataType
    row_bytes = 32 + (
        F.octet_length("value") if isinstance(value_type, StringType) else F.lit(0)
    )
    field_bytes = Counter(
        dict(lookup_df.groupBy("field").agg(F.sum(row_bytes)).collect())
    )
    for column in sorted(output_columns, key=lambda name: -field_bytes[name]):
        mapping_df = lookup_df.filter(F.col("field") == column).select(
            F.col("value").alias("_value"),
            F.col("figure").alias(output_columns[column]),
        )
        df = df.withColumn("_value", F.col(column).cast(value_type))
        df = broadcast_or_salted_join(
            df, mapping_df, ["_value"], key, field_bytes[column]
        ).drop("_value")
    return df.select(*map(quoted, columns))
