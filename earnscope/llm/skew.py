"""Salted lookup join that spreads skewed join keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a lookup table with unique keys, salting to spread each key across all partitions.

    The salt is a hash of the ``salt_by`` columns. Each lookup row is replicated only for the salts
    that occur with its key, so rare keys add no overhead and hot keys need not be known in advance.
    ``df`` is scanned twice and should be materialized.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), F.lit(n_salts)))
    salted_lookup_df = (
        salted_df.select(*on, "_salt").distinct().join(lookup_df, list(on))
    )
    return salted_df.join(salted_lookup_df, [*on, "_salt"], how).drop("_salt")
