"""Predictive power scores: how well each column alone predicts each other column.

The model is a single-feature decision tree. A categorical feature gets one leaf per level. A
numeric feature is split at the thresholds that :mod:`earnscope.operators.cuts` fits for each target
and fold, and the union of those thresholds defines its bins (the ``piece`` column). Rows are
aggregated once per bin and fold, and every tree's leaves are derived from those totals, so a few
aggregations cross-validate all pairs and folds.
"""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnscope.functions.randomness import random_index
from earnscope.functions.terms import literal, quoted
from earnscope.operators.clean import numeric_columns, select_columns, with_sql_columns
from earnscope.operators.cuts import fit_univariate_trees
from earnscope.operators.joins import broadcast_or_salted_join
from earnscope.runtime import create_local_df, ensure_parallelism
from earnscope.workspace import checkpoint, keeps_only_result

_TREE_KEYS = ["feature", "target", "fold"]


@keeps_only_result
def predictive_power_scores(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    seed: int,
    folds: int = 4,
    max_depth: int = 8,
) -> DataFrame:
    """Return (feature, target, baseline_error, model_error, score) for all ordered column pairs.

    Numeric targets use mean absolute error, with the mean as the baseline prediction. Categorical
    targets use 1 minus the weighted F1 score, with the majority class as the baseline. The score is
    the relative reduction in error over the baseline. ``columns`` must not contain nulls.
    """
    spark = df.sparkSession
    # Identify features and targets by their index in `columns` until the end, to keep keys small.
    aliases = [f"answer_{i}" for i in range(len(columns))]
    numeric_ids = [
        columns.index(name) for name in numeric_columns(select_columns(df, columns))
    ]
    categorical_ids = [i for i in range(len(columns)) if i not in numeric_ids]
    fold_sql = random_index(folds, key, seed, "fold")
    data_df = df.selectExpr(quoted(key), fold_sql, *map(quoted, columns)).toDF(
        "key", "fold", *aliases
    )

    splits = fit_univariate_trees(
        data_df, aliases, [f"fold != {i}" for i in range(folds)], max_depth
    )
    edges = {
        i: sorted({x for tree in splits if tree[0] == i for x in splits[tree]})
        for i in numeric_ids
    }
    tree_rows = [
        (*tree, [edges[tree[0]].index(threshold) for threshold in splits.get(tree, [])])
        for tree in itertools.product(numeric_ids, range(len(columns)), range(folds))
    ]
    trees_df = create_local_df(
        spark, tree_rows, "feature int, target int, fold int, cuts array<bigint>"
    )
    data_df = _with_feature_bins(ensure_parallelism(data_df), edges, categorical_ids)

    errors_df = create_local_df(
        spark, [], "feature int, target int, baseline double, model double"
    )
    if numeric_ids:
        errors_df = errors_df.union(
            _regression_errors(data_df, trees_df, numeric_ids, folds)
        )
    if categorical_ids:
        errors_df = errors_df.union(
            _classification_errors(data_df, trees_df, categorical_ids, folds)
        )
    return errors_df.filter("feature != target").selectExpr(
        f"get({literal(columns)}, feature) AS feature",
        f"get({literal(columns)}, target) AS target",
        "baseline AS baseline_error",
        "model AS model_error",
        "greatest(1 - try_divide(model, baseline), 0) AS score",
    )


def _with_feature_bins(
    df: DataFrame, edges: Mapping[int, Sequence[float]], categorical_ids: Sequence[int]
) -> DataFrame:
    """Explode each row by ``feature``, adding ``piece``: its category hash or numeric bin index."""
    bin_sql = dict.fromkeys(edges, "0L") | {
        i: f"xxhash64(answer_{i})" for i in categorical_ids
    }
    for i in filter(edges.get, edges):
        # Bucketizer buckets are left-closed, so start each one just above an edge.
        splits = [
            -math.inf,
            *(math.nextafter(edge, math.inf) for edge in edges[i]),
            math.inf,
        ]
        bucketizer = Bucketizer(
            splits=splits, inputCol=f"answer_{i}", outputCol=f"piece_{i}"
        )
        df, bin_sql[i] = bucketizer.transform(df), f"bigint(piece_{i})"
    ordered_bins = ", ".join(bin_sql[i] for i in sorted(bin_sql))
    return df.selectExpr("*", f"posexplode(array({ordered_bins})) AS (feature, piece)")


def _with_leaves(bins_df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Add the ``leaf`` that each bin falls into in the tree for its feature, target and fold."""
    leaf_sql = "if(cuts IS NULL, piece, size(filter(cuts, cut -> cut < piece)))"
    return with_sql_columns(
        bins_df.join(F.broadcast(trees_df), _TREE_KEYS, "left"), {"leaf": leaf_sql}
    ).drop("cuts")


def _regression_errors(
    df: DataFrame, trees_df: DataFrame, targets: Sequence[int], folds: int
) -> DataFrame:
    bin_keys = ["feature", "piece", "fold"]
    total_columns = ["n", *(f"total_{i}" for i in targets)]
    sums = (F.expr(f"sum(double(answer_{i})) AS total_{i}") for i in targets)
    bin_totals_df = checkpoint(
        df.groupBy(*bin_keys).agg(F.count("*").alias("n"), *sums)
    )

    def target_mean(i: int, exclude_fold: int) -> Column:
        total, n = (
            F.sum(name).over(Window.partitionBy("feature")) - exclude_fold * F.col(name)
            for name in (f"total_{i}", "n")
        )
        return F.try_divide(total, n)

    # One row per feature and fold. The root mean is the fallback for leaves with no training rows.
    roots_df = bin_totals_df.groupBy("feature", "fold").agg(
        *(F.sum(name).alias(name) for name in total_columns)
    )
    roots_df = roots_df.select(
        "feature",
        "fold",
        *(target_mean(i, 0).alias(f"mean_{i}") for i in targets),
        *(target_mean(i, 1).alias(f"root_{i}") for i in targets),
    )

    stack_args = ", ".join(f"{i}, total_{i}" for i in targets)
    tree_bins_df = bin_totals_df.selectExpr(
        *("feature", "piece", "fold AS own", "n"),
        f"stack({len(targets)}, {stack_args}) AS (target, total)",
    ).withColumn("fold", F.explode(F.lit(list(range(folds)))))
    train_totals = (
        F.sum(F.expr(f"if(own = fold, 0, {name})")).over(
            Window.partitionBy(*_TREE_KEYS, "leaf")
        )
        for name in ("total", "n")
    )
    predictions_df = (
        _with_leaves(tree_bins_df, trees_df)
        .withColumn("fit", F.try_divide(*train_totals))
        .filter("own = fold")
        .groupBy(*bin_keys)
        .agg(
            *(F.expr(f"max(if(target = {i}, fit, NULL)) AS leaf_{i}") for i in targets)
        )
        .join(F.broadcast(roots_df), ["feature", "fold"])
        .selectExpr(
            *bin_keys,
            *(f"mean_{i}" for i in targets),
            *(f"coalesce(leaf_{i}, root_{i}, mean_{i}) AS fit_{i}" for i in targets),
        )
    )
    scored_df = broadcast_or_salted_join(
        df,
        predictions_df,
        bin_keys,
        "key",
        bin_totals_df.count() * 16 * len(predictions_df.columns),
    )
    mae_exprs = (
        f"{i}, avg(abs(answer_{i} - mean_{i})), avg(abs(answer_{i} - fit_{i}))"
        for i in targets
    )
    return scored_df.groupBy("feature").agg(
        F.expr(f"stack({len(targets)}, {', '.join(mae_exprs)})")
    )


def _classification_errors(
    df: DataFrame, trees_df: DataFrame, targets: Sequence[int], folds: int
) -> DataFrame:
    pair_keys = ["feature", "target"]
    stack_args = ", ".join(f"{i}, answer_{i}" for i in targets)
    fold_counts = F.array(*(F.count_if(F.col("fold") == fold) for fold in range(folds)))
    counts_df = checkpoint(
        df.selectExpr("*", f"stack({len(targets)}, {stack_args}) AS (target, value)")
        .groupBy(*pair_keys, "piece", "value")
        .agg(F.count("*").alias("n"), fold_counts.alias("per_fold"))
    )
    # Each leaf predicts the majority class of its training folds; ties go to the smallest value.
    sort_key = F.struct(
        (F.col("held_out") - F.col("n")).alias("against"), "value", "held_out"
    )
    predictions_df = (
        _with_leaves(
            counts_df.select("*", F.posexplode("per_fold").alias("fold", "held_out")),
            trees_df,
        )
        .groupBy(*_TREE_KEYS, "leaf", "value")
        .agg(F.sum("n").alias("n"), F.sum("held_out").alias("held_out"))
        .groupBy(*_TREE_KEYS, "leaf")
        .agg(F.min(sort_key).alias("winner"), F.sum("held_out").alias("predicted"))
        .selectExpr(
            *pair_keys,
            "winner.value",
            "0L AS actual",
            "predicted",
            "winner.held_out AS hits",
        )
    )
    confusion_df = (
        predictions_df.union(counts_df.selectExpr(*pair_keys, "value", "n", "0L", "0L"))
        .groupBy(*pair_keys, "value")
        .agg(
            *(
                F.sum(name).cast("double").alias(name)
                for name in ("actual", "predicted", "hits")
            )
        )
    )
    # F1 is 2 * hits / (actual + predicted). The baseline always predicts the majority class.
    return confusion_df.groupBy(*pair_keys).agg(
        F.expr(
            "1 - 2 * max(actual) / (max(actual) + sum(actual)) * max(actual) / sum(actual)"
        ),
        F.expr("1 - sum(2 * hits / (actual + predicted) * actual) / sum(actual)"),
    )
