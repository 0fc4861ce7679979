"""Mixes sources to target weights by repeating whole sources and sampling the remainder.

The remainder is a weighted sample without replacement (Efraimidis and Spirakis, 2006): each
document gets an exponentially distributed sort key divided by its quality, and a source's documents
are selected in key order until its budget is reached.
"""

import math
import string
from collections.abc import Callable, Mapping, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnscope.llm.prefix_sums import with_prefix_sums
from earnscope.llm.rows import (
    id_col,
    quoted_col,
    split_text,
    row_hash,
    unique_column_name,
)
from earnscope.llm.skew import salted_join
from earnscope.workspace import keeps_only_result, scratch_table, ship_package

MAX_EPOCHS = 3
SEED = 1
# A text's weight halves for every SYMBOLS_PER_HALVING of its symbol ratio (characters that are
# neither letters nor whitespace) and for every SAMENESS_PER_HALVING that Herdan's C falls below 1.
SYMBOLS_PER_HALVING = 0.04
SAMENESS_PER_HALVING = 0.05

# ASCII letters, ASCII whitespace and all non-ASCII bytes.
_PROSE_BYTES = (string.ascii_letters + string.whitespace).encode() + bytes(
    range(128, 256)
)

# Maps a source's name and zero-based rank (code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def weights_by_name(weights: Mapping[str, float]) -> WeightFunction:
    """Look up weights by source name. Unlisted sources are excluded from the mix."""
    entries = chain.from_iterable(
        (name, float(weight)) for name, weight in weights.items()
    )
    weight_map = F.create_map(*map(F.lit, entries))
    return lambda source, _: F.try_element_at(weight_map, source)


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights to the sorted sources in round-robin order."""
    return lambda _, rank: F.lit(list(map(float, weights)))[
        (rank % len(weights)).cast("int")
    ]


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def prose_weight(text: Column) -> Column:
    """Compute a quality weight of at most 1 that penalises symbols and repeated words.

    Lexical diversity is Herdan's C, log(distinct words) / log(total words), which is nearly
    independent of length. It is computed per chunk to avoid holding a long text's full vocabulary.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf("double")
    def compute_weights(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_prose_weight(value.as_py() or b"") for value in texts],
            pa.float64(),
        )

    return compute_weights(text.cast("binary"))


@keeps_only_result
def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    quality: Column,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``
    and ``tag``. Sizes are word counts unless ``size`` supplies another measure, such as tokens. The
    budget, ``budget_share`` of the total size, is allocated to sources by weight. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources. A source is repeated for as many full epochs as fit its target, and sampling brings it
    to within half a document of that target.

    A null source forms its own group. Null or negative sizes and weights count as 0, and null and
    empty texts have no words. Long texts count in full and are never split. Rows whose quality is
    not a positive number are sampled last. Sort keys are hashes of the row and the seed, so results
    are deterministic. Null ids are allowed, and duplicate rows, whose keys tie, are sampled
    consecutively. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget cannot be negative, and a source needs at least one epoch."
        )
    size = word_count(quoted_col(text)) if size is None else size
    doc_stats_df = scratch_table(
        docs.select(
            id_col(key),
            # Wrap the source in a struct to make the join key null-safe.
            F.struct(quoted_col(source).cast("string").alias("name")).alias("source"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
            quality.cast("double").alias("quality"),
            row_hash(key, text, source).alias("tag"),
        )
    )
    targets_df = _compute_source_targets(doc_stats_df, weigh, budget_share, max_epochs)

    uniform = (F.shiftrightunsigned(F.xxhash64("tag", F.lit(seed)), 12) + 0.5) / 2**52
    valid_quality = F.when(F.nanvl("quality", F.lit(0.0)) > 0, F.col("quality"))
    keyed_df = doc_stats_df.withColumn("draw", -F.log(uniform) / valid_quality)
    sort_order = [_source_sort_order(), F.col("draw").asc_nulls_last(), "tag"]
    cumulative_df = with_prefix_sums(keyed_df, sort_order, {"before": F.col("size")})

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    is_sampled = F.col("before") - F.col("source_start") + F.col("size") / 2 < remainder
    copies = (epochs + is_sampled.cast("int")).cast("int")
    return salted_join(cumulative_df, targets_df, ["source"], ["before", "tag"]).select(
        "doc_id",
        F.col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "tag",
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, as planned by :func:`plan_mix`.

    Rows with the same id, text and source are deduplicated, and the remaining row is replicated by
    their combined copy count.
    """
    tag_col = unique_column_name(docs, "tag")
    copies_col = unique_column_name(docs, "copies")
    copy_counts_df = (
        plan.filter("copies > 0")
        .groupBy("tag")
        .agg(F.sum("copies"))
        .toDF(tag_col, copies_col)
    )
    return (
        docs.withColumn(tag_col, row_hash(key, text, source))
        .dropDuplicates([tag_col])
        .join(copy_counts_df, tag_col)
        .withColumn(copies_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .drop(tag_col, copies_col)
    )


def _compute_prose_weight(text: bytes) -> float:
    if not text:
        return 0.0
    penalty = len(text.translate(None, _PROSE_BYTES)) / SYMBOLS_PER_HALVING
    for chunk in split_text(text):
        words = chunk.split()
        lexical_diversity = (
            math.log1p(len(set(words))) / math.log1p(len(words)) if words else 0
        )
        penalty += len(chunk) * (1 - lexical_diversity) / SAMENESS_PER_HALVING
    return 0.5 ** (penalty / len(text))


def _source_sort_order() -> Column:
    return F.col("source.name").asc_nulls_last()


def _compute_source_targets(
    doc_stats_df: DataFrame, weigh: WeightFunction, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute size, target and start offset in the sorted corpus for any number of sources."""
    sizes_df = scratch_table(
        doc_stats_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    prefix_sum_cols = {"rank": F.lit(1), "source_start": F.col("source_size")}
    weight = F.nanvl(
        weigh(F.col("source.name"), F.col("rank")).cast("double"), F.lit(0.0)
    )
    sources_df = with_prefix_sums(
        sizes_df, [_source_sort_order()], prefix_sum_cols
    ).withColumns(
        {
            "weight": F.greatest(weight, F.lit(0.0)),
            "most": F.col("source_size") * max_epochs,
        }
    )

    # Water-filling: the level is the budget per unit of weight, and rises as sources hit their cap.
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= F.col("most")
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (total_size * budget_share - capped_size)
                / uncapped_weight
            )
            <= level
        ):
            break
        level = next_level
    target = F.least(F.col("weight") * level, F.col("most").cast("double"))
    return sources_df.select(
        "source", "source_size", "source_start", target.alias("target")
    )
