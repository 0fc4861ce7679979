"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022).

Moves a random span of each text to the end so that a model learns infilling. Python only resolves
the split offsets, using :class:`~earnscope.llm.text_units.UnitIndex`; Spark does the sampling and
rearranges the text. The job needs one scan and no shuffle.
"""

import functools
import operator
from dataclasses import astuple, dataclass
from itertools import permutations, product
from typing import get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnscope.llm.rows import get_arrow_buffers, id_col, utf8_bytes
from earnscope.llm.text_units import Unit, UnitIndex
from earnscope.workspace import ship_package


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three segments. They must not contain or overlap one another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_substring = any(left in right for left, right in permutations(tokens, 2))
        has_overlap = any(
            right.startswith(left[i:])
            for left, right in product(tokens, repeat=2)
            for i in range(1, len(left))
        )
        if has_substring or has_overlap:
            raise ValueError(
                "No sentinel may contain another, or end as one of them begins."
            )


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
    unit: Unit = "token",
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply the fill-in-the-middle transformation, returning one row per input row.

    Returns ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. Two of
    the ``n + 1`` boundaries of a text's ``n`` units are sampled to split it into prefix, middle and
    suffix. ``percent`` of the texts are transformed: ``suffix_first_percent`` of those as suffix,
    prefix, middle (form ``spm``) and the others as prefix, suffix, middle (``psm``). The rest stay
    ``plain`` with null lengths, as does any text that is empty or contains a sentinel. All random
    values derive from the SHA-256 of ``seed:id``, so change the seed for each epoch.

    Null text is treated as empty. A long text can be split anywhere and needs twice its size in
    task memory. Equal split points give an empty middle. A null id is hashed as an empty string,
    and rows with the same id get the same random values. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    if unit not in get_args(Unit):
        raise ValueError(f"The unit must be one of {get_args(Unit)}, not {unit!r}.")
    ship_package(docs.sparkSession)

    @F.arrow_udf("n bigint, low int, high int")
    def find_split_offsets(
        texts: pa.Array, rand_a: pa.Array, rand_b: pa.Array
    ) -> pa.Array:
        index = UnitIndex(*get_arrow_buffers(texts), unit)
        boundaries = np.sort(
            [rand_a.to_numpy(), rand_b.to_numpy()] % (index.counts + 1), axis=0
        )
        offsets = (
            index.bytes_of_first(boundary).astype(np.int32) for boundary in boundaries
        )
        return pa.StructArray.from_arrays(
            [index.counts, *offsets], ["n", "low", "high"]
        )

    def digest_uint32(position: int) -> Column:
        return F.conv(F.substring("digest", 8 * position + 1, 8), 16, 10).cast("bigint")

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring("bytes", start + 1, end - start).cast("string")

    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), id_col(key)), 256)
    full_text = F.col("bytes").cast("string")
    splits = F.col("cuts")
    is_ineligible = functools.reduce(
        operator.or_, map(full_text.contains, astuple(sentinels)), full_text == ""
    )
    segments_df = (
        docs.select(
            id_col(key), utf8_bytes(text).alias("bytes"), digest.alias("digest")
        )
        .withColumn(
            "cuts", find_split_offsets("bytes", digest_uint32(0), digest_uint32(1))
        )
        .withColumns(
            {
                "form": F.when(
                    is_ineligible | (digest_uint32(2) % 100 >= percent), "plain"
                )
                .when(digest_uint32(3) % 100 < suffix_first_percent, "spm")
                .otherwise("psm"),
                "prefix": slice_text(F.lit(0), splits.low),
                "middle": slice_text(splits.low, splits.high),
                "suffix": slice_text(splits.high, F.length("bytes")),
            }
        )
    )

    def concat_with_sentinels(*segments: str) -> Column:
        return F.concat(
            *(
                F.concat(F.lit(getattr(sentinels, segment)), segment)
                for segment in segments
            )
        )

    form = F.col("form")
    return segments_df.select(
        "doc_id",
        splits.n.alias("n"),
        "form",
        F.when(form != "plain", F.length("prefix").cast("bigint")).alias(
            "prefix_chars"
        ),
        F.when(form != "plain", F.length("middle").cast("bigint")).alias(
            "middle_chars"
        ),
        F.when(form == "psm", concat_with_sentinels("prefix", "suffix", "middle"))
        .when(form == "spm", concat_with_sentinels("suffix", "prefix", "middle"))
        .otherwise(full_text)
        .alias("output"),
    )


def restore_original_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the ``output`` of :func:`fill_in_middle`."""

    def extract_segment(sentinel: str) -> Column:
        segment = F.substring_index(output, sentinel, -1)
        for delimiter in astuple(sentinels):
            segment = (
                segment
                if delimiter == sentinel
                else F.substring_index(segment, delimiter, 1)
            )
        return segment

    segments = map(
        extract_segment, (sentinels.prefix, sentinels.middle, sentinels.suffix)
    )
    return F.when(form == "plain", output).otherwise(F.concat(*segments))
