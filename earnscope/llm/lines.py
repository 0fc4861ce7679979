"""Line-level deduplication across a corpus, for boilerplate such as menus, footers and licences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnscope.llm.rows import id_col, quoted_col, row_hash
from earnscope.llm.skew import salted_join
from earnscope.llm.spans import total_span_length, gaps, with_spans
from earnscope.workspace import keeps_only_result, scratch_table

WINDOW_LINES = 3
# Whitespace trimmed from both ends of a line before comparison.
_TRIM_CHARS = " \t\r\x0b\x0c"


def remove_repeated_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window_lines: int = WINDOW_LINES,
) -> DataFrame:
    """Remove duplicate runs of lines, returning one row per input row.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``spans``. A window
    is ``window_lines`` consecutive lines, compared by a 128-bit hash. Its first occurrence, ordered
    by id and line number, is kept. All lines covered by a later occurrence are removed, even within
    the same document. ``spans`` holds the merged, zero-based, half-open ranges of removed lines.

    Lines are split on line feeds and trimmed for comparison. Windows skip blank lines, which are
    removed only when they fall inside a removed window. Null text stays null, null and empty texts
    have no lines, and long texts are not truncated. Null ids sort first. Rows with the same id and
    text are treated as one document, returned once per row. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    if window_lines < 1:
        raise ValueError("A window needs a line.")
    tagged = docs.select(
        id_col(key), row_hash(key, text).alias("tag"), quoted_col(text).alias("text")
    )
    lines_df = with_spans(
        tagged, _find_duplicate_windows(tagged, window_lines)
    ).withColumn("lines", _lines())
    retained_slices = F.transform(
        gaps(F.col("spans"), F.size("lines")),
        lambda gap: F.slice("lines", gap.start + 1, gap.end - gap.start),
    )
    return lines_df.select(
        "doc_id",
        F.array_join(F.flatten(retained_slices), "\n").alias("text"),
        F.when(lines_df.text != "", F.size("lines"))
        .otherwise(0)
        .cast("bigint")
        .alias("n_lines"),
        total_span_length(F.col("spans")).alias("n_removed"),
        "spans",
    )


def _lines() -> Column:
    return F.split("text", "\n")


@keeps_only_result
def _find_duplicate_windows(tagged: DataFrame, width: int) -> DataFrame:
    """Return the ``tag`` and line range of every window occurrence after the first."""

    def trim_and_index(line: Column, index: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(_TRIM_CHARS)).alias("line"), index.alias("at")
        )

    non_blank_lines = F.filter(
        F.transform(_lines(), trim_and_index), lambda entry: entry.line != ""
    )
    lines_df = tagged.withColumn("lines", non_blank_lines)
    windows_df = scratch_table(
        lines_df.select("doc_id", "tag", F.inline(_hash_windows(lines_df.lines, width)))
    )

    position = F.struct("doc_id", "tag", "start")
    duplicates_df = (
        windows_df.groupBy("high", "low")
        .agg(F.min(position).alias("first"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    occurrences_df = salted_join(
        windows_df, duplicates_df, ["high", "low"], ["tag", "start"], "inner"
    )
    return occurrences_df.filter(position != F.col("first")).select(
        "tag", "start", "end"
    )


def _hash_windows(lines: Column, width: int) -> Column:
    """Return each sliding window's 128-bit hash, as two 64-bit halves, and its line range."""
    n_windows = F.greatest(F.size(lines) - (width - 1), F.lit(0))
    windows = F.arrays_zip(
        *(F.slice(lines, i + 1, n_windows).alias(f"line{i}") for i in range(width))
    )

    def hash_window(window: Column) -> Column:
        entries = [window[f"line{i}"] for i in range(width)]
        line_texts = [entry.line for entry in entries]
        return F.struct(
            F.xxhash64(F.lit(1), *line_texts).alias("high"),
            F.xxhash64(F.lit(2), *line_texts).alias("low"),
            entries[0].at.alias("start"),
            (entries[-1].at + 1).alias("end"),
        )

    return F.transform(windows, hash_window)
