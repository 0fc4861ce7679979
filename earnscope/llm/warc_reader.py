"""Read WARC archives in parallel byte ranges, ignoring records embedded in payloads.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore links every candidate offset in its range to the offset of the next record, and only
the chain starting at offset 0 is valid. That chain is resolved by pointer jumping: first within
each range, which maps every candidate to its exit offset, and then across ranges, using self-joins
that double the jump distance on each iteration.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnscope.llm.files import open_file
from earnscope.llm.rows import map_rows
from earnscope.llm.warc_records import (
    CRLF_CRLF,
    WarcRecord,
    detect_magic_bytes,
    read_record,
    sha1_digest,
    find_next_record_offset,
)
from earnscope.workspace import keeps_only_result, release, scratch_table

RANGE_BYTES = 16 * 2**20

RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, fields map<string,string>,"
    " http_headers string, payload binary, payload_digest string"
)

_OFFSET_LINK_SCHEMA = "file string, offset bigint, target bigint"


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, strict: bool = True
) -> DataFrame:
    """Read all records from ``.warc`` and ``.warc.gz`` files at ``path`` (file, directory or glob).

    ``fields`` holds the WARC header fields, keyed by lowercase name. ``payload`` is the content
    block without its ``http_headers``, and ``payload_digest`` is computed from it. Revisit records
    have no payload, so their digest comes from the header. Gzip files must contain one record per
    member. Empty files yield no records.

    A corrupt record raises an error. If ``strict`` is false, a single ``damaged`` row is emitted at
    that offset instead. The rest of the file is skipped, because later records cannot be
    distinguished from payload content.
    """
    listing = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = scratch_table(
        listing.select(F.col("path").alias("file"), "length").filter("length > 0")
    )
    range_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    total_bytes, max_ranges = files.agg(
        F.sum("length"), F.max(F.size(range_starts))
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_bytes or 0) // range_bytes
    )

    def repartition_offsets(offsets: DataFrame) -> DataFrame:
        return offsets.select("file", "length", "offset").repartition(num_partitions)

    ranges = repartition_offsets(files.withColumn("offset", F.explode(range_starts)))
    exits = scratch_table(
        map_rows(ranges, partial(_find_range_exits, range_bytes), _OFFSET_LINK_SCHEMA)
    )
    entries = _find_reachable_offsets(
        files.selectExpr("file", "0L as offset"), exits, max_ranges or 0
    )
    release(exits)
    valid_offsets = repartition_offsets(
        entries.join(files, "file").filter("offset < length")
    )
    return map_rows(
        valid_offsets, partial(_read_range_records, range_bytes, strict), RECORD_SCHEMA
    )


def _find_range_exits(range_bytes: int, ranges: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each candidate offset with its exit: the first offset on its chain past the range."""
    for path, size, start in ranges:
        with open_file(path) as file:
            magic = detect_magic_bytes(file)
            file.seek(start)
            content = file.read(min(range_bytes + len(magic) - 1, size - start))
            candidates = (
                start + match.start()
                for match in re.finditer(re.escape(magic), content)
            )
            links = [
                (pos, end)
                for pos in candidates
                if (end := find_next_record_offset(file, pos, size, magic))
            ]
        offsets, targets = np.array(links, np.int64).reshape(-1, 2).T
        while (is_candidate := np.isin(targets, offsets)).any():
            targets[is_candidate] = targets[
                np.searchsorted(offsets, targets[is_candidate])
            ]
        # A chain that breaks within the range has no exit; _read_range_records reports the error.
        has_exit = targets >= start + range_bytes
        for offset, target in zip(
            offsets[has_exit].tolist(), targets[has_exit].tolist()
        ):
            yield path, offset, target


@keeps_only_result
def _find_reachable_offsets(
    origins: DataFrame, exits: DataFrame, most_ranges: int
) -> DataFrame:
    """Return ``origins`` and all offsets reachable from them, at most one per byte range."""
    join_keys = ["file", "offset"]
    entry_candidates = origins.union(exits.select("file", "target")).distinct()
    reachable = origins
    edges = exits.join(entry_candidates, join_keys, "left_semi")
    for _ in range(max(0, most_ranges - 1).bit_length()):
        stored_edges = scratch_table(edges)
        new_offsets = reachable.join(stored_edges, join_keys).select("file", "target")
        reachable = scratch_table(reachable.union(new_offsets))
        next_edges = stored_edges.toDF("file", "target", "onward")
        edges = stored_edges.join(next_edges, ["file", "target"]).selectExpr(
            *join_keys, "onward as target"
        )
    return reachable


def _read_range_records(
    range_bytes: int, strict: bool, entries: Iterator[tuple]
) -> Iterator[tuple]:
    for path, size, offset in entries:
        range_end = min(size, (offset // range_bytes + 1) * range_bytes)
        with open_file(path) as file:
            magic = detect_magic_bytes(file)
            while offset < range_end and (
                record := read_record(file, offset, size, magic)
            ):
                yield path, offset, *_record_to_row(record)
                offset = record.end
        if offset < range_end:
            if strict:
                raise ValueError(f"{path} has no whole WARC record at offset {offset}.")
            yield path, offset, "damaged", None, None, None, None


def _record_to_row(record: WarcRecord) -> tuple:
    fields = record.fields
    headers = None
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = payload.partition(CRLF_CRLF)
        headers = raw_headers.decode("latin-1")
    if fields.get("warc-type") == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        return "revisit", fields, headers, None, digest
    return fields.get("warc-type"), fields, headers, payload, sha1_digest(payload)
