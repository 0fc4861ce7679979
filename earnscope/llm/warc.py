"""Write web pages to WARC files with payload deduplication, and read them back."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnscope.llm.files import create_file
from earnscope.llm.rows import id_col, map_rows, row_hash, utf8_bytes
from earnscope.llm.skew import salted_join
from earnscope.llm.warc_reader import RANGE_BYTES, read_warc
from earnscope.llm.warc_records import format_record, sha1_digest
from earnscope.workspace import (
    join_path,
    clean_up_shuffle_files,
    release,
    scratch_table,
)

GZIP_LEVEL = 3

# The WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_WARCINFO = b"software: earnscope\r\nformat: WARC File Format 1.1\r\n"
# Reserved URI characters, plus "%" to avoid double encoding.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


def write_warc(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    gzip_level: int | None = GZIP_LEVEL,
    captured: datetime | None = None,
) -> None:
    """Write one WARC record per row to ``folder``, which must not hold a previous run's output.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record and its duplicates as revisit records. Each task writes one file,
    uncompressed if ``gzip_level`` is ``None``, and the ``_files`` table is the manifest. Records
    are timestamped with ``captured``, which defaults to the current time.

    Null payloads are treated as empty, and long payloads are not truncated. A null or empty URL
    becomes ``about:blank``, and characters not allowed in a URI are percent-encoded. Null ids sort
    last. Rows that match on all three columns each get their own record, all of the same type.
    Other columns are ignored. Empty input produces no page records.
    """
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        row_hash(key, url, html).alias("tag"),
        id_col(key, "page_id"),
        utf8_bytes(url).alias("url"),
        utf8_bytes(html).alias("payload"),
    )
    # Deduplicate on SHA-256. SHA-1 has known collisions, so it is only used in the WARC header.
    digests = scratch_table(
        rows.filter(F.length("payload") >= min_revisit_bytes).select(
            "tag", "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    sort_key = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "tag")
    originals = (
        digests.groupBy("digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    revisits = (
        salted_join(digests, originals, ["digest"], ["tag"], "inner")
        .filter("tag != original.tag")
        .selectExpr(
            "tag", "original.tag as original_tag", "original.page_id as original_id"
        )
        .distinct()
    )

    def write_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        suffix = ".warc" if gzip_level is None else ".warc.gz"
        name = f"pages-{TaskContext.get().partitionId():07d}{suffix}"
        count = 0
        with create_file(join_path(folder, name)) as file:
            file.write(
                format_record(
                    _build_warcinfo_fields(folder, name, date), _WARCINFO, gzip_level
                )
            )
            for count, (fields, block) in enumerate(
                _build_page_records(records, date), 1
            ):
                file.write(format_record(fields, block, gzip_level))
        yield name, count

    sorted_rows = (
        rows.join(revisits, "tag", "left")
        .repartition("tag")
        .sortWithinPartitions("tag")
    )
    manifest = map_rows(sorted_rows, write_partition, "file string, pages bigint")
    manifest.write.parquet(join_path(folder, "_files"))
    release(digests)
    clean_up_shuffle_files(pages.sparkSession)


def read_pages(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the pages from archives written by :func:`write_warc`.

    Returns ``page_id``, ``url``, ``payload``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``. A revisit record has a null payload, but carries the size and
    digest of the original payload and the page id of the response it refers to.
    """
    fields = F.col("fields")
    content_length = F.regexp_extract(
        "http_headers", r"(?im)^content-length: *(\d+)", 1
    )
    records = read_warc(spark, folder, range_bytes)
    return records.filter(F.col("record_type").isin("response", "revisit")).select(
        fields["page-id"].try_cast("bigint").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        "payload",
        F.coalesce(F.length("payload"), content_length.try_cast("bigint")).alias(
            "payload_bytes"
        ),
        "payload_digest",
        "record_type",
        fields["refers-to-page-id"].try_cast("bigint").alias("refers_to"),
    )


def _build_warcinfo_fields(folder: str, name: str, date: str) -> dict[str, object]:
    return {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(join_path(folder, name), date),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }


def _build_page_records(
    rows: Iterator[tuple], date: str
) -> Iterator[tuple[dict[str, object], bytes]]:
    """Yield each row's header fields and block. Duplicates must be adjacent to get unique ids."""
    for tag, group in groupby(rows, itemgetter(0)):
        for occurrence, (
            _,
            page_id,
            url,
            payload,
            original_tag,
            original_id,
        ) in enumerate(group):
            fields = {
                "WARC-Type": "revisit" if original_tag else "response",
                "WARC-Record-ID": _record_id(tag.hex(), date, occurrence),
                "WARC-Date": date,
                "WARC-Target-URI": quote(url, _URI_SAFE_CHARS) or "about:blank",
                "WARC-Payload-Digest": f"sha1:{sha1_digest(payload)}",
                "Content-Type": "application/http; msgtype=response",
                "Page-ID": page_id,
            }
            if original_tag:
                fields["WARC-Profile"] = _REVISIT_PROFILE
                fields["WARC-Refers-To"] = _record_id(original_tag.hex(), date)
                fields["Refers-To-Page-ID"] = original_id
            yield fields, _HTTP_HEADER_TEMPLATE % len(payload) + (
                b"" if original_tag else payload
            )


def _record_id(name: str, date: str, occurrence: int = 0) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{name}/{occurrence}').urn}>"
