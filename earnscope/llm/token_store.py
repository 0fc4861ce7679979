"""Stores a corpus as raw token ids, supporting sequential scans and constant-time key lookups.

A store is a directory containing:

- ``tokens/N.bin``: raw little-endian token ids, 16 bits wide if the vocabulary fits. Read in shard
  order, documents are sorted by ascending id, each followed by the end-of-document token.
- ``index/N.idx``: a minimal perfect hash table for one partition of the keys. It holds the key
  count, the pilots, then one entry per slot: the key's fingerprint, shard, offset and length.
- ``keys``: a Parquet table of the keys, which are not stored in the index itself.
- ``manifest``: a single Parquet row with the token dtype and shard sizes, written last.

A key is a ``doc_id`` plus a ``copy`` number, which is 0 unless the id is duplicated.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from earnscope.llm.encoding import Encoder, worker_encoder
from earnscope.llm.files import create_file, open_file, read_at
from earnscope.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from earnscope.llm.rows import BATCH_BYTES, id_col, chunk_rows, map_rows, utf8_bytes
from earnscope.runtime import create_local_df
from earnscope.workspace import (
    join_path,
    exists,
    clean_up_shuffle_files,
    release,
    scratch_table,
)

KEYS_PER_INDEX = 500_000
# Length of the text prefix added to the range partitioning key to split skewed ids across shards.
CUT_BYTES = 64

_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("length", "<u4")]
)
_HEADER_BYTES = 8
_RECORD_SCHEMA = "doc_id bigint, copy int, shard int, offset bigint, length bigint"
_MANIFEST_SCHEMA = (
    "dtype string, end_id int, shard_tokens array<bigint>, index_keys array<bigint>"
)


@dataclass(frozen=True)
class TokenStore:
    """Picklable reader for a completed store. :meth:`get` does not require a Spark session."""

    folder: str
    dtype: str
    end_id: int
    shard_tokens: list[int]
    index_keys: list[int]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open the store written to ``folder`` by :func:`write_token_store`."""
        return cls(folder, *spark.read.parquet(join_path(folder, "manifest")).first())

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.schema("doc_id bigint, copy int").parquet(
            join_path(self.folder, "keys")
        )

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray:
        """Return a document's token ids using three small reads; raise ``KeyError`` if missing."""
        partition = (zlib.crc32(_encode_doc_id(doc_id)) + copy) % len(self.index_keys)
        if n_keys := self.index_keys[partition]:
            path, (hashes, fingerprints) = _index_path(
                self.folder, partition
            ), _hash_keys([(doc_id, copy)])
            pilot = _read_array(
                path, PILOT_DTYPE, compute_buckets(hashes, n_keys)[0], 1, _HEADER_BYTES
            )
            slot = compute_slots(hashes, pilot, n_keys)[0]
            stored_fingerprint, offset, shard, length = _read_array(
                path, _ENTRY_DTYPE, slot, 1, _entries_offset(n_keys)
            ).item()
            if stored_fingerprint == fingerprints[0]:
                return _read_array(
                    _shard_path(self.folder, shard),
                    np.dtype(self.dtype),
                    offset,
                    length,
                )
        raise KeyError((doc_id, copy))

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up (``doc_id``, ``copy``) keys in bulk and read their token ids.

        Returns the key columns plus ``start`` (the document's global token offset), ``n_tokens``
        and ``ids`` (packed as little-endian 32-bit integers). Missing keys are omitted.
        """
        lookup_keys = keys.select(
            _index_partition(len(self.index_keys)), "doc_id", "copy"
        )
        sorted_keys = lookup_keys.repartitionByRange(
            *lookup_keys.columns
        ).sortWithinPartitions("part")
        # Partition by contiguous blocks of each shard so that tasks read sequentially.
        block_id = F.expr(f"offset div {BATCH_BYTES}")
        n_tasks = math.ceil(sum(self.shard_tokens) / BATCH_BYTES) or 1
        locations = map_rows(sorted_keys, self._locate, _RECORD_SCHEMA).repartition(
            n_tasks, "shard", block_id
        )
        schema = "doc_id bigint, copy int, start bigint, n_tokens bigint, ids binary"
        return map_rows(
            locations.sortWithinPartitions("shard", "offset"), self._load, schema
        )

    def checksums(self, spark: SparkSession) -> DataFrame:
        """Fetch every document, replacing ``ids`` with its CRC-32 checksum."""
        checksum = F.crc32("ids").alias("ids_crc32")
        return self.fetch(self.keys(spark)).select(
            "doc_id", "start", "n_tokens", checksum, "copy"
        )

    def _locate(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for partition, partition_rows in groupby(rows, itemgetter(0)):
            if not (n_keys := self.index_keys[partition]):
                continue
            path = _index_path(self.folder, partition)
            pilots = _read_array(
                path, PILOT_DTYPE, 0, bucket_count(n_keys), _HEADER_BYTES
            )
            entries = _read_array(
                path, _ENTRY_DTYPE, 0, n_keys, _entries_offset(n_keys)
            )
            for keys in chunk_rows(
                (row[1:] for row in partition_rows), (), BATCH_BYTES
            ):
                hashes, fingerprints = _hash_keys(keys)
                candidates = entries[
                    compute_slots(
                        hashes, pilots[compute_buckets(hashes, n_keys)], n_keys
                    )
                ]
                locations = candidates[["shard", "offset", "length"]].tolist()
                for i in np.flatnonzero(candidates["fingerprint"] == fingerprints):
                    yield *keys[i], *locations[i]

    def _load(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        shard_starts = list(accumulate(self.shard_tokens, initial=0))
        dtype = np.dtype(self.dtype)
        for shard, records in groupby(rows, itemgetter(2)):
            with open_file(_shard_path(self.folder, shard)) as file:
                for doc_id, copy, _, offset, length in records:
                    file.seek(offset * dtype.itemsize)
                    token_ids = np.frombuffer(
                        file.read(length * dtype.itemsize), dtype, length
                    )
                    yield doc_id, copy, shard_starts[
                        shard
                    ] + offset, length, token_ids.astype("<u4").tobytes()


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    keys_per_index: int = KEYS_PER_INDEX,
) -> TokenStore:
    """Tokenize every text and write a store to ``folder``, which must not already contain one.

    ``tokenizer_path`` is a ``tokenizer.json`` local to the driver. Each range partition becomes a
    shard, so Spark's shuffle settings determine the shard size. Rows with a skewed id, such as
    null, are spread across shards and index files like any others.

    A null or empty text is stored as just ``end_id``, and texts are never truncated. A null id is a
    valid key and sorts first. Rows with duplicate ids get ``copy`` numbers in ascending text order.
    Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    if exists(spark, join_path(folder, "keys")):
        raise FileExistsError(f"{folder} already holds a token store.")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    dtype = Encoder(tokenizer_json.value).dtype
    end_token_bytes = np.array([end_id], dtype).tobytes()

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        encoded = worker_encoder(tokenizer_json.value).encode_rows(
            chain([first_row], rows)
        )
        shard, offset = TaskContext.get().partitionId(), 0
        with create_file(_shard_path(folder, shard)) as file:
            for doc_id, doc_rows in groupby(encoded, itemgetter(0)):
                for copy, (_, token_bytes) in enumerate(doc_rows):
                    length = file.write(token_bytes + end_token_bytes) // dtype.itemsize
                    yield doc_id, copy, shard, offset, length
                    offset += length

    def write_index(records: pa.Table) -> pa.Table:
        partition = records["part"][0].as_py()
        hashes, fingerprints = _hash_keys(
            zip(records["doc_id"].to_pylist(), records["copy"].to_pylist())
        )
        pilots = find_pilots(hashes)
        entries = np.empty(len(hashes), _ENTRY_DTYPE)
        slots = compute_slots(
            hashes, pilots[compute_buckets(hashes, len(hashes))], len(hashes)
        )
        entries["fingerprint"][slots] = fingerprints
        for name in ("shard", "offset", "length"):
            entries[name][slots] = records[name].to_numpy()
        with create_file(_index_path(folder, partition)) as file:
            file.write(len(hashes).to_bytes(_HEADER_BYTES, "little"))
            file.write(pilots.tobytes() + entries.tobytes())
        return pa.table({"part": [partition], "keys": [len(hashes)]})

    texts = docs.select(id_col(key), utf8_bytes(text).alias("text"))
    partitioned_texts = texts.repartitionByRange(
        "doc_id", F.substring("text", 1, CUT_BYTES)
    )
    sorted_texts = partitioned_texts.sortWithinPartitions("doc_id", "text")
    shard_records = scratch_table(map_rows(sorted_texts, write_shard, _RECORD_SCHEMA))
    clean_up_shuffle_files(spark)
    shard_summaries = _collect_shard_summaries(shard_records)
    _renumber_copies_across_shards(shard_summaries, shard_records).write.parquet(
        join_path(folder, "keys")
    )
    release(shard_records)

    records = spark.read.schema(_RECORD_SCHEMA).parquet(join_path(folder, "keys"))
    token_counts = {summary.shard: summary.tokens for summary in shard_summaries}
    n_partitions = (
        math.ceil(sum(summary.rows for summary in shard_summaries) / keys_per_index)
        or 1
    )
    grouped_records = records.select("*", _index_partition(n_partitions)).groupBy(
        "part"
    )
    key_counts = dict(
        grouped_records.applyInArrow(write_index, "part bigint, keys bigint").collect()
    )
    manifest = (
        dtype.str,
        end_id,
        [
            token_counts.get(shard, 0)
            for shard in range(max(token_counts, default=-1) + 1)
        ],
        [key_counts.get(partition, 0) for partition in range(n_partitions)],
    )
    create_local_df(spark, [manifest], _MANIFEST_SCHEMA).write.parquet(
        join_path(folder, "manifest")
    )
    return TokenStore(folder, *manifest)


def _collect_shard_summaries(records: DataFrame) -> list[Row]:
    """Collect each shard's token count, row count and boundary keys, sorted by shard."""
    summaries = records.groupBy("shard").agg(
        F.sum("length").alias("tokens"),
        F.count("*").alias("rows"),
        F.min_by("doc_id", "offset").alias("first_id"),
        F.max_by("doc_id", "offset").alias("last_id"),
        F.max_by("copy", "offset").alias("last_copy"),
    )
    return sorted(summaries.collect())


def _renumber_copies_across_shards(
    shard_summaries: list[Row], records: DataFrame
) -> DataFrame:
    """Offset ``copy`` numbers so that they stay consecutive when an id spans multiple shards."""
    offset_rows, last_id, n_copies = [], None, 0
    for summary in shard_summaries:
        copy_offset = n_copies if summary.first_id == last_id else 0
        offset_rows.append((summary.shard, summary.first_id, copy_offset))
        last_id = summary.last_id
        n_copies = (
            summary.last_copy + 1 + (copy_offset if last_id == summary.first_id else 0)
        )
    offsets_df = create_local_df(
        records.sparkSession, offset_rows, "shard int, first_id bigint, earlier int"
    )
    global_copy = F.expr("copy + if(doc_id <=> first_id, earlier, 0)")
    joined = records.join(F.broadcast(offsets_df), "shard")
    return joined.withColumn("copy", global_copy).select(records.columns)


def _shard_path(folder: str, shard: int) -> str:
    return join_path(folder, "tokens", f"{shard:07d}.bin")


def _index_path(folder: str, partition: int) -> str:
    return join_path(folder, "index", f"{partition:07d}.idx")


def _entries_offset(n_keys: int) -> int:
    return _HEADER_BYTES + bucket_count(n_keys) * PILOT_DTYPE.itemsize


def _index_partition(n_partitions: int) -> Column:
    """Compute a key's index partition, using CRC-32 of the decimal id so any reader can match it."""
    return F.pmod(
        F.crc32(F.concat_ws("", "doc_id")) + F.col("copy"), F.lit(n_partitions)
    ).alias("part")


def _encode_doc_id(doc_id: int | None) -> bytes:
    return b"" if doc_id is None else b"%d" % doc_id


def _hash_keys(keys: Iterable[tuple]) -> np.ndarray:
    """Hash the keys into a two-row array: slot hashes, then fingerprints."""
    digests = b"".join(
        xxh3_128_digest(b"%b:%d" % (_encode_doc_id(doc_id), copy))
        for doc_id, copy in keys
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T


def _read_array(
    path: str, dtype: np.dtype, start_index: int, count: int, base_offset: int = 0
) -> np.ndarray:
    """Read ``count`` items starting at ``start_index`` from the array at byte ``base_offset``."""
    content = read_at(
        path, base_offset + int(start_index) * dtype.itemsize, count * dtype.itemsize
    )
    return np.frombuffer(content, dtype, count)
