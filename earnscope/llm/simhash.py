"""Groups near-duplicate documents by the SimHash of their word shingles (Charikar, 2002)."""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from earnscope.llm.components import connected_components
from earnscope.llm.gray_index import BLOCK_SIZE, link_similar_fingerprints
from earnscope.llm.rows import (
    id_col,
    map_rows,
    quoted_col,
    split_text,
    unique_column_name,
    utf8_bytes,
)
from earnscope.llm.skew import salted_join
from earnscope.workspace import keeps_only_result, scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the text's SimHash as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is treated
    as a single shingle, and a text with no words has fingerprint zero.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        n_shingles += len(hashes)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``; ``component_id`` is the smallest id in the connected component. Fingerprints
    are deduplicated before indexing, so exact duplicates cost no more than a single document. The
    texts are read once and never shuffled.

    Null, empty and blank texts have fingerprint zero and are linked like any other; long texts are
    not truncated. Duplicate rows are preserved. A row with a null id creates no links: it gets the
    component of a row with the same fingerprint and a non-null id, or null if there is none. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and a distance cannot be negative.")

    def compute_fingerprints(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, fingerprint(content, shingle_words)) for doc_id, content in rows
        )

    texts = docs.select(id_col(key), utf8_bytes(text))
    fingerprints = scratch_table(
        map_rows(texts, compute_fingerprints, "doc_id bigint, fingerprint bigint")
    )
    vertices = scratch_table(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    components = connected_components(
        link_similar_fingerprints(vertices, max_distance, block_size)
    )
    component_lookup = vertices.join(
        components.toDF("id", "component_id"), "id", "left"
    ).select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    clustered = salted_join(fingerprints, component_lookup, ["fingerprint"], ["doc_id"])
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Ties on that id are broken by ascending text. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, key, text, shingle_words, max_distance)
    temp_col = unique_column_name(docs, "leader")
    canonical_ids = groups.filter("doc_id = component_id").select(
        F.col("doc_id").alias(temp_col)
    )
    dedup_window = Window.partitionBy(quoted_col(key)).orderBy(quoted_col(text))
    return (
        docs.join(canonical_ids, quoted_col(key) == F.col(temp_col), "left_semi")
        .withColumn(temp_col, F.row_number().over(dedup_window))
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
        .union(docs.filter(quoted_col(key).isNull()))
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles one text chunk at a time to keep memory usage bounded."""
    words, is_short = [], True
    for chunk in split_text(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        is_short &= len(words) < shingle_words
        yield map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_words))),
        )
    if words and is_short:
        yield [b" ".join(words)]
