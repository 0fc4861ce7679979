"""Tests for SimHash near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from earnscope.llm.gray_index import (
    find_pairs_within_distance,
    gray_rank,
    link_similar_fingerprints,
)
from earnscope.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from earnscope.runtime import create_local_df
from tests.llm.corpora import reference_components, edge_case_rows, generate_text, table


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def clustered_fingerprints(count):
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1]
    while len(set(fingerprints)) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize(
    "text", ["", "One", "two Words", "A b\tc\x0bd", "É é x y z", "a " * 9]
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes = spark.range(256).select(F.shiftleft("id", 56).alias("code"))
    ordered = (
        np.array(codes.orderBy(gray_rank(F.col("code"))).collect())
        .ravel()
        .view(np.uint64)
    )
    assert ordered[0] == 0 and set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_pruning_keeps_all_pairs_within_hamming_distance(distance):
    left = clustered_fingerprints(1_500)
    right = left[::7]
    actual = [
        pair
        for a, b in find_pairs_within_distance(left, right, distance)
        for pair in zip(a, b)
    ]
    expected = np.nonzero(np.bitwise_count(left[:, None] ^ right) <= distance)
    assert sorted(actual) == list(zip(*expected))


def test_cross_block_edges_match_brute_force_components(spark, many_tasks):
    fingerprints = clustered_fingerprints(600)
    rows = enumerate(fingerprints.view(np.int64).tolist())
    edges = link_similar_fingerprints(
        create_local_df(spark, rows, "id long, fingerprint long"), 2, 2
    )
    pairs = list(
        zip(*np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2))
    )
    assert reference_components(range(600), edges.collect()) == reference_components(
        range(600), pairs
    )


def test_groups_match_brute_force_on_edge_case_rows(spark):
    near_dups = [
        (i, generate_text(900, i % 4) + f" {generate_text(i % 11, i)}")
        for i in range(60)
    ]
    rows = [
        *near_dups,
        *edge_case_rows(),
        (70, near_dups[5][1].upper()),
        (None, near_dups[7][1]),
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    nodes = [row for row in fingerprints if row[0] is not None]
    edges = [
        (a, b) for a, b in combinations(nodes, 2) if (a[1] ^ b[1]).bit_count() <= 2
    ]
    component_ids = {
        row[1]: root[0] for row, root in reference_components(nodes, edges).items()
    }
    actual = near_duplicate_groups(table(spark, rows), block_size=8).collect()
    assert Counter(
        (doc_id, bits % 2**64, root) for doc_id, bits, root in actual
    ) == Counter(
        (doc_id, bits, component_ids.get(bits)) for doc_id, bits in fingerprints
    )
    assert any(a[1] != b[1] for a, b in edges)


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text = generate_text(200, 1)
    docs = table(
        spark, [(2, text), (1, text), (1, text), (3, None), (4, ""), (None, text)]
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert Counter(row.doc_id for row in deduped.collect()) == {1: 1, 3: 1, None: 1}
