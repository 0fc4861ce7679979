"""Tests for substring deduplication against a brute-force sliding-window count."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earnscope.llm.substrings import remove_indexed_repeats, remove_repeated_substrings
from earnscope.llm.suffix_index import SuffixIndex
from earnscope.llm.suffixes import find_anchors, find_repeated_offsets
from earnscope.workspace import shared_dir
from tests.llm.corpora import edge_case_rows, generate_text, table


def reference_substring_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed[i : i + length] = True
        n_spans = np.count_nonzero(np.diff(removed.astype(int), prepend=0) == 1)
        yield doc_id, len(text), removed.sum(), n_spans, np.frombuffer(text, np.uint8)[
            ~removed
        ].tobytes()


def count_results(df):
    rows = df.collect()
    return Counter(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in rows
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0" * 9, b"abcde", b"ab", b"\0"])).map(b"".join)
    )
)
def test_anchor_matching_finds_exactly_the_repeated_windows(texts):
    content = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    segments = find_anchors(content, offsets, 16, 8).T.tolist()
    windows = {
        (n, i): t[i : i + 16] for n, t in enumerate(texts) for i in range(len(t) - 15)
    }
    assert [(n, i) for n, _, start, end in segments for i in range(start, end)] == list(
        windows
    )
    if segments:
        before = [texts[n][start:anchor] for n, anchor, start, _ in segments]
        after = [texts[n][anchor : end + 15] for n, anchor, _, end in segments]
        runs = find_repeated_offsets(before, after, 16)
        actual = {
            (segments[i][0], segments[i][1] - d)
            for i, a, b in runs
            for d in range(a, b + 1)
        }
        counts = Counter(windows.values())
        assert actual == {
            position for position, window in windows.items() if counts[window] > 1
        }


def test_removes_repeats_of_at_least_400_bytes(spark):
    rows = [
        (
            3 * length + i,
            f"{generate_text(70, length + i / 2)}{i}{generate_text(200, str(length))[:length]}{i}",
        )
        for length in (399, 400, 401, 900)
        for i in (0, 1)
    ]
    passage = generate_text(80, "inside")
    rows += [
        (1, "a" * 400),
        (2, "b" * 401),
        (3, "xy " * 30_000),
        (4, f"é{passage}éè{passage}è"),
    ]
    rows += [*edge_case_rows(), (5, edge_case_rows()[4][1][65_300:66_200])]
    expected = Counter(reference_substring_dedup(rows, 400))
    assert count_results(remove_repeated_substrings(table(spark, rows))) == expected
    removed_bytes = {doc_id: count for doc_id, _, count, *_ in expected}
    assert [removed_bytes[doc_id] for doc_id in (1197, 1200, 1, 2)] == [0, 400, 0, 401]
    assert not list(Path(shared_dir(spark)).glob("suffix_index_*"))


def test_index_merges_levels_geometrically_and_resumes_after_reopening(spark, tmp_path):
    shared = generate_text(12, "shared")
    batches = [
        [(i, generate_text(500, i) + (shared if i in (0, 3, 4) else ""))]
        for i in range(5)
    ]
    index = SuffixIndex(spark, str(tmp_path), 40, 16)
    level_counts = []
    for batch_id, batch in enumerate(batches):
        if batch_id == 3:
            assert len(list((tmp_path / "levels").iterdir())) == 2
            index = SuffixIndex(spark, str(tmp_path), 40, 16)
        index.add(table(spark, batch))
        level_counts.append(len(index.levels))
    rows = sum(batches, [])
    assert level_counts == [1, 1, 2, 1, 2] and not spark.catalog.listTables(
        pattern="suffixes*"
    )
    assert count_results(remove_indexed_repeats(table(spark, rows), index)) == Counter(
        reference_substring_dedup(rows, 40)
    )
    with pytest.raises(ValueError, match="has length 40"):
        SuffixIndex(spark, str(tmp_path))


def test_splitting_skewed_groups_preserves_results(spark, tmp_path, many_tasks):
    rng = random.Random(1)
    passages = [generate_text(20, length)[:length] for length in (20, 37, 39, 60)]
    rows = [
        (i, "".join("".join(rng.choices("ab", k=25)) + passage for passage in passages))
        for i in range(120)
    ]
    docs = table(spark, rows)
    index = SuffixIndex(spark, str(tmp_path), 40, 16)
    index.add(docs)
    assert count_results(
        remove_indexed_repeats(docs, index, pieces_at_once=6)
    ) == Counter(reference_substring_dedup(rows, 40))


@pytest.mark.parametrize("pieces_at_once", [3, 20_000])
def test_repeats_below_min_length_are_reported_but_not_removed(
    spark, tmp_path, pieces_at_once
):
    rng = random.Random(2)
    passages = [generate_text(30, n)[:n] for n in (22, 24, 39, 40, 41, 70)]
    parts = [*passages, *"abcdefgh", "x" * 30]
    rows = [
        (i, "".join(rng.choices(parts, k=i % 7)) + generate_text(i % 3, i))
        for i in range(150)
    ]
    docs = table(spark, rows)
    index = SuffixIndex(spark, str(tmp_path), 24, 12)
    index.add(docs)
    deduped = remove_indexed_repeats(
        docs, index, pieces_at_once=pieces_at_once, min_length=40
    )
    assert count_results(deduped) == Counter(reference_substring_dedup(rows, 40))
    span_lengths = {
        row.doc_id: [len(span.bytes) for span in row.repeats]
        for row in deduped.collect()
    }
    for doc_id, _, n_covered, n_spans, _ in reference_substring_dedup(rows, 24):
        assert (sum(span_lengths[doc_id]), len(span_lengths[doc_id])) == (
            n_covered,
            n_spans,
        )
