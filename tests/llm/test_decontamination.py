"""Tests for detecting benchmark contamination without flagging clean documents."""

from collections import Counter

import numpy as np
import pytest

from earnscope.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from earnscope.llm.hamming import HammingIndex
from earnscope.llm.passages import (
    PassageFinder,
    MatchConfig,
    weighted_jaccard_similarity,
)
from tests.llm.corpora import edge_case_rows, generate_text, table

ITEMS = [(i, generate_text(14 + 3 * i, f"item {i}")) for i in range(25)]
BENCHMARK_SCHEMA = "item_id bigint, text string"


def make_finder(**config):
    return PassageFinder(
        [(i, text.encode()) for i, text in ITEMS], MatchConfig(**config)
    )


def edited_items():
    for item_id, text in ITEMS:
        words = text.split()
        for pos in range(0, len(words), 6):
            edited = [*words[:pos], "changed", *words[pos + 1 :]]
            yield item_id, words, [
                *generate_text(pos, pos).split(),
                *edited,
                *generate_text(9, str(pos)).split(),
            ]


def best_similarity(item_words, doc_words):
    windows = (
        doc_words[i : i + len(item_words)]
        for i in range(max(1, len(doc_words) - len(item_words) + 1))
    )
    return max(weighted_jaccard_similarity(window, item_words, 5) for window in windows)


def test_similarity_weights_shingles_by_length_and_frequency():
    assert weighted_jaccard_similarity(
        ["a", "bb", "a", "bb"], ["a", "bb", "cccc"], 2
    ) == 3 / (6 + 3 + 6)


@pytest.mark.parametrize("radius", [0, 7, 15, 24])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=500, dtype=np.uint64)
    classes = np.arange(500) % 3
    bit_flips = rng.permuted(np.arange(64) < rng.integers(26, size=(500, 1)), axis=1)
    queries = fingerprints ^ np.packbits(bit_flips, axis=1).view(np.uint64).ravel()
    batches = HammingIndex(fingerprints, classes, radius).search(queries, classes)
    is_match = (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius) & (
        classes[:, None] == classes
    )
    assert [pair for batch in batches for pair in zip(*batch)] == list(
        zip(*np.nonzero(is_match))
    )


def test_edited_passages_match_brute_force_search():
    strict_config = {"shingle_words": 5, "min_similarity": 0.8}
    exhaustive_finder = make_finder(radius=64, **strict_config)
    finder = make_finder(**strict_config)
    hits = []
    for item_id, item_words, doc_words in edited_items():
        text, similarity = " ".join(doc_words).encode(), best_similarity(
            item_words, doc_words
        )
        expected = [(item_id, similarity)] if similarity >= 0.8 else []
        assert [
            (match.item_id, match.similarity) for match in exhaustive_finder.find(text)
        ] == expected
        hits += [any(finder.find(text))] * len(expected)
    assert len(hits) > 100 and np.mean(hits) >= 0.97


@pytest.mark.parametrize(
    ("added", "removed"), [(["changed"], 1), (["added"], 0), ([], 1)]
)
def test_recall_is_at_least_90_percent_for_single_word_edits(added, removed):
    finder, hits = make_finder(), []
    for item_id, text in ITEMS:
        words = text.split()
        for pos in range(0, len(words), len(words) // 8):
            edited = [
                generate_text(9, pos),
                *words[:pos],
                *added,
                *words[pos + removed :],
                generate_text(9, str(pos)),
            ]
            matches = finder.find(" ".join(edited).encode())
            hits.append([match.item_id for match in matches] == [item_id])
    assert np.mean(hits) >= 0.9
    assert not any(finder.find(generate_text(20_000, "clean").encode()))


def test_finds_items_in_scripts_without_spaces():
    # Synthetic questions in Chinese and Japanese.
    items = [
        "一列火车每小时行驶60公里，三小时能走多远？",
        "次の文の空欄に入る言葉を選びなさい",
    ]
    finder = PassageFinder(enumerate(map(str.encode, items)), MatchConfig())
    assert list(finder.find(f"老师今天问我们{items[0]}大家都答对了".encode())) == [
        (0, 7, 19, 1.0)
    ]
    assert list(finder.find(f"問題は{items[1]}でした".encode())) == [(1, 3, 17, 1.0)]
    assert not any(finder.find("老师今天坐一列火车去了北京，三小时就到了".encode()))


def test_short_item_must_cover_at_least_half_of_text():
    finder = PassageFinder([(1, b"the"), (2, b"Who won the cup?")], MatchConfig())
    texts = [
        b"The.",
        b"over the hill",
        b"So who won the cup this year?",
        b"who won the cup " * 3,
    ]
    assert [[match.item_id for match in finder.find(text)] for text in texts] == [
        [1],
        [],
        [2],
        [],
    ]


def test_ties_resolve_to_earliest_passage():
    text = (
        f"{generate_text(5, 1)} {ITEMS[2][1]} {generate_text(9_000, 2)} {ITEMS[2][1]}"
    )
    assert list(make_finder().find(text.encode())) == [(2, 5, 20, 1.0)]


def test_finds_truncated_items_and_passages_at_any_offset():
    finder = make_finder()
    words = generate_text(17_000, "around").split()
    assert [
        match.item_id for match in finder.find(ITEMS[20][1].rsplit(" ", 3)[0].encode())
    ] == [20]
    for pos in (0, 8_150, 8_191, 8_192, 17_000):
        text = " ".join([*words[:pos], ITEMS[24][1], *words[pos:]]).encode()
        assert list(finder.find(text)) == [(24, pos, 86, 1.0)]


@pytest.mark.parametrize("block_bytes", [5_000, 2**24])
def test_reports_and_drops_contaminated_documents_for_any_block_size(
    spark, block_bytes
):
    contaminated_rows = [
        (
            1,
            f"{generate_text(50, 1)}\n“{ITEMS[0][1].upper().replace(' ', ', ')}”!! {ITEMS[24][1]}",
        ),
        (None, ITEMS[3][1]),
        (9007, "it asks: Große Frage?"),
    ]
    clean_rows = [*edge_case_rows(), (2, ITEMS[20][1][:200])]
    docs_df = table(spark, contaminated_rows + clean_rows)
    items = [
        *ITEMS,
        ITEMS[3],
        (30, None),
        (31, "?"),
        (32, "GROSSE FRAGE"),
        (None, ITEMS[0][1]),
    ]
    leaks_df = find_leaks(
        docs_df, table(spark, items, BENCHMARK_SCHEMA), block_bytes=block_bytes
    )
    report = build_contamination_report(docs_df, leaks_df).collect()
    assert len(report) == len(contaminated_rows + clean_rows)
    assert {r.doc_id: r.item_ids for r in report if r.contaminated} == {
        1: [0, 24],
        None: [3],
        9007: [32],
    }
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(clean_rows)
