"""Tests that line deduplication matches a sequential single-pass reference."""

import random
from collections import Counter

from earnscope.llm.lines import remove_repeated_lines
from tests.llm.corpora import edge_case_rows, table


def reference_line_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [(i, line.strip()) for i, line in enumerate(lines) if line.strip()]
        for window in zip(non_blank, non_blank[1:], non_blank[2:]):
            indices, content = zip(*window)
            if content in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [
        (2, "x\na\n b\r\n\nc\nd\ny"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb"),
        (4, "p\nq\nr\np\nq\nr"),
    ]
    assert sorted(remove_repeated_lines(table(spark, rows)).collect()) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny", 7, 5, [(1, 6)]),
        (3, "a\nb", 2, 0, []),
        (4, "p\nq\nr", 6, 3, [(3, 6)]),
    ]


def test_random_lines_match_sequential_reference(spark, many_tasks):
    rng = random.Random(1)
    lines = ["", " ", "é", " é", *"abcdefghijk"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(30)))) for i in range(300)]
    rows.append((300, "\n".join(str(i % 40_000) for i in range(60_000))))
    result_df = remove_repeated_lines(table(spark, rows)).select(
        "doc_id", "text", "n_removed"
    )
    assert sorted(result_df.collect()) == list(reference_line_dedup(rows))


def test_preserves_text_of_edge_case_rows(spark):
    rows = [*edge_case_rows(), (None, "a\nb\nc"), (2, "d\ne\nf"), (2, "d\ne\nf")]
    actual = remove_repeated_lines(table(spark, [*rows, (1, "a\nb\nc")])).collect()
    assert Counter(row[:2] for row in actual) == Counter([*rows, (1, "")])
    assert {row.n_lines for row in actual if row.doc_id in (9001, 9002)} == {0}
