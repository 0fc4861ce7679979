"""Synthetic test corpora and brute-force reference implementations."""

import random

from earnscope.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "tag",
    "size",
    "spans",
    "group",
    "leader",
    "copies",
    "guess",
    "place",
    "_salt",
)


def generate_text(n_words, seed, syllables="ka lo mi tu ren vas od il esh bur an qui"):
    """Generate random pseudo-words; texts with different seeds share no long passage."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows():
    """Return null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, "é語🙂\x00 x"),
        (9005, generate_text(70_000, "long")),
        (9006, generate_text(90, "twice")),
        (9006, generate_text(90, "twice")),
        (9007, generate_text(90, "one id")),
        (9007, generate_text(90, "two texts")),
        (None, generate_text(90, "no id")),
        (None, None),
        (-(2**63), generate_text(20, "least")),
    ]


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.selectExpr("*", *(f"'extra' as `{name}`" for name in CONFLICTING_COLUMNS))


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
