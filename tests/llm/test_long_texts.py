"""Tests that chunked processing of long texts bounds memory usage without changing results."""

import tracemalloc

import numpy as np
import pytest

from earnscope.llm.language import BUCKET_BITS, LanguageModel, codewords
from earnscope.llm.passages import PassageFinder, MatchConfig
from earnscope.llm.simhash import fingerprint
from tests.llm.corpora import generate_text

ITEM = generate_text(30, "item")
FINDER = PassageFinder([(1, ITEM.encode()), (2, b"short item")], MatchConfig())
CLASSIFIERS = np.random.default_rng(0).normal(size=(2**BUCKET_BITS, 7))
MODEL = LanguageModel(tuple("abcd"), codewords(4), CLASSIFIERS, np.ones((4, 7)))
TEXT_PROCESSORS = {
    "fingerprint": fingerprint,
    "language": MODEL.guess,
    "passages": lambda text: list(FINDER.find(text)),
}


@pytest.mark.parametrize("name", TEXT_PROCESSORS)
@pytest.mark.parametrize("piece_bytes", [1, 70, 400])
def test_results_are_independent_of_chunk_size(monkeypatch, name, piece_bytes):
    long_text = f"{generate_text(150, 1)} É\n\n{ITEM.replace(' ', ' ... ')} 語語 {generate_text(80, 2)} {ITEM}"
    texts = [
        text.encode()
        for text in ("", " ", "Short   item ", "a b c", ITEM[:-12], long_text)
    ]
    expected = list(map(TEXT_PROCESSORS[name], texts))
    for module in ("rows", "language"):
        monkeypatch.setattr(f"earnscope.llm.{module}.PIECE_BYTES", piece_bytes)
    assert list(map(TEXT_PROCESSORS[name], texts)) == expected


@pytest.mark.parametrize(
    ("name", "copies"), [("fingerprint", 0), ("language", 2), ("passages", 0)]
)
def test_peak_memory_for_50_mb_text_is_under_32_mb_excluding_copies(name, copies):
    # Long words keep the test fast; memory usage depends on the chunk size in bytes.
    line = " ".join(word * 20 for word in generate_text(1_000, 3).split()).encode()
    text = (line + b"\n") * (50_000_000 // len(line))
    tracemalloc.start()
    try:
        TEXT_PROCESSORS[name](text)
        assert tracemalloc.get_traced_memory()[1] < copies * len(text) + 32 * 2**20
    finally:
        tracemalloc.stop()
