"""Tests that the token store matches the tokenizer's output and supports lookup by key."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earnscope.llm import encoding
from earnscope.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from earnscope.llm.settings import get_tokenizer_path
from earnscope.llm.token_store import TokenStore, write_token_store
from earnscope.runtime import create_local_df
from tests.llm.corpora import edge_case_rows, generate_text, table

TEXT_FRAGMENTS = [
    "the",
    "Größe",
    "İΣ",
    "é",
    "'s",
    ".",
    "?!",
    "7",
    "<|endoftext|>",
    *" \n\x0b\x1c\xa0",
]
# Uppercase text whose token IDs change if lowercased too early, and words near the max key length.
TEXT_FRAGMENTS += ["The", "J\u030c", "<|Endoftext|>", "'S", ",", "÷", "ab" * 11]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    tokenizer_json = (
        Path(get_tokenizer_path()).with_name(request.param).read_text("utf-8")
    )
    encoder = encoding.Encoder(tokenizer_json)
    assert encoder.by_words == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS)
        | st.characters(max_codepoint=255)
        | st.text(max_size=2)
    )
)
def test_word_cache_preserves_token_ids(vocabulary, fragments):
    (encoder, tokenizer), text = vocabulary, "".join(fragments)
    texts = [text, *fragments]
    for sample, packed in zip(
        texts, encoder.encode([t.encode() for t in texts]), strict=True
    ):
        ids = np.frombuffer(packed, encoder.dtype)
        assert ids.tolist() == tokenizer.encode(sample, add_special_tokens=False).ids


def test_cache_eviction_preserves_token_ids(vocabulary, monkeypatch):
    (_, tokenizer), text = vocabulary, generate_text(2_000, 1).replace("a ", "a. ")
    monkeypatch.setattr(encoding, "CACHED_WORDS", 40)
    monkeypatch.setattr(encoding, "BYTES_AT_ONCE", 300)
    ids = np.frombuffer(
        encoding.Encoder(tokenizer.to_str()).encode([text.encode()])[0], "<u2"
    )
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("count", [1, 2, 3, 10, 50_000])
def test_hash_is_minimal_and_perfect(count):
    hashes = np.random.default_rng(count).integers(2**64, size=count, dtype=np.uint64)
    slots = compute_slots(
        hashes, find_pilots(hashes)[compute_buckets(hashes, count)], count
    )
    assert sorted(slots) == list(range(count))


def test_token_store_round_trip(spark, tmp_path, many_tasks):
    rows = [(7 * i, generate_text(i % 40, i)) for i in range(300)] + edge_case_rows()
    store_dir = tmp_path / "a store"
    write_token_store(
        table(spark, rows),
        f"file:{store_dir}",
        get_tokenizer_path(),
        1,
        keys_per_index=64,
    )
    store = TokenStore.open(spark, str(store_dir))
    tokenizer = Tokenizer.from_file(get_tokenizer_path())

    stream, expected, copies = [], [], Counter()
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert store.get(doc_id, copies[doc_id]).tolist() == ids
        checksum = zlib.crc32(np.array(ids, "<u4"))
        expected.append((doc_id, len(stream), len(ids), checksum, copies[doc_id]))
        stream += ids
        copies[doc_id] += 1
    shards = sorted(store_dir.glob("tokens/*.bin"))
    assert len(shards) > 1 and len(store.index_keys) > 1
    assert (
        np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist()
        == stream
    )
    assert (
        sorted(store.checksums(spark).collect(), key=lambda row: row.start) == expected
    )

    with pytest.raises(KeyError):
        store.get(8)
    lookup_keys = create_local_df(
        spark, [(8, 0), (7, 1), (14, 0)], "doc_id bigint, copy int"
    )
    assert [row.doc_id for row in store.fetch(lookup_keys).collect()] == [14]


@pytest.mark.parametrize("frequent", [None, 50])
def test_hot_key_is_spread_across_shards_and_index_files(
    spark, tmp_path, many_tasks, frequent
):
    texts = sorted(generate_text(30, i) for i in range(300))
    rows = [
        *((frequent, text) for text in texts),
        *((i, "ka") for i in range(1, 100, 2)),
    ]
    docs = table(spark, rows)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    store = write_token_store(
        docs, str(tmp_path), get_tokenizer_path(), 1, keys_per_index=50
    )
    assert (
        max(store.index_keys) < 70
        and max(store.shard_tokens) < sum(store.shard_tokens) / 3
    )
    for copy, text in enumerate(texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert store.get(frequent, copy).tolist() == [*ids, 1]
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), get_tokenizer_path(), 1)
