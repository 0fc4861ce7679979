"""Encodes texts as packed token ids using a tokenizer from the ``tokenizers`` library."""

import functools
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from earnscope.llm.rows import BATCH_BYTES, chunk_rows
from earnscope.llm.word_cache import WordCache

CACHED_WORDS = 800_000
# Chunk size, small enough that the per-word arrays fit in the CPU cache.
BYTES_AT_ONCE = 2**19
AUDIT_INTERVAL = 256

_WHITESPACE_PATTERN = re.compile(rb"\s")
# A run of Latin-1 letters, encoded as UTF-8.
_PLAIN_WORD_PATTERN = re.compile(rb"(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
# Detects whether a tokenizer is sensitive to whitespace, case or adjacent words.
_PROBE_TEXT = " It's  a\tPlain, café. test:\r\n\nGrößen 1234 (naïve)... 語 ok?! The end.) ".encode()


class Encoder:
    """Encodes whole texts as little-endian token ids of type ``dtype``, without special tokens.

    Words recur often in a corpus. If the tokenizer is case-insensitive and encodes each word
    independently, token ids are cached per word and only cache misses are tokenized. A probe text
    determines whether this applies, and every 256th text is verified against the tokenizer's own
    encoding of the full text. Any other tokenizer is given full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.dtype = np.dtype("<u2" if len(self._ends_word) <= 2**16 else "<u4")
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        # Plain words bypass the normalizer and pre-tokenizer regex, which cost as much as the model.
        self._spelling = [
            self._as_the_model_sees(chr(code)) or " " for code in range(256)
        ]
        self._model_only = Tokenizer(tokenizer.model)
        self._model_only.pre_tokenizer = WhitespaceSplit()
        special_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        punctuation = set(string.punctuation) - set(special_chars)
        self._is_mark = bytes(chr(code) in punctuation for code in range(256))
        self._cache = WordCache(self._encode_words, CACHED_WORDS)
        self._n_encoded = 0
        self.by_words = self._word_by_word([_PROBE_TEXT]) == [self._whole(_PROBE_TEXT)]

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, decoding invalid bytes as U+FFFD."""
        if not self.by_words:
            return [self._whole(text) for text in texts]
        encoded = self._word_by_word(texts)
        for i in range(-self._n_encoded % AUDIT_INTERVAL, len(texts), AUDIT_INTERVAL):
            # Skip verification of large texts: the tokenizer needs 100x their size in memory.
            if len(texts[i]) < BYTES_AT_ONCE and encoded[i] != self._whole(texts[i]):
                raise RuntimeError(
                    "This vocabulary passes the probe but does not go word by word."
                )
        self._n_encoded += len(texts)
        return encoded

    def encode_rows(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        """Encode ``(id, text)`` rows in batches, yielding ``(id, token_ids)`` rows."""
        for chunk in chunk_rows(rows, [1], BATCH_BYTES):
            keys, texts = zip(*chunk)
            yield from zip(keys, self.encode(texts))

    def _word_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        joined = b" ".join([*texts, b""])
        text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        id_ends, parts, start = np.zeros_like(text_ends), [], 0
        while start < len(joined):
            end = _WHITESPACE_PATTERN.search(
                joined, min(start + BYTES_AT_ONCE, len(joined) - 1)
            ).end()
            text, word_starts, word_ends = _split_words(
                joined[start:end], self._is_mark
            )
            offsets, ids = self._cache.look_up(text, word_starts, word_ends)
            id_ends += offsets[np.searchsorted(word_starts, text_ends - start)]
            parts.append(ids)
            start = end
        packed = b"".join(parts)
        return [packed[low:high] for low, high in pairwise([0, *id_ends.tolist()])]

    def _encode_words(self, words: Sequence[bytes]) -> pa.Array:
        """Encode plain (Latin-1 letters only) words in batches and all others individually."""
        is_plain = np.fromiter(
            map(bool, map(_PLAIN_WORD_PATTERN.fullmatch, words)), bool, len(words)
        )
        parts = map(self._together, batched(compress(words, is_plain.tolist()), 256))
        encoded = pa.concat_arrays(
            [self._singly(compress(words, (~is_plain).tolist())), *parts]
        )
        return encoded.take(np.argsort(np.argsort(is_plain, stable=True), stable=True))

    def _together(self, words: Sequence[bytes]) -> pa.Array:
        ids = self._ids_of(
            b" ".join(words).decode().translate(self._spelling), self._model_only
        )
        offsets = np.flatnonzero(np.append(True, self._ends_word[ids])) * ids.itemsize
        if len(offsets) != len(words) + 1:
            return self._singly(words)
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _singly(self, words: Iterable[bytes]) -> pa.Array:
        return pa.array([self._whole(word) for word in words], pa.binary())

    def _whole(self, text: bytes) -> bytes:
        return self._ids_of(text.decode(errors="replace"), self._tokenizer).tobytes()

    def _ids_of(self, text: str, tokenizer: Tokenizer) -> np.ndarray:
        (encoded,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, self.dtype)

    def _as_the_model_sees(self, char: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            char = normalizer.normalize_str(char)
        if pre_tokenizer is not None:
            char = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(char))
        return char


@functools.lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's cached encoder, so its word cache is reused across tasks."""
    return Encoder(definition)


def _split_words(
    content: bytes, punctuation_table: bytes
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the normalized text and the start and end offsets of its words.

    ``content`` must end in whitespace. To reduce the number of distinct words, a leading capital is
    lowercased, and any byte flagged in ``punctuation_table`` starts a new word after a letter.
    """
    text = np.frombuffer(content, np.uint8).copy()
    in_word = (text != ord(" ")) & (text - ord("\t") > ord("\r") - ord("\t"))
    ends_letter = (text | 0x20) - ord("a") < 26
    # Lead byte 0xC3 encodes only Latin-1 letters and the multiplication and division signs.
    ends_letter[1:] |= (
        (text[:-1] == 0xC3) & (text[1:] >> 6 == 2) & (text[1:] | 0x20 != 0xB7)
    )
    is_punctuation = np.frombuffer(content.translate(punctuation_table), bool)
    joins_next = in_word[:-1] & in_word[1:] & ~(ends_letter[:-1] & is_punctuation[1:])
    starts = np.flatnonzero(in_word & ~np.append(False, joins_next))
    uppercase_starts = starts[text[starts] - ord("A") < 26]
    # Keep the capital if a combining mark could follow: it may compose only with the lowercase form.
    text[uppercase_starts[text[uppercase_starts + 1] < 0x80]] |= 0x20
    return text.tobytes(), starts, np.flatnonzero(in_word[:-1] & ~joins_next) + 1
