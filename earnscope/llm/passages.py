"""Fuzzy matching of text passages against a bounded set of reference items.

A SimHash is computed from prefix sums of shingle bit votes for every sliding window that has the
same length as some item. Items of that length within a Hamming radius become candidates, which are
then verified with the exact weighted Jaccard similarity of their shingles. Shingles are weighted by
character count, so runs of short, common words contribute little. In scripts without spaces, such
as Chinese, each letter is treated as a word.

Windows are pruned before fingerprinting if too little of their weight comes from shingles that
occur in any item. That fraction is an upper bound on the similarity to every item, so pruning does
not affect the results.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from earnscope.llm.hamming import HammingIndex
from earnscope.llm.rows import split_text
from earnscope.llm.words import Words, folded, hash_uint64

WINDOW_BATCH_SIZE = 8_192


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a window to an item.

    An exact match has the same fingerprint as the item. For a 20-word item, one substituted,
    inserted or deleted word gives a similarity of about 0.7, or roughly 12 differing bits out of
    64. Items shorter than ``min_words`` can occur by chance, so they only match texts that are at
    most twice their length.
    """

    shingle_words: int = 3
    min_similarity: float = 0.6
    radius: int = 15
    min_words: int = 8

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
        ):
            raise ValueError(f"Out of range: {self}")


class PassageMatch(NamedTuple):
    """The best-matching window for an item, located by zero-based word offset."""

    item_id: int | None
    first_word: int
    n_words: int
    similarity: float


def weighted_jaccard_similarity(
    left: Sequence[str], right: Sequence[str], width: int
) -> float:
    """Return the weighted Jaccard similarity of the shingle multisets of two word lists."""
    a, b = (Counter(zip(*(words[i:] for i in range(width)))) for words in (left, right))

    def total_weight(shingles: Counter) -> int:
        return sum(count * len("".join(shingle)) for shingle, count in shingles.items())

    return total_weight(a & b) / total_weight(a | b)


class PassageFinder:
    """Search index over reference items. An item shorter than a shingle forms one short shingle."""

    def __init__(
        self, items: Iterable[tuple[int | None, bytes]], config: MatchConfig
    ) -> None:
        grouped_ids: dict[tuple, dict] = defaultdict(lambda: defaultdict(set))
        self._longest = 0
        for item_id, text in items:
            if words := Words.of(folded(text)).between():
                limit = 2 * len(words) if len(words) < config.min_words else math.inf
                grouped_ids[min(len(words), config.shingle_words), limit][
                    " ".join(words)
                ].add(item_id)
                self._longest = max(self._longest, len(words))
        # Maps each index to the maximum text length, in words, that it applies to.
        self._indexes = {
            _WindowIndex(ids, width, config): limit
            for (width, limit), ids in grouped_ids.items()
        }

    def find(self, text: bytes) -> Iterator[PassageMatch]:
        """Yield the best match in ``text`` for each item, breaking ties by earliest position."""
        best: dict[tuple[_WindowIndex, int], tuple[float, int, int]] = {}
        n_words = 0
        for offset, words in self._overlapping(text):
            n_words = offset + len(words.starts)
            for index in (
                index for index, limit in self._indexes.items() if n_words <= limit
            ):
                for item, similarity, start, length in index.find(words):
                    candidate = similarity, -offset - start, length
                    best[index, item] = max(best.get((index, item), ()), candidate)
        for (index, item), (similarity, neg_start, length) in best.items():
            for item_id in index.ids[item] if n_words <= self._indexes[index] else ():
                yield PassageMatch(item_id, -neg_start, length, similarity)

    def _overlapping(self, text: bytes) -> Iterator[tuple[int, Words]]:
        """Yield (word offset, chunk) pairs, overlapping so that every window fits in some chunk."""
        offset, words = 0, None
        for chunk in map(folded, split_text(text)):
            if words is not None:
                if n_consumed := max(0, len(words.starts) - self._longest):
                    yield offset, words
                offset = offset + n_consumed
                chunk = " ".join(words.between(n_consumed)) + chunk
            words = Words.of(chunk)
        yield offset, words


class _WindowIndex:
    """SimHash index of the distinct items with ``width``-word shingles. Sizes are in shingles."""

    def __init__(
        self, ids_by_text: dict[str, set], width: int, config: MatchConfig
    ) -> None:
        self._width, self._rule = width, config
        self._texts = list(ids_by_text)
        self.ids = list(ids_by_text.values())
        shingled = [_hash_shingles(Words.of(text), width) for text in self._texts]
        self._sizes, classes = np.unique(
            [len(item[0]) for item in shingled], return_inverse=True
        )
        fingerprints = np.concatenate(
            [
                _votes_to_fingerprints(_cumulative_bit_votes(*item)[-1:])
                for item in shingled
            ]
        )
        self._fingerprints = HammingIndex(fingerprints, classes, config.radius)

        hashes = np.concatenate([hashes for hashes, _ in shingled])
        n_bits = max(20, len(hashes).bit_length() + 4)
        self._shift = np.uint64(64 - n_bits)
        self._known = np.zeros(2**n_bits, bool)
        self._known[hashes >> self._shift] = True
        min_item_weight = min(weights.sum() for _, weights in shingled)
        self._least_shared = int(config.min_similarity * min_item_weight)

    def find(self, words: Words) -> Iterator[tuple[int, float, int, int]]:
        """Yield (item, similarity, word offset, word count) for each matching window."""
        for item, start, end in self._candidates(*_hash_shingles(words, self._width)):
            window = words.between(start, end + self._width - 1)
            similarity = weighted_jaccard_similarity(
                window, self._texts[item].split(), self._width
            )
            if similarity >= self._rule.min_similarity:
                yield item, similarity, start, len(window)

    def _candidates(self, hashes: np.ndarray, weights: np.ndarray) -> Iterator[tuple]:
        """Yield (item, start, end) for each window within the Hamming radius of an item.

        A text shorter than the item is treated as a single window.
        """
        shared = weights * self._known[hashes >> self._shift]
        sizes = np.minimum(self._sizes, len(hashes))
        for offset in range(0, len(hashes), WINDOW_BATCH_SIZE):
            batch = slice(offset, offset + WINDOW_BATCH_SIZE + sizes[-1] - 1)
            if shared[batch].sum() < self._least_shared:
                continue
            classes, starts = self._promising_windows(
                weights[batch], shared[batch], sizes
            )
            if len(starts):
                ends = starts + sizes[classes]
                votes = _cumulative_bit_votes(hashes[batch], weights[batch])
                chunks = np.array_split(
                    np.arange(len(starts)), len(starts) // WINDOW_BATCH_SIZE + 1
                )
                fingerprints = np.concatenate(
                    [
                        _votes_to_fingerprints(votes[ends[i]] - votes[starts[i]])
                        for i in chunks
                    ]
                )
                for windows, items in self._fingerprints.search(fingerprints, classes):
                    candidates = items, offset + starts[windows], offset + ends[windows]
                    yield from zip(*(column.tolist() for column in candidates))

    def _promising_windows(
        self, weights: np.ndarray, shared: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the size class and start of each window that could reach ``min_similarity``."""
        cum_total, cum_shared = (
            np.concatenate([[0], np.cumsum(values)]) for values in (weights, shared)
        )
        max_shared = (
            cum_shared.take(np.arange(len(weights)) + sizes[-1], mode="clip")
            - cum_shared[:-1]
        )
        starts = np.flatnonzero(max_shared[:WINDOW_BATCH_SIZE] >= self._least_shared)
        ends = starts + sizes[:, None]
        total, overlap = (
            sums.take(ends, mode="clip") - sums[starts]
            for sums in (cum_total, cum_shared)
        )
        classes, start_indices = np.nonzero(
            (ends <= len(weights))
            & (overlap >= self._least_shared)
            & (overlap / total >= self._rule.min_similarity)
        )
        return classes, starts[start_indices]


def _hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and weight of every shingle, in text order."""
    n_shingles = max(0, len(words.starts) - width + 1)
    hashes = np.zeros(n_shingles, np.uint64)
    weights = np.zeros(n_shingles, np.int64)
    for offset in range(width):
        hashes = hash_uint64(hashes ^ words.hashes[offset : offset + n_shingles])
        weights += words.lengths[offset : offset + n_shingles]
    return hashes, weights


def _cumulative_bit_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return prefix sums of the SimHash bit votes; row ``i`` covers the first ``i`` shingles.

    A shingle adds its weight for each bit set in its hash and subtracts it for each unset bit.
    """
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    votes = np.zeros((len(hashes) + 1, 64), np.int64)
    np.cumsum(
        np.where(bits, weights[:, None], -weights[:, None]), axis=0, out=votes[1:]
    )
    return votes


def _votes_to_fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1).view(np.uint64).ravel()
