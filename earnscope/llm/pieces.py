"""Extracts, splits and compares anchored text pieces to detect repeated substrings.

A piece contains the windows that start between ``near`` and ``far`` bytes before its ``anchor`` and
fit within its ``size``. Windows have a ``short`` and a ``long`` length, which may be equal. A long
window uses the anchor of the short window with the same start, so identical windows of either
length have identical anchors. ``content`` is null if the windows are already known to be repeated.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa

from earnscope.llm.rows import BATCH_BYTES, get_arrow_buffers, chunk_rows
from earnscope.llm.suffixes import find_anchors, find_repeated_offsets

PIECE_BATCH_SIZE = 20_000

PIECE_SCHEMA = "tag binary, anchor int, near int, far int, short int, long int, size int, content binary"

# A row of PIECE_SCHEMA. Pieces that match on all fields but tag and anchor have identical windows.
Piece = tuple[bytes, int, int, int, int, int, int, bytes | None]


def in_spans(
    short: int, long: int, depth: int, rows: Iterator[tuple]
) -> Iterator[Piece]:
    """Extract pieces for the windows that start within the spans of each (tag, text, spans) row."""
    segments = (
        (tag, offset, end - 1 + short - offset, text[offset : end - 1 + long])
        for tag, text, spans in rows
        for offset, end in map(itemgetter("start", "end"), spans)
    )

    def extract_pieces() -> Iterator[Piece]:
        for chunk in chunk_rows(segments, [3], BATCH_BYTES):
            buffers = get_arrow_buffers(
                pa.array([text[:size] for _, _, size, text in chunk])
            )
            for i, anchor, start, end in zip(
                *find_anchors(*buffers, short, depth).tolist()
            ):
                tag, offset, _, text = chunk[i]
                size = len(content := text[start : end - 1 + long])
                near, far = anchor - (end - 1), anchor - start
                max_length = short if size < long else long
                yield tag, offset + anchor, near, far, short, max_length, size, content

    return _merge_duplicate_runs(_strip_duplicate_content(extract_pieces()))


def in_bands(band: int, pieces: Iterator[Piece]) -> Iterator[Piece]:
    """Split pieces by window length and at offsets that are multiples of ``band``."""

    def split_pieces() -> Iterator[Piece]:
        for tag, anchor, near, far, short, long, _, content in pieces:
            for band_start in range(near - near % band, far + 1, band):
                low = max(near, band_start)
                high = min(far, band_start + band - 1)
                for length in {short, long}:
                    if (
                        len(segment := content[far - high : far - low + length])
                        >= length
                    ):
                        yield tag, anchor, low, high, length, length, len(
                            segment
                        ), segment

    return _strip_duplicate_content(split_pieces())


def repeated_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield (tag, start, end, length) spans of repeated windows from (group key, *piece) rows."""
    candidates: list[Piece] = []
    for _, group in groupby(rows, itemgetter(0)):
        pieces_by_key = defaultdict(list)
        for row in group:
            pieces_by_key[row[3:]].append(row[1:])
        for (near, far, _, long, _, _), copies in pieces_by_key.items():
            for piece in copies if len(copies) > 1 else ():
                yield _offsets_to_span(piece, near, far, long)
        if len(pieces_by_key) > 1:
            candidates += (copies[0] for copies in pieces_by_key.values())
        if len(candidates) >= PIECE_BATCH_SIZE // 2:
            yield from _compare_pieces(candidates)
            candidates = []
    yield from _compare_pieces(candidates)


def _compare_pieces(pieces: Sequence[Piece]) -> Iterator[tuple]:
    by_length = defaultdict(list)
    for piece in pieces:
        _, _, near, far, short, long, _, content = piece
        for length in {short, long}:
            by_length[length].append(
                (piece, content[:far], content[far : far - near + length])
            )
    for length, entries in by_length.items():
        source_pieces, prefixes, suffixes = zip(*entries)
        for i, near, far in find_repeated_offsets(prefixes, suffixes, length):
            yield _offsets_to_span(source_pieces[i], near, far, length)


def _offsets_to_span(piece: Piece, near: int, far: int, length: int) -> tuple:
    tag, anchor, _, piece_far, _, _, size, _ = piece
    return tag, anchor - far, anchor + min(length - near, size - piece_far), length


def _strip_duplicate_content(pieces: Iterable[Piece]) -> Iterator[Piece]:
    """Null out the content of identical pieces after their second occurrence in a task.

    Two copies are enough to detect the repeat, so the content of further ones need not be shuffled.
    """
    counts: dict[tuple, int] = {}
    for piece in pieces:
        if len(counts) > PIECE_BATCH_SIZE:
            counts.clear()
        if (count := counts.get(dedup_key := piece[2:], 0)) < 2:
            counts[dedup_key] = count + 1
            yield piece
        else:
            yield *piece[:-1], None


def _merge_duplicate_runs(pieces: Iterable[Piece]) -> Iterator[Piece]:
    """Merge runs of adjacent pieces that are already known to be repeated.

    Periodic text produces a piece every few bytes, and nearly all of them are known repeats.
    """
    pending, next_key, run_start = None, None, 0
    for piece in pieces:
        tag, anchor, near, far, short, long, size, content = piece
        if content is None and (tag, anchor - far, long) == next_key:
            extra_bytes = anchor - far - run_start
            pending = (
                tag,
                anchor,
                near,
                far + extra_bytes,
                short,
                long,
                size + extra_bytes,
                None,
            )
        else:
            if pending:
                yield pending
            pending, run_start = piece, anchor - far
        next_key = (tag, anchor - near + 1, long) if content is None else None
    if pending:
        yield pending
