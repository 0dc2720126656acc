"""Cutting texts so that long equal strings meet again.

Every string of `length` bytes is filed under the smallest hash among its
k-byte strings.  Equal strings share that hash wherever they stand, so they
can be compared inside one partition, and neighbouring strings mostly share it
too, so they travel together as one stretch of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GRAM = 48
#: Texts are hashed in pieces of so many bytes, which the low bits of a packed minimum can address.
PIECE = 1 << 18
POSITION = np.uint64((1 << 20) - 1)
FACTOR = 0x9E3779B97F4A7C15
WORD = 1 << 64

_POWERS = np.cumprod(np.full(2 * PIECE, FACTOR, np.uint64))
_INVERSE = np.cumprod(np.full(2 * PIECE, pow(FACTOR, -1, WORD), np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def batches(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Group texts into buffers of about PIECE bytes; longer texts come in pieces that overlap.

    Yields the buffer, and for each piece in it the text's number, the piece's
    place in the text and its first byte in the buffer (with the end added).
    """
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        for start in range(0, max(len(text) - length + 1, 0), PIECE):
            piece = text[start : start + PIECE + length - 1]
            if size + len(piece) > PIECE and held:
                yield _buffer(held)
                held, size = [], 0
            held.append((i, start, piece))
            size += len(piece)
    if held:
        yield _buffer(held)


def _buffer(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([0] + [len(x) for _, _, x in held])
    return np.frombuffer(b"".join(x for _, _, x in held), np.uint8), np.array([i for i, _, _ in held]), np.array([s for _, s, _ in held]), ends


def stretches(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """All starts of `length`-byte strings, as runs that share their smallest hash.

    Arrays of equal size: `text` (number of the text), `start`, `starts` (how
    many follow one another), `key` (the shared hash), `times` (places where
    it stands) and `span` (hash of all bytes that the run's strings cover).
    """
    found = [_of_buffer(*batch, length) for batch in batches(texts, length)]
    names = ("text", "start", "starts", "key", "times", "span")
    return {n: np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i, n in enumerate(names)}


def _of_buffer(data: np.ndarray, text: np.ndarray, place: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    gram = min(GRAM, length)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _POWERS[: len(data)])))
    hashes = mixed((total[gram:] - total[:-gram]) * _INVERSE[: len(data) - gram + 1])
    low, width, reach = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64), length - gram + 1, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    low = np.minimum(low[: len(data) - length + 1], low[width - reach :]) & POSITION
    # A run ends where the place of the smallest hash moves and where its piece has no more whole strings.
    first = np.unique(np.concatenate((np.flatnonzero(low[1:] != low[:-1]) + 1, ends[:-1], np.minimum(ends[1:] - length + 1, len(low)))))
    first, count = first[:-1], np.diff(first)
    owner = np.searchsorted(ends, first, side="right") - 1
    whole = first + length <= ends[owner + 1]
    first, count, owner = first[whole], count[whole], owner[whole]
    key = hashes[low[first].astype(np.int64)]
    # In repetitive text the same hash comes again and again: that is one run.
    new = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))))
    times, count = np.diff(np.append(new, len(first))), np.add.reduceat(count, new)
    first, key, owner = first[new], key[new], owner[new]
    span = mixed((total[first + count + length - 1] - total[first]) * _INVERSE[first]) + count.astype(np.uint64)
    return text[owner], place[owner] + first - ends[owner], count, key.view(np.int64), times, span.view(np.int64)
