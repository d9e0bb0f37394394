"""Hashes of words and of word shingles for whole batches of texts, computed on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

_BLOCK = 1 << 20  # bytes hashed at a time, so that temporary arrays stay small
_LONG = 64  # bytes; sums of longer words can be equal if the words follow certain regular patterns
_ODD = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Space and the control characters from tab to carriage return part words.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True

#: All ASCII characters but letters and digits part words.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Digests:
    """Digests of any substrings of some bytes, each from two sums over all bytes before a place."""

    up, down = np.zeros(0, np.uint64), np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) > len(Digests.up):
            n = max(len(data) + 1, 1 << 22)
            Digests.up, Digests.down = _powers(_ODD, n), _powers(pow(_ODD, -1, 2**64), n)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def _word_block(data: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in bytes that begin and end between words."""
    edge = np.diff(np.concatenate(([False], ~parts[data], [False])).astype(np.int8))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    hashes = mixed(Digests(data).of(start, end) + (end - start).astype(np.uint64))
    for i in np.flatnonzero(end - start > _LONG):
        hashes[i] = xxhash.xxh3_64_intdigest(data[start[i] : end[i]])
    return start, hashes


def word_hashes(texts: Sequence[str | None], parts: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words start (one more entry than texts).

    Letters A-Z count as lower case. ``parts`` says for each byte whether it separates words. Texts
    that are null or without words have none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = LOWER[np.frombuffer(b"\n".join([*raw, b""]), np.uint8)]
    begins, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = min(len(data), at + _BLOCK)
        while end < len(data) and not parts[data[end - 1]]:
            gap = np.flatnonzero(parts[data[end : end + _BLOCK]])
            end = end + int(gap[0]) + 1 if len(gap) else min(len(data), end + _BLOCK)
        start, found = _word_block(data[at:end], parts)
        begins.append(start + at)
        hashes.append(found)
        at = end
    text_starts = np.cumsum([0, *(len(r) + 1 for r in raw)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), text_starts)


def shingles(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the index of the text of each.

    A text with fewer words has one shingle: its whole sequence of words. One without words has none.
    """
    count = np.diff(starts)
    text = np.repeat(np.arange(len(count)), count)
    run, hashes, owners = np.zeros(len(words), np.uint64), [], []
    for n in range(1, size + 1):
        run = mixed(run[: len(words) - n + 1] * np.uint64(_ODD) + words[n - 1 :]) if len(words) >= n else run[:0]
        first = starts[:-1][count == n]
        if n < size:
            hashes.append(mixed(run[first] + np.uint64(n)))
            owners.append(np.flatnonzero(count == n))
        else:
            whole = text[: len(run)] == text[n - 1 :] if len(run) else np.zeros(0, bool)
            hashes.append(run[whole])
            owners.append(text[: len(run)][whole])
    return np.concatenate(hashes), np.concatenate(owners)


def text_slices(texts: Sequence[str | None], most: int = 1 << 22) -> Iterator[slice]:
    """Consecutive slices of about ``most`` characters, one text at least."""
    begin = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t or "") > most:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(t or "") + 1
    if begin < len(texts):
        yield slice(begin, len(texts))
