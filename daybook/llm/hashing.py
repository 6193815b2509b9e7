"""64-bit hashes of words and word shingles, computed for many texts at once."""

from __future__ import annotations

import re

import numpy as np

#: Characters of text hashed together; the work arrays take about 60 bytes per character.
HASH_CHARS = 400_000

_BASE = 0x9E3779B97F4A7C15
_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def _byte_values(separators: bytes) -> np.ndarray:
    """A random odd number for each byte, one for both cases of a letter; 0 marks a separator."""
    values = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


#: Words are what lies between ASCII white space.
SPACED = _byte_values(b" \t\n\x0b\x0c\r")
#: Words are runs of letters and digits; every character beyond ASCII counts as a letter, so see ``letter_bytes``.
LETTERS = _byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


#: Punctuation, symbols and spaces beyond ASCII: Latin-1, the general, CJK and full-width blocks.
_MARKS = re.compile("[\u0080-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u00d7\u00f7\u2000-\u200a\u200e-\u206f\u3000-\u3004\u3008-\u3020\u30fb\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")


def letter_bytes(text: str) -> bytes:
    """``text`` in lower case for hashing by ``LETTERS``, with marks beyond ASCII, such as curly quotes, as spaces."""
    return (text if text.isascii() else _MARKS.sub(" ", text)).lower().encode()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(33))) * _MIX_1
    x = (x ^ (x >> np.uint64(29))) * _MIX_2
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % (1 << 64), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, extended when a text is longer than any before."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        return cls.up, cls.down


def _word_places(texts: list[bytes], values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes' values, where words start and end, and the bounds of each text's words."""
    worth = values[np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)]
    edge = np.diff((worth != 0).view(np.int8))
    starts, ends = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
    stops = np.cumsum([len(t) + 1 for t in texts]) + 1
    return worth, starts, ends, np.concatenate([[0], np.searchsorted(starts, stops)]).astype(np.int64)


def word_hashes(texts: list[bytes], values: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts)."""
    (hashes,), bounds = word_part_hashes(texts, values, [None])
    return hashes, bounds


def word_part_hashes(
    texts: list[bytes], values: np.ndarray, sizes: list[int | None]
) -> tuple[list[np.ndarray], np.ndarray]:
    """For each size, hashes of every word's first ``size`` bytes (None: the whole word), and bounds as above."""
    worth, starts, ends, bounds = _word_places(texts, values)
    up, down = _Powers.get(len(worth))
    sums = np.cumsum(worth * up[: len(worth)])
    # a word's sum is scaled back by its place, so that equal words have equal hashes
    before, scale = sums[starts - 1], down[starts]
    stops = [ends if size is None else np.minimum(starts + size, ends) for size in sizes]
    return [mix((sums[stop - 1] - before) * scale) for stop in stops], bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of a text, with bounds as in ``word_hashes``.

    A text of fewer words has none, or with ``short`` a single one of its whole sequence.
    """
    counts = np.diff(bounds)
    size = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1) if short else 0)
    out_bounds = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], size)
    length = np.repeat(np.minimum(counts, width), size)
    out = length.astype(np.uint64)
    for n in range(width):
        there = n < length
        out[there] = mix(out[there] * np.uint64(_BASE) + words[at[there] + n]) if not there.all() else mix(out * np.uint64(_BASE) + words[at + n])
    return out, out_bounds


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles; a text of fewer words has one of its whole sequence."""
    hashes, bounds = shingle_hashes(*word_hashes([t.encode() for t in texts]), width, short=True)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
