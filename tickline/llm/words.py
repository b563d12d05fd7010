"""Splitting UTF-8 text into words and hashing runs of words with numpy.

Two kinds of words are used: runs of anything but ASCII white space
(``spaced``), and runs of ASCII digits, lower-case ASCII letters and
non-ASCII characters after lower-casing A-Z (``plain``).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import xxhash

PLAIN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PIECE_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def spaced(text: bytes) -> list[bytes]:
    """Runs of bytes other than space and ``\\t \\n \\v \\f \\r``."""
    return text.split()


def plain(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters; A-Z in lower case, other letters unchanged."""
    return PLAIN.findall(text.lower())


def pieces(text: bytes) -> Iterator[bytes]:
    """``text`` cut at white space into pieces of about a megabyte, so that a long text's words need little memory."""
    start = 0
    while len(text) - start > _PIECE_BYTES:
        cut = _SPACE.search(text, start + _PIECE_BYTES)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def word_hashes(text: bytes, split: Callable[[bytes], list[bytes]]) -> np.ndarray:
    """A 64-bit hash for each word of ``text``."""
    parts = []
    for piece in pieces(text):
        found = split(piece)
        parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def run_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash for each run of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, seed, np.uint64)
    for i in range(length):
        out ^= words[i : i + n]
        out *= _MIX
        out ^= out >> np.uint64(29)
    return out


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (``np.minimum`` or ``np.maximum``) over each run of ``width`` values, in log(width) passes."""
    span = 1
    while span * 2 <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return best(values[: len(values) - rest], values[rest:]) if rest else values
