"""Names for stretches of text that are equal wherever the text is.

A sequence of words is compressed in rounds.  Each round first replaces runs of
one symbol, then certain pairs of neighbours, by a new symbol; which pairs merge
depends on the symbols alone.  Inside two equal passages the rounds therefore
find the same symbols, save near their ends.  A symbol's name is a hash of the
words that decided it, so documents agree on names without a common dictionary.
"""

from __future__ import annotations

import numpy as np
import xxhash

ROUNDS = 2
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers
INVERSE = pow(BASE, -1, 1 << 64)
TOP_BIT = np.uint64(1 << 63)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Stretches:
    """Hashes of any stretch of words from sums over their beginnings."""

    def __init__(self, words: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(BASE, len(words)), dtype=np.uint64)])
        self.shift = _powers(INVERSE, len(words) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start] + (end - start).astype(np.uint64))


def symbols(words: np.ndarray, rounds: int = ROUNDS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per round the stretches (first, last) that decided its symbols: words first to last - 1.

    A symbol next to the beginning or the end reaches beyond it: elsewhere the
    same words may have neighbours that change the symbol.
    """
    n, name = len(words), words
    first, last = np.arange(n), np.arange(1, n + 1)
    found = []
    for _ in range(rounds):
        if not len(name):
            break
        run = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
        size = np.diff(np.append(run, len(name)))
        name = name[run] + np.uint64(BASE) * (size - 1).astype(np.uint64)
        # A run ends where a neighbour differs, so both neighbours had a say.
        first = np.minimum(first[run], np.append(-1, first[run[1:] - 1]))
        last = np.maximum(last[run + size - 1], np.append(last[run[1:]], n + 1))
        left = mix(name) < TOP_BIT  # a left symbol merges with a right one that follows it
        merges = np.append(left[:-1] & ~left[1:], False)
        merged = np.append(False, merges[:-1])
        alone = ~(merges | merged)  # because of the neighbour it could have merged with
        earlier, later = np.append(-1, first[:-1]), np.append(last[1:], n + 1)
        first = np.where(alone & ~left, np.minimum(first, earlier), first)
        last = np.where(alone & left, np.maximum(last, later), last)
        pair = np.flatnonzero(merges)
        name[pair] = mix(name[pair] * np.uint64(3) + mix(name[pair + 1]))
        first[pair] = np.minimum(first[pair], first[pair + 1])
        last[pair] = np.maximum(last[pair], last[pair + 1])
        name, first, last = name[~merged], first[~merged], last[~merged]
        found.append((first, last))
    return found


def name_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A name for each window of ``size`` words that equal windows share and most other windows don't.

    It is the name of a symbol that words of the window alone decided: of the
    highest round that has one, and there the smallest.  A window without any,
    as in long runs of one word, is named by its own words.
    """
    stretch = Stretches(words)
    if len(words) < size:
        return words[:0]
    none = np.iinfo(np.uint64).max
    best = np.full(len(words) + 1, none)
    levels = []
    for height, (first, last) in enumerate(reversed(symbols(words))):
        inside = (first >= 0) & (last <= len(words)) & (last - first <= size)
        first, last = first[inside], last[inside]
        # Names of lower rounds are larger, so they count only where there is no other.
        levels.append((first, last - first, stretch(first, last) >> np.uint64(2) | np.uint64(height << 62)))
    for width in range(1, size + 1):  # best names within one word, within two words, and so on
        best = np.minimum(best[:-1], best[1:])
        for first, length, name in levels:
            here = length == width
            best[first[here]] = np.minimum(best[first[here]], name[here])
    start = np.flatnonzero(best == none)
    best[start] = stretch(start, start + size)
    return best
