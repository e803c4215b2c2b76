"""Search a vocabulary for words that differ by one character.

An FM-index finds all places of a pattern in a text by extending the pattern
one character at a time at its front. The places are an interval of ranks among
the sorted suffixes, and one step maps both ends of the interval. An index of
the reversed text extends at the other end, so the two together search both ways.

The text here is a vocabulary with a delimiter before each word. Every step is
taken for many patterns at once.
"""

from __future__ import annotations

import numpy as np

#: Intervals of at most so many ranks are read out to see which characters
#: extend them; for others every character of the vocabulary is tried.
FEW = 16


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the words as numbers, and the words' lengths."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    return letters, np.fromiter(map(len, words), np.int64, len(words))


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a circular text in sorted order, by their
    first character, then their first two, four, and so on."""
    ranks, width = text, 1
    while True:
        keys = ranks * (ranks.max() + 1) + np.roll(ranks, -width)
        order = np.argsort(keys)
        ordered = keys[order]
        ranks = np.empty_like(text)
        ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if ranks[order[-1]] == len(text) - 1:
            return order
        width *= 2


class FMIndex:
    """An index over distinct, sorted words, extended at the end of a pattern."""

    def __init__(self, words: list[str]):
        letters, lengths = code_points(words)
        self.alphabet = np.unique(letters)
        # Reversed, so that steps extend a pattern at its end.
        text = np.zeros(len(letters) + len(words), np.int64)
        ends = np.cumsum(lengths + 1)
        text[np.delete(np.arange(len(text)), ends - 1)] = np.searchsorted(self.alphabet, letters) + 1
        text = text[::-1]
        order = suffix_order(text)
        self.size = len(text)
        self.before = text[order - 1]
        self.steps = np.sort(self.before * self.size + np.arange(self.size))
        # The rank of a whole word's suffix tells the word.
        word_at = np.zeros(self.size, np.int64)
        word_at[self.size - ends] = np.arange(len(words))
        self.word = word_at[order]

    def codes(self, letters: np.ndarray) -> np.ndarray:
        """Numbers of characters in this index; -1 for one that it doesn't have."""
        found = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(self.alphabet[found] == letters, found + 1, -1)

    def extend(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of patterns with one more character."""
        first = codes * self.size
        return np.searchsorted(self.steps, first + low), np.searchsorted(self.steps, first + high)

    def following(self, above: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which characters numbered higher than ``above`` can extend each
        pattern: pairs of a pattern's position in ``low`` and a character."""
        few = np.flatnonzero(high - low <= FEW)
        counts = (high - low)[few]
        ranks = np.repeat(low[few] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        base = len(self.alphabet) + 1
        read = np.unique(np.repeat(few, counts) * base + self.before[ranks])
        read_at, read_codes = read // base, read % base
        higher = read_codes > above[read_at]

        many = np.flatnonzero(high - low > FEW)
        counts = len(self.alphabet) - above[many]
        tried = np.repeat(above[many] + 1 - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.concatenate([read_at[higher], np.repeat(many, counts)]), np.concatenate([read_codes[higher], tried])


def one_character_apart(
    index: FMIndex, words: list[str], exact: np.ndarray, replace: np.ndarray, leave_out: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word (its position in ``words``) and an indexed word (its position
    in the index) that agree in the first ``exact`` characters and in all others but one.

    Where ``replace`` is true, the indexed word has a higher character in one
    place; where ``leave_out`` is true, it lacks one character of the word.
    """
    letters, lengths = code_points(words)
    starts = np.cumsum(lengths) - lengths
    # One more place, so that each word's delimiter can be read behind it.
    codes, above = np.append(index.codes(letters), 0), np.append(np.searchsorted(index.alphabet, letters, "right"), 0)
    code_at = lambda word, place: np.where(place < lengths[word], codes[starts[word] + np.minimum(place, lengths[word] - 1)], 0)

    def extended(word, code, low, high):
        low, high = index.extend(code, low, high)
        there = high > low
        return word[there], low[there], high[there]

    everywhere = np.zeros(len(words), np.int64)
    same = extended(np.arange(len(words)), everywhere, everywhere, everywhere + index.size)
    changed = tuple(part[:0] for part in same)
    pairs = []
    for place in range(int(lengths.max(initial=-1)) + 1):
        word, low, high = same
        open_to_change = (place >= exact[word]) & (place < lengths[word])
        code = code_at(word, place)

        # Of equal characters in a row, only the last is left out.
        skips = open_to_change & leave_out[word] & (code != code_at(word, place + 1))
        swaps = np.flatnonzero(open_to_change & replace[word])
        swapped, other = index.following(above[starts[word[swaps]] + place], low[swaps], high[swaps])
        swapped = swaps[swapped]
        added = extended(word[swapped], other, low[swapped], high[swapped])

        found = extended(changed[0], code_at(changed[0], place), *changed[1:])
        whole = lengths[found[0]] == place
        pairs.append((found[0][whole], index.word[found[1][whole]]))
        changed = tuple(
            np.concatenate([a[~whole], b, c[skips]]) for a, b, c in zip(found, added, same)
        )
        going_on = place < lengths[word]
        same = extended(word[going_on], code[going_on], low[going_on], high[going_on])
    nothing = np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*pairs)) if pairs else (nothing, nothing)
