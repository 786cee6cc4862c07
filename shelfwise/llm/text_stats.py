"""Counts that describe the form of one text: symbols, repeated lines and repeated phrases."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfwise.llm.text import word_bytes

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
PHRASE_WORDS = 8


class TextStats(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_words(words: list[bytes], length: int = PHRASE_WORDS) -> int:
    """Words inside a run of ``length`` words that occurs twice or more, its first occurrence included."""
    n = len(words) - length + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    _, which, count = np.unique(runs, return_inverse=True, return_counts=True)
    again = count[which] > 1
    change = np.zeros(len(words) + 1, np.int64)
    change[:n] += again
    change[length:] -= again
    return int(np.count_nonzero(np.cumsum(change)[:-1]))


def text_stats(text: str) -> TextStats:
    words = word_bytes(text)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return TextStats(len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                     len(lines) - len(set(lines)), repeated_words(words))
