"""Statistics of a text's words, lines and characters, used as quality features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: White space that parts words: space and the characters from tab to carriage return.
BLANKS = " \t\n\v\f\r"
#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

#: Deletes A-Z.
NO_CAPITALS = dict.fromkeys(range(65, 91))


@dataclass(frozen=True)
class TextStatistics:
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_distinct: int
    n_lines: int
    n_upper: int
    n_marks: int


def repeated_window_words(codes: np.ndarray, size: int = 3) -> int:
    """Words that lie in a window of ``size`` words occurring at least twice."""
    n = len(codes) - size + 1
    if n < 2:
        return 0
    window = codes[:n]
    for i in range(1, size):  # number the windows afresh for each added word, so codes never overflow
        window = np.unique(window * (codes.max() + 1) + codes[i : i + n], return_inverse=True)[1]
    twice = np.bincount(window)[window] > 1
    covered = np.zeros(len(codes), dtype=bool)
    for i in range(size):
        covered[i : i + n] |= twice
    return int(covered.sum())


def text_statistics(text: str | None) -> TextStatistics:
    """Statistics of a whole text; a null text has none of anything."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - sum(map(text.count, BLANKS)),
        n_symbols=sum(map(text.count, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=repeated_window_words(codes),
        n_distinct=len(number),
        n_lines=len(lines),
        n_upper=len(text) - len(text.translate(NO_CAPITALS)),
        n_marks=sum(map(text.count, ".,;:!?")),
    )


def ratios(s: TextStatistics) -> list[float]:
    """Size-free features, in the order of :data:`RATIOS`."""
    words, chars, lines = max(1, s.n_words), max(1, s.word_chars), max(1, s.n_lines)
    return [float(np.log2(words)), s.word_chars / words, s.n_symbols / words, s.n_dup_lines / lines,
            s.n_repeat_words / words, s.n_distinct / words, s.n_upper / chars, s.n_marks / words]


RATIOS = ["log_words", "word_length", "symbols", "dup_lines", "repeat_words", "distinct_words", "upper", "marks"]
