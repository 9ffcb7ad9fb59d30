"""Statistics of a document's text, computed from its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

STATISTICS = ("log_words", "word_length", "upper", "digit", "symbol", "non_ascii", "white_space",
              "end_marks", "distinct_words", "distinct_lines", "longest_word")

_UPPER = np.arange(65, 91)
_LOWER = np.arange(97, 123)
_DIGIT = np.arange(48, 58)
_SPACE = np.array([9, 10, 11, 12, 13, 32])
_END_MARKS = np.frombuffer(b".!?,;:", np.uint8)
_SYMBOL = np.setdiff1d(np.r_[33:48, 58:65, 91:97, 123:127], _END_MARKS)


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of ``STATISTICS`` per text.

    Shares are taken of the text's bytes and put through a square root, which spreads the small
    ones; counts and lengths go through a logarithm. An empty text has zeros throughout.
    """
    out = np.zeros((len(texts), len(STATISTICS)))
    for row, text in zip(out, texts, strict=True):
        words = text.split()
        if not words:
            continue
        n = len(text)
        count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        lines = [line for line in text.split(b"\n") if line]
        letters = count[_UPPER].sum() + count[_LOWER].sum()
        row[:] = (
            np.log1p(len(words)),
            np.log1p((n - count[_SPACE].sum()) / len(words)),
            np.sqrt(count[_UPPER].sum() / max(letters, 1)),
            np.sqrt(count[_DIGIT].sum() / n),
            np.sqrt(count[_SYMBOL].sum() / n),
            np.sqrt(count[128:].sum() / n),
            np.sqrt(count[_SPACE].sum() / n),
            np.sqrt(count[_END_MARKS].sum() / n),
            # A text's share of distinct words falls with its length, so it is measured as an exponent.
            np.log1p(len(set(words))) / np.log1p(len(words)),
            len(set(lines)) / len(lines),
            np.log1p(max(map(len, words))),
        )
    return out
