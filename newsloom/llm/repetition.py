"""Quality rules on repetition: how much of a text sits in repeated n-grams and lines.

Every text is hashed once into words; runs of several lengths are hashed from
those, and a run found twice in its text marks all its words. The share of
characters in marked words, per length, and in repeated lines is held against
a limit. One pass over the texts, no shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from newsloom.llm.words import NOT_SPACE, find_words, gram_hashes, map_slices, repeated, span_hash, totals

#: Largest share of a text's word characters that may lie in repeated runs of so many words.
GRAM_LIMITS = {5: 0.40, 8: 0.30, 12: 0.25}
#: Largest share that may lie in lines that repeat an earlier line.
LINE_LIMIT = 0.30
MIN_WORDS = 20
#: The plain rule: words in repeated 8-word runs, in per cent of all words.
REPEAT_WORDS, REPEAT_PERCENT = 8, 30

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, gram_share double, line_share double")


def _covered(words, n: int) -> np.ndarray:
    """Words inside any run of ``n`` words that its text holds twice or more."""
    hashes, at = gram_hashes(words, n)
    again, _ = repeated(words.row[at], hashes)
    steps = np.zeros(len(words.start) + 1, np.int32)
    steps[at[again]] += 1
    steps[at[again] + n] -= 1
    return np.cumsum(steps[:-1]) > 0


def _lines(offsets: np.ndarray, data: np.ndarray, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, first byte, end)`` of each line that holds a word."""
    breaks = np.flatnonzero(data == 0x0A)
    start = np.union1d(offsets[:-1], breaks + 1)
    start = start[start < len(data)]
    row = np.searchsorted(offsets, start, "right") - 1
    ends = np.append(breaks, len(data))
    end = np.minimum(ends[np.searchsorted(ends, start)], offsets[row + 1])
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    return row[worded], start[worded], end[worded]


def measure(offsets: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
    """The measured columns of :data:`SCHEMA` for one slice of texts."""
    words = find_words(offsets, data, NOT_SPACE)
    n_words = words.per_row
    begins_char = (data & 0xC0) != 0x80
    chars_before = np.concatenate(([0], np.cumsum(begins_char & NOT_SPACE[data], dtype=np.int64)))
    word_chars = np.diff(chars_before[offsets])
    by_word = chars_before[words.end] - chars_before[words.start]
    whole = np.maximum(word_chars, 1)

    row, start, end = _lines(offsets, data, words)
    _, later = repeated(row, span_hash(words.sums, start, end))
    rows = len(offsets) - 1
    n_dup_lines = np.bincount(row[later], minlength=rows)
    in_lines = np.bincount(row[later], (chars_before[end] - chars_before[start])[later], rows)

    worst = np.zeros(rows)
    failed = in_lines > LINE_LIMIT * whole
    n_repeat = np.zeros(rows, np.int64)
    for n, limit in GRAM_LIMITS.items():
        covered = _covered(words, n)
        if n == REPEAT_WORDS:
            n_repeat = totals(covered, words.first)
        share = totals(covered * by_word, words.first) / whole
        worst = np.maximum(worst, share)
        failed |= share > limit
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > REPEAT_PERCENT * n_words)
    return [n_words, word_chars, totals(_SYMBOL[data], offsets), n_dup_lines, n_repeat,
            base_failed, ~(base_failed | failed), worst, in_lines / whole]


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its repetition figures and whether it is kept.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts
    the words in 8-word runs found twice or more, the first finding included;
    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    ``base_failed`` marks texts under 20 words or with over 30% of their words
    in such runs. ``kept`` also asks that the shares of characters in repeated
    runs (``gram_share`` is the largest of them) and lines stay within limits.

    A null or empty text has no words and fails. Ids may be null or repeat:
    every input row gives one result row. Other columns are ignored.
    """
    return map_slices(docs, [id_col], text_col, measure, SCHEMA)
