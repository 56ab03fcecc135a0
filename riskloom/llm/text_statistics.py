"""Counts of words, signs and repeats in whole texts, shared by the quality operators."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes", "n_distinct_words",
          "n_upper", "n_letters", "n_digits", "n_marks", "n_stops", "n_lines")
SYMBOLS = b"#*$%&|<>"


def repeat_words(words: list[bytes]) -> int:
    """Words inside a three-word window that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    marked = np.zeros(len(words), bool)
    starts = np.flatnonzero(np.fromiter(map(counts.__getitem__, windows), "i8", len(windows)) > 1)
    for shift in range(3):
        marked[starts + shift] = True
    return int(marked.sum())


def count_text(text: str) -> tuple[int, ...]:
    """The COUNTS of a text; words are what ASCII white space parts."""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower, digits, beyond = (int(of[a:b].sum()) for a, b in ((65, 91), (97, 123), (48, 58), (128, 256)))
    white = int(of[[32, *range(9, 14)]].sum())
    symbols = int(of[list(SYMBOLS)].sum())
    marks = symbols + int(of[33])
    return (len(words), len(text) - white, symbols, len(lines) - len(set(lines)), repeat_words(words), len(data),
            len(set(words)), upper, upper + lower + beyond, digits, marks,
            int(of[33:127].sum()) - upper - lower - digits - marks, int(of[10]))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The other columns of ``docs`` and the COUNTS of each whole text; a null text has no words."""
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(count_text, texts), columns=COUNTS, dtype="int64")

    counts = F.pandas_udf(count, ", ".join(f"{c} long" for c in COUNTS))
    others = [c for c in docs.columns if c != text_col]
    return docs.select(*others, counts(F.coalesce(F.col(text_col), F.lit(""))).alias("_counts")).select(*others, "_counts.*")
