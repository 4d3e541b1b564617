"""Statistics of whole texts: counts of words, characters, lines and repeats.

They feed the quality rules and the quality classifier.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from .common import id_and_text, map_columns

SYMBOLS = b"#*$%&|<>"
LINE_ENDS = (b".", b"!", b"?", b":", b'"')

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_short_words",
    "n_ended_lines",
    "n_upper",
    "n_lower",
    "n_digits",
    "n_exclamations",
    "n_punctuation",
    "longest_word",
)


def _byte_class(members: bytes) -> np.ndarray:
    marks = np.zeros(256, np.int64)
    marks[list(members)] = 1
    return marks


#: One column per counted class of bytes: code points (all bytes but UTF-8
#: continuation bytes), white space, symbols, upper and lower case, digits,
#: exclamation marks, punctuation.
_CLASSES = np.stack(
    [
        _byte_class(bytes(b for b in range(256) if b & 0xC0 != 0x80)),
        _byte_class(b" \t\n\r\x0b\x0c"),
        _byte_class(SYMBOLS),
        _byte_class(bytes(range(65, 91))),
        _byte_class(bytes(range(97, 123))),
        _byte_class(bytes(range(48, 58))),
        _byte_class(b"!"),
        _byte_class(b".,;:!?'\"()-"),
    ],
    axis=1,
)


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words covered by a window of ``width`` words whose word sequence
    occurs twice or more in the text, first occurrence included."""
    n = len(words)
    if n <= width:
        return 0
    places = dict(zip(words, range(n)))
    ids = np.fromiter(map(places.__getitem__, words), np.int64, n)
    windows = ids[: n - width + 1]
    bound = n
    for shift in range(1, width):
        if bound > 2**62 // n:  # keep the combined code inside 63 bits
            windows = np.unique(windows, return_inverse=True)[1]
            bound = n
        windows = windows * n + ids[shift : n - width + 1 + shift]
        bound *= n
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice)
    covered = np.zeros(n, bool)
    for shift in range(width):
        covered[shift : n - width + 1 + shift] |= starts
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; a NULL text counts as empty."""
    data = text.encode("utf-8") if text else b""
    words = data.split()
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars, blanks, symbols, upper, lower, digits, exclaims, marks = (histogram @ _CLASSES).tolist()
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (
        len(words),
        chars - blanks,
        symbols,
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        len(set(words)),
        sum(n < 4 for n in map(len, words)),
        sum(x.rstrip().endswith(LINE_ENDS) for x in lines),
        upper,
        lower,
        digits,
        exclaims,
        marks,
        max(map(len, words), default=0),
    )


def _measurer():
    def columns(ids: list, texts: list) -> list:
        rows = np.array([measure(t) for t in texts], np.int64).reshape(len(texts), len(COUNTS))
        return [ids, *rows.T]

    return columns


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every text, one row per document."""
    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_columns(rows, _measurer, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS))
