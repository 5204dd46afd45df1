"""Statistics of one whole text, shared by the document filters.

A word is a run of bytes other than the six ASCII white-space characters, so
``bytes.split()`` finds exactly the words. Everything is counted over the whole
text; a NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = b"#*$%&|<>"
WINDOW = 8

STAT_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_chars", "n_letters", "n_upper", "n_digits", "n_lines", "n_stops",
              "n_commas", "n_short_words", "n_distinct_words")

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.arange(256)
_CLASSES = {
    "n_chars": (_BYTES & 0xC0) != 0x80,
    "n_spaces": np.isin(_BYTES, list(b" \t\n\r\v\f")),
    "n_symbols": np.isin(_BYTES, list(SYMBOLS)),
    "n_upper": (_BYTES >= 65) & (_BYTES <= 90),
    "n_letters": ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128) | (_BYTES >= 0xC0),
    "n_digits": (_BYTES >= 48) & (_BYTES <= 57),
    "n_lines": _BYTES == 10,
    "n_stops": np.isin(_BYTES, list(b".!?")),
    "n_commas": _BYTES == 44,
}
_SPACE = _CLASSES["n_spaces"]
_CLASS_NAMES = tuple(_CLASSES)
_CLASS_TABLE = np.stack([_CLASSES[k] for k in _CLASS_NAMES], axis=1).astype(np.int64)


def repeated_window_words(hashes: np.ndarray, width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words found twice or more.

    ``hashes`` holds one 64-bit hash per word; windows are compared by a
    64-bit polynomial hash of those.
    """
    n = len(hashes) - width + 1
    if n < 2:
        return 0
    h = np.zeros(n, np.uint64)
    for k in range(width):
        h *= _MIX
        h += hashes[k:k + n]
    in_order = np.sort(h)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(h, twice))
    covered = np.zeros(len(hashes) + 1, np.int64)
    covered[starts] += 1
    covered[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(covered)))


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The counts named in ``STAT_NAMES`` for one UTF-8 text."""
    data = np.frombuffer(text, np.uint8)
    by_class = dict(zip(_CLASS_NAMES, (np.bincount(data, minlength=256) @ _CLASS_TABLE).tolist()))
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    gaps = np.diff(np.flatnonzero(_SPACE[data]), prepend=-1, append=len(data))
    return (len(words), by_class["n_chars"] - by_class["n_spaces"], by_class["n_symbols"],
            len(lines) - len(set(lines)), repeated_window_words(hashes),
            by_class["n_chars"], by_class["n_letters"], by_class["n_upper"], by_class["n_digits"],
            by_class["n_lines"], by_class["n_stops"], by_class["n_commas"],
            int(np.count_nonzero((gaps > 1) & (gaps < 5))), len(set(words)))


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """Each value of a string or binary Arrow column as bytes; NULL as none."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


@F.arrow_udf(T.ArrayType(T.LongType(), False))
def _statistics(text: pa.Array) -> pa.Array:
    rows = np.array([text_statistics(t) for t in text_bytes(text)], np.int64)
    offsets = np.arange(len(text) + 1, dtype=np.int32) * len(STAT_NAMES)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1)))


def statistics(text: Column) -> Column:
    """The counts named in ``STAT_NAMES`` as one array; only the text goes to
    the Python worker."""
    return _statistics(text)
