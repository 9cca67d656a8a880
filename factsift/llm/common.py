"""Helpers shared by the training-data operators: folds, samples and text bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"\x20\x09-\x0D"


def fold(key: Column, folds: int) -> Column:
    """A stable fold number of a row, from the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def row_key() -> Column:
    """Tells rows apart by doc_id and, where several share one, by text; rows without doc_id come last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, values = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(values or b"", np.uint8), ends


def text_blocks(column: pa.Array, overlap: int, most: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of about ``most`` bytes: (rows, starts, bytes, offsets).

    Texts longer than a block are continued in the next one, repeating
    ``overlap`` bytes, so that every string of ``overlap + 1`` bytes lies whole
    in exactly one piece. ``rows`` numbers the column's row of each piece, and
    ``starts`` says where in its text a piece begins.
    """
    data, ends = utf8(column)
    rows, starts, pieces, size = [], [], [], 0
    for row in np.flatnonzero(np.diff(ends)):
        start, end = int(ends[row]), int(ends[row + 1])
        while True:
            stop = min(end, start + most)
            rows.append(row)
            starts.append(start - int(ends[row]))
            pieces.append(data[start:stop])
            size += stop - start
            if size >= most:
                yield _joined(rows, starts, pieces)
                rows, starts, pieces, size = [], [], [], 0
            if stop == end:
                break
            start = stop - overlap
    if rows:
        yield _joined(rows, starts, pieces)


def _joined(rows: list[int], starts: list[int], pieces: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    return np.array(rows), np.array(starts), np.concatenate(pieces), np.cumsum([0, *map(len, pieces)])


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every ``n``-gram of each piece into ``2**bits`` buckets: (bucket, piece) per n-gram."""
    if len(data) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    wide = data.astype(np.uint64)
    code = wide[: len(data) - n + 1].copy()
    for k in range(1, n):
        code |= wide[k : len(data) - n + 1 + k] << np.uint64(8 * k)
    code *= np.uint64(0x9E3779B97F4A7C15)
    code >>= np.uint64(64 - bits)
    piece = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = piece[: len(code)] == piece[n - 1 :]
    return code.view(np.int64)[whole], piece[: len(code)][whole]


#: Folds A-Z to a-z and every other ASCII character but letters to a space.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)


def sampled(df: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows of ``df`` (all, if it has no more), chosen by a hash of ``key``."""
    rows = df.count()
    if rows <= most:
        return df
    return df.where(F.xxhash64(F.lit("sample"), key) < F.lit((most << 64) // rows - (1 << 63)))
