"""Helpers for operators that process text with NumPy in blocks of bounded size."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")

# Characters or bytes per block. Intermediate arrays use tens of bytes for each one.
BLOCK_SIZE = 1 << 19
_CONVERSION_BATCH_ROWS = 256
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_END = re.compile(r"\S(?= )")


def iter_blocks(
    items: Iterable[Item], size_fn: Callable[[Item], int] = len, limit: int = BLOCK_SIZE
) -> Iterator[list[Item]]:
    """Yield lists of consecutive items, ending each list as soon as its total size reaches `limit`."""
    block, size = [], 0
    for item in items:
        block.append(item)
        size += size_fn(item) + 1
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def iter_text_blocks(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Yield blocks as (text indices, chunks). Long texts are split at the end of a word, just before a space."""

    def iter_chunks(text: str) -> Iterator[str]:
        start = 0
        while boundary := _WORD_END.search(text, start + BLOCK_SIZE):
            yield text[start : boundary.end()]
            start = boundary.end()
        yield text[start:]

    indexed_chunks = (
        (index, chunk)
        for index, text in enumerate(texts)
        for chunk in iter_chunks(text)
    )
    for block in iter_blocks(indexed_chunks, lambda item: len(item[1])):
        yield np.array([index for index, _ in block]), [chunk for _, chunk in block]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting a small slice at a time to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), _CONVERSION_BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _CONVERSION_BATCH_ROWS).columns
                )
            )


def make_text_udf(
    process_block: Callable[[list[str]], Iterable[Sequence]], schema_ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps a text column to a struct with the fields in `schema_ddl`.

    `process_block` takes a block of texts, with nulls as empty strings, and returns one sequence of values per field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            for block in iter_blocks(
                (text.as_py() or b"").decode(errors="replace") for text in texts
            ):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(process_block(block), arrow_fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    udf = F.arrow_udf(process_batches, schema)
    return lambda text: udf(text.cast("binary"))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)


def map_code_points(
    points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each character through `func`, calling it only once per distinct code point."""
    counts = np.bincount(points)
    distinct_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_points] = [func(chr(point)) for point in distinct_points]
    return lookup[points]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes so that each input bit affects the whole output (avalanche effect)."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_ODD_MULTIPLIER)
    return mixed ^ (mixed >> np.uint64(29))


class SubstringHashes:
    """Polynomial rolling hash that uses prefix sums to hash any substring of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols) + 1, _ODD_MULTIPLIER, np.uint64))
        self._undo = np.cumprod(
            np.full(len(symbols) + 1, pow(_ODD_MULTIPLIER, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(powers[1:] * symbols, out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._undo[starts]
