"""Texts as byte arrays: the tokenising and hashing that the corpus operators share.

Spark hands Arrow batches to ``DataFrame.mapInArrow``. The helpers here cut such a batch into
blocks of a few megabytes and find words, word hashes and shingle hashes of all texts of a
block with a handful of numpy passes, so no Python code runs per word. A null text counts
as an empty one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that belong to a word when only white space separates words.
SPACED = np.ones(256, bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False
#: Bytes that belong to a word when punctuation separates words too (after lower-casing).
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


@dataclass
class Block:
    """Texts ``data[starts[i]:starts[i + 1]]`` and their rows in the batch."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray

    def texts(self) -> Iterator[bytes]:
        whole = self.data.tobytes()
        at = self.starts.tolist()
        return (whole[a:b] for a, b in zip(at[:-1], at[1:]))


@dataclass
class Words:
    """Word ``i`` is ``data[begin[i]:end[i]]``; text ``t`` has the words ``first[t]`` up to ``first[t + 1]``."""

    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of about ``size`` bytes; a longer text has a block of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            stop = min(stop, len(texts))
            at = offsets[row: stop + 1]
            yield Block(batch.slice(row, stop - row), data[at[0]: at[-1]], at - at[0])
            row = stop


def lowered(block: Block) -> Block:
    """The block with A-Z in lower case."""
    return Block(block.rows, LOWER[block.data], block.starts)


def words(block: Block, alphabet: np.ndarray = SPACED) -> Words:
    """Runs of ``alphabet`` bytes; runs never cross from one text into the next."""
    inside = np.zeros(len(block.data) + 1, bool)
    inside[:-1] = alphabet[block.data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = block.starts[:-1][np.diff(block.starts) > 0]
    opens[edges] = inside[edges]
    closes = np.zeros(len(inside), bool)
    closes[1:] = inside[:-1] & ~inside[1:]
    closes[edges[1:]] = inside[edges[1:] - 1]
    begin = np.flatnonzero(opens)
    return Words(begin, np.flatnonzero(closes), np.searchsorted(begin, block.starts))


@functools.lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` for i < n, modulo 2**64; kept for the usual block size."""
    size = 2 * BLOCK_BYTES
    return _powers(base, size)[:n] if n <= size else _powers.__wrapped__(base, n)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hashes:
    """64-bit hashes of any byte ranges of an array, from running sums of weighted bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(MULTIPLIER, max(1, len(data)))[: len(data)], out=self.sums[1:])
        self.shift = powers(_INVERSE, len(data) + 1)

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.shift[begin] + (end - begin).astype(np.uint64))


def shingles(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; the caller drops those that leave their text."""
    n = max(0, len(word_hashes) - length + 1)
    total = np.full(n, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(MULTIPLIER) + word_hashes[i: i + n]
    return mixed(total)


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``row``, an id that no other row has, for joining results back to rows whose own ids may repeat.

    It counts on within each partition. Only sound in a table that is written before it is read."""
    return docs.withColumn("row", F.monotonically_increasing_id())


def text_column(docs: DataFrame, id_column: str, text_column: str, *more: str) -> DataFrame:
    """Only what an operator needs, under fixed names, so that other columns can't clash."""
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                       *(F.col(c) for c in more))


def sampled(docs: DataFrame, rows: int) -> DataFrame:
    """At most about ``rows`` documents, those with the smallest hashed ``doc_id``, repeats included.

    Only ids are ordered; their number is bounded, so they are broadcast to the documents."""
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(rows)
    return docs.join(F.broadcast(ids), "doc_id", "left_semi")
