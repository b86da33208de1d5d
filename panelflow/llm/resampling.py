"""Importance resampling: draw the documents whose word runs look most like a target collection.

Runs of one to three words are features, counted in hashed buckets: the CRC-32 of the run's bytes picks the
bucket. A document weighs as much as its features are more common in the target than in the corpus, and a
random term per document turns the order of the weights into a weighted draw without replacement.

Most words and pairs of a text are among the most frequent ones. Every task holds their CRC states and
buckets in a small table; what the table lacks is worked out from its bytes. Both ways give the same bucket, so
the table only saves time.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm import text_blocks as tb
from panelflow.operators.common import in_order
from panelflow.session import cut_lineage

BUCKETS = 10_000
#: Places for frequent words, and for frequent pairs; of two that fall on one place the more frequent one stays.
SLOTS = 1 << 16
#: A block reports words and pairs that make up at least this share of its words.
FREQUENT = 1 / (1 << 14)
#: Frequent words are compared by all of their bytes, so they have no more than this.
WORD_BYTES = 16
_LOW_BYTES = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)


def _crc_shifts() -> np.ndarray:
    """``[n, i, b]``: what byte ``i`` with value ``b`` of a CRC becomes when ``n`` bytes follow, but for their own CRC."""
    bytewise = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    out = np.empty((256, 4, 256), np.uint32)
    out[0] = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    for n in range(1, 256):
        out[n] = bytewise[out[n - 1] & 255] ^ out[n - 1] >> 8
    return out


_SHIFTS = _crc_shifts()


def joined_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings on end, from theirs and the second one's number of bytes."""
    out, left = first, size
    while True:
        step = np.minimum(left, 255)
        out = (_SHIFTS[step, 0, out & 255] ^ _SHIFTS[step, 1, out >> 8 & 255]
               ^ _SHIFTS[step, 2, out >> 16 & 255] ^ _SHIFTS[step, 3, out >> 24])
        left = left - step
        if not left.any():
            return out ^ second


def _word_keys(data: np.ndarray, found: tb.Words) -> tuple[np.ndarray, np.ndarray]:
    """The first 16 bytes of each word as two numbers; words hold no zero bytes, so shorter ones can't clash."""
    padded = np.append(data, np.zeros(WORD_BYTES + 8, np.uint8))
    eight = np.ndarray(len(data) + WORD_BYTES, "<u8", padded, strides=(1,))
    size = found.end - found.begin
    return (eight[found.begin] & _LOW_BYTES[np.minimum(size, 8)],
            eight[found.begin + 8] & _LOW_BYTES[np.clip(size - 8, 0, 8)])


def _slot(*keys: np.ndarray) -> np.ndarray:
    total = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        total = tb.mixed(total * np.uint64(tb.MULTIPLIER) + key.astype(np.uint64))
    return (total & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass
class Head:
    """Frequent words by slot, with their CRC, and frequent pairs by slot, with their bucket."""

    word_keys: np.ndarray
    word_crc: np.ndarray
    pair_keys: np.ndarray
    pair_bucket: np.ndarray

    @classmethod
    def of(cls, words: list[bytes], pairs: list[tuple[bytes, bytes]]) -> Head:
        """``words``, of up to 16 bytes, and ``pairs`` of such words start with the most frequent ones."""
        head = cls(np.zeros((2, SLOTS), np.uint64), np.zeros(SLOTS, np.uint32), np.full(SLOTS, -1), np.zeros(SLOTS, np.int64))
        for word, slot, *key in reversed(list(zip(words, *head._places(words)))):
            head.word_keys[:, slot] = key
            head.word_crc[slot] = zlib.crc32(word)
        first, second = (head.find(*head._places([p[i] for p in pairs])) for i in (0, 1))
        key = first * SLOTS + second
        both = np.flatnonzero((first >= 0) & (second >= 0))[::-1]
        slot = _slot(key)
        for i in both.tolist():
            head.pair_keys[slot[i]] = key[i]
            head.pair_bucket[slot[i]] = zlib.crc32(b" ".join(pairs[i])) % BUCKETS
        return head

    @staticmethod
    def _places(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        low, high = np.frombuffer(b"".join(w.ljust(WORD_BYTES, b"\0") for w in words), "<u8").reshape(-1, 2).T
        return _slot(low, high), low, high

    def find(self, slot: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The slot if it holds that word, else -1."""
        return np.where((self.word_keys[0, slot] == low) & (self.word_keys[1, slot] == high) & (low != 0), slot, -1)


def _buckets(block: tb.Block, head: Head):
    """Words of a block, and for each run length the first words and buckets of its runs."""
    low = tb.lowered(block)
    found = tb.words(low, tb.ALPHANUMERIC)
    size, text = found.end - found.begin, found.text_of()
    keys = _word_keys(low.data, found)
    slot = np.where(size <= WORD_BYTES, head.find(_slot(*keys), *keys), -1)
    crc = head.word_crc[slot]
    whole, rest = low.data.tobytes(), np.flatnonzero(slot < 0)
    crc[rest] = [zlib.crc32(whole[a:b]) for a, b in zip(found.begin[rest].tolist(), found.end[rest].tolist())]
    runs = [(np.arange(len(crc)), (crc % BUCKETS).astype(np.int64))]

    # The CRC of each word with a space before it continues that of the run in front of it.
    spaced = joined_crc(np.full(len(crc), zlib.crc32(b" "), np.uint32), crc, size)
    at = np.flatnonzero(text[1:] == text[:-1])
    pair = joined_crc(crc[at], spaced[at + 1], size[at + 1] + 1)
    key = slot[at] * SLOTS + slot[at + 1]
    place = _slot(key)
    known = (slot[at] >= 0) & (slot[at + 1] >= 0) & (head.pair_keys[place] == key)
    runs.append((at, np.where(known, head.pair_bucket[place], pair % BUCKETS)))
    more = np.flatnonzero((at + 2 < len(text)) & (text[np.minimum(at + 2, len(text) - 1)] == text[at]))
    last = at[more] + 2
    runs.append((at[more], (joined_crc(pair[more], spaced[last], size[last] + 1) % BUCKETS).astype(np.int64)))
    return found, runs


def _frequent(texts: DataFrame) -> Head:
    """The most frequent words and pairs of the corpus. Blocks report only what is frequent in them, so no
    task sends more than a bounded number for each block."""
    def report(batches):
        for block in tb.blocks(batches, size=8 << 20):
            low = tb.lowered(block)
            found = tb.words(low, tb.ALPHANUMERIC)
            whole, text = low.data.tobytes(), found.text_of()
            hashes = tb.Hashes(low.data).of(found.begin, found.end)
            inside = np.flatnonzero(text[1:] == text[:-1])
            short = found.end - found.begin <= WORD_BYTES
            pairs = np.flatnonzero((text[1:] == text[:-1]) & short[1:] & short[:-1])

            def words(at):
                return pa.array([whole[a:b] for a, b in zip(found.begin[at].tolist(), found.end[at].tolist())], pa.binary())

            for run, at, own in ((1, np.flatnonzero(short), hashes[short]), (2, pairs, tb.shingles(hashes, 2)[pairs])):
                _, first, n = np.unique(own, return_index=True, return_counts=True)
                often = n >= max(2, FREQUENT * len(hashes))
                at = at[first[often]]
                yield pa.RecordBatch.from_arrays(
                    [words(at), words(at + 1) if run == 2 else pa.nulls(len(at), pa.binary()), pa.array(n[often])],
                    names=["word", "next", "n"])

    counted = cut_lineage(texts.mapInArrow(report, "word binary, next binary, n bigint")
                          .groupBy("word", "next").agg(F.sum("n").alias("n")), "frequent-words")
    words, pairs = (counted.where(kind).orderBy(F.desc("n"), "word", "next").limit(SLOTS).toArrow()
                    for kind in ("next is null", "next is not null"))
    return Head.of(words["word"].to_pylist(), list(zip(pairs["word"].to_pylist(), pairs["next"].to_pylist())))


def _totals(texts: DataFrame, shared) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for block in tb.blocks(batches):
            for _, buckets in _buckets(block, shared.value)[1]:
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    found = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def _gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log of how much more common each bucket is in the target, each count raised by one."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def draw(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Weigh every document and draw ``percent`` of those with at least ``min_words`` words.

    ``target`` holds the texts to resemble, under the same column name. Returns ``doc_id``, ``n_words``,
    ``n_features``, ``weight`` (the features' gains in thousandths of a nat, added up), ``score`` (the weight with
    the document's random term) and ``rank`` (from 1 by falling score, then smaller id; null if not drawn).
    Null and empty texts have no features, weigh 0 and are never drawn. The random term depends on ``seed`` and the
    id alone, so rows that repeat an id share it, and each is weighed and drawn as a row of its own. Without
    documents, or without target texts, all counts are 0 and the same formulas hold.
    """
    source = tb.text_column(docs, id_column, text_column)
    texts, wanted = source.select("text"), target.select(F.col(text_column).cast("string").alias("text"))
    context = docs.sparkSession.sparkContext
    head = context.broadcast(_frequent(texts))
    gains = context.broadcast(_gains(_totals(texts, head), _totals(wanted, head)))

    def weigh(batches):
        for block in tb.blocks(batches):
            found, runs = _buckets(block, head.value)
            gain = np.zeros(len(found.begin) + 1, np.int64)
            for first, buckets in runs:
                gain[first + 1] += gains.value[buckets]
            weight = np.cumsum(gain)[found.first]
            n = found.counts
            features = n + np.maximum(n - 1, 0) + np.maximum(n - 2, 0)
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(n), pa.array(features), pa.array(np.diff(weight))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    kind = source.schema["doc_id"].dataType.simpleString()
    weighed = source.mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("_able", F.col("n_words") >= min_words)
    order = [F.desc("_able"), F.desc("score"), F.col("doc_id")]
    placed = in_order(cut_lineage(scored, "weighed-documents"), order, "ranked-documents")
    number = placed.where("_able").count() * percent // 100
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("_able") & (F.col("position") <= number), F.col("position")).alias("rank"))
