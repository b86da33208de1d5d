"""Find benchmark passages in documents with a prefix-filtered set join.

Each benchmark item is cut into windows of ``width`` words. A document holds a window only
if it holds all of the window's shingles, so one of them, the rarest in the corpus, is
enough to find every candidate. The join on that shingle is followed by the bounds that its
place in the window sets and by a word-for-word comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm import text_blocks as tb
from panelflow.session import cut_lineage

SHINGLE_WORDS = 5
WIDTH = 10
#: log2 of the bits in the filter that keeps most shingles away from the join. It has 2 MB
#: whatever the size of the benchmark; a fuller filter lets more rows through and loses none.
FILTER_BITS = 24

_WINDOWS = "item_id string, words array<string>, length int, shingle int, hashes array<bigint>"


def benchmark_windows(benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """Distinct windows of each item with the hashes of their shingles, in order.

    An item with fewer words than ``width`` is one window; one without words has none."""

    def cut(batches):
        for block in tb.blocks(batches):
            low = tb.lowered(block)
            found = tb.words(low, tb.ALPHANUMERIC)
            hashes = tb.Hashes(low.data).of(found.begin, found.end)
            whole = low.data.tobytes()
            rows = []
            for item, a, b in zip(block.rows.column("doc_id").to_pylist(), found.first[:-1], found.first[1:]):
                texts = [whole[s:e].decode() for s, e in zip(found.begin[a:b], found.end[a:b])]
                length = min(width, len(texts))
                k = min(SHINGLE_WORDS, length)
                own = tb.shingles(hashes[a:b], k).view(np.int64).tolist() if k else []
                rows += [(item, texts[i: i + length], length, k, own[i: i + length - k + 1])
                         for i in range(len(texts) - length + 1) if length]
            names = ["item_id", "words", "length", "shingle", "hashes"]
            types = [pa.string(), pa.list_(pa.string()), pa.int32(), pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    items = benchmark.select(F.col("item_id").cast("string").alias("doc_id"), F.col("text").cast("string"))
    return items.mapInArrow(cut, _WINDOWS).distinct()


def _filter(windows: DataFrame) -> tuple[list[int], np.ndarray]:
    """Shingle lengths in use and a bitmap of the shingles' hashes."""
    slot = F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1)
    cells = (windows.select("shingle", F.explode("hashes").alias("hash"))
             .groupBy("shingle", F.shiftright(slot, 5).alias("cell"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(hash & 31 as int))")).alias("bits")).toArrow())
    bitmap = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    np.bitwise_or.at(bitmap, cells["cell"].to_numpy(), cells["bits"].to_numpy().astype(np.uint32))
    return sorted(set(cells["shingle"].to_pylist())), bitmap


def _known_shingles(low, found, lengths, bitmap):
    """(shingle length, first words, hashes) of the shingles that pass the filter."""
    hashes = tb.Hashes(low.data).of(found.begin, found.end)
    text = found.text_of()
    for k in lengths:
        own = tb.shingles(hashes, k)
        slot = own & np.uint64((1 << FILTER_BITS) - 1)
        hit = (bitmap[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32)) & 1 == 1
        at = np.flatnonzero(hit)
        at = at[text[at] == text[at + k - 1]]
        yield k, at, own[at].view(np.int64)


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a benchmark
    window), ``items`` (sorted ids of the items found, as strings) and ``spans`` (start word,
    length and item of each occurrence).

    ``benchmark`` has ``item_id`` and ``text``. Null and empty texts have no words and are
    never hit; repeated documents are judged row by row; an empty benchmark hits nothing.
    """
    source = tb.text_column(docs, id_column, text_column)
    windows = cut_lineage(benchmark_windows(benchmark, width), "benchmark-windows")
    lengths, bitmap = _filter(windows)

    def count(batches):
        for block in tb.blocks(batches):
            low = tb.lowered(block)
            found = tb.words(low, tb.ALPHANUMERIC)
            for _, _, hashes in _known_shingles(low, found, lengths, bitmap):
                seen, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], names=["hash", "n"])

    frequency = (source.select("text").mapInArrow(count, "hash bigint, n bigint")
                 .groupBy("hash").agg(F.sum("n").alias("n")))
    places = windows.select("item_id", "words", "length", F.posexplode("hashes").alias("offset", "hash"))
    prefix = (places.join(frequency, "hash", "left")
              .groupBy("item_id", "words", "length")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "hash", "offset")).alias("rarest"))
              .where("rarest.n > 0")
              .select("item_id", "words", "length", "rarest.hash", "rarest.offset"))

    def probe(batches):
        schema = pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("first", pa.int32()), ("near", pa.string())])
        for block in tb.blocks(batches):
            low = tb.lowered(block)
            found = tb.words(low, tb.ALPHANUMERIC)
            text, whole = found.text_of(), low.data.tobytes()
            near: list[list] = [[] for _ in range(block.rows.num_rows)]
            begin, end = found.begin, found.end
            for k, at, hashes in _known_shingles(low, found, lengths, bitmap):
                own = text[at]
                left = np.maximum(at - width + k, found.first[own])
                right = np.minimum(at + width, found.first[own + 1])
                for t, h, a, lo, hi, base in zip(own.tolist(), hashes.tolist(), at.tolist(), left.tolist(),
                                                 right.tolist(), found.first[own].tolist()):
                    joined = b" ".join([whole[s:e] for s, e in zip(begin[lo:hi].tolist(), end[lo:hi].tolist())])
                    near[t].append({"hash": h, "at": a - base, "first": lo - base, "near": joined.decode()})
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("row"), block.rows.column("doc_id"),
                 pa.array(found.counts), pa.array(near, pa.list_(schema))],
                names=["row", "doc_id", "n_words", "near"])

    kind = source.schema["doc_id"].dataType.simpleString()
    probed = cut_lineage(tb.numbered(source).mapInArrow(
        probe, f"row bigint, doc_id {kind}, n_words bigint, "
               "near array<struct<hash:bigint, at:int, first:int, near:string>>"), "benchmark-probes")
    start = F.col("at") - F.col("offset")
    occurrences = (probed.select("row", "n_words", F.inline("near")).join(prefix, "hash")
                   .withColumn("start", start)
                   .where("start >= first and start + length <= n_words")
                   .where(F.slice(F.split("near", " "), F.col("start") - F.col("first") + 1, F.col("length"))
                          == F.col("words")))
    inside = F.sequence("start", F.col("start") + F.col("length") - 1)
    hits = occurrences.groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(inside)))).cast("bigint").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.sort_array(F.collect_set(F.struct("start", "length", "item_id"))).alias("spans"))
    return (probed.select("row", "doc_id", "n_words").join(hits, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,length:int,item_id:string>>"))
                    .alias("spans")))
