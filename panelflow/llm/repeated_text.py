"""Remove passages that the corpus already holds, found with suffix arrays.

Every stretch of ``length`` bytes is filed under its anchor, the smallest hash among the short
strings inside it. Equal stretches have equal anchors wherever they stand, so neighbouring stretches with
one anchor travel as one fragment and all copies of a fragment meet under one key. Exact
copies are settled by keeping the earliest. The earliest copies of differing fragments that share a key
are then sorted by their suffixes, shard by shard, and stretches that agree in ``length`` bytes
lie side by side. An anchor with more such fragments than a shard holds is split: its fragments are cut
where the anchor's place in the stretch changes, and filed under the bytes that each part's stretches share.
Where even those bytes have too many differing parts, every stretch is compared on its own.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm import text_blocks as tb
from panelflow.llm.suffix_array import suffix_runs
from panelflow.operators.common import in_order
from panelflow.session import cut_lineage

LENGTH = 100
ANCHOR_BYTES = 32
#: Fragments are sorted together in shards of about this many bytes; those of one key share a shard.
SHARD_BYTES = 1 << 20
#: Texts are cut into fragments in blocks of this many bytes; a block takes a dozen arrays of 8 bytes per byte.
BLOCK_BYTES = 1 << 20
#: A key with more differing fragments than this is split; so is one with more differing parts.
CROWDED = 4096
#: Neighbouring stretches that stay together when a key is split.
PART = 9


def _fragments(block: tb.Block, length: int, width: int):
    """First stretch, number of stretches, anchor, text, key and content hash of each fragment."""
    n = len(block.data)
    if n < length:
        return [np.zeros(0, np.int64)] * 6
    hashes = tb.Hashes(block.data)
    at = np.arange(n - width + 1)
    strings = hashes.of(at, at + width)
    least = (strings & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span, reach = length - width + 1, 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[: len(least) - (span - reach)], least[span - reach:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(block.starts) - 1), np.diff(block.starts))[: len(anchor)]
    inside = np.arange(len(anchor)) + length <= block.starts[text + 1]
    change = np.ones(len(anchor), bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    begin = np.flatnonzero(change)
    count = np.diff(begin, append=len(anchor))
    begin, count = begin[inside[begin]], count[inside[begin]]
    return begin, count, anchor[begin], text[begin], strings[anchor[begin]], hashes.of(begin, begin + count + length - 1)


def _parts(text: bytes, start: int, count: int, anchor: int, length: int, size: int):
    """Cut a fragment into parts of up to ``size`` stretches: key, first stretch and bytes of each.

    Equal stretches hold the anchor at the same offset, so they fall to parts with the same key."""
    stop = start + count
    while start < stop:
        last = anchor - (anchor - start) // size * size
        shared = text[last: last - size + 1 + length]
        end = min(stop, last + 1)
        yield int.from_bytes(xxhash.xxh64_digest(shared), "big", signed=True), start, text[start: end - 1 + length]
        start = end


def _told_apart(source: DataFrame) -> DataFrame:
    """Give rows that share an id but not their text ids of their own, in the order of the old ones and then of the
    texts' hashes. ``name`` keeps the old id."""
    known = source.where("doc_id is not null")
    if not known.groupBy("doc_id").count().where("count > 1").limit(1).count():
        return source.withColumn("name", F.col("doc_id"))
    look = F.xxhash64("text").alias("look")
    places = in_order(known.select("doc_id", look).distinct(), ["doc_id", "look"], "texts-of-ids")
    return (source.select("*", look).join(places, ["doc_id", "look"], "left")
            .select(F.col("position").alias("doc_id"), F.col("doc_id").alias("name"), "text"))


def _packed(source: DataFrame) -> DataFrame:
    """Texts compressed for the trip through a shuffle, with the other columns."""
    names = [c for c in source.columns if c != "text"]

    def run(batches):
        for block in tb.blocks(batches):
            packed = pa.array([zlib.compress(t, 1) for t in block.texts()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(block.rows.column(c) for c in names), packed], names=[*names, "packed"])

    return source.mapInArrow(run, ", ".join(f"{c} bigint" for c in names) + ", packed binary")


def _later_copies(*columns: np.ndarray) -> np.ndarray:
    """Which rows have an earlier one with the same first two columns, by the order of the others."""
    order = np.lexsort(columns[::-1])
    late = np.zeros(len(order), bool)
    late[order[1:]] = np.logical_and(*(c[order[1:]] == c[order[:-1]] for c in columns[:2]))
    return late


def _shared_stretches(doc: np.ndarray, start: np.ndarray, pieces: list[bytes], length: int):
    """Stretches of a shard's fragments that an earlier place in the shard also holds."""
    text = np.frombuffer(b"\xff".join([*pieces, b""]), np.uint8)
    begin = np.concatenate(([0], np.cumsum([len(p) + 1 for p in pieces])))
    whole = np.zeros(len(text), bool)
    for a, b in zip(begin[:-1], begin[1:]):
        whole[a: b - length] = True
    ordered = np.concatenate([run[whole[run]] for run in suffix_runs(text, length)])
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    fresh = np.ones(len(ordered), bool)
    for at in range(1, len(ordered), 1 << 15):
        stop = min(len(ordered), at + (1 << 15))
        fresh[at:stop] = (windows[ordered[at:stop]] != windows[ordered[at - 1: stop - 1]]).any(1)
    piece = np.searchsorted(begin, ordered, "right") - 1
    own, place = doc[piece], start[piece] + ordered - begin[piece]
    group = np.cumsum(fresh)
    order = np.lexsort((place, own, group))
    own, place, group = own[order], place[order], group[order]
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))[group - 1]
    late = (own != own[first]) | (place != place[first])
    own, place = own[late], place[late]
    order = np.lexsort((place, own))
    own, place = own[order], place[order]
    heads = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (place[1:] > place[:-1] + 1)))) if len(own) else []
    tails = np.append(heads[1:], len(own)) - 1 if len(own) else []
    return own[heads], place[heads], place[tails] - place[heads] + 1


def repeated_stretches(source: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where stretches of ``length`` bytes begin that an earlier place also holds: ``doc_id``, ``start``
    (byte) and ``count`` (of consecutive starts). Earlier means a smaller id, or the same text further left.

    ``source`` has integer ``doc_id``, one text for each, and ``text``. Rows without an id take no part."""
    source = source.select("doc_id", "text")
    width = min(ANCHOR_BYTES, length)
    part = min(PART, length - width + 1)

    def cut(batches):
        for block in tb.blocks(batches, size=BLOCK_BYTES):
            begin, count, anchor, text, key, content = _fragments(block, length, width)
            key, content = (x.astype(np.uint64) for x in (key, content))
            ids = block.rows.column("doc_id").to_numpy()[text]
            place = ((begin - block.starts[text]) * 128 + count) * 128 + anchor - begin
            # What has an earlier copy in its own block needs no other one, so it goes to a key of its own.
            copy = _later_copies(key, content, ids, place)
            key[copy] = tb.mixed((ids[copy].astype(np.uint64) * np.uint64(tb.MULTIPLIER)) ^ place[copy].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (key.view(np.int64), content.view(np.int64), ids, place, copy)],
                names=["key", "content", "doc_id", "place", "copy"])

    if length - width + 1 > 127:
        raise ValueError("length may exceed the anchor's by 126 bytes at most")
    place = F.struct("doc_id", "place")
    alike = Window.partitionBy("key", "content").orderBy("doc_id", "place")
    filed = (source.where("doc_id is not null").mapInArrow(cut, "key bigint, content bigint, doc_id bigint, place bigint, copy boolean")
             .withColumn("copy", F.col("copy") | (F.first(place).over(alike) != place))
             .withColumn("differs", F.min("content").over(Window.partitionBy("key"))
                         != F.max("content").over(Window.partitionBy("key")))
             .where("copy or differs").select("key", "doc_id", "place", "copy"))
    filed = cut_lineage(filed, "fragments")
    start, count = F.shiftright("place", 14), F.shiftright("place", 7).bitwiseAND(127)
    copies = filed.where("copy").select("doc_id", start.alias("start"), count.alias("count"))

    def fetch(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at] for c in ("doc_id", "packed", "own")}
                text = zlib.decompress(row["packed"].as_py())
                own = row["own"].values
                place, key, crowded = np.unique(
                    np.stack([own.field(c).to_numpy(zero_copy_only=False) for c in ("place", "key", "crowded")]), axis=1)
                found = []
                for p, k, split in zip(place.tolist(), key.tolist(), crowded.tolist()):
                    begin, n = p >> 14, p >> 7 & 127
                    if split:
                        found += _parts(text, begin, n, begin + (p & 127), length, part)
                    else:
                        found.append((k, begin, text[begin: begin + n + length - 1]))
                keys, starts, pieces = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array([row["doc_id"].as_py()] * len(keys), pa.int64()),
                     pa.array(starts, pa.int64()), pa.array(pieces, pa.binary())],
                    names=["key", "doc_id", "start", "piece"])

    first = filed.where("not copy")
    crowds = first.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.lit(1).cast("bigint").alias("crowded"))
    crowds = cut_lineage(crowds, "crowded-keys")  # few; joined without moving the fragments by key
    first = first.join(crowds, "key", "left").fillna(0, ["crowded"])
    wanted = first.groupBy("doc_id").agg(F.collect_list(F.struct("place", "key", "crowded")).alias("own"))
    pieces = (_packed(source).join(wanted, "doc_id")
              .mapInArrow(fetch, "key bigint, doc_id bigint, start bigint, piece binary"))

    names = ["doc_id", "start", "count", "piece"]

    def sort(batches):
        rows, size = [], 0
        last, kept = (None, None), None  # key and piece of the row kept last, and its place
        first, crowded = 0, False  # where the rows of the last key begin, and whether it has too many

        def stretches(doc, start, count):
            return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in (doc, start, count)),
                                               pa.nulls(len(doc), pa.binary())], names=names)

        def close():
            doc, start, piece = zip(*rows)
            return stretches(*_shared_stretches(np.array(doc), np.array(start), piece, length))

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("key", "doc_id", "start", "piece")]
            again, single = [], []
            for key, doc, start, piece in zip(*columns):
                if (key, piece) == last:  # a copy of the row kept last, which is earlier or the same place
                    if (doc, start) != kept:
                        again.append((doc, start, len(piece) - length + 1))
                    continue
                if key != last[0]:
                    if size >= SHARD_BYTES:
                        yield close()
                        rows, size = [], 0
                    first, crowded = len(rows), False
                last, kept = (key, piece), (doc, start)
                if not crowded and len(rows) - first >= CROWDED:
                    crowded = True
                    single += rows[first:]
                    size -= sum(len(p) for _, _, p in rows[first:])
                    del rows[first:]
                if crowded:
                    single.append((doc, start, piece))
                else:
                    rows.append((doc, start, piece))
                    size += len(piece)
            if again:
                yield stretches(*zip(*again))
            if single:
                doc, start, piece = zip(*single)
                yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int64()),
                                                  pa.nulls(len(doc), pa.int64()), pa.array(piece, pa.binary())], names=names)
        if rows:
            yield close()

    sorted_pieces = pieces.repartition("key").sortWithinPartitions("key", "piece", "doc_id", "start")
    found = cut_lineage(sorted_pieces.mapInArrow(sort, "doc_id bigint, start bigint, count bigint, piece binary"), "repeats")
    single = (found.where("piece is not null")
              .select("doc_id", "start", "piece", F.explode(F.expr(f"sequence(0, length(piece) - {length})")).alias("at"))
              .select("doc_id", (F.col("start") + F.col("at")).alias("start"), F.expr(f"substring(piece, at + 1, {length})").alias("stretch")))
    own = F.struct("doc_id", "start")
    late = (single.withColumn("late", F.first(own).over(Window.partitionBy("stretch").orderBy("doc_id", "start")) != own)
            .where("late").select("doc_id", "start", F.lit(1).cast("bigint").alias("count")))
    return copies.union(found.where("piece is null").drop("piece")).union(late)


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """Every text without the bytes that lie in a repeated stretch: ``doc_id``, ``kept`` (binary), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (runs of removed bytes).

    Stretches are judged on the input, not on what is left of it. A cut may fall inside a character; with
    ``whole_characters`` the rest of it goes too, so that ``kept`` is text. Null texts are empty, and rows with a
    null id lose nothing. Ids are integers. Rows that share an id are judged one by one, in the order of their
    texts' hashes; but equal rows count as one text, so neither loses what only the other one repeats."""
    source = tb.text_column(docs, id_column, text_column).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    source = _told_apart(source)
    repeats = repeated_stretches(source, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("own"))

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                kept, counts = [], []
                for packed, own in zip(part.column("packed"), part.column("own")):
                    text = np.frombuffer(zlib.decompress(packed.as_py()), np.uint8)
                    edge = np.zeros(len(text) + 1, np.int64)
                    if own.is_valid:
                        start = own.values.field("start").to_numpy()
                        np.add.at(edge, start, 1)
                        np.add.at(edge, start + own.values.field("count").to_numpy() + length - 1, -1)
                    gone = np.cumsum(edge)[:-1] > 0
                    if whole_characters and gone.any():
                        character = np.cumsum(text & 0xC0 != 0x80)
                        gone = (np.bincount(character[gone], minlength=character[-1] + 1) > 0)[character]
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                    kept.append(text[~gone].tobytes())
                    counts.append((len(text), int(gone.sum()), spans))
                yield pa.RecordBatch.from_arrays(
                    [part.column("name"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in zip(*counts))],
                    names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (_packed(source).join(repeats, "doc_id", "left")
            .mapInArrow(cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"))
