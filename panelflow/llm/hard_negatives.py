"""Hard negatives: for an anchor and a row like it, the most similar rows of other labels.

Similarity is the inner product of integer vectors. Anchors are scored against all rows, a block of anchors
and a tile of rows at a time, by Strassen's multiplication. Each task keeps a short heap of its best rows per
anchor; heaps of several tasks merge into one, so only they are shuffled, never scores or vectors.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.session import cut_lineage, scratch_path

#: Anchors that are scored together; every task holds their vectors and heaps.
ANCHORS = 1 << 14
#: Blocks of anchors that run at the same time.
SIDE_BY_SIDE = 4
#: Rows and anchors of a tile of scores.
TILE = 1 << 10
#: Rows that one task scores, once there are enough for all tasks of a small cluster.
TASK_ROWS = 1 << 18
SMALL_CLUSTER = 64
#: Strassen's recursion stops at this side length.
LEAF = 32
_NO_SCORE = -(1 << 62)
_NO_ID = (1 << 63) - 1


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices, exactly, with seven products of half the size instead of eight.

    Odd sides get a row or column of zeros. Sums may wrap around on the way; the result is right if it fits."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _small_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, k, j = (n // 2 for n in (a.shape[0], a.shape[1], b.shape[1]))
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = m1 + m4 - m5 + m7
    out[:i, j:] = m3 + m5
    out[i:, :j] = m2 + m4
    out[i:, j:] = m1 - m2 + m3 + m6
    return out[:rows, :columns]


def _small_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In double precision where no sum can reach 2**53, as that is just as exact and much faster."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


class Heaps:
    """The best ``size`` rows of each heap: higher scores first, then smaller ids."""

    def __init__(self, heaps: int, size: int):
        self.scores = np.full((heaps, size), _NO_SCORE)
        self.ids = np.full((heaps, size), _NO_ID)

    def push(self, at: slice, scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray) -> None:
        """Add the ``wanted`` ones of a tile of scores (a line per heap of ``at``, a column per id)."""
        held, held_ids = self.scores[at], self.ids[at]
        heaps, size = held.shape
        wanted = wanted & (scores >= held[:, -1:])
        if wanted.sum() > 4 * held.size and scores.shape[1] > size:
            # No more than each line's own best can get in; ties at the border stay until ids are compared.
            some = np.where(wanted, scores, _NO_SCORE)
            wanted &= scores >= np.partition(some, -size, axis=1)[:, -size, None]
        line, column = np.nonzero(wanted)
        if not len(line):
            return
        line = np.concatenate([np.repeat(np.arange(heaps), size), line])
        all_scores = np.concatenate([held.ravel(), scores[wanted]])
        all_ids = np.concatenate([held_ids.ravel(), ids[column]])
        order = np.lexsort((all_ids, -all_scores, line))
        place = np.arange(len(order)) - np.searchsorted(line[order], np.arange(heaps))[line[order]]
        best = order[place < size]
        self.scores[at], self.ids[at] = all_scores[best].reshape(heaps, size), all_ids[best].reshape(heaps, size)

    def batches(self, keys: dict[str, np.ndarray]):
        """What the heaps hold, as rows: the heap's keys, ``id`` and ``score``."""
        heap, place = np.nonzero(self.ids != _NO_ID)
        for i in range(0, len(heap), 1 << 16):
            h, p = heap[i: i + (1 << 16)], place[i: i + (1 << 16)]
            columns = [*(k[h] for k in keys.values()), self.ids[h, p], self.scores[h, p]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*keys, "id", "score"])


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _tiles(batches, width: int):
    for batch in batches:
        for at in range(0, batch.num_rows, TILE):
            part = batch.slice(at, TILE)
            yield (part.column("id").to_numpy(), part.column("label").to_numpy(),
                   np.ascontiguousarray(_matrix(part.column("vector"), width).T))


def _best(found: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Merge the heaps of all tasks."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _integer_rows(vectors: DataFrame, anchors: Column, scale: int, id_column: str, vector_column: str,
                  label_column: str) -> DataFrame:
    """Usable rows as id, label, anchor and integer vector, one per id, in files for about as many tasks as pay."""
    usable = (F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.col(vector_column).isNotNull()
              & F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)))
    rows = vectors.where(usable).select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    least = min(vectors.sparkSession.sparkContext.defaultParallelism, SMALL_CLUSTER)
    tasks = max(least, math.ceil(vectors.count() / TASK_ROWS))
    one = rows.repartition(tasks, "id").groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    return one.select("id", "row.*")


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
         scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
         label_column: str = "label") -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best ``negatives`` rows of
    other labels that score between ``window`` percent of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Scores are inner products of the vectors, each component times ``scale`` and rounded
    down; higher ones come first, equal ones by smaller id. ``anchors`` is a condition on the columns of
    ``vectors``. Rows with a null id, label or vector, or with a component that is null or not finite, take no
    part. Of rows that repeat an id, the one with the smallest label and then vector counts. Shorter vectors
    are taken to end in zeros. Anchors without positives, and positives without negatives, give no rows.
    Vectors so large that a score might not fit 64 bits raise ValueError.
    """
    spark = vectors.sparkSession
    rows = cut_lineage(_integer_rows(vectors, anchors, scale, id_column, vector_column, label_column), "integer-vectors")
    largest = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    width, top, count = rows.agg(F.max(F.size("vector")), F.max(largest), F.count_if("anchor")).first()
    width = width or 0
    if width * (top or 0) ** 2 >= (1 << 62) // 100:
        raise ValueError("the vectors' components are too large for scores of 64 bits")
    blocks = max(1, math.ceil(count / ANCHORS))
    chosen = cut_lineage(rows.where("anchor").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "anchors")
    out = scratch_path(spark, "hard-negatives")
    scored = rows.select("id", "label", "vector")
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        list(pool.map(lambda block: _mine_block(scored, chosen.where(F.col("block") == block), width, positives, negatives,
                                                window).write.parquet(f"{out}/block={block}"), range(blocks)))
    schema = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
              "negative_score bigint")
    return spark.read.schema(schema).parquet(*[f"{out}/block={block}" for block in range(blocks)])


def _mine_block(rows: DataFrame, anchors: DataFrame, width: int, positives: int, negatives: int,
                window: tuple[int, int]) -> DataFrame:
    """The result for one block of anchors. Its anchors and their positives are few enough for every task."""
    context = rows.sparkSession.sparkContext
    block = anchors.orderBy("id").toArrow().combine_chunks()
    ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
    matrix = _matrix(block["vector"].combine_chunks(), width) if len(ids) else np.zeros((0, width), np.int64)
    shared = context.broadcast((ids, labels, matrix))

    def like(batches):
        ids, labels, matrix = shared.value
        heaps = Heaps(len(ids), positives)
        for own, label, vectors in _tiles(batches, width):
            for at in range(0, len(ids), TILE):
                part = slice(at, at + TILE)
                wanted = (labels[part, None] == label) & (ids[part, None] != own)
                heaps.push(part, multiply(matrix[part], vectors), own, wanted)
        yield from heaps.batches({"anchor": np.arange(len(ids))})

    found = _best(rows.mapInArrow(like, "anchor bigint, id bigint, score bigint"), ["anchor"], positives).toArrow()
    best, score = np.full((len(ids), positives), -1), np.zeros((len(ids), positives), np.int64)
    place = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
    best[place], score[place] = found["id"].to_numpy(), found["score"].to_numpy()
    low, high = -(-window[0] * score // 100), window[1] * score // 100
    high[best < 0] = _NO_SCORE
    bounds = context.broadcast((low, high))

    def unlike(batches):
        ids, labels, matrix = shared.value
        low, high = bounds.value
        heaps = [Heaps(len(ids), negatives) for _ in range(positives)]
        for own, label, vectors in _tiles(batches, width):
            for at in range(0, len(ids), TILE):
                part = slice(at, at + TILE)
                scores = multiply(matrix[part], vectors)
                other = labels[part, None] != label
                for i, heap in enumerate(heaps):
                    heap.push(part, scores, own, other & (scores >= low[part, i, None]) & (scores <= high[part, i, None]))
        for i, heap in enumerate(heaps):
            yield from heap.batches({"anchor": np.arange(len(ids)), "positive": np.full(len(ids), i)})

    merged = _best(rows.mapInArrow(unlike, "anchor bigint, positive bigint, id bigint, score bigint"),
                   ["anchor", "positive"], negatives)
    names = rows.sparkSession.createDataFrame(pa.table({
        "anchor": np.repeat(np.arange(len(ids)), positives), "positive": np.tile(np.arange(positives), len(ids)),
        "anchor_id": np.repeat(ids, positives), "positive_id": best.ravel(), "positive_score": score.ravel()}))
    return merged.join(F.broadcast(names), ["anchor", "positive"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
