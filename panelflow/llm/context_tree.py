"""Log probabilities of texts under a context tree, and under single words for comparison.

The context-tree weighting method predicts each byte, bit by bit, from the bytes before it. Every
context of up to ``DEPTH`` bytes has a Krichevsky-Trofimov estimate for each bit, and all depths are
mixed by how well each would have coded the corpus. A context that the corpus doesn't hold
predicts as the longest part of it that does.

The tree holds every context of the corpus, so it grows with it, and stays in Spark tables. Texts are dealt to blocks,
and each block looks up its distinct byte strings at once. Only contexts of up to two bytes meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm import text_blocks as tb
from panelflow.session import cut_lineage

#: Longest context in bytes.
DEPTH = 5
#: Contexts that share their nearest three bytes are weighed in one task.
ROOT = 3
#: Bytes of text that look up their distinct grams together.
BLOCK_BYTES = 16 << 20
#: Grams that a task weighs at a time, with the rest of the last root's.
TOGETHER = 1 << 18
#: Distinct grams or words that a task counts before it passes them on.
COUNTED = 1 << 20
#: The most frequent words, whose counts every task holds; those of all others are joined.
COMMON_WORDS = 1 << 18
#: The most frequent grams, whose logs every task holds in the same way.
COMMON_GRAMS = 1 << 19
END = 10


def _stream(block: tb.Block, found: tb.Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text as its words with a space between, then an end byte; and where each text starts."""
    sizes = found.end - found.begin
    empty = found.counts == 0
    texts = len(empty)
    # One unit per word, and one without bytes for a text without words.
    owner = np.sort(np.concatenate([found.text_of(), np.flatnonzero(empty)]), kind="stable")
    length = np.zeros(len(owner), np.int64)
    length[~empty[owner]] = sizes
    close = np.cumsum(length + 1) - 1
    out = np.full(close[-1] + 1 if len(close) else 0, 32, np.uint8)
    last = np.flatnonzero(np.append(owner[1:] != owner[:-1], True))
    inside = np.ones(len(out), bool)
    inside[close] = False
    out[inside] = block.data[tb.SPACED[block.data]]
    out[close[last]] = END
    return out, np.concatenate(([0], close[last] + 1))[: texts + 1]


def _before(stream: np.ndarray, starts: np.ndarray, back: int) -> np.ndarray:
    """The byte ``back`` places before each; end bytes stand before a text."""
    out = np.full(len(stream), END, np.uint8)
    out[back:] = stream[: max(0, len(stream) - back)]
    for i in range(back):
        at = starts[:-1] + i
        out[at[at < starts[1:]]] = END
    return out


def _streams(batches, size=4 << 20):
    for block in tb.blocks(batches, size=size):
        low = tb.lowered(block)
        found = tb.words(low)
        yield (*_stream(low, found), low, found)


def _grams(stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte with the ``DEPTH`` bytes before it, as one number: the nearest one first, the byte itself last."""
    code = np.zeros(len(stream), np.int64)
    for back in range(1, DEPTH + 1):
        code = code << 8 | _before(stream, starts, back)
    return code << 8 | stream


def _counted(found: Iterator[np.ndarray], name: str) -> Iterator[pa.RecordBatch]:
    """Distinct values and how often each occurs, added up as far as memory allows."""
    def out():
        return pa.RecordBatch.from_arrays([pa.array(seen), pa.array(times)], names=[name, "n"])

    seen, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for values in found:
        own, n = np.unique(values, return_counts=True)
        seen, at = np.unique(np.concatenate([seen, own]), return_inverse=True)
        times = np.bincount(at, np.concatenate([times, n]), len(seen)).astype(np.int64)
        if len(seen) > COUNTED:
            yield out()
            seen, times = seen[:0], times[:0]
    yield out()


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted, each once. ``np.unique`` hashes integers, which takes several times as long."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _frequent(counted: DataFrame, most: int) -> DataFrame:
    """The rows with the largest ``n``, at most ``most`` of them and never only some of those with equal ``n``."""
    steps = (counted.where("n > 0").groupBy(F.floor(8 * F.log2("n")).alias("step"))
             .agg(F.count("*").alias("rows"), F.min("n").alias("least")).orderBy(F.desc("step")).collect())
    total = np.cumsum([step["rows"] for step in steps])
    fits = int(np.searchsorted(total, most, "right"))
    return counted.where(F.col("n") >= steps[fits - 1]["least"]) if fits else counted.limit(0)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.ones_like(x)
    for i in range(6):
        shift *= x + i
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(shift)


@dataclass
class Level:
    """Bit decisions after contexts of one length.

    A node's key is its context, then the bits of the byte that are already known, after a leading 1."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weight: np.ndarray  # of this length against all longer ones
    whole: np.ndarray  # log probability of the counted bits, all longer contexts mixed in
    shorter: np.ndarray | None = None  # each node's place in the level with contexts one byte shorter


def _decisions(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys and counts of the bit decisions that sorted grams pass through; and for each gram its eight nodes."""
    keys, zeros, ones, path, first = [], [], [], [], 0
    for k in range(8):
        prefix = grams >> (8 - k)
        at = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
        one = grams >> (7 - k) & 1
        node = np.cumsum(np.append(0, prefix[1:] != prefix[:-1]))
        keys.append((grams[at] >> 8 << 8) | 1 << k | (prefix[at] & ((1 << k) - 1)))
        ones.append(np.bincount(node, n * one, len(at)))
        zeros.append(np.bincount(node, n * (1 - one), len(at)))
        path.append(node + first)
        first += len(at)
    return np.concatenate(keys), np.concatenate(zeros), np.concatenate(ones), np.stack(path, 1)


def _shorten(key: np.ndarray) -> np.ndarray:
    """The same decisions after a context without its farthest byte."""
    return key >> 16 << 8 | key & 255


def weigh(key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, steps: int) -> list[Level]:
    """Levels from the given nodes to those with contexts ``steps`` bytes shorter.

    ``below`` is the log probability that longer contexts give to the same bits, None for the longest."""
    levels = []
    while True:
        own = (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1))
        if below is None:
            weight, whole = np.ones(len(key)), own
        else:
            weight, whole = 1 / (1 + np.exp(np.clip(below - own, -80, 80))), np.logaddexp(own, below) - np.log(2)
        levels.append(Level(key, zeros, ones, weight, whole))
        if len(levels) > steps:
            return levels
        key, at = np.unique(_shorten(key), return_inverse=True)
        levels[-1].shorter = at
        zeros, ones, below = (np.bincount(at, x, len(key)) for x in (zeros, ones, whole))


def predict(levels: list[Level], settled: np.ndarray, left: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, ...]:
    """Carry predictions from the shortest contexts of ``weigh`` to the longest.

    For every node: what shorter contexts settle of the probability that the next bit is 1, the weight left for longer
    ones, and that probability if the context ends here. The arguments are those of the contexts one byte
    shorter than the shortest. A context without counts predicts as the next shorter one."""
    for level in reversed(levels):
        if level.shorter is not None:
            settled, left, one = settled[level.shorter], left[level.shorter], one[level.shorter]
        n = level.zeros + level.ones
        estimate = (level.ones + 0.5) / (n + 1)
        one = np.where(n > 0, settled + left * estimate, one)
        settled, left = settled + left * level.weight * estimate, left * (1 - level.weight)
    return settled, left, one


def _subtrees(batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted grams and their counts, in pieces that never part grams of one root."""
    held, size, enough = [], 0, TOGETHER
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size > enough:
            table = pa.Table.from_batches(held)
            root = table["gram"].to_numpy() >> 8 * (DEPTH - ROOT + 1)
            cut = int(np.searchsorted(root, root[-1]))
            if cut:
                yield table["gram"].to_numpy()[:cut], table["n"].to_numpy()[:cut]
            held, size = table.slice(cut).to_batches(), size - cut
            enough = max(TOGETHER, 2 * size)
    if size:
        table = pa.Table.from_batches(held)
        yield table["gram"].to_numpy(), table["n"].to_numpy()


def gram_logs(grams: DataFrame) -> DataFrame:
    """log10 probability of each gram's last byte after those before it: ``gram`` and ``log``.

    ``grams`` has distinct ones with their count ``n`` in the corpus, which is 0 for those only asked for."""
    together = grams.repartition(F.shiftright("gram", 8 * (DEPTH - ROOT + 1))).sortWithinPartitions("gram")

    def climb(batches):
        for gram, n in _subtrees(batches):
            key, zeros, ones, _ = _decisions(gram, n)
            top = weigh(key, zeros, ones, None, DEPTH - ROOT)[-1]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (_shorten(top.key), top.zeros, top.ones, top.whole)],
                                             names=["key", "zeros", "ones", "below"])

    # At most one row per bit decision after every two bytes, however large the corpus.
    short = (together.mapInArrow(climb, "key bigint, zeros double, ones double, below double")
             .groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow().sort_by("key"))
    levels = weigh(*[short[c].to_numpy() for c in ("key", "zeros", "ones", "below")], ROOT - 1)
    n = len(levels[-1].key)
    shared = grams.sparkSession.sparkContext.broadcast(
        (levels[0].key, *predict(levels, np.zeros(n), np.ones(n), np.full(n, 0.5))))

    def descend(batches):
        known, *above = shared.value
        for gram, n in _subtrees(batches):
            key, zeros, ones, path = _decisions(gram, n)
            levels = weigh(key, zeros, ones, None, DEPTH - ROOT)
            at = np.searchsorted(known, _shorten(levels[-1].key))
            one = np.clip(predict(levels, *[x[at] for x in above])[2], 1e-12, 1 - 1e-12)[path]
            bit = gram[:, None] >> np.arange(7, -1, -1) & 1
            logs = np.log10(np.where(bit == 1, one, 1 - one)).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(logs.astype(np.float32))], names=["gram", "log"])

    return together.mapInArrow(descend, "gram bigint, log float")


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (64-bit hash of the lower-cased word) and ``n``, over all rows."""
    def hashes(batches):
        for _, _, low, found in _streams(batches):
            yield tb.Hashes(low.data).of(found.begin, found.end).view(np.int64)

    def count(batches):
        return _counted(hashes(batches), "word")

    return texts.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document with models learned from ``training`` (same columns).

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word frequencies), ``score``
    (log10 probability under the context tree) and ``bits_per_byte``. A null or empty text is just its
    end. White space counts as one space, and A-Z as a-z. Rows that repeat an id are scored each for itself."""
    source = tb.text_column(docs, id_column, text_column)
    texts = tb.text_column(training, id_column, text_column)
    counted = cut_lineage(word_counts(texts), "word-counts")
    ends = texts.count()
    n, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, distinct = n + ends, distinct + (ends > 0)
    common = _frequent(counted, COMMON_WORDS).toArrow()
    order = np.argsort(common["word"].to_numpy().view(np.uint64))
    words = common["word"].to_numpy().view(np.uint64)[order]
    often = common["n"].to_numpy()[order]
    scale = float(np.log10(n + 0.5 * (distinct + 1)))

    def deal(batches):
        size = 0
        for batch in batches:
            end = size + np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
            size = int(end[-1]) if len(end) else size
            block = batch["row"].to_numpy() >> 33 << 33 | end // BLOCK_BYTES  # the upper bits tell partitions apart
            yield batch.append_column("block", pa.array(block))

    kind = source.schema["doc_id"].dataType.simpleString()
    dealt = cut_lineage(tb.numbered(source).select("row", "doc_id", "text").mapInArrow(
        deal, f"row bigint, doc_id {kind}, text string, block bigint"), "dealt-texts")

    def ask(batches):
        """The distinct grams of each block. A block that two tasks read asks twice, and is answered alike."""
        def out():
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(own), now)), pa.array(own)], names=["block", "gram"])

        own, now = np.zeros(0, np.int64), 0
        for stream, starts, low, _ in _streams(batches):
            blocks = low.rows.column("block").to_numpy()
            edges = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
            for first, stop in zip(edges, np.append(edges[1:], len(blocks))):
                if blocks[first] != now:
                    yield out()
                    own, now = own[:0], blocks[first]
                part = starts[first: stop + 1]
                own = _distinct(np.concatenate([own, _distinct(_grams(stream[part[0]: part[-1]], part - part[0]))]))
        yield out()

    def learn(batches):
        return _counted((_grams(stream, starts) for stream, starts, _, _ in _streams(batches)), "gram")

    asked = cut_lineage(dealt.select("block", "text").mapInArrow(ask, "block bigint, gram bigint"), "grams-of-blocks")
    grams = texts.select("text").mapInArrow(learn, "gram bigint, n bigint").union(asked.select("gram", F.lit(0).cast("bigint")))
    grams = cut_lineage(grams.groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    logs = cut_lineage(gram_logs(grams), "gram-logs")
    frequent = F.broadcast(_frequent(grams, COMMON_GRAMS).select("gram"))
    settled = logs.join(frequent, "gram").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (words, often, settled["gram"].to_numpy(), settled["log"].to_numpy()))
    answers = asked.join(frequent, "gram", "left_anti").join(logs, "gram")

    def run(rows, answers):
        words, often, gram, log = shared.value
        places = pd.Index(np.concatenate([gram, answers["gram"].to_numpy()]))
        log = np.concatenate([log, answers["log"].to_numpy()])
        rest_type = pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int64())]))
        out = []
        for stream, starts, low, found in _streams(rows.to_batches()):
            texts, text = len(found.counts), found.text_of()
            total = np.concatenate(([0.0], np.cumsum(log[places.get_indexer(_grams(stream, starts))], dtype=float)))
            own = tb.Hashes(low.data).of(found.begin, found.end)
            at = np.minimum(np.searchsorted(words, own), max(0, len(words) - 1))
            known = words[at] == own if len(words) else np.zeros(len(own), bool)
            known_logs = np.bincount(text[known], np.log10(often[at[known]] + 0.5), texts).astype(float)
            order = np.lexsort((own[~known], text[~known]))
            owner, rest = text[~known][order], own[~known][order]
            heads = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (rest[1:] != rest[:-1]))[: len(rest)])
            flat = pa.StructArray.from_arrays([pa.array(rest[heads].view(np.int64)), pa.array(np.diff(heads, append=len(rest)))],
                                              names=["word", "times"])
            borders = pa.array(np.searchsorted(owner[heads], np.arange(texts + 1)), pa.int32())
            out.append(pa.RecordBatch.from_arrays(
                [low.rows.column("row"), low.rows.column("doc_id"), pa.array(found.counts + 1),
                 pa.array(np.bincount(text[known], minlength=texts)), pa.array(known_logs),
                 pa.array(total[starts[1:]] - total[starts[:-1]]), pa.array(np.diff(starts)),
                 pa.ListArray.from_arrays(borders, flat).cast(rest_type)],
                names=["row", "doc_id", "n_tokens", "n_common", "common", "score", "bytes", "rest"]))
        return pa.Table.from_batches(out)

    scored = cut_lineage(dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        run, f"row bigint, doc_id {kind}, n_tokens bigint, n_common bigint, "
             "common double, score double, bytes bigint, rest array<struct<word:bigint,times:bigint>>"), "scored-texts")
    count = F.coalesce("n", F.lit(0))
    rare = (scored.select("row", F.inline("rest")).join(counted, "word", "left").groupBy("row")
            .agg(F.sum(F.col("times") * F.log10(count + 0.5)).alias("rare"),
                 F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("n_rare")))
    end_log = float(np.log10(ends + 0.5))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(int(n)).cast("bigint").alias("train_tokens"),
        (F.col("common") + F.coalesce("rare", F.lit(0.0)) + end_log - F.col("n_tokens") * scale).alias("base_score"),
        "score", (-F.col("score") / np.log10(2) / F.col("bytes")).alias("bits_per_byte"))
