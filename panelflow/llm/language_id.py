"""Language identification by a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over a window, each filter keeps its maximum,
and a softmax layer turns these into language scores. The network is trained with numpy on
labelled documents and travels with the job, which scores every window of every text.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm import text_blocks as tb

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8
#: Labelled documents the network learns from at most, shared out among the languages, and how many
#: windows it sees of each, drawn from the whole text.
TRAINING_ROWS = 6_000
TRAINING_WINDOWS = 2
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}").search


def windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into rows of ``WINDOW`` bytes, padded with 0, and the text of each row."""
    size = np.diff(starts)
    count = -(-size // WINDOW)
    owner = np.repeat(np.arange(len(size)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = starts[owner] + nth * WINDOW
    index = at[:, None] + np.arange(WINDOW)
    inside = index < starts[owner + 1][:, None]
    return np.where(inside, data[np.minimum(index, max(0, len(data) - 1))], 0) if len(data) else np.zeros((0, WINDOW), np.uint8), owner


@dataclass
class Network:
    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]  # width * EMBEDDING by FILTERS
    biases: list[np.ndarray]
    output: np.ndarray
    output_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, *self.biases, self.output, self.output_bias]

    def responses(self, rows: np.ndarray):
        """Each width's filter responses at every place of each window. A filter is a sum over its
        bytes, so each byte value's share is looked up instead of multiplied out."""
        for width, weights in zip(WIDTHS, self.filters):
            n = rows.shape[1] - width + 1
            total = None
            for i in range(width):
                share = np.take(self.embedding @ weights[i * EMBEDDING: (i + 1) * EMBEDDING], rows[:, i: i + n], axis=0)
                total = share if total is None else np.add(total, share, out=total)
            yield total

    def scores(self, pooled: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Log of the softmax for each window, and the hidden layer."""
        hidden = np.maximum(np.concatenate([p + b for p, b in zip(pooled, self.biases)], 1), 0)
        scores = hidden @ self.output + self.output_bias
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True)), hidden

    def log_scores(self, rows: np.ndarray) -> np.ndarray:
        return self.scores([r.max(1) for r in self.responses(rows)])[0]


def train(rows: np.ndarray, labels: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01) -> Network:
    """Fit the network with Adam; ``rows`` are windows and ``labels`` their languages."""
    rnd = np.random.default_rng(7)
    languages = sorted(set(labels))
    want = np.searchsorted(languages, labels)

    def start(*shape):
        return (rnd.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    net = Network(languages, start(256, EMBEDDING) * 8, [start(w * EMBEDDING, FILTERS) for w in WIDTHS],
                  [np.zeros(FILTERS, np.float32) for _ in WIDTHS], start(len(WIDTHS) * FILTERS, len(languages)),
                  np.zeros(len(languages), np.float32))
    slow, fast, step = [[np.zeros_like(p) for p in net.parameters()] for _ in range(2)] + [0]
    for _ in range(epochs if len(languages) > 1 else 0):
        for own in np.array_split(rnd.permutation(len(rows)), -(-len(rows) // batch)):
            x = rows[own]
            pooled, trace = [], []
            for response in net.responses(x):
                trace.append(response.argmax(1))
                pooled.append(np.take_along_axis(response, trace[-1][:, None], 1)[:, 0])
            logs, hidden = net.scores(pooled)
            error = np.exp(logs)
            error[np.arange(len(own)), want[own]] -= 1
            error /= len(own)
            back = (error @ net.output.T) * (hidden > 0)
            d_embedding, d_filters, d_biases = np.zeros_like(net.embedding), [], []
            for k, (width, place) in enumerate(zip(WIDTHS, trace)):
                part = back[:, k * FILTERS: (k + 1) * FILTERS]
                letters = x[np.arange(len(own))[:, None, None], place[:, :, None] + np.arange(width)]
                seen = net.embedding[letters].reshape(len(own), FILTERS, -1)
                d_filters.append(np.einsum("bfk,bf->kf", seen, part))
                d_biases.append(part.sum(0))
                spread = np.einsum("bf,kf->bfk", part, net.filters[k]).reshape(-1, EMBEDDING)
                np.add.at(d_embedding, letters.reshape(-1), spread)
            step += 1
            for p, g, m, v in zip(net.parameters(), [d_embedding, *d_filters, *d_biases, hidden.T @ error, error.sum(0)], slow, fast):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return net


def _shares(counts: dict[str, int], rows: int) -> dict[str, int]:
    """Rows for each language: equal shares, and what rare languages leave over goes to the others."""
    shares = {}
    for i, (language, n) in enumerate(sorted(counts.items(), key=lambda c: (c[1], c[0]))):
        shares[language] = min(n, -(-rows // (len(counts) - i)))
        rows -= shares[language]
    return shares


def _training_windows(labelled: DataFrame, max_rows: int) -> pa.Table:
    """``lang`` and ``window`` (bytes) of the sampled texts."""
    known = labelled.where("text is not null and lang is not null and length(text) > 0").select(
        "lang", "text", F.xxhash64("doc_id", "text").alias("place"))
    counts = dict(known.groupBy("lang").count().collect())
    # The share of hashes that surely holds enough rows, so that only those are sorted.
    plan = [(k, n, min(1.0, (n + 4 * math.sqrt(n) + 10) / counts[k])) for k, n in _shares(counts, max_rows).items()]
    plan = labelled.sparkSession.createDataFrame(plan, "lang string, wanted long, part double")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = (known.join(F.broadcast(plan), "lang").where("pmod(place, 1000000007) < part * 1000000007")
              .withColumn("nth", nth).where("nth <= wanted").select("lang", "text"))

    def draw(batches):
        for batch in batches:
            languages, found = [], []
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                data = text.encode()
                count = -(-len(data) // WINDOW)
                rnd = np.random.default_rng(zlib.crc32(data))
                for i in rnd.choice(count, min(count, TRAINING_WINDOWS), replace=False).tolist():
                    languages.append(language)
                    found.append(data[i * WINDOW: (i + 1) * WINDOW])
            yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(found, pa.binary())], names=["lang", "window"])

    return chosen.mapInArrow(draw, "lang string, window binary").toArrow().sort_by([("lang", "ascending"), ("window", "ascending")])


def fit(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> Network | None:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows where either text or language is null are
    left out. None if nothing is left."""
    sample = _training_windows(labelled, max_rows)
    if not sample.num_rows:
        return None
    rows = np.frombuffer(b"".join(w.ljust(WINDOW, b"\0") for w in sample["window"].to_pylist()), np.uint8)
    return train(rows.reshape(-1, WINDOW), sample["lang"].to_pylist())


def predict(docs: DataFrame, network: Network | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1): the language with the highest mean log score over
    all windows of the text. A null text, one without a letter, and any text without a trained
    network are ``und`` with score 0."""
    source = tb.text_column(docs, id_column, text_column)

    def run(batches):
        for block in tb.blocks(batches):
            rows, owner = windows(block.data, block.starts)
            texts = len(block.starts) - 1
            letters = [network is not None and _LETTER(t.decode()) is not None for t in block.texts()]
            names, best = np.full(texts, UNDETERMINED, object), np.zeros(texts)
            if network is not None and len(rows):
                logs = np.concatenate([network.log_scores(rows[i: i + 64]) for i in range(0, len(rows), 64)])
                total = np.stack([np.bincount(owner, logs[:, k], texts) for k in range(logs.shape[1])], 1)
                mean = total / np.maximum(np.bincount(owner, minlength=texts), 1)[:, None]
                share = np.exp(mean - mean.max(1, keepdims=True))
                names = np.where(letters, np.array(network.languages, object)[mean.argmax(1)], UNDETERMINED)
                best = np.where(letters, 1 / share.sum(1), 0.0)
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(names, pa.string()), pa.array(best)],
                                             names=["doc_id", "lang_pred", "score"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
