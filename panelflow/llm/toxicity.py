"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only toxic examples are taken at their word; everything else counts as unlabelled, toxic texts
among it. The classifier minimises the non-negative positive-unlabelled risk: the share of
toxic texts corrects what the unlabelled ones seem to say, and the estimated risk on clean
texts is kept from falling below zero, which would be learning by heart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelflow.llm import text_blocks as tb

#: Features are words and their first bytes, in so many hashed slots; a second set of slots, after
#: these, stands for features that a text holds more than once.
SLOT_BITS = 20
PREFIXES = (4, 5, 6)
FEATURES = 1024
#: Evidence a feature must have: toxic texts that hold it times the log of how much rarer it is elsewhere.
MIN_LIFT = 8.0
#: Texts the classifier learns from at most, those with the smallest hashed ids.
POSITIVE_ROWS = 4_000
UNLABELLED_ROWS = 8_000


def _features(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """Text and slot of every feature that occurs, repeats included."""
    low = tb.lowered(block)
    found = tb.words(low, tb.ALPHANUMERIC)
    hashes, text = tb.Hashes(low.data), found.text_of()
    slots, owners = [hashes.of(found.begin, found.end)], [text]
    for n in PREFIXES:
        long = found.end - found.begin > n
        slots.append(~hashes.of(found.begin[long], found.begin[long] + n))
        owners.append(text[long])
    return np.concatenate(owners), (np.concatenate(slots) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _distinct(owner: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's slots once, in order, with the slots of repeated features."""
    seen, n = np.unique(owner << SLOT_BITS + 1 | slot, return_counts=True)
    seen = np.sort(np.concatenate([seen, seen[n > 1] + (1 << SLOT_BITS)]))
    return seen >> SLOT_BITS + 1, seen & (2 << SLOT_BITS) - 1


@dataclass
class Classifier:
    """``place[slot]`` is the slot's weight index plus 1, or 0 for slots that don't matter."""

    place: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, block: tb.Block) -> np.ndarray:
        owner, slot = _features(block)
        telling = (self.place[slot] > 0) | (self.place[slot + (1 << SLOT_BITS)] > 0)
        owner, slot = _distinct(owner[telling], slot[telling])
        margin = self.bias + np.bincount(owner, self.weights[self.place[slot] - 1], len(block.starts) - 1)
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 300, rate: float = 0.05,
          decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier that minimise the non-negative risk
    ``prior * E_p[l(f)] + max(0, E_u[l(-f)] - prior * E_p[l(-f)])`` with the logistic loss l."""
    rows = np.vstack([positive, unlabelled])
    p, u = len(positive), len(unlabelled)
    w, b = np.zeros(rows.shape[1], np.float32), float(np.log(prior / (1 - prior)))
    slow, fast = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, epochs + 1):
        f = rows @ w + b
        up = 1 / (1 + np.exp(-f))  # slope of l(-f); that of l(f) is up - 1
        clean = np.logaddexp(0, f[p:]).mean() - prior * np.logaddexp(0, f[:p]).mean()
        slope = np.concatenate([-prior * up[:p] / p, up[p:] / u])
        if clean >= 0:
            slope[:p] += prior * (up[:p] - 1) / p
        else:  # walk the clean part's risk back up instead
            slope = -slope
        g = np.append(slope @ rows + decay * w, slope.sum())
        slow += 0.1 * (g - slow)
        fast += 0.01 * (g * g - fast)
        move = rate * (slow / (1 - 0.9 ** step)) / (np.sqrt(fast / (1 - 0.99 ** step)) + 1e-8)
        w -= move[:-1].astype(np.float32)
        b -= float(move[-1])
    return w, b


def fit(positive: DataFrame, unlabelled: DataFrame, prior: float) -> Classifier:
    """Learn from the ``text`` of confirmed toxic documents and of any others (both with ``doc_id``).

    ``prior`` is the share of toxic texts among the unlabelled ones. Without toxic examples every
    score is that share."""
    prior = min(max(prior, 1e-4), 0.9)

    def slots(batches):
        for block in tb.blocks(batches):
            owner, slot = _features(block)
            owner, slot = _distinct(owner, slot)
            at = np.searchsorted(owner, np.arange(len(block.starts)))
            flat = pa.array(slot.astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(at, pa.int32()), flat)], names=["slots"])

    def sample(docs, n):
        few = tb.sampled(docs.select("doc_id", "text"), n).select("text")
        return few.mapInArrow(slots, "slots array<int>").toArrow()["slots"].combine_chunks()

    sets = [sample(positive, POSITIVE_ROWS), sample(unlabelled, UNLABELLED_ROWS)]
    place = np.zeros(2 << SLOT_BITS, np.int32)
    if not len(sets[0]) or not len(sets[1]):
        return Classifier(place, np.zeros(1), float(np.log(prior / (1 - prior))))
    flat = [np.asarray(s.flatten()) for s in sets]
    often = [np.bincount(x, minlength=2 << SLOT_BITS) for x in flat]
    share = [(n + 0.5) / (len(s) + 1) for n, s in zip(often, sets)]
    lift = np.where(often[0] >= 2, often[0] * np.log(share[0] / share[1]), 0)
    chosen = np.argsort(-lift, kind="stable")[:FEATURES]
    chosen = chosen[lift[chosen] > MIN_LIFT]
    place[chosen] = np.arange(1, len(chosen) + 1)
    tables = []
    for s, x in zip(sets, flat):
        owner = np.repeat(np.arange(len(s)), np.diff(np.asarray(s.offsets)))
        table = np.zeros((len(s), len(chosen) + 1), np.float32)
        table[owner, place[x]] = 1
        tables.append(table[:, 1:])
    weights, bias = train(*tables, prior)
    return Classifier(place, np.append(weights, 0), bias)


def score(docs: DataFrame, classifier: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of each whole text; null and empty
    texts get the score of a text without any telling word."""
    source = tb.text_column(docs, id_column, text_column)

    def run(batches):
        for block in tb.blocks(batches):
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(classifier.scores(block))],
                                             names=["doc_id", "score"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")
