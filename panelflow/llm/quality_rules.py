"""Quality rules learned from labelled documents as an ordered decision list.

Sequential covering: a rule is a conjunction of thresholds on text statistics, grown one
condition at a time for the highest information gain, then pruned on rows held back from growing.
The rows it covers are set aside and the next rule is learned from the rest. The list becomes one
Spark conditional expression, so judging the corpus needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm import text_blocks as tb
from panelflow.session import cut_lineage

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_chars_upper", "n_chars_letter", "n_digits", "n_exclaim", "n_lines", "n_words_short"]
#: What rules may test, as expressions over the counts.
STATISTICS = {
    "words": "n_words",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclaims_per_word": "n_exclaim / greatest(n_words, 1)",
    "digits_per_char": "n_digits / greatest(word_chars, 1)",
    "upper_share": "n_chars_upper / greatest(n_chars_letter, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "short_word_share": "n_words_short / greatest(n_words, 1)",
}
#: Rows the rules are learned from at most; of more labelled rows, those with the smallest hashed ids.
TRAINING_ROWS = 50_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """Reject a document whose statistics meet all conditions (name, is at least, threshold)."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        hit = np.ones(len(next(iter(table.values()))), bool)
        for name, above, value in self.conditions:
            hit &= table[name] >= value if above else table[name] < value
        return hit

    def expression(self) -> Column:
        met = F.lit(True)
        for name, above, value in self.conditions:
            met &= F.col(name) >= value if above else F.col(name) < value
        return met


def _repeats(group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: whether an equal one of its group came before, and whether any other is equal."""
    key = hashes ^ tb.mixed(group.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order][1:] == key[order][:-1]
    earlier, shared = np.zeros(len(key), bool), np.zeros(len(key), bool)
    earlier[order] = same[:-1]
    shared[order] = same[:-1] | same[1:]
    return earlier, shared


def _block_counts(block: tb.Block) -> list[np.ndarray]:
    data, texts = block.data, len(block.starts) - 1
    found = tb.words(block)
    text, hasher = found.text_of(), tb.Hashes(data)
    lead = (data & 0xC0) != 0x80

    def per_text(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(mask)))
        return total[block.starts[1:]] - total[block.starts[:-1]]

    def among(characters: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(characters)] = True
        return table[data]

    # Lines end at a line feed or with their text.
    edge = np.concatenate((among(b"\n"), [False]))
    begin = np.union1d(np.flatnonzero(edge[:-1]) + 1, block.starts[:-1][np.diff(block.starts) > 0])
    begin = begin[begin < len(data)]
    end = np.append(begin[1:], len(data))
    end = np.where((end > begin) & edge[end - 1], end - 1, end)
    line_text = np.searchsorted(block.starts, begin, "right") - 1
    full = np.searchsorted(found.begin, end) > np.searchsorted(found.begin, begin)
    again, _ = _repeats(line_text[full], hasher.of(begin[full], end[full]))

    threes = tb.shingles(hasher.of(found.begin, found.end), 3)
    at = np.flatnonzero(text[:-2] == text[2:]) if len(text) > 2 else np.zeros(0, np.int64)
    _, shared = _repeats(text[at], threes[at])
    repeated = np.zeros(len(text) + 2, bool)
    for i in range(3):
        repeated[at[shared] + i] = True

    total = np.concatenate(([0], np.cumsum(lead)))
    lengths = total[found.end] - total[found.begin]

    def count(owner, mask=None):
        return np.bincount(owner if mask is None else owner[mask], minlength=texts)

    upper = (data >= 65) & (data <= 90)
    return [found.counts, np.bincount(text, lengths, texts).astype(np.int64), per_text(among(b"#*$%&|<>")),
            count(line_text[full], again), count(text, repeated[: len(text)]), per_text(upper),
            per_text(upper | (data >= 97) & (data <= 122)), per_text((data >= 48) & (data <= 57)),
            per_text(among(b"!")), count(line_text[full]), count(text, lengths <= 3)]


def statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, the counts of ``COUNTS`` and the ratios of ``STATISTICS`` for each whole text.

    Words are separated by white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier line, ``n_repeat_words`` the words inside 3-word windows that the text holds twice or
    more. Null and empty texts count 0 everywhere."""
    source = tb.text_column(docs, id_column, text_column)

    def run(batches):
        for block in tb.blocks(batches):
            columns = [pa.array(x.astype(np.int64)) for x in _block_counts(block)]
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), *columns], names=["doc_id", *COUNTS])

    kind = source.schema["doc_id"].dataType.simpleString()
    counted = source.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{x} bigint" for x in COUNTS))
    return counted.select("*", *(F.expr(e).cast("double").alias(name) for name, e in STATISTICS.items()))


def _grow(table, bad, rows, thresholds) -> Rule:
    """Add conditions while they raise the rule's information gain."""
    conditions: list[tuple[str, bool, float]] = []
    covered = rows.copy()
    while True:
        p, n = (covered & bad).sum(), (covered & ~bad).sum()
        if not n or not p or len(conditions) == 4:
            return Rule(tuple(conditions))
        best, gain = None, 1e-9
        for name, values in thresholds.items():
            own = table[name]
            for value in values:
                for above in (True, False):
                    hit = covered & (own >= value if above else own < value)
                    p2 = (hit & bad).sum()
                    if p2:
                        g = p2 * (np.log2(p2 / hit.sum()) - np.log2(p / (p + n)))
                        if g > gain:
                            best, gain = (name, above, float(value)), g
        if best is None:
            return Rule(tuple(conditions))
        conditions.append(best)
        covered &= Rule((best,)).covers(table)


def _worth(rule: Rule, table, bad, rows) -> float:
    hit = rule.covers(table) & rows
    return ((hit & bad).sum() - (hit & ~bad).sum()) / max(1, hit.sum())


def learn(table: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.95) -> list[Rule]:
    """Rules in order, each right for ``min_precision`` of the rows it newly covers.

    ``table`` has a column for each statistic, ``bad`` marks the rows to reject. Every third row
    is kept for pruning. Without bad rows, or without a rule precise enough, the list is empty."""
    held = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []
    steps = np.linspace(0, 1, 30)
    while (left & bad & ~held).any() and len(rules) < 20:
        thresholds = {name: np.unique([np.quantile(values[left], steps), np.quantile(values[left & bad], steps)])
                      for name, values in table.items()}
        rule = _grow(table, bad, left & ~held, thresholds)
        while len(rule.conditions) > 1:  # drop final conditions while that does no harm on the held-back rows
            shorter = Rule(rule.conditions[:-1])
            if _worth(shorter, table, bad, left & held) < _worth(rule, table, bad, left & held):
                break
            rule = shorter
        hit = rule.covers(table) & left
        if not rule.conditions or (hit & bad).sum() < max(2, min_precision * hit.sum()):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule rejects; the first rule that covers a document decides."""
    if not rules:
        return F.lit(True)
    decided = F.when(rules[0].expression(), False)
    for rule in rules[1:]:
        decided = decided.when(rule.expression(), False)
    return decided.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame, max_training_rows: int = TRAINING_ROWS,
          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The statistics of every document with ``base_failed`` (under 50 words, or over half of them
    repeated) and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels and labels of absent
    documents teach nothing, and without labels only the base rule rejects."""
    counted = cut_lineage(statistics(docs, id_column, text_column), "text-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    known = labels.select(F.col("doc_id"), F.col("quality").cast("int")).where("quality is not null").distinct()
    sample = (counted.where(~F.col("base_failed")).join(known, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(max_training_rows)
              .select("quality", *STATISTICS).toArrow())
    table = {name: sample[name].to_numpy() for name in STATISTICS}
    rules = learn(table, sample["quality"].to_numpy() == 0)
    return counted.withColumn("kept", ~F.col("base_failed") & verdict(rules))
