"""Allow or block web addresses by site rules and wildcard patterns, all of them matched at once.

Every rule becomes a wildcard pattern over the canonical address: a dot, the host in lower case and the path.
The characters of all patterns are the bits of one long bit vector. A Shift-And step per character of an
address moves the bits that the character lets on and keeps those that stand at a wildcard, so one pass over
an address follows every pattern, and numpy takes the step for thousands of addresses together.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm import text_blocks as tb

#: Hosts and pages that rarely hold text worth reading. ``*`` stands for anything but a slash, ``**`` for
#: anything, ``?`` for one character; a pattern without a slash judges the host alone.
UNWANTED = ("*casino*", "*poker*", "*-bets.*", "*bets-*", "*pills*", "*pharmacy*", "*adult*", "*porn*", "*spam*", "*.ads.*",
            "*.ads-*", "*.adserver.*", "**/login**", "**/signup**", "**/cart/**", "**/checkout/**", "**/wp-admin/**")

_ANY = np.ones(256, bool)
_NONE = np.zeros(256, bool)
_IN_PART = _ANY.copy()
_IN_PART[ord("/")] = False
#: Second and later bytes of a character in UTF-8.
_INNER = np.arange(256) & 0xC0 == 0x80
#: Bits held at once while a batch of addresses is matched.
STATE_WORDS = 1 << 21


@dataclass(frozen=True)
class Rule:
    """A verdict for addresses that match ``pattern``; ``name`` is what the result calls the rule."""

    pattern: str
    verdict: str
    name: str | None = None


def site_rules(rules: Sequence[tuple[str, str]]) -> list[Rule]:
    """Rules from (verdict, ``host/path``) pairs, in the order in which they count.

    Each fits its host and all subdomains where the address's path starts with the rule's. The longest
    rule comes first; of equally long ones that with the longer host, then one that blocks."""
    def order(rule):
        verdict, site = rule
        return -len(site), -len(site.partition("/")[0]), verdict != "block"

    out = []
    for verdict, site in sorted(rules, key=order):
        host, slash, path = site.partition("/")
        literal = re.sub(r"([\\*?])", r"\\\1", lower_ascii(host) + slash + path)
        out.append(Rule(f"*.{literal}**" if slash else f"*.{literal}", verdict, site))
    return out


def lower_ascii(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


class Automaton:
    """Finds the first of several patterns that matches an address as a whole.

    State ``j`` of a pattern says that its first ``j`` characters are matched. ``step[c]`` holds the states
    that may be entered by byte ``c``, ``stay[c]`` those that a wildcard keeps."""

    def __init__(self, patterns: Sequence[str]):
        step, stay, first, last, owner = [], [], [], [], []
        for number, pattern in enumerate(patterns):
            for form in [pattern] if "/" in pattern or "**" in pattern else [pattern, pattern + "/**"]:
                first.append(len(step))
                step.append(_NONE)
                stay.append(_NONE)
                for token in re.findall(rb"\\.|\*\*+|.", form.encode(), re.S):
                    if token[:1] == b"*":
                        stay[-1] = stay[-1] | (_ANY if len(token) > 1 else _IN_PART)
                    elif token == b"?":
                        step.append(_IN_PART & ~_INNER)
                        stay.append(_INNER)
                    else:
                        step.append(np.arange(256) == token[-1])
                        stay.append(_NONE)
                last.append(len(step) - 1)
                owner.append(number)
        self.words = len(step) // 64 + 1
        self.step, self.stay = self._packed(step), self._packed(stay)
        marks = np.zeros((2, self.words * 64), bool)
        marks[0, first] = marks[1, last] = True
        self.first, self.last = np.packbits(marks, axis=1, bitorder="little").view("<u8")
        self.patterns = len(patterns)
        self.owner = np.full(self.words * 64, self.patterns)
        self.owner[last] = owner

    def _packed(self, states: list[np.ndarray]) -> np.ndarray:
        table = np.zeros((256, self.words * 64), bool)
        if states:
            table[:, : len(states)] = np.array(states).T
        return np.packbits(table, axis=1, bitorder="little").view("<u8")

    def find(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Number of the first pattern that matches each text, or the number of patterns if none does."""
        size = np.diff(starts)
        order = np.argsort(-size, kind="stable")
        at, size = starts[:-1][order], size[order]
        now = np.tile(self.first, (len(order), 1))
        open_texts = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
        for i, n in enumerate(open_texts.tolist()):
            byte = data[at[:n] + i]
            live = now[:n]
            moved = live << np.uint64(1)
            moved[:, 1:] |= live[:, :-1] >> np.uint64(63)
            now[:n] = moved & self.step[byte] | live & self.stay[byte]
        best = np.full(len(order), self.patterns)
        now &= self.last
        text, word = np.nonzero(now)
        bits = now[text, word]
        while len(bits):
            lowest = bits & (~bits + np.uint64(1))
            np.minimum.at(best, order[text], self.owner[word * 64 + np.log2(lowest.astype(float)).astype(int)])
            bits = bits ^ lowest
            left = bits != 0
            text, word, bits = text[left], word[left], bits[left]
        return best


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def judge(pages: DataFrame, sites: Sequence[tuple[str, str]] = (), unwanted: Sequence[str] = UNWANTED,
          id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``.

    ``sites`` are (``allow`` or ``block``, ``host/path``) pairs, see ``site_rules``; ``rule`` is the one that
    decided. Where none fits, addresses that match an ``unwanted`` pattern are blocked and all others
    allowed. ``pattern`` is what matched, null if nothing did. Null addresses, and those without a host,
    have an empty host and path and are judged like any other; repeated rows are judged row by row.
    The rules are held by every task, with about 1 KB for 16 characters of them."""
    rules = site_rules(sites) + [Rule(p, "block") for p in unwanted]
    machine = Automaton([r.pattern for r in rules])
    found = pa.array([r.name for r in rules] + [None], pa.string())
    patterns = pa.array([r.pattern for r in rules] + [None], pa.string())
    verdicts = pa.array([r.verdict for r in rules] + ["allow"], pa.string())
    rows_at_once = max(1, STATE_WORDS // machine.words)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                for block in tb.blocks([batch.slice(at, rows_at_once)], "address"):
                    best = pa.array(machine.find(block.data, block.starts))
                    yield pa.RecordBatch.from_arrays(
                        [*(block.rows.column(c) for c in ("page_id", "host", "path")),
                         found.take(best), patterns.take(best), verdicts.take(best)],
                        names=["page_id", "host", "path", "rule", "pattern", "verdict"])

    host, path = address_parts(F.col(url_column).cast("string"))
    parts = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    kind = parts.schema["page_id"].dataType.simpleString()
    return parts.withColumn("address", F.concat(F.lit("."), "host", "path")).mapInArrow(
        run, f"page_id {kind}, host string, path string, rule string, pattern string, verdict string")
