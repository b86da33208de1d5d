"""Operators that judge addresses and pick vectors and documents, checked against plain Python."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelflow.llm import hard_negatives, jobs, resampling, url_rules

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_glob(pattern, text):
    out = ""
    for token in re.findall(r"\\.|\*\*+|.", pattern, re.S):
        out += {"*": "[^/]*", "?": "[^/]"}.get(token) or (".*" if token.startswith("**") else re.escape(token[-1]))
    return re.fullmatch(out, text, re.S) is not None


def test_patterns_match_like_regular_expressions():
    rnd = random.Random(3)
    patterns = ["".join(rnd.choices(["a", "b", "/", ".", "*", "**", "?", "é", r"\*"], k=rnd.randint(1, 9))) + "/" for _ in range(60)]
    machine = url_rules.Automaton(patterns)
    assert machine.words > 4
    texts = ["", "/"] + ["".join(rnd.choices("ab/.*é", k=rnd.randint(0, 12))) + "/" for _ in range(3000)]
    data = [t.encode() for t in texts]
    found = machine.find(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0] + [len(d) for d in data]))
    want = [next((i for i, p in enumerate(patterns) if plain_glob(p, t)), len(patterns)) for t in texts]
    assert found.tolist() == want
    assert len(set(want)) > 15


def plain_rule(host, path, rules):
    fits = [(len(s), s, v) for v, s in rules for h, p in [(s.partition("/")[0], "/" + s.partition("/")[2])]
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else None


def test_addresses_follow_the_longest_site_rule(spark):
    urls = [None, "", "no address", "http://", "HTTP://WWW.Example.COM/en/1?x#y", "http://example.com/en/", "http://example.com/EN/",
            "http://notexample.com/en/", "http://example.com", "https://a.net/es/1", "https://net/fr/2", "x://a.net?/es/", "s://a.org/x.com/",
            "http://best-casino.org/a", "http://a.org/login", "http://a.org/a\nb", "http://a.org/" + "ä" * 30_000, "http://Ä.com/://b.net/es/"]
    rows = [(i // 2, u, "x") for i, u in enumerate(urls + urls)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string").repartition(3)
    got = collections.Counter(tuple(r) for r in url_rules.judge(pages, jobs.SITES).drop("pattern").collect())
    want = collections.Counter()
    for page, url, _ in rows:
        after = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", after)[0]
        path = re.match("[^?#]*", after[len(host):])[0]
        host = url_rules.lower_ascii(host)
        verdict, rule = None, None
        if found := plain_rule(host, path, jobs.SITES):
            rule, verdict = found
        want[page, host, path, rule, verdict or ("block" if "casino" in host or "/login" in path else "allow")] += 1
    assert got == want
    assert url_rules.judge(pages.limit(0)).count() == 0


def test_a_host_pattern_needs_no_path(spark):
    pages = spark.createDataFrame([(1, "x://casino.org"), (2, "x://a.org/casino"), (3, "x://casino.org/a/b")], "page_id int, url string")
    found = url_rules.judge(pages, [("allow", "casino.org/a/"), ("block", "a.org")])
    assert {r.page_id: (r.rule, r.verdict) for r in found.collect()} == {
        1: (None, "block"), 2: ("a.org", "block"), 3: ("casino.org/a/", "allow")}


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 47, 65), (70, 64, 130), (40, 0, 50), (129, 100, 33)])
@pytest.mark.parametrize("top", [300, 1 << 27])
def test_products_are_exact(shape, top):
    rnd = np.random.default_rng(1)
    a, b = rnd.integers(-top, top, shape[:2]), rnd.integers(-top, top, shape[1:])
    assert (hard_negatives.multiply(a, b) == a @ b).all()


def plain_negatives(rows, anchors):
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in filter(anchors, usable):
        score = {i: sum(x * y for x, y in zip(usable[a][0], v)) for i, (v, _) in usable.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        alike = [i for i in best if usable[i][1] == usable[a][1]][:5]
        for p in alike:
            other = [i for i in best if usable[i][1] != usable[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(other[:10], 1)}
    return out


@pytest.mark.parametrize("blocks", [1, 4])
def test_hard_negatives_match_a_plain_search(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "TILE", 64)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16 // blocks)
    rnd = random.Random(2)
    made = [[rnd.choice([-1.0, 0.0, 0.25, 0.5, 1.1, 2.0]) for _ in range(rnd.choice([3, 40]))] for _ in range(60)]
    rows = [(i, rnd.choice(made), rnd.choice([0, 0, 0, 1, 2])) for i in range(700)]
    rows += [(1000, None, 1), (1050, [1.0, None], 1), (1100, [float("nan")], 0), (1150, [float("inf")], 0), (1200, made[0], None), (1250, [], 1)]
    frame = spark.createDataFrame([(*r, 5) for r in rows + rows[:50]], "vec_id bigint, embedding array<float>, label int, rank int")
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    got = hard_negatives.mine(frame.repartition(5), F.col("vec_id") % 50 == 0)
    found = [tuple(r) for r in got.collect()]
    assert set(found) == plain_negatives(exact, lambda i: i % 50 == 0)
    assert len(found) == len(set(found)) > 100
    assert hard_negatives.mine(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_vectors_too_large_for_their_scores_are_refused(spark):
    rows = spark.createDataFrame([(0, [1e300], 1)], "vec_id bigint, embedding array<double>, label int")
    with pytest.raises(ValueError, match="too large"):
        hard_negatives.mine(rows, F.lit(True))


def runs_of(text):
    words = WORD.findall(url_rules.lower_ascii(text or ""))
    return words, [" ".join(words[i: i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs, target):
    def bucket(run):
        return zlib.crc32(run.encode()) % 10_000

    s, t = (collections.Counter(bucket(run) for text in texts for run in runs_of(text)[1]) for texts in (docs, target))
    total, wanted = sum(s.values()), sum(t.values())
    rows = []
    for i, text in enumerate(docs):
        words, runs = runs_of(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total + 10_000) / ((s[b] + 1) * (wanted + 10_000)))) for b in map(bucket, runs))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words) >= 20])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: 5 * len(able) // 100], 1):
        row[4] = rank
    return {tuple(r[:5]) for r in rows}


def test_drawn_documents_match_a_plain_draw(spark):
    rnd = random.Random(5)
    often = ["the", "OF", "and", "é", "x1", "straße", "中文", "a" * 16, "b" * 17]
    rare = ["".join(rnd.choices("abcdefgh", k=rnd.randint(1, 30))) for _ in range(3000)]
    docs = [None, "", " ..", "one", "one two", "z" * 100_000 + " end", "The the THE"]
    docs += [rnd.choice([" ", ", ", "\n"]).join(rnd.choice(often if rnd.random() < 0.7 else rare) for _ in range(rnd.choice([5, 19, 20, 21, 300])))
             for _ in range(500)]
    docs += docs[-1:] * 30
    target = [None, "one two", *docs[20:25]]
    frame = spark.createDataFrame([(i, d, "x") for i, d in enumerate(docs)], "doc_id bigint, text string, rank string")
    wanted = spark.createDataFrame([(d,) for d in target], "text string")
    got = resampling.draw(frame.repartition(5), wanted).select("doc_id", "n_features", "weight", "score", "rank")
    assert {tuple(r) for r in got.collect()} == plain_draw(docs, target)
    assert resampling.draw(frame.limit(0), wanted).count() == 0


def test_frequent_words_change_no_bucket():
    text = "the cat and the dog and the cat"
    block = resampling.tb.Block(None, np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
    words = [b"the", b"and"]
    heads = [resampling.Head.of([], []), resampling.Head.of(words, [(b"and", b"the"), (b"the", b"cat")])]
    plain, quick = ([b.tolist() for _, b in resampling._buckets(block, head)[1]] for head in heads)
    assert plain == quick
    assert (heads[1].pair_keys >= 0).sum() == 1
