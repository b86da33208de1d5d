"""Operators on words, checked against plain Python on made-up texts with odd cases."""

import hashlib
import os
import random
import re
import struct

import pytest
import tiktoken
import xxhash

from panelflow.llm import byte_pairs, components, decontaminate, jobs, quality_rules, simhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(n, seed=1):
    """Random texts with repeated passages, null, empty and white-space-only ones."""
    rnd = random.Random(seed)
    vocabulary = ["the", "Of", "and", "ÉTÉ", "straße", "x1", "(no)", "a|b", "##", "中文", "ok!", "it's"]
    passage = " ".join(rnd.choices(vocabulary, k=60))
    texts = [None, "", " \n\t ", "one", " ", "A\nA\n\nA", passage, passage, passage + " end"]
    while len(texts) < n:
        text = "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", "  ", "\n", "\t", "\r\n", "\x0b"])
                       for _ in range(rnd.choice([3, 20, 90, 400])))
        texts.append(text + passage if rnd.random() < 0.3 else text)
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(90)


@pytest.fixture
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, row int, hash string").repartition(5)


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_overlap(text, items):
    """Number of words, number inside a passage of an item, and the items with such passages."""
    def alnum(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))

    own, hit, found = alnum(text), set(), set()
    for item, passage in items:
        words = alnum(passage)
        size = min(10, len(words))
        windows = {tuple(words[k: k + size]) for k in range(len(words) - size + 1)} if size else ()
        for at in range(len(own) - size + 1):
            if tuple(own[at: at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(item)
    return len(own), len(hit), sorted(found)


def test_benchmark_words_match_a_plain_search(spark, texts):
    items = [("a", texts[6]), ("b", "The of"), ("c", None), ("d", "été straße x1 no"), ("a", texts[12]), ("e", "!!")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: r for r in decontaminate.find_passages(frame(spark, texts), benchmark).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == plain_overlap(text, items), i


def test_an_empty_benchmark_hits_nothing(spark, texts):
    nothing = spark.createDataFrame([], "item_id string, text string")
    found = decontaminate.find_passages(frame(spark, texts), nothing)
    assert found.count() == len(texts) and found.where("n_hit > 0").count() == 0


def test_statistics_match_plain_counts(spark, texts):
    got = {r["doc_id"]: r for r in quality_rules.statistics(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = spaced(text)
        lines = [x for x in (text or "").split("\n") if spaced(x)]
        windows = [tuple(words[k: k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in quality_rules.COUNTS[:5]) == want, i


def test_rules_find_the_documents_marked_bad(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        word = "ab|" if i % 5 == 0 else "abc"
        rows.append((i, " ".join(word + str(rnd.randint(0, 10**6)) for _ in range(80))))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)] + [(1, None), (9999, 0)],
                                   "doc_id bigint, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs, labels).collect()}
    assert all(kept[i] == (i % 5 > 0) for i in range(600))
    assert quality_rules.judge(docs, labels.limit(0)).where("kept").count() == 600
    assert quality_rules.judge(docs.limit(0), labels).count() == 0


def test_tokens_match_the_public_library_and_decode_to_the_text(spark, texts, tokenizer_dir):
    with open(f"{tokenizer_dir}/{byte_pairs.RANKS_FILE}", "rb") as f:
        ranks = byte_pairs.parse_ranks(f.read())
    known = tiktoken.Encoding("known", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*texts, "aaaa" * 5000, "😀😀 ² ½ ⅷ x y <|endoftext|>", "1234567 don't  \n  stop"]
    docs = frame(spark, texts)
    tokens = byte_pairs.encode(docs)
    for r in tokens.collect():
        assert r["tokens"] == known.encode_ordinary(texts[r["doc_id"]] or ""), r["doc_id"]
    assert {r["doc_id"]: r["text"] for r in byte_pairs.decode(tokens).collect()} == {
        i: t or "" for i, t in enumerate(texts)}
    for r in byte_pairs.encode(docs, digests=True).collect():
        ids = known.encode_ordinary(texts[r["doc_id"]] or "")
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()


def plain_fingerprint(text):
    words = spaced((text or "").translate(LOWER))
    grams = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and label[a] < label[b]:
                    label[b], changed = label[a], True
    return label


def test_near_duplicate_groups_match_all_pairs(spark, texts, tmp_path):
    rnd = random.Random(5)
    base = " ".join(f"w{rnd.randint(0, 10**6)}" for _ in range(300)).split()
    edited = []
    for _ in range(40):
        own = list(base)
        for _ in range(rnd.randint(0, 12)):
            own[rnd.randrange(len(own))] = "edit"
        edited.append(" ".join(own))
    texts = [*texts[:40], *edited]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in jobs.near_duplicate_groups(spark, str(tmp_path)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    want = smallest_reachable(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", want[i]) for i in want}


@pytest.mark.parametrize("distance", [0, 3, 4, 5])
def test_the_covering_code_loses_no_link(spark, distance, monkeypatch):
    rnd = random.Random(distance)
    centres = [rnd.getrandbits(64) for _ in range(12)]
    prints = set(centres)
    for c in centres:
        for _ in range(30):
            prints.add(c ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 6))))
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    monkeypatch.setattr(simhash, "TILE", 50)  # small enough for the crowded anchors here to be tiled
    found = simhash.links(spark.createDataFrame(rows, "id bigint, fingerprint bigint"), distance)
    got = {r["node"]: r["component"] for r in components.connected_components(found).collect()}
    want = smallest_reachable(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= distance)
    assert {i: got.get(i, i) for i in want} == want


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    links = spark.createDataFrame([*path, *star, (7, 7), (None, 3)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 560)}}


def test_rows_that_share_an_id_are_judged_apart(spark):
    """Made-up rows: one id over many partitions, every second text with the passage."""
    passage = " ".join(f"word{i}" for i in range(12))
    docs = spark.createDataFrame([(7, f"{passage} {i}" if i % 2 else f"only {i}") for i in range(200)], "doc_id int, text string")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    found = decontaminate.find_passages(docs.repartition(40), items).groupBy("n_words", "n_hit").count().collect()
    assert {tuple(r) for r in found} == {(2, 0, 100), (13, 12, 100)}
