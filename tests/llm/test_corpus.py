"""Operators on whole texts and pages, checked against plain Python or by what they learn."""

import collections
import functools
import math
import random
import re
import tracemalloc
import zipfile

import numpy as np
import pytest

from panelflow.llm import (context_tree, language_id, page_templates, repeated_text, suffix_array, toxicity, web_archive)


def documents(spark, texts, **columns):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, key string").repartition(4)


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abcd", bytes(range(256))])
@pytest.mark.parametrize("in_memory", [1 << 20, 100])
def test_suffixes_are_sorted_to_the_given_depth(alphabet, in_memory, monkeypatch):
    monkeypatch.setattr(suffix_array, "IN_MEMORY", in_memory)
    rnd = random.Random(len(alphabet))
    for size in (1, 2, 3, 40, 300, 20_000):
        text = bytes(rnd.choice(alphabet) for _ in range(size))
        text = (text * 3)[:20_000]
        for depth in (4, 50):
            order = np.concatenate(suffix_array.suffix_runs(np.frombuffer(text, np.uint8), depth)).tolist()
            assert sorted(order) == list(range(len(text)))
            keys = [text[i: i + depth] for i in order]
            assert all(a <= b for a, b in zip(keys, keys[1:]))


def plain_search(texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        own = (text or "").encode()
        gone = [False] * len(own)
        for at in range(len(own) - 99):
            if own[at: at + 100] in seen:
                gone[at: at + 100] = [True] * 100
            seen.add(own[at: at + 100])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i] = (bytes(b for b, g in zip(own, gone) if not g), len(own), sum(gone), spans)
    return want


@pytest.mark.parametrize("crowded", [1, repeated_text.CROWDED])
def test_repeats_match_a_plain_search(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 4000)
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    rnd = random.Random(4)
    base = ["".join(rnd.choice("abcdé ") for _ in range(400)) for _ in range(4)]
    texts = [None, "", "short", base[0], base[0], base[1] + base[0][50:170] + base[1], "a" * 350, "ab" * 130, base[2][:99], base[2][:99]]
    for _ in range(50):
        texts.append("".join(b[i: i + rnd.randint(20, 300)] + rnd.choice(["", "x", " y "])
                             for b, i in [(rnd.choice(base), rnd.randrange(300)) for _ in range(rnd.randint(1, 5))]))
    got = {r["doc_id"]: (bytes(r["kept"]), *r[2:]) for r in repeated_text.remove_repeats(documents(spark, texts)).collect()}
    assert got == plain_search(texts)
    assert repeated_text.remove_repeats(documents(spark, texts).limit(0)).count() == 0


def test_rows_that_share_an_id_keep_their_own_texts(spark):
    """Made-up rows: two texts of one id that share a passage, an equal row twice, and one without an id."""
    rnd = random.Random(8)
    a, b, c = ("".join(rnd.choice("abcdef ") for _ in range(n)) for n in (150, 400, 120))
    rows = [(1, a + b), (1, c + a), (2, b), (2, b), (None, b), (3, c)]
    got = collections.Counter((r["doc_id"], r["n_bytes"], r["n_removed"]) for r in repeated_text.remove_repeats(
        spark.createDataFrame(rows, "doc_id int, text string").repartition(3)).collect())
    first = {(1, 550, 150): 1, (1, 270, 0): 1}
    second = {(1, 550, 0): 1, (1, 270, 150): 1}
    assert got in [collections.Counter({**x, (2, 400, 400): 2, (None, 400, 0): 1, (3, 120, 120): 1}) for x in (first, second)]


def test_cuts_take_whole_characters_when_asked(spark):
    shared = "".join(chr(0x4E00 + i * 7) for i in range(40))
    # The last characters of the passage differ in their last byte only.
    docs = documents(spark, [shared[:-1] + "\u4e01", "\ufffd x" + shared[:-1] + "\u4e02 \ufffd"])
    plain, whole = ({r["doc_id"]: bytes(r["kept"]) for r in repeated_text.remove_repeats(docs, whole_characters=w).collect()} for w in (False, True))
    assert plain[1] == "\ufffd x".encode() + "\u4e02".encode()[2:] + " \ufffd".encode()
    assert whole[1].decode() == "\ufffd x \ufffd"
    assert whole[0] == plain[0]


def test_few_pieces_are_sorted_together_however_common_a_passage(spark, monkeypatch):
    whole = repeated_text._shared_stretches

    def checked(doc, start, pieces, length):
        assert len(pieces) <= 8
        return whole(doc, start, pieces, length)

    monkeypatch.setattr(repeated_text, "_shared_stretches", checked)
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 1)
    monkeypatch.setattr(repeated_text, "CROWDED", 8)
    rnd = random.Random(5)
    passage, *words = ("".join(rnd.choices("abcdefghij", k=n)) for n in [104] + [40] * 120)
    texts = [f"{a} {passage} {b}" for a, b in zip(words[::2], words[1::2])]
    got = {r["doc_id"]: (bytes(r["kept"]), *r[2:]) for r in repeated_text.remove_repeats(documents(spark, texts)).collect()}
    assert got == plain_search(texts)


def test_archives_give_back_every_page(spark):
    payloads = ["<p>é</p>", "same", None, "same", "", "x" * 200_000, "same"]
    rows = [(i, None if i == 1 else f"http://a.example/{i}", p, 0) for i, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, refers_to int")
    packages = web_archive.write_archives(pages, web_archive.archive_folder(pages))
    got = {r["page_id"]: r for r in web_archive.read_archives(packages).collect()}
    last = {p or "": i for i, p in enumerate(payloads)}
    for i, payload in enumerate(payloads):
        own, holder = (payload or "").encode(), last[payload or ""]
        assert got[i]["payload_digest"] == web_archive.payload_digest(own) and got[i]["payload_bytes"] == len(own)
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("response", None) if holder == i else ("revisit", holder))
        assert got[i]["payload"] == (own if holder == i else None)
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), web_archive.archive_folder(pages))).count() == 0


def test_the_reader_follows_zip64_fields(tmp_path):
    path = tmp_path / "made-up.zip"
    with zipfile.ZipFile(path, "w") as out:
        for i in range(66_000):  # more members than the plain directory can count
            out.writestr(zipfile.ZipInfo(f"m{i}"), b"" if i else b"first")
    read = web_archive.Ranges(path.as_uri())
    found = web_archive.members(read, read.size)
    assert len(found) == 66_000 and read(web_archive.data_start(read, found["m0"]), 5) == b"first"


def test_word_baseline_is_exact_and_the_tree_beats_letter_frequencies(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "COMMON_WORDS", 5)  # leaves most words to the join
    rnd = random.Random(8)
    vocabulary = ["".join(rnd.choice(["ba", "no", "ti", "re"]) for _ in range(rnd.randint(1, 5))) for _ in range(300)]
    texts = [None, "", " \n ", "ÄÖ unknown", *(" ".join(rnd.choices(vocabulary, k=200)).title() for _ in range(80))]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in context_tree.score(docs, docs.where("doc_id % 2 = 0")).collect()}

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]

    counts = collections.Counter(t for i, text in enumerate(texts) if i % 2 == 0 for t in tokens(text))
    total = sum(counts.values())
    for i, text in enumerate(texts):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
    letters = collections.Counter("".join(" ".join(tokens(text)) for text in texts[4:]))
    entropy = -sum(n / letters.total() * math.log2(n / letters.total()) for n in letters.values())
    assert max(got[i]["bits_per_byte"] for i in range(5, len(texts), 2)) < 0.75 * entropy
    assert context_tree.score(docs, docs.limit(0)).where("score < 0").count() == len(texts)


def plain_context_tree(texts):
    """Context-tree weighting by plain recursion: a function from a context and a byte to its log10 probability."""
    def pad(text):
        return b"\n" * context_tree.DEPTH + text.encode() + b"\n"

    counts = collections.defaultdict(lambda: [0, 0])  # (context, known bits) -> zeros and ones
    for data in map(pad, texts):
        for i in range(context_tree.DEPTH, len(data)):
            bits = f"{data[i]:08b}"
            for d in range(context_tree.DEPTH + 1):
                for k in range(8):
                    counts[data[i - d: i], bits[:k]][int(bits[k])] += 1
    longer = collections.defaultdict(list)
    for context, known in list(counts):
        if context:
            longer[context[1:], known].append((context, known))

    def estimated(node):
        a, b = counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    @functools.cache
    def weighted(node):
        if len(node[0]) == context_tree.DEPTH:
            return estimated(node)
        return float(np.logaddexp(estimated(node), sum(map(weighted, longer[node]))) - math.log(2))

    def one(context, known, d=0):
        node = context[len(context) - d:], known
        if node not in counts:
            return 0.5
        estimate = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
        if d == context_tree.DEPTH or (context[len(context) - d - 1:], known) not in counts:
            return estimate
        own = math.exp(estimated(node) - math.log(2) - weighted(node))
        return own * estimate + (1 - own) * one(context, known, d + 1)

    def score(text):
        data, total = pad(text), 0.0
        for i in range(context_tree.DEPTH, len(data)):
            bits = f"{data[i]:08b}"
            for k in range(8):
                p = one(data[i - context_tree.DEPTH: i], bits[:k])
                total += math.log10(p if bits[k] == "1" else 1 - p)
        return total

    return score


@pytest.mark.parametrize("parts, common", [(1, context_tree.COMMON_GRAMS), (40, 20), (3, 0)])
def test_context_tree_matches_a_plain_recursion(spark, monkeypatch, parts, common):
    monkeypatch.setattr(context_tree, "COMMON_GRAMS", common)
    rnd = random.Random(9)
    texts = ["abracadabra", "the cat sat on the mat", "", "ñandú", *(" ".join(rnd.choices(["ba", "no", "tire", "ß"], k=30)) for _ in range(30))]
    plain = plain_context_tree(texts[::2])
    docs = documents(spark, texts).repartition(parts)
    got = {r["doc_id"]: r["score"] for r in context_tree.score(docs, docs.where("doc_id % 2 = 0")).collect()}
    assert got == pytest.approx({i: plain(text) for i, text in enumerate(texts)}, rel=1e-5)


def test_toxic_texts_are_told_from_unlabelled_ones(spark):
    rnd = random.Random(6)

    def text(toxic):  # made-up words; "grumf" and "blarg" play the toxic ones
        words = [f"w{rnd.randint(0, 400)}" for _ in range(60)]
        return " ".join(words + (rnd.choices(["Grumf", "blarg!"], k=2) if toxic else []))

    toxic = [i % 8 == 0 for i in range(800)]
    docs = documents(spark, [text(t) for t in toxic])
    learned = toxicity.fit(docs.where("doc_id % 8 = 0 and doc_id < 400"), docs.where("doc_id < 400"), 1 / 8)
    got = {r["doc_id"]: r["score"] for r in toxicity.score(docs, learned).collect()}
    right = sum((got[i] >= 0.3) == toxic[i] for i in range(400, 800))
    assert right >= 390
    odd = toxicity.score(documents(spark, [None, "", "?"]), toxicity.fit(docs.limit(0), docs, 0.1)).collect()
    assert [0 <= r["score"] <= 1 for r in odd] == [True] * 3


def test_languages_are_learned(spark):
    rnd = random.Random(2)
    parts = {"aa": ["the", "ing", "sh"], "bb": ["ción", "os", "ñ"], "cc": ["über", "sch", "ß"]}
    rows = [(i, " ".join("".join(rnd.choices(parts[k], k=3)) for _ in range(40)), k) for i in range(300) for k in [rnd.choice(list(parts))]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    network = language_id.fit(docs.where("doc_id < 200"))
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.predict(docs, network).collect()}
    assert sum(got[i] == k for i, _, k in rows[200:]) >= 97
    odd = documents(spark, [None, "", "123 !", "ß"])
    assert [r["lang_pred"] for r in language_id.predict(odd, network).orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert language_id.fit(docs.limit(0)) is None
    assert {r["lang_pred"] for r in language_id.predict(odd, None).collect()} == {"und"}


def test_languages_are_learned_from_whole_texts_and_rare_ones_too(spark):
    rnd = random.Random(3)
    parts = {"aa": ["the", "ing", "sh"], "bb": ["ción", "os", "ñ"]}
    opening = "All rights reserved. " * 30

    def text(k):
        return " ".join("".join(rnd.choices(parts[k], k=3)) for _ in range(300))

    rows = [(i, opening + text(k), k) for i in range(600) for k in ["bb" if i % 20 == 0 else "aa"]]
    network = language_id.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), 60)
    got = language_id.predict(documents(spark, [text(k) for k in ["aa", "bb"] * 10]), network).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["aa", "bb"] * 10
    assert language_id._shares({"aa": 570, "bb": 30, "cc": 2}, 60) == {"cc": 2, "bb": 29, "aa": 29}


def test_main_text_of_pages(spark):
    marked = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav><div class='ad'>Buy</div>"
              "<article><h1>Head &amp; line</h1><p>One <b>two\n three<br><p>Four<div class=comments>Nice!</div></article><footer>F</footer>")
    plain = "<body><div id=top>Our site</div><ul><li><a href=/>Home</a></ul><div class=text><p>Story {0}</p><p>More {0}</p></div></body>"
    rows = [(0, "http://a.example/1", marked), (1, "http://a.example/2", None), (2, None, "")]
    rows += [(10 + i, f"http://b.example/{i}", plain.format(i)) for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_templates.main_text(pages).collect()}
    assert got[0] == "Head & line\nOne two three\nFour"
    assert got[1] == got[2] == ""
    assert all(got[10 + i] == f"Story {i}\nMore {i}" for i in range(8))


def test_site_texts_inside_articles_belong_to_the_template(spark):
    page = ("<body><article><h1>Story {0}</h1><p>Written by our staff.</p><p>Body {0}</p><div class=more><a href=/{0}>Story {1}</a></div>"
            "<p>Support us today!</p></article></body>")
    rows = [(i, f"http://a.example/{i}", page.format(i, i + 1)) for i in range(8)]
    rows += [(10 + i, f"http://b.example/{i}", "<body><div><p>The same page</p></div></body>") for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_templates.main_text(pages).collect()}
    assert got == {i: f"Story {i}\nBody {i}" if i < 10 else "The same page" for i, _, _ in rows}


def test_pages_that_share_an_id_keep_their_own_payload(spark):
    rows = [(1, "u", "same"), (1, "u", "other"), (2, "v", "same")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    packages = web_archive.write_archives(pages, web_archive.archive_folder(pages))
    got = {(r["page_id"], r["refers_to"], r["payload"] and bytes(r["payload"])) for r in web_archive.read_archives(packages).collect()}
    assert got == {(1, 2, None), (1, None, b"other"), (2, None, b"same")}


def test_references_stay_and_links_within_the_site_go(spark):
    page = ("<body><article><p>Story {0} told at length</p><ol><li><a href='https://c.example/{0}'>Source {0}</a></ol>"
            "<ul><li><a href='http://a.example/{1}'>Story {1}</a></ul></article></body>")
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", page.format(i, i + 1)) for i in range(8)], "page_id int, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_templates.main_text(pages).collect()}
    assert got == {i: f"Story {i} told at length\nSource {i}" for i in range(8)}


def test_deep_pages_take_little_memory():
    tracemalloc.start()
    blocks = page_templates.page_blocks("<div class=x>" * 40_000 + "end")
    assert len(blocks) == 40_001
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()


def test_articles_survive_what_stands_around_them(spark):
    story = "<article><p>The story</p><div class='comments-area'>Nice!</div></article>"
    cases = {
        f"<body><div class='content no-sidebar'>{story}</div>": "The story",
        "<body><div class='has-sidebar with-comments'><p>The story</p></div>": "The story",
        f"<body><p>Skip</p><div class=widget>{story}</div>": "The story",
        f"<body>{story}<div class=related><article>Another story, told at length</article></div>": "The story",
        "<body><p>The story</p><div class=related><article>More</article></div>": "The story",
        f"<head><meta charset=utf-8><title>T</title><body>{story}": "The story",
        f"<head><title>T</title>{story}": "The story",
        "<head><title>T</title>The story": "The story",
    }
    rows = [(i, f"http://{i}.example/", html) for i, html in enumerate(cases)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_templates.main_text(pages).collect()}
    assert got == dict(enumerate(cases.values()))


def test_template_classes_keep_their_order_and_nest():
    wide, inner, rare = (9, 1), (7, 2), (5, 3)
    classes = {1: wide, 2: wide, 3: inner, 4: inner, 5: rare, 6: rare}
    assert page_templates._ranks([1, 3, 4, 3, 4, 2], classes) == {1: 0, 2: 1, 3: 0, 4: 1}
    assert page_templates._ranks([1, 3, 4, 4, 3, 2], classes) == {1: 0, 2: 1, 3: -1, 4: -1}
    assert page_templates._ranks([1, 3, 5, 4, 6, 2], classes) == {1: 0, 2: 1, 3: 0, 4: 1, 5: -1, 6: -1}


def test_the_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rnd = random.Random(9)

    def words(n):
        return " ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(n))

    leak, passage = words(30), words(60)
    texts = [words(200) for _ in range(20)] + [None, "too short"]
    texts += [texts[0], f"{words(100)} {leak} {words(100)}", f"{words(150)} {passage}", f"{words(150)} {passage}"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r["doc_id"]: r["tokens"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == {*range(20), 24, 25}
    assert len(kept[25]) < len(kept[24])
