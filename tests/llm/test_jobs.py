"""The whole-table jobs: their counts, digests and held-out parts against plain recomputations on made-up tables."""

import base64
import hashlib
import math
import os
import random
import struct
import zlib
from collections import Counter

import pytest
import tiktoken
from test_words import LOWER, made_up_texts, plain_overlap, spaced

from panelflow.llm import byte_pairs, jobs


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def part(doc, parts):
    return zlib.crc32(str(doc).encode()) % parts


def write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(60, seed=2)


@pytest.fixture(scope="module")
def items(texts):
    return [("b", texts[6]), ("a", texts[6]), ("A", "The of"), ("c", None), ("d", texts[12]), ("e", "!!")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory, texts, items):
    root = str(tmp_path_factory.mktemp("tables"))
    write(spark, root, "documents", [(i, t, "xx", "s") for i, t in enumerate(texts)],
          "doc_id bigint, text string, lang string, source string")
    write(spark, root, "benchmark", items, "item_id string, text string")
    write(spark, root, "pages", [(i, f"http://a.example/{i}", t) for i, t in enumerate(texts)],
          "page_id bigint, url string, html string")
    return root


def by_id(rows, key="doc_id"):
    found = {r[key]: r for r in rows.collect()}
    assert len(found) == rows.count()
    return found


def test_overlap_lists_items_in_the_order_of_their_names(spark, root, texts, items):
    got = by_id(jobs.benchmark_overlap(spark, root))
    for i, text in enumerate(texts):
        n_words, n_hit, found = plain_overlap(text, items)
        assert tuple(got[i]) == (i, n_words, n_hit, len(found), sha256(",".join(found).encode()), n_hit > 0), i


def test_token_digests_are_those_of_the_public_library(spark, root, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE), "rb") as f:
        ranks = byte_pairs.parse_ranks(f.read())
    known = tiktoken.Encoding("known", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = by_id(jobs.token_digests(spark, root))
    for i, text in enumerate(texts):
        ids = known.encode_ordinary(text or "")
        want = (len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256((text or "").encode()))
        assert (got[i]["n_tokens"], got[i]["ids_sha256"], got[i]["decoded_sha256"]) == want, i


def test_archived_pages_keep_their_payload(spark, root, texts):
    got = by_id(jobs.archive_round_trip(spark, root), "page_id")
    last = {t or "": i for i, t in enumerate(texts)}
    for i, text in enumerate(texts):
        payload, holder = (text or "").encode(), last[text or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want = (len(payload), digest, *(("response", None) if holder == i else ("revisit", holder)))
        assert tuple(got[i][c] for c in ("payload_bytes", "payload_digest", "record_type", "refers_to")) == want, i


def test_what_stands_earlier_is_removed(spark, root, texts):
    got, seen = by_id(jobs.repeat_removal(spark, root)), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            piece = data[at: at + 100]
            if piece in seen:
                gone[at: at + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        assert tuple(got[i]) == (i, len(data), sum(gone), runs, sha256(kept)), i
    assert any(r["n_removed"] for r in got.values())


def test_word_frequencies_come_from_the_training_part(spark, root, texts):
    tokens = [[*spaced((t or "").translate(LOWER)), None] for t in texts]
    count = Counter(w for i, own in enumerate(tokens) if part(i, 5) != 1 for w in own)
    total = sum(count.values())
    got = by_id(jobs.text_likelihood(spark, root))
    for i, own in enumerate(tokens):
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own)
        assert tuple(got[i])[:5] == (i, part(i, 5) == 1, len(own), sum(count[w] > 0 for w in own), total), i
        assert got[i]["base_score"] == pytest.approx(base, rel=1e-9) and got[i]["score"] < 0


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """Two folders with the same texts. The second one's labels are wrong wherever no model may learn from them."""
    rnd, folders = random.Random(4), []
    # Made-up words; "grumf" and "blarg" play the toxic ones.
    texts = [" ".join(rnd.choices(["grumf", "blarg"] if i % 4 == 0 else ["alba", "bero", "cita"], k=40)) for i in range(400)]
    texts[:3] = [None, "", "12 34"]
    for wrong in (False, True):
        root = str(tmp_path_factory.mktemp("labelled"))
        write(spark, root, "documents", [(i, t, "aa" if (i % 4 == 0) != (wrong and part(i, 3) == 1) else "bb", "s")
                                         for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string")
        write(spark, root, "labels", [(i, 1, int((i % 4 == 0) != (wrong and part(i, 4) == 2))) for i in range(400)],
              "doc_id bigint, quality int, toxic int")
        folders.append(root)
    return folders


def test_held_out_labels_of_toxic_texts_teach_nothing(spark, labelled):
    got, other = (by_id(jobs.toxicity_scores(spark, root)) for root in labelled)
    for i, row in got.items():
        assert row["held_out"] == (part(i, 4) == 2) and row["predicted"] == int(row["score"] >= 0.3)
        assert 0 <= row["score"] <= 1 and row["score"] == pytest.approx(other[i]["score"], abs=1e-6)
        assert i < 3 or row["predicted"] == int(i % 4 == 0), i


def test_held_out_languages_teach_nothing(spark, labelled):
    got, other = (by_id(jobs.document_languages(spark, root)) for root in labelled)
    for i, row in got.items():
        assert row["held_out"] == (part(i, 3) == 1) and 0 <= row["score"] <= 1
        assert row["lang_pred"] == other[i]["lang_pred"] == ("und" if i < 3 else "aa" if i % 4 == 0 else "bb"), i


def test_characters_of_page_texts_are_code_points(spark, tmp_path):
    write(spark, tmp_path, "pages", [(1, "http://a.example/", "<p>😀é&amp;</p>"), (2, None, None)],
          "page_id bigint, url string, html string")
    got = by_id(jobs.page_texts(spark, str(tmp_path)), "page_id")
    assert [(r["text"], r["n_chars"]) for r in (got[1], got[2])] == [("😀é&", 3), ("", 0)]
