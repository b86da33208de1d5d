"""Main text of web pages, found by deducing each site's page template.

Pages of one host come from few templates. A token is an element with its place in the page, such as
``body/div.ad``, or a text with its place. Tokens that occur equally often on the same pages have equal
occurrence vectors and form an equivalence class. Classes that cover enough pages, keep their order and
nest in each other are the template, and what stands between their tokens fills its slots. Slots
made of links are navigation; the rest hold what the page is about.
Vectors are compared by a hash that adds up over pages, so no host's pages are ever gathered.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.session import broadcast_if_small, cut_lineage

#: Elements that name a place in the page.
PLACES = frozenset("body main article section div nav header footer aside form table ul ol dl figure details dialog".split())
#: Elements whose content is never text of the page.
SILENT = frozenset("head title script style noscript template svg iframe object select textarea button".split())
#: Elements that may stand in a page's head; any other one ends it, as text does.
IN_HEAD = frozenset("html head title script style noscript template meta link base".split())
#: Elements that stand inside a line; every other one ends a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Names in an element's class, id or role that tell it isn't part of the article.
APART = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice pagination "
                  "popup promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe "
                  "toolbar widget".split())
#: Words that may stand beside them in one name, as in "comments-area"; "no-sidebar" tells of something else.
HOLDERS = frozenset("area bar block box container inner item items links list outer panel posts section site slot unit wrap "
                    "wrapper".split())
#: Pages that a class must cover, copies of a page counted once. A text must also stand on half the pages that have its place.
MIN_PAGES = 5
#: Templates of more hosts than this are joined by a shuffle.
MAX_BROADCAST_HOSTS = 20_000


class Place(NamedTuple):
    """An element on the way down a page: a hash of all steps to it, and what its texts are."""

    token: int
    inside: bool = False  # in an article
    held: bool = False  # in an element that would be set apart, if there were no article in it
    apart: bool = False

    def below(self, tag: str, names: list[str]) -> Place:
        token = _token(self.token, "/" + ".".join([tag, *names]))
        inside, held = self.inside, self.held
        if self.apart or tag in ("nav", "aside", "footer", "dialog") or tag == "header" and not inside:
            return Place(token, apart=True)
        if tag == "main":
            inside, held = True, False
        elif tag == "article":
            inside = True
        elif tag == "form" or tag != "body" and any(map(_names_apart, names)):
            if inside:
                return Place(token, apart=True)
            held = True
        return Place(token, inside, held)

    @property
    def kind(self) -> str:
        """"article", "open" (no article around it), "apart" from the article, or "held": in an article inside an
        element that would be set apart."""
        if self.apart or self.held and not self.inside:
            return "apart"
        return "held" if self.held else "article" if self.inside else "open"


class _Reader(HTMLParser):
    """Collects (place, text, characters inside links) for each block of a page, and (place, None, 0)
    where an element begins."""

    def __init__(self, host: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Place]] = []  # element and the place around it
        self.depth: Counter[str] = Counter()
        self.silent: list[str] = []
        self.place = Place(_token(0, host))
        self.host = host
        self.links: list[bool] = []  # open links, and whether each leads to another site
        self.linked = 0
        self.text: list[str] = []
        self.blocks: list[tuple[Place, str | None, int]] = []

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.place, text, min(self.linked, len(text))))
            self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if self.silent == ["head"] and tag not in IN_HEAD:
            self.silent = []
        if tag in SILENT:
            self.end_block()
            self.silent.append(tag)
        elif tag == "a":
            target = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", dict(attrs).get("href") or "", re.I)
            self.links.append(target is not None and target[1].lower() != self.host)
        elif tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_block()
            if tag in PLACES and not self.silent:
                names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
                names = ("-".join(re.findall("[a-z]+", name)) for name in names.split())
                self.open.append((tag, self.place))
                self.depth[tag] += 1
                self.place = self.place.below(tag, sorted(set(filter(None, names))))
                self.blocks.append((self.place, None, 0))
        elif tag in VOID:
            return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in SILENT:
            if tag in self.silent:
                while self.silent.pop() != tag:
                    pass
        elif tag == "a":
            del self.links[-1:]
        elif tag not in INLINE:
            self.end_block()
            if self.depth[tag]:
                while True:
                    name, self.place = self.open.pop()
                    self.depth[name] -= 1
                    if name == tag:
                        break

    def handle_data(self, data):
        if self.silent == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            self.text.append(data)
            # Inside an article, links to other sites are what it refers to, not a menu.
            if self.links and not (self.links[-1] and self.place.kind == "article"):
                self.linked += len(data.strip())


def page_blocks(html: str, host: str = "") -> list[tuple[Place, str | None, int]]:
    """Blocks of text in page order: place, text with single spaces, characters inside links. The start of
    an element is a block without text."""
    reader = _Reader(host)
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def _names_apart(name: str) -> bool:
    words = set(name.split("-"))
    return not APART.isdisjoint(words) and words <= APART | HOLDERS


def _held_kind(blocks: list[tuple[Place, str | None, int]]) -> str:
    """Whether a page's held articles are its article: if no other has text and they outweigh the open texts."""
    size = Counter()
    for place, text, linked in blocks:
        size[place.kind] += len(text or "") - linked
    return "article" if not size["article"] and size["held"] > size["open"] else "apart"


def _signed(value: int) -> int:
    return (value + (1 << 63)) % (1 << 64) - (1 << 63)


def _token(place: int, text: str) -> int:
    return _signed(xxhash.xxh64_intdigest(f"{place}\0{text}".encode("utf-8", "replace")))


BLOCKS = ["tokens", "places", "kinds", "texts", "linked"]


def _read(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host`` and the blocks of each page, as arrays: ``tokens``, ``places`` (token of
    the element around a text, or the element's own), ``kinds``, ``texts`` and ``linked``. ``look`` is equal
    for copies of a page. Texts set apart from the article are left out."""
    url = F.col("url").cast("string")
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    source = pages.select("page_id", url.alias("url"), host.alias("host"), F.col("html").cast("string").alias("html"))
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32()]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                looks, columns = [], [[] for _ in BLOCKS]
                for host, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                    rows = []
                    found = page_blocks(html or "", host)
                    held = _held_kind(found)
                    for place, text, linked in found:
                        kind = held if place.kind == "held" else place.kind
                        if text is None or kind != "apart":
                            rows.append((place.token if text is None else _token(place.token, text), place.token, kind, text, linked))
                    for column, values in zip(columns, zip(*rows) if rows else [()] * len(BLOCKS)):
                        column.append(values)
                    looks.append(_signed(xxhash.xxh64_intdigest(repr((host, columns[0][-1])))))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("page_id", "url", "host")), pa.array(looks, pa.int64()),
                     *(pa.array(c, pa.list_(t)) for c, t in zip(columns, types))],
                    names=["page_id", "url", "host", "look", *BLOCKS])

    kind = source.schema["page_id"].dataType.simpleString()
    return source.mapInArrow(run, f"page_id {kind}, url string, host string, look bigint, tokens array<bigint>, "
                                  "places array<bigint>, kinds array<string>, texts array<string>, linked array<int>")


def _ranks(tokens: list[int], classes: dict[int, tuple[int, int]]) -> dict[int, int]:
    """Place of each token among its class on one page, or -1 if it has none.

    ``classes`` maps a token to the pages its class covers and the class's vector. A class repeats all its
    tokens in one order, turn by turn. Where turns of two classes overlap without one holding the
    other, the class on fewer pages has no place."""
    members: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for at, token in enumerate(tokens):
        if token in classes:
            members.setdefault(classes[token], []).append((at, token))
    ranks, turns = {}, []
    for name, found in members.items():
        size = len({token for _, token in found})
        for i, (_, token) in enumerate(found):
            if ranks.setdefault(token, i % size) != i % size:
                ranks[token] = -1
        turns += [(found[i][0], found[min(i + size, len(found)) - 1][0], name) for i in range(0, len(found), size)]
    crossed, around = set(), []
    for first, last, name in sorted(turns):
        while around and around[-1][0] < first:
            around.pop()
        while around and around[-1][0] < last:
            if around[-1][1] >= name:
                crossed.add(name)
                break
            crossed.add(around.pop()[1])
        else:
            around.append((last, name))
    return {token: -1 if classes[token] in crossed else rank for token, rank in ranks.items()}


def templates(read: DataFrame) -> DataFrame:
    """The template tokens of each host: ``host`` and ``template``. ``read`` has the blocks of each page."""
    def count(batches):
        for batch in batches:
            rows = []
            for host, look, tokens, places in zip(*(batch.column(c).to_pylist() for c in ("host", "look", "tokens", "places"))):
                place = dict(zip(tokens, places))
                rows += [(host, look, token, place[token], n) for token, n in Counter(tokens).items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["host", "look", "token", "place", "n"])

    tokens = (read.select("host", "look", "tokens", "places").dropDuplicates(["look"])
              .mapInArrow(count, "host string, look bigint, token bigint, place bigint, n bigint")
              .groupBy("host", "token").agg(F.bit_xor(F.xxhash64("look", "n")).alias("vector"), F.count("*").alias("pages"),
                                            F.min("place").alias("place"))
              .where(F.col("pages") >= MIN_PAGES))
    tokens = cut_lineage(tokens, "page-tokens")
    around = tokens.select(F.col("token").alias("place"), F.col("pages").alias("most"))
    classes = (tokens.join(around, "place").where("2 * pages >= most")
               .groupBy("host").agg(F.collect_list(F.struct("token", "pages", "vector")).alias("classes")))

    def rank(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for row in batch.slice(at, 500).to_pylist():
                    classes = {c["token"]: (c["pages"], c["vector"]) for c in row["classes"]}
                    rows += [(row["host"], *found) for found in _ranks(row["tokens"], classes).items()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["host", "token", "rank"])

    known = broadcast_if_small(cut_lineage(classes, "page-classes"), MAX_BROADCAST_HOSTS)
    return (read.select("host", "tokens").join(known, "host").mapInArrow(rank, "host string, token bigint, rank bigint")
            .groupBy("host", "token").agg(F.min("rank").alias("least"), F.max("rank").alias("most"))
            .where("least = most and least >= 0").groupBy("host").agg(F.collect_list("token").alias("template")))


def _slots(tokens: list[int], places: list[int], texts: list[str | None], template: set[int]) -> list[int | None]:
    """Slot of each text: the template token before it and its place. Elements and template texts have none."""
    last, out = 0, []
    for token, place, text in zip(tokens, places, texts):
        known = token in template
        out.append(None if known or text is None else _signed(last * 1_000_003 + place))
        if known:
            last = token
    return out


def _navigation(read: DataFrame) -> DataFrame:
    """Slots of each host in which links make up over half of the text: ``host`` and ``menus``."""
    def measure(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                total = {}
                for row in batch.slice(at, 500).to_pylist():
                    slots = _slots(row["tokens"], row["places"], row["texts"], set(row["template"] or ()))
                    for slot, text, linked in zip(slots, row["texts"], row["linked"]):
                        if slot is not None:
                            chars, links = total.get((row["host"], slot), (0, 0))
                            total[row["host"], slot] = chars + len(text), links + linked
                if total:
                    rows = [(*key, *sums) for key, sums in total.items()]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["host", "slot", "chars", "linked"])

    return (read.select("host", "template", "tokens", "places", "texts", "linked")
            .mapInArrow(measure, "host string, slot bigint, chars bigint, linked bigint")
            .groupBy("host", "slot").agg(F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
            .where("2 * linked > chars").groupBy("host").agg(F.collect_list("slot").alias("menus")))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the blocks of each page's main text, one per line.

    ``pages`` has ``page_id``, ``url`` and ``html``. The content slots of the host's template count: those
    inside the article where a page marks it, elsewhere all. An article made of links alone keeps them, and so do
    its lists of links to other sites, such as references.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are left out.
    Null and empty pages, and pages without main text, have an empty text."""
    read = cut_lineage(_read(pages), "page-blocks")
    known = broadcast_if_small(cut_lineage(templates(read), "page-templates"), MAX_BROADCAST_HOSTS)
    read = read.join(known, "host", "left")
    menus = broadcast_if_small(cut_lineage(_navigation(read), "page-menus"), MAX_BROADCAST_HOSTS)

    def choose(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, out = batch.slice(at, 500), []
                for row in part.select(["template", "menus", *BLOCKS]).to_pylist():
                    slots = _slots(row["tokens"], row["places"], row["texts"], set(row["template"] or ()))
                    menus = set(row["menus"] or ())
                    found = [(kind, slot in menus, text) for slot, kind, text in zip(slots, row["kinds"], row["texts"])
                             if slot is not None]
                    out.append("\n".join([text for kind, menu, text in found if kind == "article" and not menu]
                                         or [text for kind, _, text in found if kind == "article"]
                                         or [text for _, menu, text in found if not menu]))
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(out, pa.string())],
                                                 names=["page_id", "url", "text"])

    kind = read.schema["page_id"].dataType.simpleString()
    return (read.join(menus, "host", "left").select("page_id", "url", "template", "menus", *BLOCKS)
            .mapInArrow(choose, f"page_id {kind}, url string, text string"))
