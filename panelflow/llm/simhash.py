"""Near duplicates by SimHash, compared only where a covering code brings them together.

A fingerprint has 64 bits. Cut into ``distance // 2 + 1`` blocks, two fingerprints within
``distance`` bits have a block that differs in one bit at most. The first 15 bits of a block
fall to a code word of the Hamming code of that length, the block's anchor: every
pattern is within one bit of exactly one word, so the covering radius is 1. A fingerprint
is at home at that anchor and visits every anchor within radius plus one, where it must meet the
home fingerprints it may be linked to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm import text_blocks as tb
from panelflow.llm.components import connected_components
from panelflow.session import cut_lineage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
CODE_BITS = 15
#: An anchor with more homes or visitors than this is compared in tiles of this size.
TILE = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: the bits set in over half of its shingles' XXH64 hashes."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(sizes + 1) - 1
    k = min(shingle_words, len(tokens))
    digest = xxhash.xxh64_intdigest
    begin = (ends - sizes)[: len(tokens) - k + 1].tolist()
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begin, ends[k - 1:].tolist())], "<u8")
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at: at + (1 << 16)]
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of each text."""
    source = tb.text_column(docs, id_column, text_column)

    def run(batches):
        for block in tb.blocks(batches):
            found = np.array([fingerprint(t, shingle_words) for t in block.texts()], np.uint64)
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _anchors(prints: np.ndarray, distance: int):
    """Home anchors and visited anchors of fingerprints: yields (rows, anchor ids, at home)."""
    parts = distance // 2 + 1
    edges = [64 * i // parts for i in range(parts + 1)]
    rows = np.arange(len(prints))
    bits = np.arange(1, CODE_BITS + 1)
    for part, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        block = (prints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        head = (block & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64)
        tail = (block >> np.uint64(CODE_BITS)).astype(np.int64)
        syndrome = np.bitwise_xor.reduce(np.where(head[:, None] >> (bits - 1) & 1, bits, 0), axis=1)
        home = np.where(syndrome > 0, head ^ (1 << np.maximum(syndrome - 1, 0)), head)

        def name(word, rest):
            return (np.int64(part) << 56) | (rest << CODE_BITS) | word

        yield rows, name(home, tail), True
        yield rows, name(home, tail), False
        for bit in range(high - low - CODE_BITS):
            yield rows, name(home, tail ^ (1 << bit)), False
        for i in range(1, CODE_BITS + 1):  # the words two bits away: flip i and the bit that then mends the word
            j = syndrome ^ i
            two = (syndrome > 0) & (j > i)
            yield rows[two], name(head ^ (1 << (i - 1)) ^ (1 << np.maximum(j - 1, 0)), tail)[two], False


def _forest(home: np.ndarray, visit: np.ndarray, distance: int):
    """Links between the fingerprints of one anchor that keep all that are linked connected.

    ``home`` and ``visit`` are structured arrays of ids and fingerprints. A fingerprint that a
    link already ties to the group's first one is not linked to the same one again, so a dense
    group gives about as many links as it has members."""
    label: dict[int, int] = {}

    def root(x):
        while label.setdefault(x, x) != x:
            label[x] = x = label[label[x]]
        return x

    for own, bits in zip(home["id"].tolist(), home["print"]):
        near = visit["id"][np.bitwise_count(visit["print"] ^ bits) <= distance]
        for other in near.tolist():
            a, b = root(own), root(other)
            if a != b:
                label[max(a, b)] = min(a, b)
                yield own, other


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose fingerprints differ in ``distance`` bits or fewer.

    ``prints`` has one row per distinct fingerprint: ``id``, ``fingerprint``. Pairs that
    other pairs of the same anchor already connect are left out."""
    if not 0 <= distance <= 5:
        raise ValueError("the blocks of the code are made for distances from 0 to 5")

    def spread(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            own = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            for rows, anchor, home in _anchors(own.view(np.uint64), distance):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(np.full(len(rows), home)), pa.array(ids[rows]), pa.array(own[rows])],
                    names=["anchor", "home", "id", "fingerprint"])

    visits = prints.mapInArrow(spread, "anchor bigint, home boolean, id bigint, fingerprint bigint")
    crowded = (visits.groupBy("anchor").count().where(F.col("count") > TILE)
               .select("anchor", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")))
    own_tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    tiled = (visits.join(crowded, "anchor", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("other", F.explode(every))
             .withColumn("tile", F.when(F.col("home"), own_tile * F.col("tiles") + F.col("other"))
                         .otherwise(F.col("other") * F.col("tiles") + own_tile)))

    def compare(batches):
        kept: list[np.ndarray] = []
        kind = np.dtype([("anchor", "i8"), ("tile", "i4"), ("home", "?"), ("id", "i8"), ("print", "u8")])

        def close(rows):
            """Links of whole groups; rows are sorted by anchor and tile."""
            change = np.flatnonzero((rows["anchor"][1:] != rows["anchor"][:-1]) | (rows["tile"][1:] != rows["tile"][:-1]))
            at = np.concatenate(([0], change + 1, [len(rows)]))
            size = np.diff(at)
            small = np.repeat(size <= 64, size)
            # Small groups: every home row against the rows of its group, all groups at once.
            homes = np.flatnonzero(small & rows["home"])
            group = np.searchsorted(at, homes, "right") - 1
            left = np.repeat(homes, size[group])
            right = np.arange(len(left)) - np.repeat(np.cumsum(size[group]) - size[group], size[group]) + np.repeat(at[group], size[group])
            near = (np.bitwise_count(rows["print"][left] ^ rows["print"][right]) <= distance) & ~rows["home"][right]
            pairs = [(rows["id"][left[near]], rows["id"][right[near]])]
            for g in np.flatnonzero(size > 64):
                own = rows[at[g]: at[g + 1]]
                found = list(_forest(own[own["home"]], own[~own["home"]], distance))
                if found:
                    pairs.append(tuple(np.array(found).T))
            a, b = (np.concatenate(x) for x in zip(*pairs))
            return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

        for batch in batches:
            rows = np.empty(batch.num_rows, kind)
            for name, column in zip(kind.names, ("anchor", "tile", "home", "id", "fingerprint")):
                values = batch.column(column).to_numpy(zero_copy_only=False)
                rows[name] = values.view(np.uint64) if name == "print" else values
            if not len(rows):
                continue
            last = np.flatnonzero((rows["anchor"] != rows["anchor"][-1]) | (rows["tile"] != rows["tile"][-1]))
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield close(np.concatenate([*kept, rows[:cut]]))
                kept = []
            elif kept and (kept[-1]["anchor"][-1], kept[-1]["tile"][-1]) != (rows["anchor"][0], rows["tile"][0]):
                yield close(np.concatenate(kept))
                kept = []
            kept.append(rows[cut:])
        if kept:
            yield close(np.concatenate(kept))

    return (tiled.select("anchor", "tile", "home", "id", "fingerprint")
            .repartition("anchor", "tile").sortWithinPartitions("anchor", "tile")
            .mapInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, distance: int = MAX_DISTANCE, shingle_words: int = SHINGLE_WORDS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest id reachable
    over links of ``distance`` bits or fewer.

    Ids are integers. Texts without words, null ones too, have fingerprint 0 and are linked like
    any other. Rows that share an id each appear; a null id takes part only through texts
    with the same fingerprint."""
    own = cut_lineage(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = cut_lineage(own.groupBy("fingerprint").agg(F.min("doc_id").cast("bigint").alias("id")), "distinct-fingerprints")
    joined = connected_components(links(distinct.where("id is not null"), distance))
    label = (distinct.join(joined, distinct["id"] == joined["node"], "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return own.join(label, "fingerprint").select("doc_id", "fingerprint", "component_id")
