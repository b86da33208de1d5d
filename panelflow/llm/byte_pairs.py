"""Byte-level BPE encoding and decoding from a file of merge ranks.

A pre-token starts as single bytes in a linked list. Each pair of neighbours that the
vocabulary can merge lies in the bucket of its rank, and a bitmap of two levels knows
the buckets in use: finding the first set bit on each level gives the next rank.
Entries whose pair has changed meanwhile are skipped when they come up. A merge costs a constant
number of steps, so a pre-token of a million bytes takes time in proportion.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from panelflow.llm import text_blocks as tb

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the published rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a worker remembers, and their length; the memory is emptied when full.
REMEMBERED = 1_200_000
REMEMBERED_CHARS = 40


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Vocabulary from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines.splitlines() if x.strip())}


def merge(pieces: list[bytes], ranks: dict[bytes, int]) -> list[bytes]:
    """Token ids of each pre-token, as little-endian 32-bit integers.

    All pre-tokens form one list, with the byte FF, which UTF-8 never uses, between them. The queue
    is written out in place, since calls would cost more than its steps: ``buckets`` holds
    positions by rank, bit i of ``leaves[j]`` is set while rank 256 j + i has a bucket, and bit j of
    ``top`` while leaf j has a bit set."""
    text = b"\xff".join([b"", *pieces, b""])
    n = len(text)
    get = ranks.get
    end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is merged away
    before = list(range(-1, n))
    token = [ranks[text[i: i + 1]] for i in range(n)]
    buckets: dict[int, list[int]] = {}
    leaves: dict[int, int] = {}
    top = 0
    fresh = [(rank, i) for i in range(n - 1) if (rank := get(text[i: i + 2])) is not None]
    while True:
        for rank, at in fresh:
            if rank in buckets:
                buckets[rank].append(at)
                continue
            buckets[rank] = [at]
            leaf = rank >> 8
            if leaf in leaves:
                leaves[leaf] |= 1 << (rank & 255)
            else:
                leaves[leaf] = 1 << (rank & 255)
                top |= 1 << leaf
        if not top:
            break
        leaf = (top & -top).bit_length() - 1
        bits = leaves[leaf]
        rank = leaf << 8 | (bits & -bits).bit_length() - 1
        bits &= bits - 1
        if bits:
            leaves[leaf] = bits
        else:
            del leaves[leaf]
            top &= top - 1
        positions = buckets.pop(rank)
        if len(positions) > 1:
            positions.sort()
        fresh = []
        for at in positions:
            middle = end[at]
            if not middle:
                continue
            stop = end[middle]
            if get(text[at:stop]) != rank:
                continue
            end[at], end[middle], token[at] = stop, 0, rank
            before[stop] = at
            following = get(text[at: end[stop]])
            if following is not None:
                fresh.append((following, at))
            left = before[at]
            preceding = get(text[left:stop])
            if preceding is not None:
                fresh.append((preceding, left))
    parts = np.flatnonzero(end)
    ids = np.array(token, "<u4")[parts].tobytes()
    borders = np.concatenate(([0], np.cumsum([len(x) + 1 for x in pieces], dtype=np.int64)))
    at = np.searchsorted(parts, borders).tolist()
    return [ids[4 * a + 4: 4 * b] for a, b in zip(at[:-1], at[1:])]


_BEYOND_16_BITS = re.compile("[\U00010000-\U0010ffff]").search


@functools.cache
def _plain_pattern() -> re.Pattern:
    """``PATTERN`` for texts whose characters fit in 16 bits, with its classes written out:
    the standard library matches such classes twice as fast."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    spelt = {name: "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(f"{name}+", characters))
             for name in (r"\p{L}", r"\p{N}", r"\s")}
    pattern = PATTERN.replace(r"\S", r"[^\s]").replace(r"|\s+", r"|[\s]+").replace(r"?\p{L}+", r"?[\p{L}]+").replace(r"?\p{N}+", r"?[\p{N}]+")
    for name, ranges in spelt.items():
        pattern = pattern.replace(name, ranges)
    return re.compile(pattern)


class Codec:
    """Encode texts and decode ids with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.ranks = {token: rank for token, rank in ranks.items() if len(token) == 1 or b"\xff" not in token}
        self.memory: dict[str, bytes] = {}
        self.any_text = regex.compile(PATTERN).findall
        self.plain_text = _plain_pattern().findall

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [(self.any_text if _BEYOND_16_BITS(text) else self.plain_text)(text) for text in texts]
        memory, used = self.memory, set(itertools.chain.from_iterable(pieces))
        new = list(used.difference(memory))
        if len(memory) + len(new) > REMEMBERED:
            memory.clear()
            new = list(used)
        coded, parts = [x.encode() for x in new], []
        for piece, own in zip(new, coded):
            if own in self.ranks:
                memory[piece] = self.ranks[own].to_bytes(4, "little")
            else:
                parts.append((piece, own))
        memory.update(zip([x for x, _ in parts], merge([x for _, x in parts], self.ranks)))
        ids = [np.frombuffer(b"".join(map(memory.__getitem__, own)), "<u4") for own in pieces]
        for piece in new:
            if len(piece) > REMEMBERED_CHARS:
                del memory[piece]
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_codecs: dict[str, Codec] = {}


def _codec(lines: bytes) -> Codec:
    """One codec per worker process and vocabulary, kept from task to task."""
    key = hashlib.sha256(lines).hexdigest()
    if key not in _codecs:
        _codecs[key] = Codec(parse_ranks(lines))
    return _codecs[key]


def encode(docs: DataFrame, ranks_file: str | None = None, id_column: str = "doc_id",
           text_column: str = "text", digests: bool = False) -> DataFrame:
    """``doc_id`` and ``tokens``, the ids of each whole text; null and empty texts have none.

    ``ranks_file`` defaults to the 50,256-token vocabulary in ``TOKENIZER_DIR``; it is read where
    the job is planned and travels with it. Strings of special tokens are ordinary text. With
    ``digests`` the result has, instead of the ids, their number and SHA-256 and that of the
    bytes they decode to: ``n_tokens``, ``ids_sha256``, ``decoded_sha256``."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as f:
        lines = f.read()
    source = tb.text_column(docs, id_column, text_column)

    def run(batches):
        codec = _codec(lines)
        for block in tb.blocks(batches):
            ids = codec.encode([text.decode() for text in block.texts()])
            columns = [block.rows.column("doc_id")]
            if digests:
                columns += [pa.array([len(x) for x in ids], pa.int64()),
                            pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                            pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in ids])]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            else:
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
                flat = np.concatenate(ids).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat)))
                names = ["doc_id", "tokens"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = source.schema["doc_id"].dataType.simpleString()
    columns = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" if digests else "tokens array<int>"
    return source.mapInArrow(run, f"doc_id {kind}, {columns}")


def decode(tokens: DataFrame, ranks_file: str | None = None, id_column: str = "doc_id",
           tokens_column: str = "tokens") -> DataFrame:
    """``doc_id`` and ``text`` of lists of ids; a null list gives a null text. Ids outside the
    vocabulary fail the job; bytes that are no UTF-8, from ids cut in mid-character,
    become U+FFFD."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as f:
        lines = f.read()
    source = tokens.selectExpr(f"`{id_column}` as doc_id", f"`{tokens_column}` as tokens")

    def run(batches):
        codec = _codec(lines)
        for batch in batches:
            texts = [None if x is None else b"".join(map(codec.tokens.__getitem__, x)).decode(errors="replace")
                     for x in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text string")
