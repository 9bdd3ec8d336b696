"""Byte-level BPE: encode texts by merge ranks, decode ids to bytes.

Texts are cut before each single space that a word follows.  The split pattern
never joins characters across such a cut, so equal words always have equal
ids, and each distinct word is encoded once for many texts.  Encoding is a
fold over the bytes of all those words side by side: every step joins, in each
piece, the neighbours of lowest rank, until no neighbours have a rank.
Decoding concatenates the bytes of the ids.

No row is shuffled.  A block is a bounded amount of text within one task; only
the vocabulary, whose size is fixed, is sent to the tasks.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.llm.word_cache import WordCache

#: How a text splits into pieces before merging: the public byte-level BPE pattern.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

BLOCK_CHARS = 2_000_000
BLOCK_ROWS = 500
#: Words whose ids a task remembers at a time.
KNOWN_WORDS = 400_000
_BEFORE_WORD = re.compile(r" (?=\S)")
_SPACE_RUN = re.compile(r" \s")
_NO_RANK = np.int64(1) << 40


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Ranks of a vocabulary with a base64 token and its rank on each line; ranks are the ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


class Merges:
    """A vocabulary as arrays that say which neighbours join."""

    def __init__(self, vocabulary: bytes) -> None:
        self.ranks = read_ranks(vocabulary)
        self.size = max(self.ranks.values()) + 1
        joins = sorted(
            (self.ranks[token[:i]] * self.size + self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        )
        self.pairs, self.joined = np.array(joins, dtype=np.int64).T
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.pattern = regex.compile(SPLIT_PATTERN)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id that each pair of neighbours joins to, or ``_NO_RANK``."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], _NO_RANK)

    def fold(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the piece each belongs to."""
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        of = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            rank = np.full(len(ids), _NO_RANK)
            inside = np.flatnonzero(of[1:] == of[:-1])
            rank[inside] = self.rank(ids[inside], ids[inside + 1])
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(of))))
            over = lowest == _NO_RANK
            done.append((ids[over], of[over]))
            # Of overlapping pairs (a run such as "aaaa") every second one joins, from the left.
            at = np.flatnonzero((rank == lowest) & ~over)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0)) if len(at) else at
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            ids[at] = rank[at]
            over[at + 1] = True
            ids, of = ids[~over], of[~over]
        ids, of = (np.concatenate(x) for x in zip(*done)) if done else (ids, of)
        order = np.argsort(of, kind="stable")
        return ids[order], of[order]

    def encode(self, words: list[str | tuple[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each.

        A word stands for itself after a space; a tuple holds a text's first
        word, which no space precedes.
        """
        found = [self.pattern.findall(w[0] if isinstance(w, tuple) else " " + w) for w in words]
        pieces = [p.encode("utf-8", "replace") for f in found for p in f]
        whole = np.fromiter(map(self.ranks.get, pieces, repeat(-1)), np.int64, len(pieces))
        merged, direct = np.flatnonzero(whole < 0), np.flatnonzero(whole >= 0)
        ids, of = self.fold([pieces[i] for i in merged])
        ids, of = np.concatenate([ids, whole[direct]]), np.concatenate([merged[of], direct])
        ids = ids[np.argsort(of, kind="stable")]
        ends = np.append(0, np.cumsum(np.bincount(of, minlength=len(pieces))))
        return ids, np.diff(ends[np.cumsum([0] + [len(f) for f in found])])


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> WordCache:
    return WordCache(Merges(vocabulary).encode, KNOWN_WORDS)


@lru_cache(maxsize=2)
def _tokens(vocabulary: bytes) -> list[bytes]:
    """The bytes of every id."""
    ranks = read_ranks(vocabulary)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def cut_words(text: str) -> list[str | tuple[str]]:
    """Cut a text before each space that a word follows; the first part is a tuple of its own."""
    # Where no space stands before white space or at the end, these are all spaces.
    head, *rest = _BEFORE_WORD.split(text) if text.endswith(" ") or _SPACE_RUN.search(text) else text.split(" ")
    return [(head,), *rest]


def encode_texts(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, for every row.

    ``vocabulary`` is the content of a rank file.  A null or empty text has no
    ids; repeated rows all stay; other columns are not returned.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _encoder(vocabulary)
        for rows in (b.slice(i, BLOCK_ROWS) for b in batches for i in range(0, len(b), BLOCK_ROWS)):
            texts = [t or "" for t in rows.column(1).to_pylist()]
            sizes = np.cumsum([len(t) for t in texts])
            start = 0
            while start < len(texts):
                done = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, done + block_chars, "right")))
                ids, offsets = cache.texts(map(cut_words, texts[start:stop]))
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([rows.column(0).slice(start, stop - start), lists], ["doc_id", "ids"])
                start = stop

    chosen = docs.select(F.col(key).alias("doc_id"), "text")
    return chosen.mapInArrow(encode, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``data``, the bytes that the ids of each row stand for.  Null ids give null."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(vocabulary)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            data = [None if i.as_py() is None else b"".join(map(tokens.__getitem__, i.values.to_numpy())) for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, f"{fields}, data binary")
