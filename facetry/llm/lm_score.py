"""Cross-entropy difference of documents under a target and a background model.

Both models are interpolated word bigram models with the same smoothing and
one shared vocabulary, all lower-cased words of the corpus.  Every word and
every pair of neighbours is counted, by a 64-bit hash, over all texts.

Texts are handled in blocks.  A block sends each of its distinct n-grams once
to the task that adds up that share of all n-grams, and gets the sums back.  So
the tables of counts grow with the corpus and stay spread over the cluster, and
an n-gram that stands everywhere weighs no more than one entry a block.

A document's score is the mean over its words of target loss minus background
loss, in nats: below zero reads more like the target.  A word is judged by
counts that leave out its own occurrence, so that documents of the target have
no head start over others that read alike.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.llm.columns import shuffle_parts, written

#: A block ends with the text that brings it to so many words.
BLOCK_WORDS = 750_000
#: About so many entries of blocks are added up by one task at a time.
PART_ENTRIES = 1_000_000
#: Bytes of an n-gram's hash that tell it from others of its part; parts hold equally many n-grams however large the corpus.
HASH_BYTES = 5
#: Weight of the word model within the pair model, in counts.
SMOOTHING = 10.0


def _packed(values: np.ndarray) -> bytes:
    """Four-byte numbers, compressed with all their first bytes first, then all second ones, and so on."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(data: list[bytes], kind: type) -> np.ndarray:
    raw = (np.frombuffer(zstandard.decompress(d), np.uint8).reshape(4, -1).T for d in data)
    return np.ascontiguousarray(np.concatenate([np.zeros((0, 4), np.uint8), *raw])).view(kind).ravel()


class _Block:
    """Texts in a row, each word as its place in a list of distinct words; place 0 stands before every text."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.ids, self.texts, self.size = [], [], 0

    def add(self, key: object, text: str | None) -> None:
        words = [b"", *(text or "").lower().encode("utf-8", "replace").split()]
        self.ids.append(key)
        self.texts.append(np.fromiter(map(self.known.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def row(self, schema: pa.Schema) -> pa.RecordBatch:
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, self.known), np.uint64, len(self.known)).view(np.int64)
        values = [uuid.uuid4().hex, self.ids, [len(t) - 1 for t in self.texts], words, _packed(np.concatenate(self.texts))]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)


def _pairs(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of neighbours (place before, place after), the pair each word ends, and hashes of all n-grams."""
    at = np.flatnonzero(places)
    pairs, pair_of_word = np.unique(places[at - 1].astype(np.int64) * len(words) + places[at], return_inverse=True)
    before, after = np.divmod(pairs, len(words))
    mixed = words[before] * np.uint64(0x9E3779B97F4A7C15) + words[after]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return before, after, pair_of_word, np.concatenate([words, mixed ^ (mixed >> np.uint64(32))])


def _by_part(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings n-grams of one part together, and where each part begins in it."""
    part = hashes % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))


def _read(words: pa.Array, places: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(words, np.int64).view(np.uint64), _unpacked([places], np.int32)


def _in_target(wanted: list[int] | None, places: np.ndarray) -> np.ndarray:
    """For each place, whether its text is one of ``wanted``."""
    text = np.cumsum(places == 0) - 1
    flags = np.zeros(text[-1] + 1, bool)
    flags[wanted or []] = True
    return flags[text]


def text_blocks(docs: DataFrame, key: str = "doc_id", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The corpus as one row per block of texts: their ``ids`` and ``sizes`` in words, distinct ``words`` and packed ``places``."""
    chosen = docs.select(F.col(key).alias("doc_id"), "text")
    kind = chosen.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, schema = _Block(), None
        for batch in batches:
            schema = schema or pa.schema(
                [("block", pa.string()), ("ids", pa.list_(batch.schema.field(0).type)), ("sizes", pa.list_(pa.int64()))]
                + [("words", pa.list_(pa.int64())), ("places", pa.binary())]
            )
            for doc_id, text in zip(*batch.columns):
                block.add(doc_id.as_py(), text.as_py())
                if block.size >= block_words:
                    yield block.row(schema)
                    block = _Block()
        if block.ids:
            yield block.row(schema)

    return chosen.mapInArrow(cut, f"block string, ids array<{kind}>, sizes array<bigint>, words array<bigint>, places binary")


def vocabulary_size(blocks: DataFrame) -> int:
    """Number of distinct words, to about one in a hundred; only the smoothing of both models depends on it."""
    return blocks.select(F.explode("words").alias("word")).agg(F.approx_count_distinct("word", 0.01)).first()[0]


def count_ngrams(blocks: DataFrame, parts: int) -> DataFrame:
    """For each block and part: how often its n-grams stand in all texts (``usual``) and in those of the target (``wanted``)."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, places, texts in zip(*batch.columns):
                words, places = _read(words.values, places.as_py())
                _, _, pair_of_word, hashes = _pairs(words, places)
                wanted = _in_target(texts.as_py(), places)
                pairs, (order, bounds) = len(hashes) - len(words), _by_part(hashes, parts)
                usual = np.concatenate([np.bincount(places, minlength=len(words)), np.bincount(pair_of_word, minlength=pairs)])
                target = np.concatenate([np.bincount(places[wanted], minlength=len(words)), np.bincount(pair_of_word[wanted[places > 0]], minlength=pairs)])
                held = np.flatnonzero(np.diff(bounds))
                rest = (hashes[order] // np.uint64(parts)).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
                columns = [pa.array([rest[bounds[p] : bounds[p + 1]].tobytes() for p in held], pa.binary())]
                columns += [pa.array([_packed(x[bounds[p] : bounds[p + 1]]) for p in held], pa.binary()) for x in (usual[order].astype(np.int32), target[order].astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array([block.as_py()] * len(held)), *columns], ["part", "block", "hashes", "usual", "wanted"])

    def add_up(slices: pa.Table) -> pa.Table:
        rest = slices["hashes"].to_pylist()
        hashes = np.zeros((sum(map(len, rest)) // HASH_BYTES, 8), np.uint8)
        hashes[:, :HASH_BYTES] = np.frombuffer(b"".join(rest), np.uint8).reshape(-1, HASH_BYTES)
        _, which = np.unique(hashes.view(np.uint64).ravel(), return_inverse=True)
        ends = np.cumsum([len(h) // HASH_BYTES for h in rest])
        counts = (_unpacked(slices[n].to_pylist(), np.int32) for n in ("usual", "wanted"))
        sums = [np.split(np.bincount(which, weights=x)[which].astype(np.float32), ends[:-1]) for x in counts]
        return pa.table([slices["block"], slices["part"], *(pa.array(list(map(_packed, s)), pa.binary()) for s in sums)], ["block", "part", "usual", "wanted"])

    shares = blocks.select("block", "words", "places", "wanted").mapInArrow(share, "part int, block string, hashes binary, usual binary, wanted binary")
    return shares.groupBy("part").applyInArrow(add_up, "block string, part int, usual binary, wanted binary")


def score_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", block_words: int = BLOCK_WORDS, part_entries: int = PART_ENTRIES) -> DataFrame:
    """``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` and ``difference`` of every row.

    ``target`` has the keys of the documents of the wanted kind.  The background
    is all of ``docs``.  Losses are means per word.  A text without words has 0 for all of them, as has every
    text's ``difference`` if no text of the target has words.  Repeated rows all
    stay and all count; other columns are not returned.
    """
    blocks = written(text_blocks(docs, key, block_words), "text-blocks")
    all_words = blocks.agg(F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()[0]
    vocabulary = vocabulary_size(blocks)
    # Only keys meet here, so that texts need not move.
    texts = blocks.select("block", F.posexplode(F.arrays_zip("ids", "sizes")).alias("text", "of")).select("block", "text", "of.ids", "of.sizes")
    members = texts.join(target.select(F.col(key).alias("member")), F.col("ids") == F.col("member"), "left_semi")
    members = written(members.groupBy(F.col("block").alias("of_block")).agg(F.collect_list("text").alias("wanted"), F.sum("sizes").alias("n_words")), "target-texts")
    target_words = members.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    blocks = blocks.select("block", "ids", "words", "places").join(members.drop("n_words"), F.col("block") == F.col("of_block"), "left").drop("of_block")
    # A block has no more entries than words and pairs.
    parts = max(shuffle_parts(docs), -(-2 * all_words // part_entries))

    def losses(pairs: np.ndarray, before: np.ndarray, after: np.ndarray, size: int, own: int) -> np.ndarray:
        alone = (after - own + 1) / (size - own + vocabulary)
        return -np.log((pairs - own + SMOOTHING * alone) / (before - own + SMOOTHING))

    def score(block: pa.Table, sums: pa.Table) -> pa.Table:
        ids = block["ids"].combine_chunks().values
        words, places = _read(block["words"].combine_chunks().values, block["places"][0].as_py())
        before, after, pair_of_word, hashes = _pairs(words, places)
        order, _ = _by_part(hashes, parts)
        sums, counts = sums.sort_by("part"), {}
        for name in ("usual", "wanted"):
            counts[name] = np.empty(len(hashes))
            counts[name][order] = _unpacked(sums[name].to_pylist(), np.float32)

        def of_pairs(name: str, size: int, own: int) -> np.ndarray:
            single = counts[name][: len(words)]
            return losses(counts[name][len(words) :], single[before], single[after], size, own)[pair_of_word]

        text = (np.cumsum(places == 0) - 1)[places > 0]
        usual = of_pairs("usual", all_words, 1)
        wanted = usual
        if target_words:
            inside = _in_target(block["wanted"][0].as_py(), places)[places > 0]
            wanted = of_pairs("wanted", target_words, 0)
            if inside.any():
                # Pairs outside the target have no occurrence to leave out; their values are not used here.
                with np.errstate(invalid="ignore", divide="ignore"):
                    wanted = np.where(inside, of_pairs("wanted", target_words, 1), wanted)
        sizes = np.bincount(text, minlength=len(ids))
        means = [np.bincount(text, weights=x, minlength=len(ids)) / np.maximum(sizes, 1) for x in (wanted, usual)]
        return pa.table([ids, pa.array(sizes), *map(pa.array, means), pa.array(means[0] - means[1])], ["doc_id", "n_words", "target_loss", "background_loss", "difference"])

    kind = docs.schema[key].dataType.simpleString()
    return blocks.groupBy("block").cogroup(count_ngrams(blocks, parts).groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_words long, target_loss double, background_loss double, difference double"
    )
