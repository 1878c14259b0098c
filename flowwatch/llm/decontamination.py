"""Finds benchmark passages in training texts with suffix arrays and removes affected documents.

Each Arrow batch of documents is a shard with a suffix array of its own over word numbers. Every
suffix of the benchmark items is looked up in every shard by binary search, which gives the places
where at least a window of its words stands verbatim. Places that cannot begin a match, because a
word that no item has follows too soon, are left out of the array.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.texts import folded_words, id_and_text, keep_documents, map_batches, text_key

WINDOW_WORDS = 10
# Bytes of benchmark text that are searched for together; only so much is collected and broadcast.
BLOCK_BYTES = 32 << 20


class BenchmarkSuffixes:
    """The distinct benchmark suffixes, cut to the window length, and the items they come from.

    Items of fewer words than a window are looked up as a whole; items without words never match.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window, self.numbers = window, {}
        suffixes: dict[bytes, set[str]] = {}
        for item, text in items:
            ids = np.fromiter((self.numbers.setdefault(w, len(self.numbers) + 1) for w in folded_words(text)), ">u4")
            for i in range(max(1, len(ids) - window + 1) if len(ids) else 0):
                suffixes.setdefault(ids[i:i + window].tobytes(), set()).update([] if item is None else [item])
        self.items = [sorted(v) for v in suffixes.values()]
        self.lengths = np.array([len(k) // 4 for k in suffixes], np.int64)
        size = f"S{4 * window}"
        self.first = np.array(list(suffixes), size)
        # The largest key that begins with the same words.
        self.last = np.array([k.ljust(4 * window, b"\xff") for k in suffixes], size)
        self.short_heads = np.zeros(len(self.numbers) + 2, bool)
        self.short_heads[[int.from_bytes(k[:4], "big") for k in suffixes if len(k) < 4 * window]] = True

    def search(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First word of each text within the shard, then place and suffix of every match."""
        numbers = [np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint32, len(words))
                   for words in map(folded_words, texts)]
        starts = np.concatenate([[0], np.cumsum([len(x) + 1 for x in numbers], dtype=np.int64)])
        shard = np.zeros(starts[-1] + self.window, np.uint32)  # zeros end every text
        for at, x in zip(starts, numbers):
            shard[at:at + len(x)] = x
        ends = np.flatnonzero(shard == 0)
        place = np.flatnonzero(shard)
        run = ends[np.searchsorted(ends, place)] - place
        place = place[(run >= self.window) | self.short_heads[shard[place]]]
        none = np.empty(0, np.int64)
        if not len(place) or not len(self.items):
            return starts, none, none, none
        words = shard[place[:, None] + np.arange(self.window)]
        words[np.cumsum(words == 0, axis=1) > 0] = 0  # a suffix ends where its known words end
        keys = words.astype(">u4").view(f"S{4 * self.window}").ravel()
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        low, high = np.searchsorted(keys, self.first, "left"), np.searchsorted(keys, self.last, "right")
        n = high - low
        suffix = np.repeat(np.arange(len(n)), n)
        rank = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        return starts, place[order[rank]], suffix, self.lengths[suffix]


def _matches(index: BenchmarkSuffixes, texts: list[bytes]) -> list[tuple]:
    """Per text: words, its hit stretches as [first word, words] and the items found in it."""
    starts, place, suffix, length = index.search(texts)
    edges = np.zeros(starts[-1] + index.window + 1, np.int64)
    np.add.at(edges, place, 1)
    np.add.at(edges, place + length, -1)
    hit = np.diff(np.concatenate([[0], (np.cumsum(edges) > 0).astype(np.int8)]))
    begins, stops = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
    owner, by_text = np.searchsorted(starts, begins, "right") - 1, np.searchsorted(starts, place, "right") - 1
    stretches: dict[int, list] = {}
    for d, a, b in zip(owner.tolist(), begins.tolist(), stops.tolist()):
        stretches.setdefault(d, []).append([a - int(starts[d]), b - a])
    found: dict[int, set] = {}
    for d, s in set(zip(by_text.tolist(), suffix.tolist())):
        found.setdefault(d, set()).update(index.items[s])
    return [(int(starts[d + 1] - starts[d] - 1), stretches.get(d, []), sorted(found.get(d, ())))
            for d in range(len(texts))]


def _blocks(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> list:
    """The benchmark as broadcast indexes, each over at most about BLOCK_BYTES of text."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // BLOCK_BYTES) + 1
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(BenchmarkSuffixes(
        [(r["item_id"], bytes(r["text"] or b"")) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).collect()],
        window)) for i in range(n)]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where benchmark items stand in each document: (doc_id, n_words, stretches, items).

    A stretch (first word, words) is a longest run of words inside matching windows; `items` lists
    the ids of the items that have a matching window, sorted as strings. Words are lower-cased.
    Null and empty texts have no words and no matches, and an empty benchmark matches nothing. Items
    without an id still mark the words they match. A benchmark larger than one block is searched
    for block by block. One row comes out per row that goes in, repeated ones included.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"doc_id {kind}, text_key long, n_words long, stretches array<struct<first_word:long,words:long>>, "
              "items array<string>")
    found = []
    for block in _blocks(benchmark, window, item_col, item_text_col):

        def each(batch: pa.RecordBatch, block=block) -> pa.RecordBatch:
            rows = _matches(block.value, [t or b"" for t in batch.column(1).to_pylist()])
            stretch = pa.list_(pa.struct([("first_word", pa.int64()), ("words", pa.int64())]))
            return pa.record_batch({
                "doc_id": batch.column(0), "text_key": batch.column(2), "n_words": pa.array([r[0] for r in rows], pa.int64()),
                "stretches": pa.array([[{"first_word": a, "words": n} for a, n in r[1]] for r in rows], stretch),
                "items": pa.array([r[2] for r in rows], pa.list_(pa.string()))})

        texts = id_and_text(docs, id_col, text_col).withColumn("text_key", text_key())
        found.append(map_batches(texts, each, schema))
    if len(found) == 1:
        return found[0].drop("text_key")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    merged = (every.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
              .agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("stretches")).alias("s"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return (texts.select("doc_id", "text_key").join(merged, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
            .select("doc_id", "n_words", _joined_stretches(F.col("s")).alias("stretches"), "items"))


def _joined_stretches(stretches):
    """Overlapping and touching stretches as one."""
    kind = "array<struct<first_word:bigint,words:bigint>>"

    def add(done, s):
        last = F.element_at(done, -1)
        end = last["first_word"] + last["words"]
        longer = F.struct(last["first_word"].alias("first_word"),
                          (F.greatest(end, s["first_word"] + s["words"]) - last["first_word"]).alias("words"))
        return F.when((F.size(done) > 0) & (s["first_word"] <= end),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.array_sort(stretches), F.array().cast(kind), add)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of a table whose text holds no window of any benchmark item, all columns as they are.

    Texts without words stay.
    """
    for block in _blocks(benchmark, window, item_col, item_text_col):

        def clean(texts: list[bytes], block=block) -> list[bool]:
            starts, place, _, _ = block.value.search(texts)
            keep = np.ones(len(texts), bool)
            keep[np.searchsorted(starts, place, "right") - 1] = False
            return keep.tolist()

        docs = keep_documents(docs, clean, text_col)
    return docs
