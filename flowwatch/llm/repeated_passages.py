"""Removes passages that stand earlier in the corpus, byte by byte, with sharded suffix arrays.

A byte goes if it lies in a string of `length` bytes that also starts earlier. Such strings meet in
a shard by an anchor: of all short grams in a window of `length` bytes, the one with the smallest
hash, which equal windows have in common. Where the stretch of windows around an anchor is the same
as elsewhere, all but its first place go at once. Where stretches with the same anchor differ, their
texts form a shard whose suffix array brings equal windows together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.suffix_array import suffix_array
from flowwatch.llm.texts import saved
from flowwatch.session import ship_package

LENGTH, GRAM = 100, 24
WINDOW = LENGTH - GRAM + 1  # grams in a window
# Two equal windows also agree on so many bytes before or after the anchor.
HALF = (LENGTH - GRAM) // 2
# Bytes hashed at once, and the bits that hold a place among them.
CHUNK, PLACE_BITS = 1 << 20, np.uint64(22)
# Texts of stretches whose suffixes are sorted at once, where anchors allow.
SORTED_BYTES = 1 << 20
# Text per task while shards are formed, and the shards that a task takes on average: so many that
# tasks get about equal shares.
TASK_BYTES, TASK_SHARDS = 24 << 20, 16
# Grams with many different surroundings in one batch are anchors only where nothing rarer is.
COMMON_STRETCHES, MOST_COMMON, COMMON_BITS = 24, 1 << 16, 22

_RNG = np.random.default_rng(5)
_SYMBOLS = _RNG.integers(0, 2 ** 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SPACE = CHUNK * 2
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(_SPACE, _BASE, np.uint64)])
_INVERSE = np.cumprod(np.r_[np.uint64(1), np.full(_SPACE, pow(_BASE, -1, 2 ** 64), np.uint64)])

#: A stretch of windows with the same anchor: it starts at `start` and holds `windows` windows.
STRETCH = [("anchor", "u8"), ("content", "u8"), ("doc_id", "i8"), ("text_check", "u4"), ("start", "u4"),
           ("before", "u2"), ("after", "u2"), ("windows", "u1")]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _pieces(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes, int, int]]]:
    """Texts in groups of about CHUNK bytes: (text, offset, piece, first window, windows) each.

    Longer texts are cut into pieces that overlap as far as windows and their surroundings reach.
    """
    group, size = [], 0
    for i, text in enumerate(texts):
        windows = len(text) - LENGTH + 1
        for first in range(0, windows, CHUNK // 2):
            offset, n = max(0, first - HALF), min(CHUNK // 2, windows - first)
            piece = text[offset:first + n + LENGTH + HALF]
            if group and size + len(piece) > CHUNK:
                yield group
                group, size = [], 0
            group.append((i, offset, piece, first - offset, n))
            size += len(piece)
    if group:
        yield group


def stretches(texts: list[bytes], doc_ids: np.ndarray, checks: np.ndarray, common: np.ndarray) -> np.ndarray:
    """All windows of the texts as stretches around their anchors, as records of STRETCH."""
    found = []
    for group in _pieces(texts):
        of, offsets, pieces, first, n = zip(*group)
        sizes = np.array([len(p) for p in pieces])
        begins = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sums = np.r_[np.uint64(0), np.cumsum(_SYMBOLS[data] * _POWERS[:len(data)])]

        def content(a, b):
            return _mixed((sums[b] - sums[a]) * _INVERSE[a] + (b - a).astype(np.uint64))

        places = np.arange(len(data) - GRAM + 1, dtype=np.uint64)
        grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * _INVERSE[:len(places)])
        late = common[grams & np.uint64(len(common) - 1)].astype(np.uint64) << np.uint64(63)
        least = late | (grams >> np.uint64(1) >> PLACE_BITS << PLACE_BITS) | places
        span = 1
        while span < WINDOW:
            step = min(span, WINDOW - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        first, n = np.array(first) + begins, np.array(n)
        windows = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        anchors = (least[windows] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        # A new stretch starts with a new anchor; pieces never share one.
        start = np.flatnonzero(np.diff(anchors, prepend=-1))
        count = np.diff(start, append=len(anchors))
        start, anchor = windows[start], anchors[start]
        piece = np.searchsorted(begins, start, "right") - 1
        low, high = begins[piece], begins[piece] + sizes[piece]
        out = np.zeros(len(start), STRETCH)
        out["anchor"] = grams[anchor]
        out["content"] = _mixed(content(start, start + count + LENGTH - 1) + (anchor - start).astype(np.uint64))
        text = np.array(of)[piece]
        out["doc_id"], out["text_check"] = doc_ids[text], checks[text]
        out["start"], out["windows"] = start - low + np.array(offsets)[piece], count
        # Zero where the text ends too soon for another window to agree on that side.
        side = anchor - HALF >= low
        out["before"][side] = content(anchor[side] - HALF, anchor[side] + GRAM) >> np.uint64(48) | np.uint64(1)
        side = anchor + GRAM + HALF <= high
        out["after"][side] = content(anchor[side], anchor[side] + GRAM + HALF) >> np.uint64(48) | np.uint64(1)
        found.append(out)
    return np.concatenate(found) if found else np.zeros(0, STRETCH)


def _sorted_by(rows: np.ndarray, *keys: str) -> np.ndarray:
    return rows[np.lexsort([rows[k] for k in reversed(keys)])]


def _repeats(rows: np.ndarray, *keys: str) -> np.ndarray:
    """Which sorted rows equal the row before them in all keys."""
    same = np.ones(max(0, len(rows) - 1), bool)
    for k in keys:
        same &= rows[k][1:] == rows[k][:-1]
    return np.r_[False, same][:len(rows)]


def _partnered(rows: np.ndarray, side: str) -> np.ndarray:
    """Which rows share their anchor and the bytes on one side of it with another row."""
    order = np.lexsort([rows[side], rows["anchor"]])
    again = _repeats(rows[order], "anchor", side) & (rows[side][order] != 0)
    out = np.zeros(len(rows), bool)
    out[order] = again | np.r_[again[1:], False][:len(rows)]
    return out


PLACES = "doc_id long, text_check long, start long, size long, anchor long"


def _places(rows: np.ndarray, wanted: bool) -> pa.RecordBatch:
    """Stretches as places in documents: to be removed, or with their anchor, to be sorted."""
    anchor = pa.array(rows["anchor"].view(np.int64)) if wanted else pa.nulls(len(rows), pa.int64())
    return pa.record_batch([pa.array(rows["doc_id"]), pa.array(rows["text_check"].astype(np.int64)), pa.array(rows["start"].astype(np.int64)),
                            pa.array(rows["windows"].astype(np.int64) + LENGTH - 1), anchor], ["doc_id", "text_check", "start", "size", "anchor"])


def _by_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of equal stretches in a shard only the first stays; different ones with an anchor are passed on."""
    parts = [np.frombuffer(b, STRETCH) for batch in batches for b in batch.column(1).to_pylist()]
    if parts:
        rows = _sorted_by(np.concatenate(parts), "anchor", "content", "doc_id", "text_check", "start")
        # A row that repeats id and text brings the same places again, which repeat nothing.
        rows = rows[~_repeats(rows, "anchor", "content", "doc_id", "text_check", "start")]
        later = _repeats(rows, "anchor", "content")
        yield _places(rows[later], wanted=False)
        rows = rows[~later]
        yield _places(rows[_partnered(rows, "before") | _partnered(rows, "after")], wanted=True)


def _later_windows(rows: list[tuple[int, int, int, int, bytes]]) -> Iterator[tuple[int, int, int, int]]:
    """(doc_id, text_check, start, size) of windows whose bytes also start earlier in the shard.

    Rows are stretches as (anchor, doc_id, text_check, start, bytes).
    """
    rows = sorted(rows, key=lambda r: r[1:4])
    sizes = np.array([len(r[4]) for r in rows])
    # Bytes count from 2; stretches end with a 1 and the shard with the only 0.
    text = np.frombuffer(b"\0".join(r[4] for r in rows) + b"\0\0", np.uint8).astype(np.uint16) + 2
    ends = np.cumsum(sizes + 1) - 1
    text[ends], text[-1] = 1, 0
    begins = ends - sizes
    of = np.repeat(np.arange(len(rows)), sizes + 1)
    order = suffix_array(text, LENGTH)
    order = order[order < len(of)]
    order = order[ends[of[order]] - order >= LENGTH]
    # Common prefixes of neighbours in the array, counted up to a window, and permuted to text order.
    permuted = np.zeros(len(text), np.int64)
    open_ = np.arange(1, len(order))
    for at in range(LENGTH):
        open_ = open_[text[order[open_] + at] == text[order[open_ - 1] + at]]
        permuted[order[open_]] += 1
    group = np.cumsum(permuted[order] < LENGTH) - 1
    first = np.full(group[-1] + 1, len(text)) if len(group) else np.zeros(0, np.int64)
    np.minimum.at(first, group, order)  # texts stand in the order of their documents
    later = np.zeros(len(text) + 1, np.int8)
    later[order[order != first[group]]] = 1
    edges = np.diff(later, prepend=0)
    for a, b in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()):
        row = rows[of[a]]
        yield row[1], row[2], row[3] + a - int(begins[of[a]]), b - a + LENGTH - 1


def _by_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Later windows of a shard, found anchor by anchor in suffix arrays of bounded size."""
    # A set, since rows that repeat id and text bring the same places again.
    rows = sorted({tuple(r.values()) for batch in batches for r in batch.to_pylist()}, key=lambda r: r[0])
    group, size = [], 0
    for i, row in enumerate(rows):
        group.append(row)
        size += len(row[4])
        if i + 1 == len(rows) or size >= SORTED_BYTES and rows[i + 1][0] != row[0]:
            found = list(zip(*_later_windows(group)))
            if found:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in found], ["doc_id", "text_check", "start", "size"])
            group, size = [], 0


def _union(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Overlapping and touching (start, size) spans as (start, end)."""
    out: list[tuple[int, int]] = []
    for start, n in sorted(spans):
        end = min(size, start + n)
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def _common_grams(texts: DataFrame) -> np.ndarray:
    """A table of hash endings that marks grams with many different surroundings.

    It only steers which gram of a window is its anchor, and results don't depend on it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(1, bool)
        for batch in batches:
            rows = _stretches_of(batch, none)
            rows = _sorted_by(rows, "anchor", "content")
            anchors, n = np.unique(rows["anchor"][~_repeats(rows, "anchor", "content")], return_counts=True)
            often = n >= COMMON_STRETCHES
            yield pa.record_batch([pa.array(anchors[often].view(np.int64)), pa.array(n[often])], ["anchor", "n"])

    top = (texts.mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "anchor").limit(MOST_COMMON).select("anchor").toArrow())
    marked = np.zeros(1 << COMMON_BITS, bool)
    marked[top.column(0).to_numpy().view(np.uint64) & np.uint64(len(marked) - 1)] = True
    return marked


def _stretches_of(batch: pa.RecordBatch, common: np.ndarray) -> np.ndarray:
    return stretches([t or b"" for t in batch.column(2).to_pylist()], batch.column(0).to_numpy(zero_copy_only=False),
                     batch.column(1).to_numpy(zero_copy_only=False), common)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes that repeat an earlier passage of 100 bytes or more.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept): `kept` holds the remaining bytes, `n_spans`
    counts the maximal removed runs. Earlier means a smaller id, or a smaller start in the same
    document; which strings repeat is judged on the texts as given. Ids are whole numbers. Null
    texts count as empty. A row without an id stays whole and makes no other text a repeat. Rows that
    share an id are told apart by the checksum of their text; those that repeat both are one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.crc32(text).alias("text_check"), text.alias("text"))
    known = texts.where("doc_id IS NOT NULL")
    tasks = int((known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES) + 1
    shards = tasks * TASK_SHARDS
    common = spark.sparkContext.broadcast(_common_grams(known))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _stretches_of(batch, common.value)
            shard = rows["anchor"] % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            parts = np.split(rows[order], np.cumsum(np.bincount(shard.astype(np.int64), minlength=shards))[:-1])
            full = [i for i, p in enumerate(parts) if len(p)]
            yield pa.record_batch([pa.array(full, pa.int64()), pa.array([parts[i].tobytes() for i in full], pa.binary())], ["shard", "part"])

    span = F.struct("start", "size")
    marks = saved(
        known.mapInArrow(deal, "shard long, part binary").repartition(tasks, "shard").mapInArrow(_by_content, PLACES)
        .groupBy("doc_id", "text_check")
        .agg(F.collect_list(F.when(F.col("anchor").isNull(), span)).alias("spans"),
             F.collect_list(F.when(F.col("anchor").isNotNull(), F.struct("anchor", "start", "size"))).alias("wanted")))
    # Dealt once by document, for both joins below. Rows without an id take part in neither; were they
    # dealt too, or came they last in the union, the joins would no longer share one shuffle.
    dealt = known.repartition(tasks, "doc_id", "text_check")
    stretch = F.substring(F.col("text"), (F.col("w.start") + 1).cast("int"), F.col("w.size").cast("int"))
    wanted = (dealt.join(marks.where(F.size("wanted") > 0).select("doc_id", "text_check", "wanted"), ["doc_id", "text_check"])
              .select("doc_id", "text_check", "text", F.explode("wanted").alias("w"))
              .select("w.anchor", "doc_id", "text_check", "w.start", stretch.alias("bytes")))
    more = (wanted.repartition(tasks, "anchor").mapInArrow(_by_suffixes, "doc_id long, text_check long, start long, size long")
            .groupBy("doc_id", "text_check").agg(F.collect_list(span).alias("more")))
    every = (dealt.join(marks.select("doc_id", "text_check", "spans"), ["doc_id", "text_check"], "left")
             .join(more, ["doc_id", "text_check"], "left")
             .select("doc_id", "text", F.concat(F.coalesce("spans", F.array()), F.coalesce("more", F.array())).alias("spans")))
    whole = texts.where("doc_id IS NULL").select("doc_id", "text", F.array().cast(every.schema["spans"].dataType).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for body, spans in zip(batch.column(1).to_pylist(), batch.column(2)):
                gone = _union([(s["start"], s["size"]) for s in spans.as_py()], len(body))
                ends = [0, *(e for _, e in gone)]
                kept.append(b"".join(body[a:b] for a, b in zip(ends, [*(s for s, _ in gone), len(body)])))
                sizes.append(len(body)), removed.append(len(body) - len(kept[-1])), runs.append(len(gone))
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return whole.unionByName(every).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
