"""Byte-level BPE encoding and decoding with a public vocabulary file.

A text is cut at the vocabulary's special strings, then into pieces by the usual pattern, and every
piece is merged on its own: its symbols form a doubly linked list, a heap holds the rank of every
mergeable neighbour pair, and entries whose symbols have changed since are skipped when they come
up. Decoding concatenates the byte strings of the ids.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.texts import map_batches

# How a text is cut before merging: contractions, then words, numbers and signs with the space
# before them, then white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# Pieces whose ids a Python worker remembers, and their longest length; beyond so many the memory
# starts afresh. Longer pieces are encoded blobs and the like, which hardly come again.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 600_000, 64


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for the
    characters from U+0100.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec(dict):
    """Encoder and decoder of one vocabulary; as a dict it remembers the packed ids of pieces."""

    def __init__(self, spec: str):
        super().__init__()
        model, alphabet = json.loads(spec), byte_alphabet()
        vocab = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.strings = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.strings[i] = bytes(alphabet[c] for c in token)
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.byte_ids = [vocab[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])]
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left] << 32 | vocab[right]] = rank
            self.merged.append(vocab[left + right])
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.merge(piece.encode())).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: always merge the pair of lowest rank, the leftmost among equals."""
        symbols, ranks, merged = [self.byte_ids[b] for b in piece], self.ranks, self.merged
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = []
        for i in range(n - 1):
            rank = ranks.get(symbols[i] << 32 | symbols[i + 1])
            if rank is not None:
                queue.append(rank << 40 | i)
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            rank, i = entry >> 40, entry & 0xFFFFFFFFFF
            j = after[i]
            if symbols[i] < 0 or j >= n or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
                continue  # stale: one of the two symbols has been merged meanwhile
            symbols[i], symbols[j] = merged[rank], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                rank = ranks.get(symbols[i] << 32 | symbols[k])
                if rank is not None:
                    heapq.heappush(queue, rank << 40 | i)
            h = before[i]
            if h >= 0:
                rank = ranks.get(symbols[h] << 32 | symbols[i])
                if rank is not None:
                    heapq.heappush(queue, rank << 40 | h)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self.cut is None or not any(s in text for s in self.special):
            return b"".join(map(self.__getitem__, PIECES.findall(text)))
        return b"".join(array("I", [self.special[part]]).tobytes() if part in self.special
                        else b"".join(map(self.__getitem__, PIECES.findall(part)))
                        for part in self.cut.split(text))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, array("I", ids))).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(spec: str) -> BytePairCodec:
    """The codec of a vocabulary file's content, built once per Python process."""
    return BytePairCodec(spec)


def vocabulary(path: str | None = None) -> str:
    """Content of a byte-level BPE file: by default that of the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: (doc_id, n_tokens, token_ids, decoded).

    `token_ids` packs the ids as little-endian unsigned 32-bit integers. A null text counts as an
    empty one and has no tokens. One row comes out per row that goes in, repeated ones included. The
    vocabulary, a file of fixed size, is read by the driver and sent to the tasks.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary(vocabulary_path))

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = codec(spec.value)
        ids = [bpe.encode(t.as_py() or "") for t in batch.column(1)]
        return pa.record_batch({
            "doc_id": batch.column(0), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
            "token_ids": pa.array(ids, pa.binary()),
            "decoded": pa.array([bpe.decode(x) for x in ids], pa.string())})

    kind = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(narrow, each, f"doc_id {kind}, n_tokens long, token_ids binary, decoded string")
