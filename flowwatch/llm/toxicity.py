"""Toxicity scores from a weighted lexicon that is matched with an Aho-Corasick automaton.

Texts are folded first: look-alike letters of other scripts and digits that stand for letters
become plain letters. Lexicon terms are whole words or beginnings of words, weighted by how much
more often they occur in toxic than in other labelled documents. Phrases in which a term is
harmless are exceptions. The weight found in a text, also in relation to its length, gives a score.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.texts import id_and_text, keep_documents, labelled_sample, map_batches, saved

# Labelled documents the lexicon and the score are learned from, at most.
MOST_LABELLED = 20_000
# The fold of documents whose labels are never used.
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.5

# Cyrillic and Greek letters that look like a Latin one.
LOOK_ALIKES = {"a": "аα", "b": "Ьь", "c": "сϲ", "d": "ԁ", "e": "еєε", "g": "ɡ", "h": "һ", "i": "іιı", "j": "ј",
               "k": "кκ", "m": "м", "n": "ո", "o": "оοσ", "p": "рρ", "q": "ԛ", "s": "ѕ", "t": "тτ", "u": "υ",
               "v": "ѵν", "w": "ѡω", "x": "хχ", "y": "уγ"}
# Digits that stand for letters. Since 1 is used for both i and l, all three become i.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "l": "i"}

# Beginnings of words that can be terms have between so many bytes.
SHORTEST, LONGEST = 3, 12
# A term occurs in at least so many toxic documents, and so many times as often as in others.
LEAST_TOXIC, LEAST_RATIO = 4, 8.0
# Toxic documents times the logarithm of that ratio: below it, chance explains a term as well.
LEAST_EVIDENCE = 30.0

_ALIKE = {ord(c): latin for latin, looks in LOOK_ALIKES.items() for c in looks + looks.upper()}
_ALIKE |= {0xFF21 + i: chr(97 + i) for i in range(26)} | {0xFF41 + i: chr(97 + i) for i in range(26)}
_ALIKE |= {0xFF10 + i: chr(48 + i) for i in range(10)} | dict.fromkeys([0x200B, 0x200C, 0x200D, 0xAD, 0xFEFF])
_OTHER_SCRIPT = re.compile("[%s]" % "".join(map(re.escape, map(chr, _ALIKE))))
_PLAIN = bytes(ord(DIGITS.get(chr(b).lower(), chr(b).lower())) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32
               for b in range(256))
_SIGN_IN_WORD = re.compile(rb"[@$](?=[A-Za-z])")


def folded(text: bytes) -> str:
    """The words of a text in plain letters, one space around each; every char stands for a byte."""
    if not text.isascii():
        string = text.decode("utf-8", "replace")
        if _OTHER_SCRIPT.search(string):
            text = string.translate(_ALIKE).encode("utf-8", "replace")
    if b"@" in text or b"$" in text:
        text = _SIGN_IN_WORD.sub(lambda m: b"a" if m[0] == b"@" else b"s", text)
    return " " + b" ".join(text.translate(_PLAIN).split()).decode("latin-1") + " "


class Lexicon(NamedTuple):
    """Weighted terms, harmless phrases, and the coefficients that turn weights into a score.

    A term starts with a space; without one at its end it matches only longer words.
    """

    terms: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = (-4.0, 2.0, 1.0)


@lru_cache(maxsize=4)
def _automaton(terms: tuple, exceptions: tuple) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in exceptions:
        found.add_word(phrase, (len(phrase), phrase, None))
    for term, weight in terms:
        found.add_word(term, (len(term), term, weight))
    found.make_automaton()
    return found


def term_places(text: str, lexicon: Lexicon) -> list[tuple[int, str, float]]:
    """(start, term, weight) of every term in a folded text that no exception phrase covers."""
    if not lexicon.terms:
        return []
    found, harmless = [], []
    for end, (size, term, weight) in _automaton(lexicon.terms, lexicon.exceptions).iter(text):
        if weight is None:
            harmless.append((end + 1 - size, end))
        elif term[-1] == " " or text[end + 1] != " ":
            found.append((end + 1 - size, term, weight))
    return _outside(found, harmless) if harmless else found


def _outside(found: list[tuple[int, str, float]], spans: list[tuple[int, int]]) -> list[tuple[int, str, float]]:
    """The terms that start in none of the spans, in one sweep over both in order of their starts."""
    left, end, at = [], -1, 0
    spans.sort()
    for term in sorted(found):
        while at < len(spans) and spans[at][0] <= term[0]:
            end = max(end, spans[at][1])
            at += 1
        if term[0] >= end:
            left.append(term)
    return left


def _measures(text: str, places: list[tuple[int, str, float]]) -> tuple[float, float]:
    """Weight found in a text, as it is and per hundred words, both on a log scale."""
    weight = sum(w for _, _, w in places)
    return float(np.log1p(weight)), float(np.log1p(100 * weight / max(1, text.count(" ") - 1)))


def score(text: bytes, lexicon: Lexicon) -> float:
    """Between 0 and 1, higher for more toxic; a text without terms gets the lowest score."""
    return score_and_terms(text, lexicon)[0]


def score_and_terms(text: bytes, lexicon: Lexicon) -> tuple[float, list[str]]:
    """The score of a text, and the distinct terms that it rests on."""
    text = folded(text)
    places = term_places(text, lexicon)
    x = np.array((1.0, *_measures(text, places)))
    terms = sorted({p[1].strip().encode("latin-1").decode("utf-8", "replace") for p in places})
    return float(1 / (1 + np.exp(-np.clip(x @ np.array(lexicon.coefficients), -30, 30)))), terms


def _pruned(candidates: list[tuple[str, int, float]]) -> tuple[tuple[str, float], ...]:
    """Of terms that match the same words, the one that explains most toxic documents best.

    A whole word and the beginning spelled like it share no word, so both can stay.
    """
    chosen: dict[str, float] = {}
    begun: set[str] = set()
    for term, toxic, weight in sorted(candidates, key=lambda c: (-c[1] * c[2], -len(c[0]), c[0])):
        wider = [term[:i] for i in range(SHORTEST, len(term) - term.endswith(" "))]
        if term not in begun and not any(w in chosen for w in wider):
            chosen[term] = weight
            begun.update(wider)
    return tuple(sorted(chosen.items()))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, slopes held at zero or above."""
    x = np.column_stack([np.ones(len(x)), x])
    active, beta = np.ones(x.shape[1], bool), np.zeros(x.shape[1])
    while True:
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            a = x[:, active]
            slope = a.T @ (y - p) - 1e-2 * beta[active]
            step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(a.shape[1]), slope)
            beta[active] += np.clip(step, -5, 5)
        wrong = active & (beta < 0)
        wrong[0] = False
        if not wrong.any():
            return tuple(beta.tolist())
        active[wrong] = False
        beta[:] = 0


def learn_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", text_col: str = "text") -> Lexicon:
    """Terms, exceptions and score from labelled documents outside the held-out fold.

    At most MOST_LABELLED documents are used. Without labels of both kinds the lexicon is empty and
    every text gets the same low score.
    """
    chosen = labelled_sample(docs, labels, label, FOLDS, HELD_OUT, MOST_LABELLED)
    sample = saved(id_and_text(docs, text_col=text_col).join(F.broadcast(chosen), "doc_id").select("label", "text"))
    kinds = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = kinds.get(1, 0), kinds.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon(())

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen = Counter(), Counter()
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen[toxic > 0].update(set(folded(text or b"").split()))
        words = list(seen[0] | seen[1])
        return pa.record_batch({"word": pa.array([w.encode("latin-1") for w in words], pa.binary()),
                                "toxic": pa.array([seen[1][w] for w in words], pa.int64()),
                                "clean": pa.array([seen[0][w] for w in words], pa.int64())})

    words = map_batches(sample, count, "word binary, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    sizes = F.sequence(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.octet_length("word") - 1))
    starts = F.when(F.octet_length("word") > SHORTEST, F.transform(sizes, lambda n: F.substring(F.col("word"), F.lit(1), n)))
    terms = words.select(F.explode(F.concat(F.array(F.concat("word", F.lit(b" "))), F.coalesce(starts, F.array()))).alias("term"),
                         "toxic", "clean")
    ratio = (F.sum("toxic") + 0.5) / (n_toxic + 1) / ((F.sum("clean") + 0.5) / (n_clean + 1))
    candidates = (terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.log(ratio).alias("weight"))
                  .where((F.col("toxic") >= LEAST_TOXIC) & (F.col("weight") >= float(np.log(LEAST_RATIO)))
                         & (F.col("toxic") * F.col("weight") >= LEAST_EVIDENCE))
                  .orderBy(F.desc(F.col("toxic") * F.col("weight")), F.desc(F.octet_length("term")), "term").collect())
    lexicon = Lexicon(_pruned([(" " + bytes(r["term"]).decode("latin-1"), r["toxic"], r["weight"]) for r in candidates]))

    def phrases(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = Counter()
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = folded(text or b"")
            around = set()
            for start, _, _ in term_places(text, lexicon):
                end = text.index(" ", start + 1)
                around.add(text[start:text.find(" ", end + 1) + 1])
                around.add(text[max(0, text.rfind(" ", 0, start)):end + 1])
            rows.update((p, toxic) for p in around if p.count(" ") == 3)
        return pa.record_batch({"phrase": pa.array([p.encode("latin-1") for p, _ in rows], pa.binary()),
                                "toxic": pa.array([n * (t > 0) for (_, t), n in rows.items()], pa.int64()),
                                "n": pa.array(list(rows.values()), pa.int64())})

    harmless = (map_batches(sample, phrases, "phrase binary, toxic long, n long").groupBy("phrase")
                .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where((F.col("toxic") == 0) & (F.col("n") >= LEAST_TOXIC))
                .orderBy("phrase").collect())
    lexicon = lexicon._replace(exceptions=tuple(bytes(r["phrase"]).decode("latin-1") for r in harmless))

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [folded(t or b"") for t in batch.column(1).to_pylist()]
        x = np.array([_measures(t, term_places(t, lexicon)) for t in texts]).reshape(-1, 2)
        return pa.record_batch({"label": batch.column(0).cast(pa.int64()), "total": pa.array(x[:, 0]), "dense": pa.array(x[:, 1])})

    seen = map_batches(sample, measure, "label long, total double, dense double").toPandas()
    return lexicon._replace(coefficients=_logistic(seen[["total", "dense"]].to_numpy(), (seen["label"] > 0).to_numpy(float)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score and terms found of every document: (doc_id, score, terms).

    Null and empty texts have no terms. One row comes out per row that goes in, repeated ones included.
    """

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [score_and_terms(t or b"", lexicon) for t in batch.column(1).to_pylist()]
        return pa.record_batch({"doc_id": batch.column(0), "score": pa.array([s for s, _ in found], pa.float64()),
                                "terms": pa.array([t for _, t in found], pa.list_(pa.string()))})

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(id_and_text(docs, id_col, text_col), each, f"doc_id {kind}, score double, terms array<string>")


def remove_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of a table whose text scores below the threshold, all columns as they are."""
    return keep_documents(docs, lambda texts: [score(t, lexicon) < threshold for t in texts], text_col)
