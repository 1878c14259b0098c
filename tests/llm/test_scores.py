"""Toxicity and quality scores on made-up labelled texts with a plain signal."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwatch.llm import quality, toxicity
from flowwatch.llm.texts import fold


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: rude ones hold an insult, poor ones shout one word again and again."""
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("ta", "lo", "mi", "re", "su") for b in ("na", "ki", "vor", "del", "pam", "rus")]
    docs, labels = [], []
    for i in range(900):
        text = rng.choice(words, rng.integers(20, 80)).tolist()
        toxic, good = i % 4 == 0, i % 3 > 0
        if toxic:
            text[3::15] = ["grumblehead"] * len(text[3::15])
        if not good:
            text = [text[0].upper() + "!!"] * len(text)
        if toxic and not good:
            text.append("grumblehead")
        docs.append((i, " ".join(text)))
        labels.append((i, int(good), int(toxic)))
    docs += [(2000, None), (2001, ""), (None, "grumblehead"), (2002, "GRUMBLEHEAD grumbl3h3ad grumblеhеad")]
    labels += [(2000, None, None), (5, 0, None), (None, 1, 1)]
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def _accuracy(scores, labels, label, threshold, fold_is):
    right = ((F.col("score") >= threshold).cast("int") == F.col(label)).cast("int")
    known = labels.groupBy("doc_id").agg(F.max(label).alias(label)).where(f"{label} IS NOT NULL")
    return scores.join(known, "doc_id").where(fold_is).agg(F.avg(right)).first()[0]


def test_toxicity_is_learned_and_folded(labelled):
    docs, labels = labelled
    lexicon = toxicity.learn_lexicon(docs, labels)
    scores = toxicity.score_toxicity(docs, lexicon)
    assert scores.count() == docs.count()
    held_out = fold("doc_id", toxicity.FOLDS) == toxicity.HELD_OUT
    assert _accuracy(scores, labels, "toxic", toxicity.THRESHOLD, held_out) > 0.97
    by_id = {r["doc_id"]: r["score"] for r in scores.collect()}
    assert by_id[2002] > 0.5 > by_id[2000] == by_id[2001]
    left = toxicity.remove_toxic(docs, lexicon)
    assert left.columns == docs.columns and {2000, 2001} <= {r["doc_id"] for r in left.collect()}


def test_word_is_found_beside_its_longer_forms(spark):
    """Made-up insults: longer forms are more frequent than the word, and its beginning is common in clean texts."""
    forms = ["zonkers", "zonkish", "zonk", "zonking", "zone"]
    docs = [(i, f"you {forms[i % 5]} there") for i in range(600)]
    labels = [(i, int(i % 5 < 4)) for i in range(600)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {w: [t for t, _ in lexicon.terms if toxicity.term_places(f" {w} ", lexicon._replace(terms=((t, 1.0),)))] for w in forms}
    assert {w: len(t) for w, t in found.items()} == {"zonkers": 1, "zonkish": 1, "zonk": 1, "zonking": 1, "zone": 0}


def test_held_out_labels_change_nothing(labelled):
    docs, labels = labelled
    held_out = fold("doc_id", toxicity.FOLDS) == toxicity.HELD_OUT
    turned = labels.withColumn("toxic", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert toxicity.learn_lexicon(docs, labels) == toxicity.learn_lexicon(docs, turned)


def test_exception_phrases_are_harmless():
    lexicon = toxicity.Lexicon(((" trash ", 5.0), (" scum", 4.0)), (" trash can ",))
    found = lambda text: [t for _, t, _ in toxicity.term_places(toxicity.folded(text), lexicon)]
    assert found(b"The tr4$h can. Trash, scum and scummy") == [" trash ", " scum"]
    assert found(b"a trash can") == []
    assert found("trаsh ｔｒａｓｈ".encode()) == [" trash ", " trash "]


def test_terms_are_found_as_by_a_plain_search():
    """Random words, so that terms and exception phrases overlap everywhere; all insults are made up."""
    rng = np.random.default_rng(5)
    lexicon = toxicity.Lexicon(((" ba ", 1.0), (" bab", 2.0), (" ca ", 3.0)), (" ba ca ", " ca ba ba ", " bab ca "))
    for _ in range(200):
        text = " " + " ".join(rng.choice(["ba", "bab", "baba", "ca", "da"], 30)) + " "
        at = lambda phrase: [i for i in range(len(text)) if text.startswith(phrase, i)]
        covered = {i for phrase in lexicon.exceptions for a in at(phrase) for i in range(a, a + len(phrase) - 1)}
        want = [(i, t, w) for t, w in lexicon.terms for i in at(t) if i not in covered and (t[-1] == " " or text[i + len(t)] != " ")]
        assert sorted(toxicity.term_places(text, lexicon)) == sorted(want)


def test_time_follows_the_length_of_a_text():
    lexicon = toxicity.Lexicon(((" trash ", 5.0),), (" trash can ",))
    begun = time.process_time()
    assert toxicity.score(b"a trash can " * 250_000, lexicon) < 0.5 < toxicity.score(b"trash " * 9, lexicon)
    assert time.process_time() - begun < 10


def test_quality_is_learned(labelled):
    docs, labels = labelled
    stats = quality.document_statistics(docs)
    scores = quality.score_quality(stats, quality.fit_quality(stats, labels))
    assert scores.count() == docs.count() and scores.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
    assert _accuracy(scores, labels, "quality", quality.THRESHOLD, F.col("held_out")) > 0.97


def test_isotonic_fit_rises_and_keeps_the_mean():
    x, y = np.arange(6.0), np.array([0, 1, 0, 0, 1, 1.0])
    scores, rates = quality.isotonic(x, y)
    assert rates.tolist() == pytest.approx([0, 1 / 3, 1]) and scores.tolist() == pytest.approx([0, 2, 4.5])


def test_without_labels_or_documents(labelled, no_docs):
    docs, labels = labelled
    stats = quality.document_statistics(docs)
    assert quality.fit_quality(stats, labels.limit(0)) is None
    assert {r["score"] for r in quality.score_quality(stats, None).collect()} == {0.5}
    lexicon = toxicity.learn_lexicon(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, lexicon).where("score >= 0.5").count() == 0
    assert toxicity.score_toxicity(no_docs, lexicon).count() == 0
    assert quality.document_statistics(no_docs).count() == 0
