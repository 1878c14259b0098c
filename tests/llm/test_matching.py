"""Benchmark passages and licences against plain Python."""

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from flowwatch.llm import decontamination, license_scan
from tests.llm.conftest import PROSE


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


ITEMS = [(1, " ".join(PROSE.split()[5:20]).upper()), (2, "word"), (3, None), (4, ""), (5, "aé日 aé日 aé日"), (None, "twice"),
         (6, " ".join(PROSE.split()[5:20])), (7, "nothing that any document holds, in more than ten words of text")]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def _want(text):
    words, hit, items = _words(text), set(), set()
    for item, passage in ITEMS:
        passage = _words(passage)
        for i in range(max(1, len(passage) - 9) if passage else 0):
            window = passage[i:i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    items.update([] if item is None else [str(item)])
    return len(words), hit, sorted(items)


@pytest.mark.parametrize("block", [1 << 25, 40])
def test_matches_are_those_of_a_plain_search(docs, rows, benchmark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    got = {}
    for r in decontamination.benchmark_matches(docs, benchmark).collect():
        hit = {w for s in r["stretches"] for w in range(s["first_word"], s["first_word"] + s["words"])}
        got.setdefault(r["doc_id"], []).append((r["n_words"], hit, r["items"]))
    assert {i: len(g) for i, g in got.items()} == Counter(r[0] for r in rows)
    for doc_id in {r[0] for r in rows} - {None}:
        want = [_want(r[1]) for r in rows if r[0] == doc_id]
        assert all(w in got[doc_id] for w in want) and all(g in want for g in got[doc_id])


def test_affected_documents_go(docs, rows, benchmark):
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(map(str, (r["text"] for r in clean.collect()))) == sorted(str(r[1]) for r in rows if not _want(r[1])[1])
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_phrases_stand_where_a_plain_search_finds_them(docs, rows):
    got = sorted((str(r["doc_id"]), r["n_words"], sorted((p["first_word"], p["label"]) for p in r["phrases"]))
                 for r in license_scan.scan_licenses(docs).collect())
    want = []
    for r in rows:
        words = _words(r[1])
        want.append((str(r[0]), len(words), sorted(
            (i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split())))
    assert got == sorted(want)


def test_matching_statistics_find_all_planted_phrases():
    """Random words from the notices, so that runs break off and start anew everywhere."""
    automaton, rng = license_scan.notice_automaton(), np.random.default_rng(2)
    known = sorted({w for phrase in license_scan.PHRASES for w in phrase.split()} | {"the", "under", "version"})
    for _ in range(300):
        words = rng.choice(known, 40).tolist()
        want = sorted((label, i) for phrase, label in license_scan.PHRASES.items() for i in range(40)
                      if words[i:i + len(phrase.split())] == phrase.split())
        assert sorted(automaton.scan(" ".join(words).encode())[1]) == want


def test_changed_notice_is_covered():
    text = ("Intro. Redistribution and use in source and binary forms, with or without any modification, are permitted "
            "provided that the following conditions are met: one")
    (label, first, words, cover), = license_scan.notice_automaton().scan(text.encode())[2]
    assert (label, first) == ("bsd", 1) and words >= 21 and 0.9 <= cover <= 1


@pytest.mark.parametrize("name,label", license_scan.WHOLE.items())
def test_edited_licence_texts_are_found(name, label):
    words = (Path(license_scan.__file__).parent / "licenses" / f"{name}.txt").read_text().split()
    for step, word in [(50, "changed"), (20, "changed"), (20, "the")]:
        edited = [word if i % step == step - 1 else w for i, w in enumerate(words)]
        n = len(_words(" ".join(edited)))
        (found, first, length, cover), = license_scan.notice_automaton().scan(f"Before it. {' '.join(edited)}".encode())[2]
        assert found == label and first <= 2 and length >= 0.97 * n and 0.93 <= cover < 1


def test_spans_match_a_plain_search():
    """Notices between words that no notice has: each span is where the notice stands, also when it is repeated."""
    automaton, rng = license_scan.notice_automaton(), np.random.default_rng(4)
    for _ in range(100):
        text, want = [], []
        for k in rng.integers(0, len(license_scan.NOTICES), 5):
            text += ["filler"] * int(rng.integers(0, 9))
            label, notice = license_scan.NOTICES[k]
            want.append((label, len(text), len(_words(notice)), 1.0))
            text += _words(notice)
        assert automaton.scan(" ".join(text).encode())[2] == want


def test_every_run_knows_all_its_places():
    automaton = license_scan.NoticeAutomaton({}, [("x", "a b c a b c d a b c"), ("y", "b c d a b c a")])
    for run, want in [("a b c", [(0, [2, 5, 9]), (1, [5])]), ("b c d", [(0, [6]), (1, [2])]), ("b c a", [(0, [3]), (1, [6])])]:
        state = 0
        for w in run.split():
            state = automaton.next[state][automaton.numbers[w.encode()]]
        assert automaton.places[state] == want


def test_licences_are_told_apart():
    found = lambda text, *more: [s[0] for s in license_scan.notice_automaton(more).scan(text.encode())[2]]
    by = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    assert [found(by.format(x)) for x in ("", "-ShareAlike", "-NonCommercial", "-NonCommercial-ShareAlike")] == [
        ["cc-by"], ["cc-by-sa"], ["cc-by-nc"], ["cc-by-nc-sa"]]
    for name, label in license_scan.WHOLE.items():
        text = (Path(license_scan.__file__).parent / "licenses" / f"{name}.txt").read_text()
        assert found(f"Some words before. {text} And some after.") == [label]
    own = "Members of the club may copy this page for their friends"
    assert found(own) == [] and found(own, ("club", own)) == ["club"]


def test_empty_tables(no_docs, benchmark):
    assert decontamination.benchmark_matches(no_docs, benchmark).count() == 0
    assert decontamination.remove_contaminated(no_docs, benchmark).count() == 0
    assert license_scan.scan_licenses(no_docs).count() == 0
