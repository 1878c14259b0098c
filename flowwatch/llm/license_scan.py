"""Scans texts for licences with a generalised suffix automaton over the words of known notices.

Streaming a text through the automaton gives its matching statistics: for every word, the longest
run of words ending there that stands in some notice. Long runs that follow each other in a notice
are chained into one covered span, so a notice is also found with words changed or missing.
"""

from __future__ import annotations

import pkgutil
from bisect import bisect_left
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowwatch.llm.texts import folded_words, id_and_text, map_batches

# Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices by which texts and files are put under a licence.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("all-rights-reserved", "All rights reserved"),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("agpl", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "Licensed under CC0 1.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    *((f"cc-by-{short}", text) for short, long in [("sa", "ShareAlike"), ("nd", "NoDerivatives"), ("nc-sa", "NonCommercial-ShareAlike"),
                                                   ("nc-nd", "NonCommercial-NoDerivatives")]
      for text in (f"Licensed under CC BY-{short} 4.0",
                   f"This work is licensed under a Creative Commons Attribution-{long} 4.0 International License")),
]

# Whole licence texts, as files in the folder `licenses`.
WHOLE = {"apache": "apache", "bsd": "bsd", "cc0": "cc0", "gpl-2": "gpl", "gpl-3": "gpl", "isc": "isc", "lgpl-2": "lgpl",
         "lgpl-3": "lgpl", "mit": "mit", "mpl": "mpl", "unlicense": "unlicense", "zlib": "zlib"}

# Words that make another licence of a notice of up to so many words: a span has the same ones as
# its notice. Whole licence texts are told apart by all their words.
DECISIVE, BRIEF = "noncommercial sharealike noderivatives nc sa nd lesser affero", 60

# Shortest run of words that counts as part of a notice, most text words between two runs of a
# chain, and the share of a notice's words that a chain must hold.
LEAST_RUN, MOST_GAP, LEAST_COVER = 3, 5, 0.75


@dataclass(slots=True)
class Chain:
    """Runs from the text's words `first` to `end`; `held` words of a notice, the last one at `at`."""

    first: int
    end: int
    at: int
    held: int
    goes_on: bool = False


class NoticeAutomaton:
    """Suffix automaton of all phrases and notices, with what each state stands for."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]):
        self.numbers: dict[bytes, int] = {}
        self.next, self.link, self.length = [{}], [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]  # notices and last words of each state's own run
        self.notices = [(label, [self.numbers.setdefault(w, len(self.numbers)) for w in folded_words(text.encode())])
                        for label, text in notices]
        named = [(label, [self.numbers.setdefault(w, len(self.numbers)) for w in folded_words(text.encode())])
                 for text, label in phrases.items()]
        self.decisive = {self.numbers.setdefault(w, len(self.numbers)) for w in folded_words(DECISIVE.encode())}
        for t, (_, words) in enumerate([*self.notices, *named]):
            last = 0
            for i, w in enumerate(words):
                last = self._add(last, w)
                if t < len(self.notices):
                    self.ends[last].add((t, i))
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for s in reversed(by_length):  # a run's shorter endings stand wherever it stands
            if self.length[self.link[s]] >= LEAST_RUN:
                self.ends[self.link[s]] |= self.ends[s]
        self.places = [_by_notice(found) for found in self.ends]
        self.named: list[list[tuple[str, int]]] = [[] for _ in self.next]
        for label, words in named:
            s = 0
            for w in words:
                s = self.next[s][w]
            self.named[s].append((label, len(words)))
        for s in by_length:
            self.named[s] = self.named[s] + self.named[self.link[s]]

    def _new(self, length: int, link: int, follow: dict) -> int:
        self.next.append(follow), self.length.append(length), self.link.append(link), self.ends.append(set())
        return len(self.next) - 1

    def _split(self, p: int, w: int) -> int:
        """The state of exactly the runs that p's longest run and w make; divides one if need be."""
        q = self.next[p][w]
        if self.length[q] == self.length[p] + 1:
            return q
        new = self._new(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = new
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = new
            p = self.link[p]
        return new

    def _add(self, last: int, w: int) -> int:
        if w in self.next[last]:
            return self._split(last, w)
        new, p = self._new(self.length[last] + 1, 0, {}), last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, w)
        return new

    def scan(self, text: bytes) -> tuple[int, list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """Words of the text, phrases as (label, first word), and spans of notices with their cover."""
        words = folded_words(text)
        ids = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        known = np.diff(np.concatenate([[0], (ids >= 0).view(np.int8), [0]]))
        begins, stops = np.flatnonzero(known == 1), np.flatnonzero(known == -1)
        long = stops - begins > 1
        places, runs = [], []
        for a, b in zip(begins[long].tolist(), stops[long].tolist()):
            state = n = 0
            for i, w in enumerate(ids[a:b].tolist(), a):
                if w not in self.next[state]:
                    if n >= LEAST_RUN:
                        runs.append((i - n, i, state))
                    while state and w not in self.next[state]:
                        state = self.link[state]
                        n = self.length[state]
                state = self.next[state].get(w, 0)
                n = n + 1 if state else 0
                for label, size in self.named[state]:
                    if size <= n:
                        places.append((label, i + 1 - size))
            if n >= LEAST_RUN:
                runs.append((b - n, b, state))
        return len(words), places, self._chains(runs, ids)

    def _chains(self, runs: list[tuple[int, int, int]], ids: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Runs joined by notice wherever they go on in both the text and the notice.

        A run goes on at its next place behind what a chain holds. The chain also stays as it was, since a
        chance run may have led it astray. Of notices that claim the same words, the one stays that
        holds most of them.
        """
        spans: list[tuple[int, str, int, int, float]] = []
        going: dict[int, list[Chain]] = {}

        def close(notice: int, chain: Chain) -> None:
            label, words = self.notices[notice]
            if chain.goes_on or chain.held < LEAST_COVER * len(words):
                return
            if len(words) > BRIEF or (self.decisive.intersection(ids[chain.first:chain.end].tolist())
                                      == self.decisive.intersection(words)):
                spans.append((chain.held, label, chain.first, chain.end - chain.first, min(1.0, chain.held / len(words))))

        for first, end, state in runs:
            for notice, places in self.places[state]:
                before = going.get(notice, [])
                near = [c for c in before if first - c.end <= MOST_GAP]
                for chain in before:
                    if first - chain.end > MOST_GAP:
                        close(notice, chain)
                grown = {places[0]: Chain(first, end, places[0], end - first)}
                for chain in near:
                    fresh = end - max(first, chain.end)
                    at = places[min(bisect_left(places, chain.at + fresh), len(places) - 1)]
                    held = chain.held + min(fresh, at - chain.at)
                    if at > chain.at:
                        chain.goes_on = True
                        if at not in grown or held > grown[at].held:
                            grown[at] = Chain(chain.first, end, at, held)
                going[notice] = _worth_keeping(near, list(grown.values()))
        for notice, chains in going.items():
            for chain in chains:
                close(notice, chain)
        return _best_spans(spans)


def _by_notice(found: set[tuple[int, int]]) -> list[tuple[int, list[int]]]:
    """Each notice with all places in it, in order."""
    places: dict[int, list[int]] = {}
    for notice, at in sorted(found):
        places.setdefault(notice, []).append(at)
    return list(places.items())


def _worth_keeping(old: list[Chain], new: list[Chain]) -> list[Chain]:
    """Chains without those that another one beats in every respect."""
    kept: list[Chain] = []
    for c in sorted([*new, *old], key=lambda c: (-c.end, c.at, -c.held)):
        if not any(k.first <= c.first and k.at <= c.at and k.held >= c.held for k in kept):
            kept.append(c)
    return kept


def _best_spans(spans: list[tuple[int, str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """Spans as (label, first word, words, cover), without those that mostly lie in one that holds more."""
    best: list[tuple[str, int, int, float]] = []
    cluster: list[tuple[int, str, int, int, float]] = []

    def settle() -> None:
        chosen: list[tuple[str, int, int, float]] = []
        for _, label, first, n, cover in sorted(cluster, key=lambda s: (-s[0], -s[4], s[3], s[2], s[1])):
            if all(2 * (min(first + n, a + m) - max(first, a)) <= min(n, m) for _, a, m, _ in chosen):
                chosen.append((label, first, n, cover))
        best.extend(chosen)
        cluster.clear()

    end = 0
    for span in sorted(spans, key=lambda s: s[2]):
        if span[2] >= end:  # nothing before overlaps it
            settle()
        cluster.append(span)
        end = max(end, span[2] + span[3])
    settle()
    return sorted(best, key=lambda s: (s[1], s[2], s[0]))


@lru_cache(maxsize=2)
def notice_automaton(more: tuple[tuple[str, str], ...] = ()) -> NoticeAutomaton:
    """The automaton of all known notices and licence texts, and of more as (label, text)."""
    whole = [(label, pkgutil.get_data("flowwatch.llm", f"licenses/{name}.txt").decode()) for name, label in WHOLE.items()]
    return NoticeAutomaton(PHRASES, [*NOTICES, *whole, *more])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  more: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Licences named or declared in each document: (doc_id, n_words, phrases, notices).

    `phrases` lists every place of a licence's name as (label, first_word), `notices` the covered
    spans as (label, first_word, words, cover), cover being the share of the notice's words. `more`
    adds notices or licence texts as (label, text) to the known ones. Null and
    empty texts have no words. One row comes out per row that goes in, repeated ones included.
    """
    phrase = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))
    notice = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()), ("cover", pa.float64())]))

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        automaton = notice_automaton(more)
        rows = [automaton.scan(t or b"") for t in batch.column(1).to_pylist()]
        return pa.record_batch({
            "doc_id": batch.column(0), "n_words": pa.array([r[0] for r in rows], pa.int64()),
            "phrases": pa.array([[dict(zip(("label", "first_word"), p)) for p in r[1]] for r in rows], phrase),
            "notices": pa.array([[dict(zip(("label", "first_word", "words", "cover"), s)) for s in r[2]] for r in rows], notice)})

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(id_and_text(docs, id_col, text_col), each,
                       f"doc_id {kind}, n_words long, phrases array<struct<label:string,first_word:long>>, "
                       "notices array<struct<label:string,first_word:long,words:long,cover:double>>")
