"""Periodic runs, collocations and benchmark passages, against brute-force versions on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from navette.llm.collocations import collocations
from navette.llm.decontamination import find_contamination
from navette.llm.periodic_runs import find_runs, periodic_runs

LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def runs_of(words, min_words=24):
    """All runs, by trying every period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            shorter = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and length >= max(min_words, 3 * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 4)):
            part = rng.choices(range(rng.choice([1, 2, 3, 9])), k=rng.randint(1, 12))
            texts.append(rng.choices(range(3), k=rng.randint(0, 20)) + part * rng.randint(0, 9) + rng.choices(range(3), k=5))
        least = rng.choice([3, 6, 24])
        words = np.array([w for text in texts for w in text])
        owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        begin = np.cumsum([0] + [len(text) for text in texts])
        expected = [(begin[i] + s, n, p) for i, text in enumerate(texts) for s, n, p in runs_of(text, least)]
        assert [tuple(run) for run in find_runs(words, owner, least).tolist()] == expected


def test_repeats_go_and_the_first_period_stays(spark, corpus, no_documents):
    rows = {r.doc_id: r for r in periodic_runs(corpus).collect()}
    for doc in corpus.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", doc.text or "")
        runs = runs_of(words) if len(words) < 1000 else []
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in rows[doc.doc_id].runs] == runs
        assert rows[doc.doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs(no_documents).count() == 0
    long = spark.createDataFrame([(None, "é b " * 100_000), (None, "é b " * 100_000)], "doc_id long, text string")
    assert [(r.collapsed, r.runs[0].length) for r in periodic_runs(long).collect()] == [("é b", 200_000)] * 2


def best_phrases(docs, min_count, top):
    """Collocations by counting every phrase of up to three words."""
    count, total = defaultdict(Counter), Counter()
    for language, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[language or "und"] += len(words)
            for size in (1, 2, 3):
                count[language or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for language, f in count.items():
        usual = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= min_count}
        rows = []
        for phrase, a in usual.items():
            around = [n for longer, n in usual.items() if len(longer) == 3 and phrase in (longer[:2], longer[1:])]
            if len(phrase) == 3 or not any(100 * n >= 50 * a for n in around):
                cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            result.append((language, rank, phrase.decode(), -a, left, right, total[language], -score))
    return sorted(result)


def test_collocations_equal_brute_force(spark, no_documents):
    rng = random.Random(5)
    words = ["a", "B", "b", "É", "é", "c,", "d.", "\t", "e\n", "f", "\xa0", "\x00g"]
    texts = [rng.choice([None, "", *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(9))]) for _ in range(120)]
    docs = [(rng.choice([None, "en", "f r", "und"]), text, "other") for text in texts]
    table = spark.createDataFrame(docs, "lang string, text string, phrase string")
    for group_suffixes in (1_000_000, 50):  # with the second, words and pairs are parted
        for min_count, top in ((3, 15), (10, 2000)):
            found = collocations(table, min_count, top, group_suffixes=group_suffixes).collect()
            assert sorted(tuple(r) for r in found) == best_phrases([d[:2] for d in docs], min_count, top)
    assert collocations(no_documents).count() == 0


def passages(docs, items):
    """Words and items found by looking up every stretch of words."""

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    known = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        size = min(len(words), 10)
        for i in range(len(words) - size + 1 if words else 0):
            known[tuple(words[i:i + size])].add(item_id)
    result = []
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in known}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in known:
                    hit.update(range(i, i + size))
                    found |= known[tuple(words[i:i + size])]
        result.append((doc_id, len(words), sorted(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(result, key=str)


def test_benchmark_passages_equal_brute_force(spark):
    rng = random.Random(2)

    def text(n):
        return " ".join(rng.choices(["a", "A", "bé", "c9", "D", "e-", "f,x", "世"], k=n))

    items = [(i, text(rng.randint(0, 25))) for i in range(25)]
    items += [(None, text(12)), (3, "other words here"), (50, None), (51, text(3)), (52, "a")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)] + [(None, None), (5, ""), (5, text(30))]
    docs += [(90 + i, f"q {items[2][1]} r {items[5][1]}") for i in range(3)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, hits int")
    for known in (items, [i for i in items if len((i[1] or "").split()) > 15], items[:0]):
        found = find_contamination(table, spark.createDataFrame(known, "item_id long, text string")).collect()
        got = [(r.doc_id, r.n_words, [i for h in r.hits for i in range(h.start, h.end)], r["items"]) for r in found]
        assert sorted(got, key=str) == passages(docs, known)
