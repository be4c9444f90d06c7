"""Phrase mining against a plain count of all n-grams, over small made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np

from infra_analytics.llm import collocations

COLUMNS = "doc_id long, text string, lang string, phrase string, n string"


def plain(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts[lang].update(tuple(own[i:i + s]) for s in (1, 2, 3) for i in range(len(own) - s + 1))
    out = []
    for lang, n in counts.items():
        longer = Counter()
        for p, a in n.items():
            if len(p) == 3 and a >= least:
                for inner in (p[:2], p[1:]):
                    longer[inner] = max(longer[inner], a)
        ranked = []
        for p, a in n.items():
            if len(p) > 1 and a >= least and not (longer[p] and 100 * longer[p] >= 50 * a):
                score, k = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i, p.decode(), -a, lo, r, words[lang], -s) for i, (s, a, p, lo, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, odd_texts):
    random = np.random.default_rng(4)
    texts = [" ".join(random.choice(["New", "york", "the", "é", "of", "city,", "hall\t", "a.b"], 300)) for _ in range(6)] + odd_texts
    rows = [(i, t, [None, "en", "de"][i % 3], "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = collocations.collocations(docs, least=5, top=40).collect()
    assert sorted(map(tuple, got)) == plain([(r[2], r[1]) for r in rows], 5, 40)
    assert len(got) > 50
    assert collocations.collocations(docs.filter("false")).collect() == []


def test_a_filter_that_lets_everything_through_changes_nothing(spark):
    docs = spark.createDataFrame([(0, "so so good " * 12, "en", "", "")], COLUMNS)
    counts = [sorted(map(str, collocations.count_ngrams(docs, least=5, filter_bytes=n).collect())) for n in (1, 1 << 20)]
    assert counts[0] == counts[1]


def test_summaries_lose_no_frequent_item():
    random = np.random.default_rng(1)
    items = np.concatenate([random.integers(0, 2**32, 9000), np.repeat(random.integers(0, 2**32, 100), 10)]).astype(np.uint32)
    random.shuffle(items)
    summary = collocations.Summary(len(items) // 10 + 1)
    for part in np.array_split(items, 97):
        summary.add(*np.unique(part, return_counts=True))
    values, counts = np.unique(items, return_counts=True)
    found = summary.possible(10)
    assert summary.lost and set(values[counts >= 10]) <= set(found) and len(found) < len(values) / 2
