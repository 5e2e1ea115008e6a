"""Collocations against a plain count over small texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from kestrel.llm import collocations


def _plain(rows, support, max_words, top, covered):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            found = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(found)
            for k in range(1, max_words + 1):
                counts[lang].update(tuple(found[i:i + k]) for i in range(len(found) - k + 1))
    expected = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= support]
        longer = defaultdict(int)
        for p in frequent:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], f[p])
        scored = []
        for p in frequent:
            if 100 * longer[p] >= covered * f[p]:
                continue
            score, _, l, r = min((1000000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            expected.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(expected)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(2)
    vocabulary = ["of", "The", "new", "york", "city", "été", "日本", "x-1", " "] + [f"w{i}" for i in range(12)]
    signs = [" ", " ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "?!", "\r\n"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice(signs) for _ in range(n))
    rows = [(text(rng.randint(1, 60)), rng.choice(["en", "fr", None, "und"])) for _ in range(150)]
    rows += [("New York City is " * 15, "en"), (text(20_000), "fr"), (None, "en"), ("", "xx"), (" \n.", "xx"), ("a a a a", "de")] + [rows[0]] * 9
    docs = spark.createDataFrame([(t, lang, 1, "p") for t, lang in rows], "text string, lang string, a int, phrase string").repartition(3)
    for settings in [dict(support=10, max_words=3, top=2000, covered=50), dict(support=3, max_words=4, top=7, covered=80)]:
        got = collocations.mine_collocations(spark, docs, **settings)
        assert sorted(tuple(r) for r in got.collect()) == _plain(rows, **settings)
    assert collocations.mine_collocations(spark, docs.limit(0)).collect() == []


def test_filter_holds_every_frequent_phrase(spark):
    keys = np.random.default_rng(1).integers(0, 1 << 62, 5000)
    frequent = spark.createDataFrame([("en", int(k)) for k in keys], "lang string, phrase long")
    found = collocations.frequent_filter(frequent)
    assert found.holds(keys.view(np.uint64) ^ collocations._lang_key("en")).all()
    assert found.holds(keys.view(np.uint64) ^ collocations._lang_key("fr")).mean() < 0.05


def test_each_phrase_is_described_by_one_block(spark):
    rng = random.Random(3)
    text = " ".join(rng.choice("abcdefghijklmnopqrst") for _ in range(2000))
    docs = spark.range(0, 12, 1, 12).selectExpr("'en' AS lang", f"'{text}' AS text")
    blocks = collocations.occurrence_blocks(docs).localCheckpoint()
    filters = [collocations.frequent_filter(collocations.count_words(blocks))]
    pairs = collocations.count_phrases(spark, blocks, filters).localCheckpoint()
    assert blocks.count() == 12
    assert pairs.count() <= collocations.cut_phrases(spark, blocks, pairs, filters).count() < 1.1 * pairs.count()


def test_top_keeps_equals_together(spark):
    rows = [("en", 9, 5), ("en", 8, 7), ("en", 8, 6), ("en", 8, 6), ("en", 8, 5), ("fr", 1, 1)]
    scored = spark.createDataFrame(rows, "lang string, score long, a long")
    assert sorted(map(tuple, collocations.reach_top(scored, 3).collect())) == sorted(rows[:4] + rows[5:])
