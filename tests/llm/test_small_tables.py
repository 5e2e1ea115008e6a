"""Every operator on small tables built here: hand-worked results, brute force and odd rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import (chat_format, decontamination, jaccard_join, katz_model, language_id, license_scan, line_dedup,
                         mixing, projection_forest, quality, words)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, class string"
RANDOM = random.Random(4)
VOCABULARY = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


def documents(spark, texts, **columns):
    """Documents with ids from 0 and two columns whose names clash with those of results."""
    rows = [(i, t, "en", columns.get("source", ["a"] * len(texts))[i], len(t or ""), 7.0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank and very long texts, a repeated row and a null id."""
    docs = documents(spark, [None, "", " \n\t ", "one", prose(30_000), prose(80), "!!!"])
    repeated = docs.filter("doc_id = 5")
    return docs.unionByName(repeated).unionByName(repeated.withColumn("doc_id", F.lit(None).cast("long")))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_line_dedup_keeps_the_first_copy_of_a_run(spark):
    passage = [prose(20), prose(20), prose(15)]
    short = prose(10)
    docs = documents(spark, ["\n".join([prose(5), *passage, short]), "\n".join([prose(9), "", *passage, "end"]), short, "\n".join(passage)])
    found = by_id(line_dedup.remove_repeated_lines(spark, docs))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert found[0]["text"] == texts[0] and found[0]["lines_removed"] == 0
    assert found[1]["text"] == "\n".join([texts[1].split("\n")[0], "", "end"])
    assert found[2]["text"] == short
    assert found[3]["text"] == "" and found[3]["lines_removed"] == 3


def test_line_dedup_equals_brute_force(spark):
    lines = [prose(n) for n in (3, 4, 6, 9)]
    docs = documents(spark, ["\n".join(RANDOM.choices(lines, k=RANDOM.randint(1, 9))) for _ in range(25)])
    texts = {r["doc_id"]: r["text"].split("\n") for r in docs.collect()}
    seen, gone = {}, {d: set() for d in texts}
    for d, own in sorted(texts.items()):
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                run = tuple(own[i:j])
                if sum(len(x.split()) for x in run) >= 12 and seen.setdefault(run, (d, i)) != (d, i):
                    gone[d].update(range(i, j))
    found = by_id(line_dedup.remove_repeated_lines(spark, docs, min_words=12))
    for d, own in texts.items():
        assert found[d]["text"] == "\n".join(x for i, x in enumerate(own) if i not in gone[d])


def test_line_dedup_of_odd_rows(spark, odd):
    found = line_dedup.remove_repeated_lines(spark, odd)
    assert set(found.columns) == {*odd.columns, "lines_removed"}
    assert found.count() == odd.count()
    assert by_id(found)[0]["text"] is None
    assert line_dedup.remove_repeated_lines(spark, odd.limit(0)).count() == 0


def test_chats_read_back_exactly(spark):
    # These turns are made up; they imitate the template's own marks.
    turns = [(1, 0, "user", r"\### </turn> <turn user> \c \b"), (1, 1, "assistant", "</turn>\n<turn assistant>ok"), (1, 2, "user", None),
             (1, 3, "assistant", "\\"), (2, 5, "assistant", "late"), (2, None, None, "first"), (3, 0, "us>er", ""), (None, 0, "user", "é")]
    found = {r["conv_id"]: r for r in chat_format.conversation_digests(
        spark.createDataFrame([(*t, 1.0) for t in turns], "conv_id long, turn long, role string, text string, segments double")).collect()}
    for conversation in (1, 2, 3, None):
        own = sorted((t for t in turns if t[0] == conversation), key=lambda t: (t[1] is not None, t[1]))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text or "" for _, _, role, text in own if role == "assistant")
        r = found[conversation]
        assert r["n_turns"] == len(own) and r["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert r["loss_chars"] == len(learned) and r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert found[1]["valid_order"] and not found[2]["valid_order"] and not found[3]["valid_order"]


def test_mix_meets_targets_and_never_exceeds_three_copies(spark):
    source = [["a", "b", "c", None][min(int(i ** 0.5) % 5, 3)] for i in range(600)]
    docs = documents(spark, [prose(RANDOM.randint(1, 30)) for _ in source], source=source)
    plan = mixing.mix_plan(spark, docs)
    rows = plan.collect()
    sizes = Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
        assert r["copies"] <= 3
    weights, targets, left, open_ = {"a": 5, "b": 2, "c": 1, None: 5}, {}, sum(sizes.values()), set(sizes)
    while open_:  # deal out by weight until no source is above three times its size
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] for s in full} if full else share
        left -= sum(3 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    taken = Counter()
    for r in rows:
        taken[r["source"]] += r["copies"] * r["size"]
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
    assert all(abs(taken[s] - targets[s]) <= 30 for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_plan(spark, docs.repartition(3)).collect()))
    assert mixing.mixed_documents(spark, docs).count() == sum(r["copies"] for r in rows)


def test_mix_of_odd_rows(spark, odd):
    assert mixing.mix_plan(spark, odd).count() == odd.count()
    assert mixing.mix_plan(spark, odd.limit(0)).count() == 0


def shingles(text, n=5):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def edited(text, n):
    words = text.split()
    for i in RANDOM.sample(range(len(words)), n):
        words[i] = RANDOM.choice(VOCABULARY)
    return " ".join(words)


@pytest.mark.parametrize("small_group", [16, 2])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, small_group):
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", small_group)
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    bases = [prose(120) for _ in range(12)]
    texts = [edited(b, k) for b in bases for k in (0, 0, 1, 2, 3, 3, 4)] + [b.upper() + "!" for b in bases[:3]] + ["two words", "Two words.", "", None]
    sets = [shingles(t) for t in texts]
    links = {(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    name = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            name[i] = name[j] = min(name[i], name[j])
    found = by_id(jaccard_join.near_duplicates(spark, documents(spark, texts)))
    assert [found[i]["class_id"] for i in range(len(texts))] == name
    other = [len({frozenset(sets[j]) for j in range(len(texts)) if j != i and (max(i, j), min(i, j)) in links} - {frozenset(sets[i])}) for i in range(len(texts))]
    assert [found[i]["n_links"] for i in range(len(texts))] == other
    assert {r["doc_id"] for r in jaccard_join.one_per_class(spark, documents(spark, texts)).collect()} == set(name)


def test_near_duplicates_of_odd_rows(spark, odd):
    found = jaccard_join.near_duplicates(spark, odd).collect()
    assert len(found) == odd.count()
    assert sorted(r["class_size"] for r in found) == [1] * 6 + [3] * 3
    kept = jaccard_join.one_per_class(spark, odd)
    assert kept.columns == odd.columns and kept.count() == 7
    assert jaccard_join.near_duplicates(spark, odd.limit(0)).count() == 0


def test_pruning_needs_more_matches_for_a_higher_threshold():
    low, high = jaccard_join.least_matches(0.5), jaccard_join.least_matches(0.9)
    assert all(a < b for (_, a), (_, b) in zip(low, high))


def test_benchmark_items_are_found_exactly_and_after_small_edits(spark, odd):
    items = [prose(n) for n in (15, 25, 40, 59)]
    benchmark = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate([*items, "too short", None])], "item_id long, text string, similarity double")
    texts = [prose(50) + " " + t.upper() + ", " + prose(50) for t in items] + items + [prose(30) + " " + edited(items[3], 1), prose(3000)]
    found = decontamination.find_benchmark_items(spark, documents(spark, texts).withColumnRenamed("doc_id", "key"), benchmark).collect()
    assert {(r["key"], r["item_id"]) for r in found} == {(i, i % 4) for i in range(8)} | {(8, 3)}
    assert all(r["similarity"] == 1.0 and r["first_word"] == (50 if r["key"] < 4 else 0) for r in found if r["key"] < 8)
    assert decontamination.clean_documents(spark, documents(spark, texts), benchmark).select("doc_id").collect() == [(9,)]
    assert decontamination.clean_documents(spark, odd, benchmark).count() == odd.count()
    assert decontamination.clean_documents(spark, odd, benchmark.limit(0)).count() == odd.count()


def test_benchmark_items_are_found_without_their_first_or_last_words():
    items = [prose(n) for n in (15, 20, 38, 48, 59) for _ in range(40)]
    texts = []
    for i, item in enumerate(items):
        own = item.split()
        gone = (len(own) - 4) // 5
        first = (0, gone, gone // 2)[i % 3]
        texts.append(" ".join([prose(60), *own[first:len(own) - gone + first], prose(60)]))
    column = pa.array(texts, pa.large_string())
    found = decontamination.find_items(words.split_words(column, words.BY_LETTERS_AND_DIGITS, True), decontamination.index_items(list(enumerate(items))))
    assert set(found) == {(i, i) for i in range(len(items))}


@pytest.mark.parametrize("items_per_pass", [10_000, 4])
def test_edited_copies_of_repeated_benchmark_items_are_found(spark, monkeypatch, items_per_pass):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", items_per_pass)
    item, start = prose(59), prose(40)
    alike = [f"{start} {prose(19)}" for _ in range(3)]
    benchmark = spark.createDataFrame(list(enumerate([item] * 10 + alike)), "item_id long, text string")
    changed = [" ".join([*t.split()[:at], "changed", *t.split()[at + 1:]]) for t, at in ((item, 29), (alike[0], 50))]
    found = decontamination.find_benchmark_items(spark, documents(spark, changed).withColumnRenamed("doc_id", "key"), benchmark).collect()
    assert {(r["key"], r["item_id"]) for r in found} == {(0, i) for i in range(10)} | {(1, 10)}
    assert all(r["similarity"] >= 50 / 60 for r in found)


def test_licenses(spark, odd):
    texts = ["a MIT License, b; the mit-license", "GNU General\nPublic License, version 3.", "mit x license", "Licensed under the big Apache License, Version 2.0!", None]
    found = by_id(license_scan.scan_documents(spark, documents(spark, texts)))
    read = [tuple(found[i])[1:] for i in range(5)]
    assert [r[0] for r in read] == [7, 6, 3, 9, 0]
    names = ["n_base", "first_word", "last_word", "base_labels", "labels"]
    assert [tuple(found[i][n] for n in names) for i in range(5)] == [
        (2, 1, 5, "mit", "mit"), (1, 1, 1, "gpl", "gpl,gpl-3.0"), (0, None, None, "", ""), (1, 4, 4, "apache", "apache,apache-2.0"), (0, None, None, "", "")]
    assert license_scan.scan_documents(spark, odd).count() == odd.count()


def test_katz_probabilities_sum_to_one_in_every_context(spark):
    texts = [prose(RANDOM.randint(0, 60)) for _ in range(60)]
    known = sorted({w for t in texts for w in t.split()})
    context = texts[1].split()[0]
    # One text for each word that can follow the context, each scored without being learned from.
    asked = [f"{context} {w}" for w in [*known, "NEVERSEEN"]] + [context]
    rows = [(i, t, i < 60) for i, t in enumerate(texts + asked)]
    found = by_id(katz_model.score_texts(spark, spark.createDataFrame(rows, "doc_id long, text string, learn boolean")))
    counts = Counter(w for t in texts for w in [*t.split(), None])
    n, v = sum(counts.values()), len(counts)
    for i, t, _ in rows:
        words = [*t.lower().split(), None]
        assert found[i]["n_tokens"] == len(words) and found[i]["train_tokens"] == n
        assert found[i]["n_known"] == sum(w in counts for w in words)
        assert found[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in found.values())


def test_katz_model_is_normalised():
    rng = np.random.default_rng(2)
    counts = rng.zipf(1.6, 500) % 40 + 1
    of = np.bincount(counts[counts <= katz_model.DISCOUNTED + 1], minlength=katz_model.DISCOUNTED + 2)
    model = katz_model.Unigrams.fit(int(counts.sum()), 500, 9, of)
    lower = model.probability(np.append(counts, 0))
    assert lower.sum() == pytest.approx(1)
    pair = np.append(rng.integers(0, 9, 500) * (rng.random(500) < 0.3), 0)
    small = np.bincount(pair[(pair > 0) & (pair <= katz_model.DISCOUNTED)], minlength=katz_model.DISCOUNTED + 1)[None, 1:]
    factors = katz_model._discounts(np.array([0, 90, 40, 20, 12, 8, 6]))
    full = lambda x: np.full(len(pair), x, float)
    chance = katz_model.pair_probability(pair, full(pair.sum()), full(katz_model.freed_counts(small, factors)[0]), full(lower[pair > 0].sum()), lower, factors)
    assert chance.sum() == pytest.approx(1)


def test_katz_of_odd_rows(spark, odd):
    for learn in (True, False, None):
        found = katz_model.score_texts(spark, odd.withColumn("learn", F.lit(learn).cast("boolean")))
        assert found.count() == odd.count() and found.filter("isnan(score) or score > 0").count() == 0
    assert katz_model.score_texts(spark, odd.withColumn("learn", F.lit(True)).limit(0)).count() == 0


def test_neighbours_reach_recall_and_exact_order(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(30, 16))
    points = (centers[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 16)) * 0.5).astype(np.float32)
    points[100:140] = points[100]
    rows = [(i, p.tolist(), 0.0) for i, p in enumerate(points)]
    bad = [(3000, None, 0.0), (3100, [0.0] * 16, 0.0), (3200, [float("nan")] * 16, 0.0), (3300, [1.0], 0.0), (None, [1.0] * 16, 0.0), (3400, [], 0.0)]
    table = spark.createDataFrame(rows + bad + rows[:1], "vec_id long, embedding array<float>, rank double")
    found = projection_forest.search(spark, table, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 3000, 100):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        distance = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        hits += len(set(order) & {r["vec_id"] for r in own})
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(r["score"] == pytest.approx(distance[r["vec_id"]]) for r in own)
        if q == 100:
            assert [r["vec_id"] for r in own] == list(range(101, 111))
    assert len(found) == 300 and hits >= 0.9 * 300
    few = projection_forest.search(spark, table.filter("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert {r["vec_id"] for r in few} == {1, 2}
    assert projection_forest.search(spark, table.limit(0), F.lit(True)).count() == 0


def test_neighbours_reach_recall_among_many_leaves(spark):
    points = np.random.default_rng(6).normal(size=(6000, 24)).astype(np.float32)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = projection_forest.search(spark, table, F.col("vec_id") % 100 == 0, leaf=8).collect()
    hits = 0
    for q in range(0, 6000, 100):
        distance = ((points.astype(float) - points[q]) ** 2).sum(1)
        hits += len(set(np.argsort(distance)[1:11]) & {r["vec_id"] for r in found if r["query_id"] == q})
    assert len(found) == 600 and hits >= 0.9 * 600


def test_languages_are_told_apart_on_held_out_texts(spark, odd):
    # Two made-up languages that differ in their letters.
    say = lambda letters, n: " ".join("".join(RANDOM.choices(letters, k=RANDOM.randint(2, 7))) for _ in range(n))
    rows = [(i, say("aeioubdg" if i % 2 else "aeuoßktz", 40), "xx" if i % 2 else "yy") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.predict_languages(spark, docs, F.col("doc_id") < 200)
    held = found.filter("doc_id >= 200")
    assert held.filter("lang_pred = lang and score between 0.5 and 1").count() >= 95
    nothing = by_id(language_id.predict_languages(spark, odd, F.lit(True)))
    assert [nothing[i]["lang_pred"] for i in (0, 1, 2, 3, 6)] == ["und", "und", "und", "en", "und"]
    assert set(r["lang_pred"] for r in language_id.predict_languages(spark, odd, F.lit(False)).collect()) == {"und"}


def test_corpus_keeps_texts_in_known_languages(spark):
    # Four made-up languages that differ in their letters, and a text that jumbles them all.
    letters = ["abcde", "fghij", "klmno", "pqrst"]
    say = lambda n, own: " ".join("".join(RANDOM.choices(RANDOM.choice(own), k=RANDOM.randint(2, 7))) for _ in range(n))
    texts = [say(60, [letters[i % 4]]) for i in range(200)] + [say(400, letters), "12 34 !", None, "ab"]
    rows = [(i, t, "wxyz"[i % 4] if i < 200 else None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda df: {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, df, "").collect()}
    assert kept(docs) == {*range(200), 203}
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == {*range(201), 203}


def test_gradient_of_the_recurrent_network():
    rng = np.random.default_rng(0)
    table, back = rng.normal(size=(3, 256, 16)) * 0.5, rng.normal(size=(3, 16, 16)) * 0.3
    table, back = table.astype(np.float32), back.astype(np.float32)
    x = rng.integers(97, 100, (5, 3)).astype(np.uint8)
    target = rng.normal(size=(5, 3, 16)).astype(np.float32)
    kept = []
    language_id._run(x, table, back, kept)
    d_table, d_back = language_id._run_back(x, back, kept, target)
    for weights, gradient, at in ((table, d_table, (0, 97, 2)), (table, d_table, (1, 98, 5)), (table, d_table, (2, 99, 1)), (back, d_back, (0, 3, 4)), (back, d_back, (1, 0, 7)), (back, d_back, (2, 5, 5))):
        value, step, sums = weights[at], np.float32(0.01), []
        for change in (step, -step):
            weights[at] = value + change
            sums.append(float((language_id._run(x, table, back) * target).sum()))
        weights[at] = value
        assert (sums[0] - sums[1]) / 0.02 == pytest.approx(float(gradient[at]), rel=0.05, abs=0.02)


def test_quality_on_held_out_texts(spark, odd):
    texts = [prose(40) if i % 3 else " ".join(f"{w.upper()}!!" for w in prose(40).split()) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(5000, 1), (1, None)], "doc_id long, quality int")
    found = quality.score_quality(spark, documents(spark, texts), labels, F.col("doc_id") < 400).collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in found if r["doc_id"] >= 400) >= 195
    assert all(0 <= r["score"] <= 1 for r in found) and len(found) == 600
    assert {r["score"] for r in quality.score_quality(spark, odd, labels.limit(0), F.lit(True)).collect()} == {0.5}
    assert quality.score_quality(spark, odd.limit(0), labels, F.lit(True)).count() == 0
