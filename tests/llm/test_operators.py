"""Each text operator against a brute-force version, an exact round trip or held-out rows, odd rows included."""

from __future__ import annotations

import collections
import contextlib
import io
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from civitas.llm import chat, grading, hnsw, language, mixing, ngrams, packing, quality, simhash, urls
from civitas.llm.text import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\t", "one", "a b c d a b c d", "same\nsame\n\n same\n# | x", "a b c d e f a b c d e g a b c d e",
         "x " * 3000, "  two  spaces   three\n\n  end ", "Žuto\u00a0slovo 12 <|endoftext|> !", "same text here now", "same text here now"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else None, t, "en" if i % 2 else None, None if i % 3 else "s", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int")


def test_measures_match_plain_counts(docs):
    got = {r["doc_id"]: r for r in quality.measure(docs).collect()}
    for i, text in enumerate(TEXTS):
        if i == 4:
            continue
        text = text or ""
        found = WORD.findall(text)
        windows = [tuple(found[k:k + 5]) for k in range(len(found) - 4)]
        times = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][c] for c in quality.COUNTS) == want, text[:40]


def test_limits_follow_each_source(spark):
    rnd = random.Random(1)
    text = lambda mark: " ".join("".join(rnd.choices("abcdefgh", k=5)) + mark for _ in range(40))
    rows = [(i, text("#" if i % 2 else ""), "en", "tags" if i % 2 else "plain") for i in range(400)]
    rows += [(900, text("#"), "en", "plain"), (901, text(""), "en", "plain"), (902, text("#"), "en", "tags"), (903, None, None, None)]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(measured, quality.thresholds(measured)).collect()}
    assert len(kept) == len(rows) and not kept[900] and kept[901] and kept[902] and kept[903] is False


def test_copied_junk_does_not_widen_its_limits(spark):
    rnd = random.Random(12)
    text = lambda mark: " ".join("".join(rnd.choices("abcdefgh", k=5)) + mark for _ in range(40))
    # Made-up junk: one text copied often, and one whose copies differ in a word.
    copied, near = text("#"), text("##")
    texts = [text("") for _ in range(300)] + [text("#") for _ in range(20)] + [copied] * 400 + [f"{near} {i}" for i in range(100)]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"] for r in quality.judge(measured, quality.thresholds(measured)).filter("kept").collect()}
    assert kept == set(range(300))


def test_repeated_passages_are_judged_by_the_source(spark):
    names = iter(range(10 ** 6))
    fresh = lambda n: [f"w{next(names):05d}" for _ in range(n)]

    def text(n_words):
        passage = fresh(5)
        return " ".join(passage + fresh(n_words - 10) + passage)
    rows = [(i, " ".join(fresh(60)), "en", "plain") for i in range(150)] + [(i, text(60), "en", "refrains") for i in range(150, 300)]
    rows += [(900, text(52), "en", "plain"), (901, text(52), "en", "refrains"), (902, text(100), "en", "plain")]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    judged = {r["doc_id"]: r for r in quality.judge(measured, quality.thresholds(measured)).collect()}
    assert not judged[900]["base_failed"] and [i for i, r in judged.items() if not r["kept"]] == [900]


def test_documents_without_language_labels_stay(spark):
    rows = [(0, "some words"), (1, None), (2, "12 !?"), (3, "Žuto")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert kept.columns == table.columns and {r["doc_id"] for r in kept.collect()} == {0, 3}


def test_fingerprints_join_all_near_texts(spark):
    rnd = random.Random(3)
    centres = [rnd.getrandbits(64) for _ in range(40)]
    flip = lambda x, n: x ^ sum(1 << b for b in rnd.sample(range(64), n))
    prints = list({flip(c, rnd.randint(0, 5)) for c in centres for _ in range(12)} | {0, (1 << 64) - 1})
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    root = {x: x for x in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for (a, x), (b, y) in itertools.combinations(zip(prints, signed), 2):
        if (a ^ b).bit_count() <= 4:
            root[max(find(x), find(y))] = min(find(x), find(y))
    table = spark.createDataFrame([(i, x) for i, x in enumerate(signed)], "doc_id long, simhash long")
    got = {r["simhash"]: r["group"] for r in simhash.near_duplicates(table).collect()}
    assert got == {x: find(x) for x in signed}
    links = simhash.near_links(table, block_rows=3)
    assert {r["node"]: r["component"] for r in simhash.connected_components(links).collect()} == \
        {x: find(x) for x in signed if sum(find(x) == find(y) for y in signed) > 1}


def test_links_are_joined_without_copies_for_every_executor(spark):
    prints = stored(spark.range(50).select(F.col("id").alias("simhash"), F.col("id").alias("doc_id")), "prints")
    for found in (simhash.near_links(prints), simhash.near_duplicates(prints)):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            found.explain()
        assert "SortMergeJoin" in plan.getvalue() and "Broadcast" not in plan.getvalue()


def test_fingerprint_of_odd_texts(docs):
    got = [r["simhash"] for r in simhash.add_fingerprint(docs).collect()]
    assert got[:3] == [0, 0, 0] and got[-1] == got[-2] != 0


def test_mix_reaches_its_targets(spark):
    rnd = random.Random(5)
    rows = [(i, "w " * rnd.randint(1, 30), rnd.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(5000, None, "d"), (None, "x y", "b"), (None, "x y", "b")]
    sized = mixing.add_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = mixing.take_mix(sized, mixing.plan_mix(sized, range_rows=50)).collect()
    assert len(got) == len(rows)
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        sizes[r["source"]] += r[mixing.SIZE]
        taken[r["source"]] += r[mixing.SIZE] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    names = ["a", "b", "c", "d", None]
    weight = dict(zip(names, [5, 2, 1, 5, 2]))
    want, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while over := [n for n in free if left * weight[n] / sum(weight[m] for m in free) > 2 * sizes[n]]:
        for n in over:
            want[n] = 2 * sizes[n]
        free -= set(over)
        left = 1.5 * sum(sizes.values()) - sum(want.values())
    want |= {n: left * weight[n] / sum(weight[m] for m in free) for n in free}
    for n in names:
        assert target[n] == pytest.approx(want[n]) and abs(taken[n] - want[n]) <= 60


def test_token_ids_equal_the_tokenizers(docs):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.tokenize(docs.select("doc_id", "text"), os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=64)
    placed = packing.pack(pieces, 2, capacity=64).collect()
    found = collections.defaultdict(dict)
    for r in placed:
        found[r["doc_id"]][r["piece"]] = r
    for i, text in enumerate(TEXTS):
        own = [found[i if i != 4 else None][k] for k in range(len(found[i if i != 4 else None]))]
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r["length"] == 64 for r in own[1:]) and [r["start"] for r in own] == \
            np.cumsum([0] + [r["length"] for r in own])[:-1].tolist()
    for _, rows in itertools.groupby(sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        at = 0
        for r in rows:
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64


def test_search_empties_bins_that_best_fit_leaves():
    for seed in range(30):
        lengths = np.random.default_rng(seed).integers(1, 60, 200)
        before = len(packing._best_fit(lengths.tolist(), 100))
        bins, offset = packing.pack_lengths(lengths, 100)
        assert -(-lengths.sum() // 100) <= len(set(bins)) <= before
        assert np.bincount(bins, lengths).max() <= 100


def test_languages_of_held_out_and_mixed_texts(spark):
    rnd = random.Random(2)
    letters = {"aa": "abcde ", "bb": "vwxyz ", "cc": "klmno "}
    make = lambda k, n=300: "".join(rnd.choices(letters[k], k=n))
    rows = [(make(k), k) for k in letters for _ in range(40)] + [(None, "aa"), ("abc", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(make("aa"), "aa"), (make("bb", 600) + make("cc", 200), "bb"), (None, "und"), ("", "und"), ("12 !?", "und")]
    got = language.identify_languages(spark.createDataFrame(asked, "text string, score string"), model).collect()
    assert [r["lang_pred"] for r in got] == [k for _, k in asked]
    assert {x["lang"] for x in got[1]["languages"]} == {"bb", "cc"} and 0.65 < got[1]["score"] < 0.85


def test_nothing_learned_from_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, grade int")
    model = language.fit_languages(empty)
    assert language.identify_languages(spark.createDataFrame([("abc",)], "text string"), model).first()["lang_pred"] == "und"
    assert simhash.near_duplicates(simhash.add_fingerprint(empty)).count() == 0
    sized = mixing.add_sizes(empty)
    assert mixing.take_mix(sized, mixing.plan_mix(sized)).count() == 0
    measured = quality.measure(empty)
    assert quality.judge(measured, quality.thresholds(measured)).count() == 0
    assert ngrams.score_texts(empty, ngrams.count_ngrams(empty)).count() == 0
    assert grading.grade_texts(empty, grading.fit_grades(empty, 3)).count() == 0


@pytest.mark.parametrize("heavy_share", [0.0, 0.02, 2.0])
def test_counts_behind_text_scores_are_exact(spark, docs, heavy_share):
    got = {r["doc_id"]: r for r in ngrams.score_texts(docs, ngrams.count_ngrams(docs, heavy_share=heavy_share)).collect()}
    tokens = [[w.encode().lower() for w in WORD.findall(t or "")] + [None] for t in TEXTS]
    count = collections.Counter(itertools.chain(*tokens))
    total = sum(count.values()) + len(count) + 1
    for i, own in enumerate(tokens):
        if i != 4:
            assert got[i]["n_tokens"] == got[i]["n_known"] == len(own) and got[i]["train_tokens"] == sum(count.values())
            assert got[i]["base_score"] == pytest.approx(sum(np.log10((count[w] + 1) / total) for w in own))
            assert got[i]["score"] < 0


def test_scores_do_not_depend_on_the_filters_size(spark):
    rnd = random.Random(9)
    table = spark.createDataFrame([(i, " ".join(rnd.choices("abcdefghijkl", k=20))) for i in range(60)], "doc_id long, text string")
    small, large = ({r["doc_id"]: r["score"] for r in ngrams.score_texts(table, ngrams.count_ngrams(table, filter_bytes=size)).collect()}
                    for size in (0, 400 << 20))
    assert small == pytest.approx(large, rel=0.05)


@pytest.mark.parametrize("filter_bytes", [0, 600, 400 << 20])
def test_every_pair_counts_whatever_the_filter_holds(spark, filter_bytes):
    rnd = random.Random(8)
    texts = [" ".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=rnd.randint(1, 30))) for _ in range(60)] + ["a b"] * 9
    tokens = [["<start>", *t.split(), None] for t in texts]
    alone = collections.Counter(w for own in tokens for w in own[1:])
    both = collections.Counter(pair for own in tokens for pair in itertools.pairwise(own))
    levels = ngrams.LEVELS.tolist()

    def rounded(n):
        upper = next(x for x in levels if x > n)
        return (levels[levels.index(upper) - 1] + upper - 1) / 2

    def chance(before, word):
        seen = rounded(alone[None if before == "<start>" else before])
        return 0.3 * rounded(both[before, word]) / seen + 0.7 * (rounded(alone[word]) + 1) / total
    total = sum(alone.values()) + len(alone) + 1
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in ngrams.score_texts(table, ngrams.count_ngrams(table, filter_bytes=filter_bytes)).collect()}
    want = [sum(np.log10(chance(*pair)) for pair in itertools.pairwise(own)) for own in tokens]
    # A filter now and then takes a count for the next higher one; dropped pairs would lower nearly all scores.
    off = [abs(got[i] - want[i]) > 1e-6 for i in range(len(texts))]
    assert np.mean(off) < 0.2 and [got[i] for i in range(len(texts))] == pytest.approx(want, rel=0.05)


@pytest.mark.parametrize("most_bytes", [1 << 20, 0], ids=["filters", "join"])
def test_url_rules_match_a_plain_search(spark, most_bytes):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), ("net", "/f", "block"), ("net", "/f", "block")]
    asked = [f"http://{h}{p}" for h in ("a.com", "www.a.com", "WWW.x.a.com", "b.net", "com", "xcom", "", "a.com:80")
             for p in ("", "/", "/en/1?x=/f", "/fr#a", "/enx")] + [None, "a.com/en/", "x://"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(asked)], "page_id long, url string, rule string")
    judged = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), most_bytes=most_bytes)
    got = {r["page_id"]: r for r in judged.collect()}
    assert len(got) == judged.count() == len(asked)
    for i, url in enumerate(asked):
        m = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want = max(fits)[1:] if fits else (None, "allow")
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == (host, path, *want), url


def test_chat_examples_read_back(spark):
    # Made-up turns that imitate the marks of the format.
    tricky = ["<|end|>", "\\", "\\|", "<|assistant|>x<|end|>", "a\n|", "", None]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(tricky)] + [(2, 0, "user", "hi"), (3, 0, "assistant", "ok"), (3, 0, None, "no")]
    examples = chat.expand_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    first = sorted((r for r in examples if r["conv_id"] == 1), key=lambda r: r["example"])
    assert chat.read_turns(first[-1]["formatted"]) == [(r, t or "") for _, _, r, t in rows[:7]]
    assert [chat.unescape(r["formatted"][r["loss_start"]:r["loss_end"]]) for r in first] == [tricky[1], tricky[3], "", ""]
    assert all(first[-1]["formatted"].startswith(r["formatted"]) for r in first)
    assert sum(r["conv_id"] == 2 for r in examples) == 1


def test_nearest_vectors_reach_most_exact_ones(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 12)).astype(float)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12), (2004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in hnsw.search_index(hnsw.build_index(table, shard_rows=400), table.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    exact = {q: sorted((i for i in range(1500) if i != q), key=lambda i: (-round(float(vectors[i] @ vectors[q]), 9), i))[:20]
             for q in range(0, 1500, 20)}
    assert set(got) == set(exact)
    assert np.mean([len(set(got[q]) & set(exact[q])) / 20 for q in exact]) > 0.9
    assert got[100] == exact[100]


def test_grades_of_held_out_texts(spark):
    rnd = random.Random(6)
    usual = ["".join(rnd.choices("abcdefg", k=4)) for _ in range(300)]
    make = lambda grade: " ".join(rnd.choices(usual, k=30) + [["bad", "awful"], ["dull"], []][grade] * 2)
    rows = [(make(g), g) for g in (0, 1, 2, 2, 2) for _ in range(150)] + [(None, 2), ("x", None), ("x", 9)]
    model = grading.fit_grades(spark.createDataFrame(rows, "text string, grade int"), 3)
    asked = [(make(g), g) for g in (0, 1, 2) for _ in range(20)] + [(None, -1)]
    got = grading.grade_texts(spark.createDataFrame(asked, "text string, kept int"), model).collect()
    means = [np.mean([r["expected_grade"] for r, (_, g) in zip(got, asked) if g == k]) for k in range(3)]
    assert means[0] < means[1] < means[2] and len(got) == 61
