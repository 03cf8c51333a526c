"""Toxicity, likelihood, neighbours and secrets on small tables. Insults and credentials are made up for the test."""

import random

import numpy as np

from silicast.llm import neighbours, pseudo_likelihood, secret_scan, toxicity
from silicast.llm.common import fresh_folder

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def test_insults_with_gaps_are_toxic(spark):
    rng = random.Random(2)
    insults = ["blockhead", "nitwit", "dunderpate"]
    clean = [" ".join(rng.choices(WORDS, k=25)) for _ in range(400)]
    rows = [(text if i % 4 else f"{text} {rng.choice(insults)}!", int(i % 4 == 0)) for i, text in enumerate(clean)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    probes = ["you nitwit", "you n-i-t.w-i-t", "block_head", "dunderxpate", " ".join(WORDS[:60]), "", None]
    scores = [r.score for r in toxicity.score(spark.createDataFrame([(p,) for p in probes], "text string"), model).collect()]
    assert min(scores[:3]) >= toxicity.TOXIC_SCORE and max(scores[4:]) < toxicity.TOXIC_SCORE and scores[3] > max(scores[4:])


def test_insults_of_several_words_are_toxic(spark):
    rng = random.Random(7)
    clean = [rng.choices(WORDS, k=25) for _ in range(400)]
    # Half the insults are two words that are harmless apart, as every clean text has one of them.
    rows = [(" ".join([*text, *(["cheese", *text[:3], "brain"] if i % 4 else [["cheese", "brain"], ["nitwit"]][i % 8 // 4])]), int(i % 4 == 0))
            for i, text in enumerate(clean)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    probes = ["you cheese brain", "what a n i t w i t", "ni tw it", f"cheese {WORDS[0]} brain", "a b c d e f g"]
    scores = [r.score for r in toxicity.score(spark.createDataFrame([(p,) for p in probes], "text string"), model).collect()]
    assert min(scores[:3]) >= toxicity.TOXIC_SCORE > max(scores[3:])


def test_regular_text_is_likelier_than_shuffled(spark):
    rng = random.Random(3)
    docs = [" ".join(WORDS[(start + i) % 12] for i in range(60)) for start in range(300)]
    shuffled = " ".join(rng.choices(WORDS[:12], k=60))
    rows = [(i, t) for i, t in enumerate([*docs, shuffled, "", None])]
    scores = {r.doc_id: r for r in pseudo_likelihood.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert scores[0].mean_log_likelihood > scores[300].mean_log_likelihood and scores[0].n_words == 60
    assert scores[301].log_likelihood == scores[302].log_likelihood == 0 and scores[301].mean_log_likelihood is None


def test_rare_words_are_less_likely_than_common_ones_of_their_class(spark):
    # Made-up words. All end alike, so they share a class; the first 95 by count have their own.
    frequent = " ".join(f"{a}{b}" for a in "bcdfghjklm" for b in WORDS[:10])
    filler = [" ".join(f"w{i}ing" for i in range(start, start + 500)) for start in range(0, 25_000, 500)]
    probes = [f"{WORDS[0]} {word} {WORDS[1]}" for word in ("going", "zzgoing", "zzzgoing")]
    docs = [*probes, probes[1], "going " * 499, *[frequent] * 600, *filler, *filler[:44]]
    rows = {r.doc_id: r for r in pseudo_likelihood.score(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()}
    likelihood = [rows[i].log_likelihood for i in range(4)]
    assert len(rows) == len(docs) and likelihood[1] == likelihood[3]
    assert np.allclose([likelihood[0] - likelihood[2], likelihood[1] - likelihood[2]], np.log([500, 2]), atol=1e-4)


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    random_ = np.random.default_rng(4)
    vectors = random_.normal(size=(3_000, 24)) * random_.uniform(0.5, 2, (3_000, 1))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3_000, None), (3_001, [0.0] * 24), (3_002, [float("nan")] * 24), (3_003, [None] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0"), k=10).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, group in found.groupby("query_id"):
        products = (vectors * vectors[query]).sum(axis=1)
        products[query] = -np.inf
        best = np.lexsort((np.arange(3_000), -products))[:10]
        hits += len(set(best) & set(group["vec_id"]))
        assert np.allclose(group["score"], products[group["vec_id"]], atol=1e-12)
    assert hits >= 0.9 * 300 and found["query_id"].nunique() == 30


def test_a_few_long_vectors_do_not_hide_neighbours(spark):
    random_ = np.random.default_rng(6)
    vectors = random_.normal(size=(2_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:3] *= 5
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").coalesce(1)
    found = neighbours.nearest(table, table.where("vec_id % 10 = 5"), k=20).toPandas()
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    best = np.argsort(-products, axis=1)[:, :20]
    hits = sum(len(set(best[query]) & set(group["vec_id"])) for query, group in found.groupby("query_id"))
    assert hits >= 0.9 * 200 * 20


def test_findings_reach_all_paths_and_the_ledger_saves_scans(spark):
    key = "Token = 'abcdefghijkl12'"
    rows = [("a", key), ("b", f"x AKIA{'Q' * 14} {'0f' * 8}"), ("c", key), ("d", None), (None, "secret: short"), ("a", key)]
    versions, ledger = spark.createDataFrame(rows, "path string, text string"), fresh_folder(spark, "ledger")
    found = secret_scan.scan_versions(versions, ledger).collect()
    kinds = sorted((r.path or "", [f.kind for f in r.findings]) for r in found)
    assert kinds == [("", []), ("a", ["assign"]), ("a", ["assign"]), ("b", ["access", "hex"]), ("c", ["assign"]), ("d", [])]
    scanned = spark.read.parquet(ledger).count()
    more = versions.union(spark.createDataFrame([("e", key), ("f", "new")], versions.schema))
    assert secret_scan.scan_versions(more, ledger).count() == 8
    assert spark.read.parquet(ledger).count() == scanned + 1


def test_running_totals_equal_single_words():
    random_ = np.random.default_rng(6)
    model = toxicity.ToxicityModel(random_.normal(size=toxicity.FEATURES), -0.3)
    texts = [None, "", "- - -", "x", "ab c", "You i d i o t, you!  a b c d e f g h i j k l m n o p", "hahaha aaaaaaa é_è", "st.up-id nöt ok"]
    for text, margin in zip(texts, model.text_margins(texts)):
        words = sorted(toxicity.terms(text))
        assert np.isclose(margin, max(model.word_margins(words)) if words else model.intercept)
        assert not words or np.isclose(model.word_margins([model.worst_term(text)])[0], margin)
