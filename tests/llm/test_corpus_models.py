"""Models learnt from made-up labelled texts, judged on texts held out."""

from __future__ import annotations

import random

import numpy as np
import pytest

from scriptorium.llm.quality import add_grades, learn_grades
from scriptorium.llm.terms import term_features
from scriptorium.llm.toxicity import add_toxicity, learn_toxicity
from scriptorium.llm.url_filter import Rule, judge_urls, labels_from_rules

FILLER = [f"word{i}" for i in range(300)]


def mean_rank(scores, labels):
    """The chance that a random positive scores above a random negative."""
    up, down = scores[labels == 1], scores[labels == 0]
    return np.mean(up[:, None] > down[None, :]) + np.mean(up[:, None] == down[None, :]) / 2


def test_terms_are_hashed_alike_wherever_they_stand():
    wanted = np.arange(1 << 18)
    texts = [b"Alpha, beta!!", b"", b"x beta\nALPHA !! ", "über".encode()]
    docs, features = term_features(texts, wanted)
    by_doc = [set(features[docs == i].tolist()) for i in range(4)]
    assert by_doc[1] == set() and by_doc[3]
    comma, x = term_features([b","], wanted)[1], term_features([b"x"], wanted)[1]
    assert by_doc[0] - set(comma.tolist()) == by_doc[2] - set(x.tolist())
    only = np.full(1 << 18, -1)
    only[x] = 0
    assert [a.tolist() for a in term_features(texts, only)] == [[2], [0]]


def test_toxicity_learns_what_no_sum_of_terms_can_say(spark):
    # Made-up rule: a text is toxic if it has both of two words or neither.
    rng, rows = random.Random(1), []
    for i in range(3000):
        one, other = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices(FILLER, k=20) + ["rotters"] * one + ["bluefolk"] * other
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(one == other)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 3], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)

    def right():
        scored = add_toxicity(docs, model).where("doc_id % 3 = 0").toPandas()
        truth = np.array([rows[i][2] for i in scored["doc_id"]])
        return np.mean((scored["score"] >= 0.5) == truth)

    assert right() > 0.97
    model.factors[:] = 0  # a sum of weights alone
    assert right() < 0.8


def graded_text(rng, grade):
    marks = [["zz%%"] * 6, ["soso"] * 2, []][grade]
    return " ".join(rng.sample(marks + rng.choices(FILLER, k=30), 30 + len(marks)))


def test_grades_are_ordered_and_found(spark):
    rng = random.Random(2)
    rows = [(i, graded_text(rng, i % 7 % 3), i % 7 % 3) for i in range(2400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    ratings = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 4], "doc_id long, grade int")
    model = learn_grades(docs, ratings, 3)
    assert (np.diff(model.thresholds) > 0).all()
    graded = add_grades(docs, model).where("doc_id % 4 = 0").toPandas()
    tails = np.stack(graded["tail_probabilities"])
    assert (tails[:, 0] >= tails[:, 1]).all()
    truth = np.array([rows[i][2] for i in graded["doc_id"]])
    assert np.mean((tails >= 0.5).sum(axis=1) == truth) > 0.9
    assert np.corrcoef(graded["expected_grade"], truth)[0, 1] > 0.9


ODD = [(1, None, "x"), (2, "", "x"), (3, "word " * 50_000, "x"), (None, "b", "x"), (3, "word", "x")]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(3, 1), (None, 0), (2, None), (3, 0)]])
def test_models_take_odd_rows_and_few_labels(spark, labels):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = [r.score for r in add_toxicity(docs, learn_toxicity(docs, marks)).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    graded = add_grades(docs, learn_grades(docs, marks.withColumnRenamed("toxic", "grade"), 3)).collect()
    assert len(graded) == len(ODD) and all(0 <= r.expected_grade <= 2 for r in graded)
    none = docs.limit(0)
    assert add_toxicity(none, learn_toxicity(none, marks)).count() == 0


RULES = [Rule("allow", "com"), Rule("block", "shop.com", "/buy/"), Rule("allow", "www.shop.com", "/buy/"), Rule("block", "net")]


def urls(spark, rows, schema="page_id long, url string"):
    return spark.createDataFrame(rows, schema)


def test_longest_rule_wins_and_the_model_judges_the_rest(spark):
    # Made-up addresses: casino paths are labelled as blocked.
    labelled = urls(spark, [(f"http://h{i}.org/{'casino' if i % 2 else 'library'}/{i}", "block" if i % 2 else "allow") for i in range(200)],
                    "url string, verdict string")
    rows = {
        "https://WWW.Shop.com/buy/1?x": ("www.shop.com", "/buy/1", "www.shop.com/buy/", "allow"),
        "https://a.shop.com/buy/1#top": ("a.shop.com", "/buy/1", "shop.com/buy/", "block"),
        "https://shop.com/Buy/": ("shop.com", "/Buy/", "com/", "allow"),
        "http://notshop.com": ("notshop.com", "", None, "allow"),
        "http://a.b.net/": ("a.b.net", "/", "net/", "block"),
        "http://bnet/": ("bnet", "/", None, "allow"),
        "http://new.org/casino/77": ("new.org", "/casino/77", None, "block"),
        "http://new.org/library/77": ("new.org", "/library/77", None, "allow"),
        "a.net/x": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    found = judge_urls(urls(spark, list(enumerate(rows))), RULES, labelled).collect()
    assert len(found) == len(rows)
    for r in found:
        host, path, rule, verdict = rows[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict in ("allow", "block") if verdict is None or (rule is None and host in ("notshop.com", "bnet")) else r.verdict == verdict


def test_addresses_that_rules_judge_teach_the_model(spark):
    # Made-up pages: .net and every casino path are blocked by rule, the rest of .com is allowed.
    rng = random.Random(9)
    words = ["music", "river", "garden", "market", "letters"]
    rules = [Rule("allow", "com"), Rule("block", "com", "/casino"), Rule("block", "net")]
    pages = [(i, f"https://{rng.choice(words)}{i}.{rng.choice(['com', 'com', 'net', 'org'])}/{rng.choice(['casino', *words])}/{i}") for i in range(1_500)]
    labelled = labels_from_rules(urls(spark, pages + pages[:50] + [(0, None)]), rules, most_rows=400)
    assert labelled.count() == 400 and labelled.distinct().count() == 400
    judged = labels_from_rules(urls(spark, pages), rules).withColumnRenamed("verdict", "truth")
    held_out = judge_urls(judged.join(labelled, "url", "left_anti"), [], labelled).toPandas()
    assert (held_out["verdict"] == held_out["truth"]).mean() > 0.95 > (held_out["truth"] == "allow").mean() + 0.2


def test_addresses_of_any_length_and_repeated_rows(spark):
    labelled = urls(spark, [("http://a.com/x", "allow"), ("http://b.org/y", "block")], "url string, verdict string")
    rows = [(1, "http://h.net/" + "y" * 200_000, "x", "x")] * 3 + [(None, "http://" + "h" * 50_000 + ".com/", "x", "x")]
    found = judge_urls(urls(spark, rows, "page_id long, url string, host string, rule string"), RULES, labelled).collect()
    assert sorted(r.verdict for r in found) == ["allow", "block", "block", "block"]
    assert {len(r.host) for r in found} == {5, 50_004}


@pytest.mark.parametrize("labelled, verdict", [([], "allow"), ([("http://x.org/", "block")], "block")])
def test_urls_without_both_kinds_of_labels(spark, labelled, verdict):
    few = spark.createDataFrame(labelled, "url string, verdict string")
    assert [r.verdict for r in judge_urls(urls(spark, [(1, "http://y.org/")]), RULES, few).collect()] == [verdict]
    assert judge_urls(urls(spark, []), RULES, few).count() == 0
