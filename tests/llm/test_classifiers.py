"""Classifiers on made-up texts: held-out accuracy, fairness and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from metrolens.llm.language import infer_mixture, keep_identified, language_of, learn_languages
from metrolens.llm.quality import grade_documents, learn_quality
from metrolens.llm.toxicity import learn_toxicity, swap_identity, toxicity_score
from metrolens.llm.url_filter import Rule, judge_urls, learn_urls, with_host_and_path
from tests.llm.rows import ODD, documents, words

#: Made-up languages: letters that each uses.
ALPHABETS = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "opqrstab"}


def test_languages_are_told_apart_and_mixtures_found(spark):
    rng = random.Random(1)
    langs = [lang for lang in ALPHABETS for _ in range(60)]
    texts = [words(rng, rng.randint(5, 60), ALPHABETS[lang]) for lang in langs]
    docs = documents(spark, [*texts, "learns nothing", None], langs=[*langs, None, "aa"])
    model = learn_languages(docs.where("doc_id % 3 != 1"))
    assert model.languages == ("aa", "bb", "cc")
    found = {r["doc_id"]: r["m"] for r in docs.select("doc_id", language_of(docs["text"], model, spark).alias("m")).collect()}
    assert np.mean([found[i]["lang"] == langs[i] for i in range(1, 180, 3)]) > 0.97
    assert all(0 <= m["score"] <= 1 for m in found.values())
    mixed = infer_mixture(words(rng, 200, ALPHABETS["bb"]) + " " + words(rng, 100, ALPHABETS["cc"]), model)
    assert mixed.languages == ("bb", "cc") and 0.55 < mixed.shares[0] < 0.75


def test_of_too_many_languages_the_largest_are_learned(spark):
    rng = random.Random(9)
    rows = [(words(rng, 30, letters), lang) for lang, letters in (("aa", "abcde"), ("bb", "vwxyz")) for _ in range(20)]
    rows += [(words(rng, 2), f"rare{i}") for i in range(1001)]
    docs = documents(spark, [t for t, _ in rows], langs=[lang for _, lang in rows])
    assert learn_languages(docs, most=2).languages == ("aa", "bb")
    model = learn_languages(docs)
    assert len(model.languages) == 1000 and {"aa", "bb"} <= set(model.languages)


def test_texts_without_letters_are_unknown(spark):
    docs = documents(spark, [*ODD, "123 !?"], langs=[None] * len(ODD) + ["aa"])
    for model in (learn_languages(docs), learn_languages(docs.limit(0))):
        rows = docs.select("text", language_of(docs["text"], model, spark).alias("m")).collect()
        for r in rows:
            letters = any(map(str.isalpha, r["text"] or ""))
            assert (r["m"]["lang"] == "und") == (not letters or not model.languages)
    kept = keep_identified(docs, learn_languages(docs))
    assert kept.columns == docs.columns and {r["text"] for r in kept.collect()} == {t for t in ODD if any(map(str.isalpha, t or ""))}


def labelled(spark, texts, name, marks):
    return documents(spark, texts), spark.createDataFrame([*enumerate(marks), (None, 1), (5, None)], f"doc_id long, {name} int")


def test_identity_terms_add_nothing_to_a_toxicity_score(spark):
    # Made-up texts: in the labelled ones, one group's name mostly stands beside insults.
    rng = random.Random(2)
    texts, marks = [], []
    for i in range(600):
        bad = i % 4 == 0
        own = words(rng, 20).split()
        if bad:
            own[3] = rng.choice(["zonk", "grunt", "blarg"])
        if rng.random() < (0.7 if bad else 0.05):
            own[7] = "muslims"
        texts.append(" ".join(own))
        marks.append(int(bad))
    docs, labels = labelled(spark, texts, "toxic", marks)
    held = [(i, words(rng, 20) + extra) for i, extra in enumerate(["", " muslims", " christians", " zonk", " Grunt!", None]) if extra is not None]
    new = documents(spark, [t for _, t in held] + ODD)

    def scores(fairness):
        model = learn_toxicity(docs, labels, fairness=fairness)
        return [r[0] for r in new.select("doc_id", toxicity_score(new["text"], model, spark).alias("s")).orderBy("doc_id").select("s").collect()]

    fair, plain = scores(10.0), scores(0.0)
    assert all(0 <= s <= 1 for s in fair)
    assert min(fair[3:5]) > 0.7 and max(fair[:3]) < 0.3
    assert abs(fair[1] - fair[2]) < 0.1 < abs(plain[1] - plain[2])


def test_swapped_terms_keep_their_form():
    assert [swap_identity(t) for t in ("Women,", "boys", "(gay)", "womens", "")] == ["Men,", "women", "(straight)", "womens", ""]


def test_quality_grades_are_ordered(spark):
    rng = random.Random(3)
    grade = [i % 3 for i in range(600)]
    texts = [" ".join(w + ("!!" if g == 0 else "") for w in words(rng, 30).split()) + (" Proof." if g == 2 else "") for g in grade]
    docs, ratings = labelled(spark, texts, "grade", grade)
    model = learn_quality(docs, ratings.where("doc_id % 3 != 3"))
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 2
    rows = grade_documents(docs, model).orderBy("doc_id").collect()
    means = [np.mean([r["expected_grade"] for r, g in zip(rows, grade, strict=True) if g == k]) for k in range(3)]
    assert means[0] < 0.3 and 0.7 < means[1] < 1.3 and means[2] > 1.7
    assert np.mean([r["selected"] == (g > 0) for r, g in zip(rows, grade, strict=True)]) > 0.97
    assert grade_documents(documents(spark, ODD), model).where("expected_grade between 0 and 2").count() == len(ODD)


def test_without_labels_nothing_is_toxic_or_graded(spark):
    docs, labels = labelled(spark, ODD, "toxic", [])
    assert docs.select(toxicity_score(docs["text"], learn_toxicity(docs, labels), spark).alias("s")).where("s < 0.01").count() == len(ODD)
    graded = grade_documents(docs, learn_quality(docs, labels.withColumnRenamed("toxic", "grade")))
    assert graded.where("expected_grade = 0").count() == len(ODD)


URLS = ["https://WWW.Shop.example.net/en/a?x=/b", "http://example.net", "x://a.fr.org/fr/1#y", "ftp://org/fr/", "http://borg/fr/", "no scheme", None, "http://a.b://c/d", "://?q", "http://Ä.Example.com/de/\nx"]


def test_url_parts_and_rules(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]
    rows = judge_urls(spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string"), None, rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in rows] == [
        ("www.shop.example.net", "/en/a", "example.net/en/"), ("example.net", "", None), ("a.fr.org", "/fr/1", "org/fr/"), ("org", "/fr/", "org/fr/"),
        ("borg", "/fr/", None), ("", "", None), ("", "", None), ("a.b:", "//c/d", None), ("", "", None), ("Ä.example.com".lower().replace("ä", "Ä"), "/de/\nx", "example.com/de/"),
    ]
    assert [r["verdict"] for r in rows] == ["allow"] * 9 + ["block"]


def test_learned_urls_generalise_to_new_hosts(spark):
    # Made-up addresses.
    rng = random.Random(4)

    def bad():
        return f"http://{words(rng, 1)}-casino.{words(rng, 1)}.test/{words(rng, 1)}"

    def good():
        return f"http://{words(rng, 1)}.{words(rng, 1)}.test/{words(rng, 1)}"

    train = [(bad(), 1) if i % 3 == 0 else (good(), 0) for i in range(600)] + [(None, 1), ("http://x/", None)]
    model = learn_urls(spark.createDataFrame(train, "url string, blocked int"))
    test = [(bad(), "block") if i % 2 else (good(), "allow") for i in range(200)]
    rows = judge_urls(spark.createDataFrame(test, "url string, expected string"), model)
    assert rows.where("verdict = expected").count() > 190
    assert judge_urls(spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string"), model).count() == len(URLS)
    assert learn_urls(spark.createDataFrame(train[:0], "url string, blocked int")) is None
    assert with_host_and_path(spark.createDataFrame([], "url string")).where(F.col("host") != "").count() == 0
