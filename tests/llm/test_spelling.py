"""Near words and their forms against a comparison of all pairs.  All words are made up."""

from __future__ import annotations

import random

import pytest

from reelcount.llm.spelling import letter_runs, near_words, spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) > len(b) + 1:
        return False
    return any(a[:k] + a[k + 1:] == (b[:k] + b[k + 1:] if len(a) == len(b) else b)
               for k in range(len(a)))


def vocabulary() -> list[tuple[str, int]]:
    rng = random.Random(3)
    words = {"".join(rng.choices("eta", k=rng.randint(5, 7))) for _ in range(250)}
    words |= {"".join(rng.choices("etaéÀxyz", k=rng.randint(5, 9))) for _ in range(250)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "b" * 300, "b" * 299, "b" * 150 + "c" + "b" * 149,
              "b" * 150 + "cc" + "b" * 148}
    return [(w, rng.randint(3, 60)) for w in sorted(words)]


@pytest.mark.parametrize("most", [40_000, 20])
def test_near_words_equal_all_pairs(spark, most):
    words = vocabulary()
    want = {(a, b, n) for a, _ in words for b, n in words if one_edit(a, b)}
    got = [tuple(r) for r in near_words(spark.createDataFrame(words, "word string, n long"), most).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_forms_and_roots(spark):
    words = vocabulary() + [("tables", 4), ("table", 9), ("cable", 40), ("cabled", 100), ("cablet", 100)]
    count = dict(words)
    form = {}
    for w, n in words:
        near = [v for v in count if one_edit(w, v)]
        best = min(near, key=lambda v: (-count[v], v), default=None)
        form[w] = (best if near and count[best] >= 2 * n else None, len(near))
    assert form["cable"][0] == "cabled" and form["table"][0] == "cable"
    got = spelling_variants(spark.createDataFrame(words, "word string, n long")).collect()
    assert len(got) == len(words)
    for r in got:
        root = r.word
        while form[root][0]:
            root = form[root][0]
        assert (r.form, r.n_near, r.root, r.n, r.form_n) == (
            *form[r.word], root, count[r.word], count.get(r.form))


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't ÉTÉ-été x1Table TABLE table", "x"), (2, None, "x"), (None, "", None),
                                  (3, "word " * 50_000, "x")], "doc_id long, text string, run string")
    runs = letter_runs(docs, "doc_id", "text")
    assert [r.run for r in runs.where("id = 1").collect()] == [
        "don", "t", "ÉtÉ", "été", "x", "table", "table", "table"]
    assert [tuple(r) for r in word_counts(runs).collect()] == [("table", 3)]
    assert [tuple(r) for r in word_counts(runs, 4, 50_000).collect()] == [("word", 50_000)]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
