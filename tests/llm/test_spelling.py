"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

import pytest

from lotwise.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(words, least_length, least_count):
    n = {w: c for w, c in Counter(words).items() if c >= least_count and len(w) >= least_length}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(x, key=lambda o: (-n[o], o)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}


@pytest.mark.parametrize("least_length, least_count, letters_at_once", [(5, 1, 4_000_000), (2, 2, 4_000_000), (5, 1, 500)])
def test_groups_match_brute_force(spark, monkeypatch, least_length, least_count, letters_at_once):
    monkeypatch.setattr(spelling, "_LETTERS_AT_ONCE", letters_at_once)
    rng = random.Random(least_length + letters_at_once)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(1500)] + ["a" * 300] * 3 + ["a" * 301] * 9 + ["ä" * 299 + "b"] * 5
    df = spark.createDataFrame([(w, 1) for w in [*words, None, None]], "word string, n int")
    got = {tuple(r) for r in spelling.group_variants(df, least_length, least_count).select("word", "n", "n_near", "form", "form_n", "root").collect()}
    assert got == plain(words, least_length, least_count)


def test_chain_of_forms_and_ties(spark):
    counts = {"plane": 2, "plant": 4, "slant": 9, "slang": 9, "slank": 30, "blank": 60, "other": 3}
    df = spark.createDataFrame([(w,) for w, c in counts.items() for _ in range(c)], "word string")
    got = {r.word: (r.form, r.root) for r in spelling.group_variants(df, 5, 1).collect()}
    assert got["plane"] == ("plant", "blank")
    assert got["plant"] == ("slant", "blank")
    assert got["blank"] == (None, "blank") and got["other"] == (None, "other")


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Été À-la3carte ÑandÚ"), (None, "x"), (2, None), (3, "漢 12")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [(1, "Été"), (1, "À"), (1, "la"), (1, "carte"), (1, "ÑandÚ"), (None, "x")]


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
