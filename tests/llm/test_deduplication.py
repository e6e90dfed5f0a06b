"""Repeated passages, near-duplicate groups, benchmark leaks and boilerplate lines against brute force."""

import re
import string
from pathlib import Path

import numpy as np
import pytest
from corpora import odd_documents, prose

import corpus_pipeline
from pyspark.sql import functions as F

from lotwise.llm import decontaminate, jaccard, line_templates, substrings
from lotwise.session import shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_repeated_passages_match_brute_force(documents):
    known = [(i, WORD.findall(t or "")) for i, t in odd_documents()]
    first = {}
    for i, words in known:
        for k in range(len(words) - 12):
            if i is not None:
                first[tuple(words[k:k + 13])] = min(i, first.get(tuple(words[k:k + 13]), i))
    want = []
    for i, words in known:
        gone = {p for k in range(len(words) - 12) if i is not None and first[tuple(words[k:k + 13])] < i for p in range(k, k + 13)}
        want.append((i, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone)))
    got = [tuple(r) for r in substrings.remove_repeats(documents).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_near_duplicate_groups_match_brute_force(documents):
    def shingles(text):
        w = WORD.findall((text or "").translate(FOLD))
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = {i: shingles(t) for i, t in odd_documents() if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = jaccard.similar_components(documents).collect()
    assert len(rows) == len(odd_documents())
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id]) for r in rows if r.doc_id is not None)


def test_similar_sets_share_a_key_and_unrelated_ones_none():
    rng = np.random.default_rng(1)
    seen, unrelated = set(), 0
    for n in [*range(1, 60), *range(60, 3000, 97)]:
        for percent in (80, 85, 100):
            grams = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
            keys = jaccard._blocks(grams, percent)
            unrelated += len(seen & set(keys.tolist()))
            seen |= set(keys.tolist())
            other = int(2 * n * (100 - percent) / (100 + percent)) // 2  # replaced n-grams that keep the similarity
            changed = np.unique(np.append(rng.permutation(grams)[other:], rng.integers(0, 1 << 63, other, dtype=np.uint64)))
            assert set(keys.tolist()) & set(jaccard._blocks(changed, percent).tolist())
    assert unrelated == 0


def test_chains_of_links_reach_the_smallest_id(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(5, 25)] + [(40, 41), (41, 42)], "a long, b long")
    got = {r.node: r.component for r in jaccard.connected_components(links).collect()}
    assert all(got.get(i, 5) == 5 for i in range(5, 26)) and got[41] == got[42] == 40


def test_leaks_are_found_inside_long_texts(spark, documents):
    item = prose(9, 30)
    edited = item.split()
    edited[-1] = "other"
    docs = documents.union(spark.createDataFrame(
        [(100, prose(10, 5000) + " " + item.title().replace(" ", ", ") + " " + prose(11, 3000)), (101, " ".join(edited)),
         (102, " ".join(item.split()[:15]))], "doc_id long, text string"))
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (1, item)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()} == {(100, 1), (101, 1)}
    assert decontaminate.drop_leaking(docs, items).count() == docs.count() - 2


def test_leaks_match_brute_force(spark):
    def shingles(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    items = [(i, prose(i, 8 + 3 * i)) for i in range(20)]
    docs = []
    for i, text in items:  # each item with more and more of its words changed, between other words
        for changes in range(4):
            words = text.split()
            for c in range(changes):
                words[(c * 7 + i) % len(words)] = "other"
            docs.append((10 * i + changes, f"{prose(i + 50, 30)}, {' '.join(words)}. {prose(i + 90, 20)}", "x"))
    want = {(d, i) for d, text, _ in docs for i, item in items if len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item)) - 1e-9}
    got = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and len(want) > 25


def test_no_items_or_documents(spark, documents):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(documents, items).count() == 0
    assert decontaminate.find_leaks(documents.limit(0), items).count() == 0


def test_recurring_lines_stay_only_in_the_first_document(spark):
    rows = [(i, f"{prose(i, 12)}\nPage {i} of the printed catalogue\n{prose(i + 500, 12)}", "x") for i in range(1, 13)]
    docs = spark.createDataFrame([*rows, (20, None, "x"), (21, "", "x")], "doc_id long, text string, dropped string").withColumn("row", F.lit(1))
    result = line_templates.drop_recurring_lines(docs)
    assert result.columns == ["doc_id", "text", "dropped", "row", "n_lines", "n_dropped"]
    out = {r.doc_id: r for r in result.collect()}
    assert out[1].text == rows[0][1] and out[1].n_dropped == 0
    assert all(out[i].text == f"{prose(i, 12)}\n{prose(i + 500, 12)}" for i in range(2, 13))
    assert out[20].text is None and out[21].text == ""


def test_tables_of_lines_are_removed_once_templates_are_known(spark):
    docs = spark.createDataFrame([(i, f"Posted by person {i} in News\nown line {i}") for i in range(12)], "doc_id long, text string")
    shared = Path(shared_dir(spark))
    before = set(shared.iterdir())
    assert line_templates.drop_recurring_lines(docs).where("n_dropped > 0").count() == 11
    left = sorted(p.name.rsplit("-", 1)[0] for p in set(shared.iterdir()) - before)
    assert left == ["line-templates"]


def test_long_lines_are_dropped_from_the_second_document_on(spark):
    long, dated, short = prose(70, 8), "On day 12 " + prose(71, 6), prose(72, 7)
    rows = [(i, "\n".join([prose(i + 80, 12), long, dated.replace("12", "13") if i == 3 else dated, short])) for i in (1, 2, 3)]
    out = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: rows[0][1], 2: f"{prose(82, 12)}\n{short}", 3: f"{prose(83, 12)}\n{dated.replace('12', '13')}\n{short}"}


def test_pipeline_keeps_a_shared_long_line_once_and_no_remains_of_near_copies(spark, tmp_path):
    shared, body = prose(90, 20), [prose(91 + i, 40) for i in range(5)]
    near = "\n".join([*body[:4], body[4].rsplit(" ", 1)[0] + " changed"])
    docs = spark.createDataFrame([(1, "\n".join(body)), (2, near), (3, prose(97, 60) + "\n" + shared), (4, shared + "\n" + prose(98, 60))],
                                 "doc_id long, text string")
    spark.createDataFrame([(1, prose(99, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for stage in (corpus_pipeline.cut_boilerplate, corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_benchmark_leaks):
        docs = stage(spark, docs, str(tmp_path))
    assert {r.doc_id: r.text for r in docs.collect()} == {1: "\n".join(body), 3: prose(97, 60) + "\n" + shared, 4: prose(98, 60)}


def test_templates_that_share_their_leading_tokens_are_told_apart(spark):
    def lines(i):  # made-up bylines and notes
        name, place = prose(i + 200, 1) + str(i % 7) + "abcdefghijklmnopqrstuvwxyz"[i % 26], "abcdefghijklmnopqrstuvwxyz"[i * 7 % 26] * 3
        return [f"Posted by {name} in {place}", f"Read more about {name} in our {place} section today",
                f"Read more about {place} from the {name} archive here", f"Read more about {prose(i + 300, 6)}"]

    rows = [(i, "\n".join([*lines(i), prose(i + 400, 5), prose(i + 500, 12)])) for i in range(1, 25)]
    out = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {i: text if i == 1 else "\n".join(text.split("\n")[3:]) for i, text in rows}


def test_a_brief_line_in_every_document_goes(spark):
    rows = [(i, f"{prose(i, 12)}\nRead more\n\n{prose(i + 500, 12)}") for i in range(60)] + [(i, f"{prose(i, 12)}\nOften said") for i in range(100, 120)]
    out = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {i: text if i == 0 else text.replace("\nRead more", "") for i, text in rows}


def test_pipeline_resumes_at_the_stage_that_failed(spark, tmp_path, monkeypatch):
    rows = [(i, "this is the end of " + prose(i, 60), i) for i in range(8)] + [(20, None, 1), (21, "too short", 2)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(3, 60))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    calls = []

    def counted(name, stage):
        def run(*given):
            calls.append(name)
            if name == "benchmark decontamination" and calls.count(name) == 1:
                raise RuntimeError("lost")
            return stage(*given)
        return name, run
    stages = [counted(n, s) for n, s in corpus_pipeline.STAGES[:-1]] + [("kept", lambda spark, docs, folder: docs)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run")).collect()
    assert calls == [n for n, _ in stages[:-1]] + ["benchmark decontamination"]
    assert sorted(result) == [r for r in rows[:8] if r[0] != 3]
