"""Operators on documents, against brute force on small made-up texts with odd rows among them."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shiftcast.llm.licenses import license_spans, scan_licenses
from shiftcast.llm.mixing import mix_documents, repeated_documents
from shiftcast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates, shingle_set
from shiftcast.llm.personal_data import LABELS, Field, beliefs, find_personal_data, fit_personal_data, pattern_spans
from shiftcast.llm.quality import fit_quality, grade_documents
from shiftcast.llm.site_lines import remove_spread_lines

SCHEMA = "doc_id long, text string, source string, size string"


def _words(rng, n):
    return [f"{rng.choice('abcdefgh')}{rng.randrange(60)}" for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Groups of near copies, a repeated row, nulls, an empty and a long text, and a clashing column."""
    rng, rows = random.Random(3), []
    for group in range(12):
        base = _words(rng, 120)
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 7)):
                copy[rng.randrange(120)] = "changed"
            rows.append((len(rows), " ".join(copy), f"s{len(rows) % 6}", "x"))
    rows += [(500, None, "s1", None), (501, "", None, "x"), (502, " \n ", "s2", "x"), (503, "one", "s2", "x"), (504, "One", "s3", "x")]
    rows += [rows[3], (None, "no id here", "s1", "x"), (505, " ".join(_words(rng, 30_000)), "s4", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicate_groups_equal_brute_force(spark, documents):
    texts = {r.doc_id: set(shingle_set(r.text, 2).tolist()) for r in documents.collect() if r.doc_id is not None}
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if 100 * len(texts[a] & texts[b]) >= 80 * len(texts[a] | texts[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = group_near_duplicates(documents, width=2).collect()
    assert len(found) == documents.count()
    assert {r.doc_id: r.component_id for r in found} == {**root, None: None}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    kept = drop_near_duplicates(documents, width=2)
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({*root.values()})
    assert group_near_duplicates(documents.limit(0)).count() == 0


def test_separate_edits_of_one_original_are_one_group(spark):
    """Each edit is over 80% like the original, but less like the other edits."""
    rng = random.Random(8)
    original = [f"w{i}" for i in range(250)]
    rows = [(700, " ".join(original), "s", "x")]
    for copy in range(1000):
        words = list(original)
        for place in rng.sample(range(125), 10):
            words[2 * place] = f"edit{copy}x{place}"
        rows.append((copy if copy < 700 else copy + 1, " ".join(words), "s", "x"))
    sets = [set(shingle_set(text, 2).tolist()) for _, text, _, _ in rows[:3]]
    assert len(sets[0] & sets[1]) >= 0.8 * len(sets[0] | sets[1]) and len(sets[1] & sets[2]) < 0.8 * len(sets[1] | sets[2])
    found = group_near_duplicates(spark.createDataFrame(rows, SCHEMA), width=2).collect()
    assert len(found) == 1001 and {r.component_id for r in found} == {0}


def test_mix_reaches_its_targets(spark, documents):
    mixed = mix_documents(documents)
    rows = mixed.collect()
    assert len(rows) == documents.count() and rows == mix_documents(documents).collect()
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(r.target <= 3 * r.source_size and 0 <= r.repeats <= 3 for r in rows)
    assert repeated_documents(mixed).count() == sum(r.repeats for r in rows)
    assert mix_documents(documents.limit(0)).count() == 0


def test_lines_on_many_sites_go_and_copies_stay(spark):
    notice = "subscribe to our weekly letter"
    rows = [(i, f"own words number {i} of this page stand here\n{notice}", f"s{i}", "x") for i in range(5)]
    rows += [(10 + i, "a page that was copied whole", f"s{i}", "x") for i in range(5)]
    rows += [(20, "rare line on two sites", "s1", "x"), (21, "rare line on two sites", "s2", "x"), (22, None, None, None), (None, notice, "s9", "x")]
    found = {r.doc_id: r for r in remove_spread_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i].text == f"own words number {i} of this page stand here" and found[i].n_removed == 1 for i in range(5))
    assert all(found[i].text == text for i, text, _, _ in rows[5:])


def test_pages_of_mostly_shared_lines_lose_them_and_edited_copies_stay(spark):
    rng = random.Random(11)
    notice = [" ".join(_words(rng, 12)) for _ in range(9)]
    own = [" ".join(f"own{i}x{j}" for j in range(6)) for i in range(6)]
    rows = [(i, "\n".join([own[i], *notice]), f"s{i}", "x") for i in range(6)]
    article = [" ".join(_words(rng, 20)) for _ in range(10)]
    for copy in range(40):
        # Three of ten lines have one word changed.
        lines = list(article)
        for place in rng.sample(range(10), 3 if copy else 0):
            lines[place] = f"{lines[place]} edit{copy}"
        rows.append((100 + copy, "\n".join([*lines, notice[0]]), f"s{copy % 8}", "x"))
    found = {r.doc_id: r for r in remove_spread_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i].text == own[i] and found[i].n_removed == 9 for i in range(6))
    assert all(found[i].text == text[: -len(notice[0]) - 1] for i, text, _, _ in rows[6:])
    assert remove_spread_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_licenses_equal_a_plain_search(spark):
    texts = ["Under the MIT License. MIT-license!", "gnu general public licenses", "CC BY cc by", None, "", "Apache\nLicense",
             "permission is hereby granted free of charge to any happy person obtaining a copy of this software and associated documentation files"]
    rows = {r.doc_id: r for r in scan_licenses(spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert [(rows[i].n_base, rows[i].first_word, rows[i].last_word, rows[i].base_labels) for i in range(7)] == [
        (2, 2, 4, "mit"), (0, None, None, ""), (2, 0, 2, "cc-by"), (0, None, None, ""), (0, None, None, ""), (1, 0, 0, "apache"), (0, None, None, ""),
    ]
    assert rows[6].labels == "mit" and 0.6 <= rows[6].score < 1


def test_every_notice_in_a_row_counts(spark):
    disclaimer = "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE"
    texts = ["All rights reserved. " * n for n in (1, 2, 3, 6)] + ["all rights", disclaimer]
    documents = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)
    spans = license_spans(documents).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in spans} == {0: 1, 1: 2, 2: 3, 3: 6, 5: 1}
    assert {r.doc_id: r.labels for r in scan_licenses(documents).collect()} == {**dict.fromkeys(range(4), "proprietary"), 4: "", 5: "mit"}
    assert scan_licenses(documents.limit(0)).count() == 0


def test_plain_attribution_is_not_non_commercial(spark):
    texts = ["Licensed under CC BY 4.0", "Licensed under CC BY-NC 4.0"]
    rows = scan_licenses(spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: r.labels for r in rows} == {0: "cc-by", 1: "cc-by,cc-by-nc"}


def test_personal_data_keeps_the_patterns_finds(spark):
    # Invented addresses and numbers.
    text = "Write to a.b@mail.example.com, call +1 (555) 555-0101 or see 10.0.0.1 and 999.1.1.1; card 4111 1111 1111 1111"
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for odd in (text, "a@b@c.de", "x@y", "@@a.b@c.d.e@f.g", "a" * 50_000, "1" * 50_000):
        if len(odd) < 1000:
            assert [s[1:] for s in pattern_spans(odd) if s[0] == 0] == [m.span() for m in email.finditer(odd)]
        else:
            assert pattern_spans(odd) == []
    documents = spark.createDataFrame([(i, text.replace("0101", f"01{i:02}"), "s", "x") for i in range(30)] + [(99, None, None, None)], SCHEMA)
    found = {r.doc_id: r for r in find_personal_data(documents, fit_personal_data(documents)).collect()}
    assert [s.kind for s in found[3].base] == ["email", "ip", "card", "phone"] and set(found[3].base) <= set(found[3].spans)
    assert found[99].spans == []


def test_a_fitted_field_finds_unmarked_repeats(spark):
    """A phone number with its plus sign once is found where it stands without; order numbers are not."""
    rng, rows = random.Random(4), []
    for i in range(400):
        # Numbers invented for the test.
        phone, order = (f"{rng.randrange(2 * 10**9, 10**10)}" for _ in range(2))
        text = f"call +1{phone} before noon or ask {phone} later" if i % 2 else f"order {order} was sent and {order} came back"
        rows.append((i, text, "s", "x"))
    documents = spark.createDataFrame(rows, SCHEMA)
    field = fit_personal_data(documents.where("doc_id < 300"))
    found = {r.doc_id: r for r in find_personal_data(documents.where("doc_id >= 300"), field).collect()}
    for i, text, _, _ in rows[300:]:
        added = [text[s.start : s.end] for s in found[i].spans if s not in found[i].base]
        assert added == ([text.split()[-2]] if i % 2 else []), text
    assert find_personal_data(documents.limit(0), field).count() == 0


def test_secrets_are_values_that_the_text_calls_so():
    """All keys and passwords here are made up for the test."""
    def secrets(text):
        return [text[a:b] for kind, a, b in pattern_spans(text) if kind == 4]

    assert secrets('set token = "0f3ac19be27d5586" here') == ["0f3ac19be27d5586"]
    assert secrets("API_KEY: ab12cd34ef; password=hunter2hunter") == ["ab12cd34ef", "hunter2hunter"]
    assert secrets("the token = 1234567890, a secret: conversation, my password is old, token 0f3ac19be27d5586") == []
    assert secrets("password = a.b1@mail.example.com") == []
    assert secrets("token" * 20_000) == secrets("token=" + " " * 50_000) == []


def test_skip_edges_carry_a_label():
    import numpy as np

    field = Field(np.zeros((4096, LABELS)), np.zeros((LABELS, LABELS)), 3 * np.eye(LABELS))
    field.features[1, 4] = 8
    features = np.array([[1] + [0] * 8, [0] * 9, [0] * 9])
    chances = beliefs(field, features, np.zeros((0, 2), int), np.array([[0, 1]]))
    assert chances[1, 4] > 0.7 and abs(chances[2, 4] - 1 / LABELS) < 1e-6


def test_quality_on_held_out_documents(spark):
    rng, rows, labels = random.Random(5), [], []
    for i in range(600):
        grade = i % 3
        words = _words(rng, 40) + (["nasty"] if grade == 0 else [])
        rows.append((i, " ".join(w + ("###" if grade == 1 else "") for w in words), "s", "x"))
        labels.append((i, int(grade != 1), int(grade == 0)))
    documents = spark.createDataFrame(rows + [(900, None, None, None)], SCHEMA)
    known = spark.createDataFrame(labels[:300] + [(301, None, 1)], "doc_id long, quality int, toxic int")
    graded = {r.doc_id: r.kept for r in grade_documents(documents, fit_quality(documents, known)).collect()}
    assert len(graded) == 601
    assert sum(graded[i] == (i % 3 == 2) for i in range(300, 600)) >= 290


def test_pipeline_keeps_columns_of_any_name(spark, sf0001, tmp_path):
    """Names that the stages use themselves pass through all of them."""
    names = ["quality_score", "kept", "spread", "found_id", "first", "last", "whole", "mix_size", "size", "row", "document", "node"]
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    documents.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names}).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    rows = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, rows = rows, stage(spark, rows, str(tmp_path))
        assert rows.columns == before.columns, name
        assert rows.count() > 0 and rows.where(F.col("spread") != F.concat(F.lit("spread"), "doc_id")).isEmpty(), name
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert kept and kept <= {r.doc_id for r in documents.select("doc_id").collect()}
