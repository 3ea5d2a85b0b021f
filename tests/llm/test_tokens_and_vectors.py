"""Token files and packing by round trip, vector operators against brute force."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from shiftcast.llm import impact_search, vector_graph
from shiftcast.llm.impact_search import quantised, search_top
from shiftcast.llm.packing import best_fit, pack_documents
from shiftcast.llm.simple8b import decode, encode
from shiftcast.llm.token_files import read_token_files, write_token_files
from shiftcast.llm.tokens import tokenizer_file, word_ids
from shiftcast.llm.vector_graph import assign_shards, audit_recall, link_vectors

TEXTS = ["The cat, the hat.", None, "", "Élan vital***\n42 ünits  it's", "<|endoftext|>x \x1c y", "word " * 3000, "The cat, the hat."]


@pytest.mark.parametrize("top", [1, 2, 60, 50_000, 2**40, 2**64 - 1])
def test_simple8b_round_trip(top):
    rng = np.random.default_rng(1)
    for size in (0, 1, 119, 120, 121, 3000):
        values = rng.integers(0, top, size, np.uint64)
        values[rng.random(size) < 0.3] = 0
        words, offsets = encode(values)
        assert (decode(words, offsets, size) == values).all()


def test_word_memory_equals_whole_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for text in [t or "" for t in TEXTS] + ["é a ́b", "Σας ΣΑΣ", "İstanbul", "a.,b ,. .,", "日本 x\r\ny"]:
        ids = np.frombuffer(word_ids(tokenizer_file()).text_ids(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_and_packing_round_trip(spark, tmp_path):
    documents = spark.createDataFrame([(9 - i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    tokenizer = Tokenizer.from_file(tokenizer_file())
    plain = {9 - i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    write_token_files(documents, str(tmp_path / "files"), tokenizer_file(), end_id=2)
    rows, start = read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect(), 0
    for row in rows:
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, plain[row.doc_id] + [2])
        start += len(row.ids) // 4
    assert len(rows) == len(TEXTS)
    pieces = pack_documents(documents, tokenizer_file(), capacity=64).orderBy("doc_id", "piece").collect()
    joined = {i: b"".join(p.ids for p in pieces if p.doc_id == i) for i in plain}
    assert {i: np.frombuffer(ids, "<u4").tolist() for i, ids in joined.items()} == {i: ids + [0] for i, ids in plain.items()}
    sequences: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert max(sequences.values()) <= 64
    assert pack_documents(documents.limit(0), tokenizer_file()).count() == 0


def test_packing_shuffles_ids_once_and_stores_none(spark):
    """Token ids outweigh all else, so they move once; a document copied many times is packed whole."""
    from shiftcast.session import checkpoint_root

    rows = [(i, "some words " * (i % 7)) for i in range(300)] + [(7, "a copy")] * 200
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    files = set(Path(checkpoint_root(spark)).rglob("*.parquet"))
    packed = pack_documents(documents, tokenizer_file(), capacity=16)
    assert packed._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    found = packed.collect()
    assert set(Path(checkpoint_root(spark)).rglob("*.parquet")) == files
    assert Counter(r["doc_id"] for r in found if r["piece"] == 0) == Counter(doc_id for doc_id, _ in rows)
    ends = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0) and len(r["ids"]) == 4 * r["length"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 16


def test_best_fit_takes_the_tightest_bin():
    rng = np.random.default_rng(2)
    for _ in range(20):
        lengths, rooms = rng.integers(1, 101, 80).tolist(), []
        for length in sorted(lengths, reverse=True):
            room = min([r for r in rooms if r >= length], default=None)
            if room is not None:
                rooms.remove(room)
            rooms.append((100 if room is None else room) - length)
        assert max(best_fit(lengths, 100)[0]) + 1 == len(rooms)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 16))
    near = base[rng.integers(0, 20, 150)] + rng.normal(size=(150, 16)) * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate([*base, *near])]
    rows += [(300, rows[0][1]), (301, None), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [None] * 16)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), {i: np.array(v) for i, v in rows[:301]}


def test_search_and_links_equal_brute_force(vectors):
    table, usable = vectors
    whole = {i: np.floor(256 * v) for i, v in {**usable, 302: np.zeros(16)}.items()}
    parts = quantised(table)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in search_top(parts, parts.where("vec_id % 50 = 0")).collect()}
    for query in range(0, 301, 50):
        best = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:5]
        assert [found[query, rank] for rank in range(1, 6)] == [(i, -score) for score, i in best]

    ids, units = list(usable), np.array([v / np.linalg.norm(v) for v in usable.values()])
    linked = (units @ units.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    rows = {r.vec_id: r for r in link_vectors(table).collect()}
    assert len(rows) == 305 and [rows[i].n_links for i in ids] == linked.sum(axis=1).tolist()
    roots = np.array(ids)
    for _ in ids:
        roots = np.minimum(roots, np.where(linked, roots, 1 << 40).min(axis=1))
    assert [rows[i].component_id for i in ids] == roots.tolist()
    assert all(rows[i].n_links == 0 and rows[i].kept for i in (301, 302, 303, 304))


def test_search_never_gathers_the_queries_for_a_broadcast(vectors, monkeypatch):
    monkeypatch.setattr(impact_search, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(impact_search, "SHARE_QUERIES", 3)
    parts = quantised(vectors[0])
    found = search_top(parts, parts.where("vec_id % 20 = 0"))
    assert "Broadcast" not in found._jdf.queryExecution().toString()
    monkeypatch.undo()
    assert sorted(found.collect()) == sorted(search_top(parts, parts.where("vec_id % 20 = 0")).collect())


def test_many_vectors_stay_in_few_small_shards(vectors, monkeypatch):
    """300 vectors in shards of 1: as many shards as on one level, so each vector is in three of them."""
    monkeypatch.setattr(vector_graph, "SHARD", 1)
    dealt = []
    stored = vector_graph.stored
    monkeypatch.setattr(vector_graph, "stored", lambda frame, name: dealt.append(stored(frame, name)) or dealt[-1])
    plain = vectors[0].where("vec_id < 300").selectExpr("vec_id node", "1L copies", "embedding")
    vector_graph._graph_links(plain, 16, 0.95, 3)
    assert dealt[0].selectExpr("max(size(shards))").first()[0] == 3


def test_close_vectors_share_a_shard_on_two_levels():
    rng = np.random.default_rng(6)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    one = unit(rng.normal(size=(3000, 16)))
    aside = rng.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    two = 0.955 * one + np.sqrt(1 - 0.955**2) * aside
    levels = [unit(rng.normal(size=(24, 16))) for _ in range(2)]
    a, b = (assign_shards(v, levels, 3) for v in (one, two))
    assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean() > 0.99


def test_audit_sees_lost_pairs_beside_a_large_group(spark):
    """200 copies of one direction have all their links, 50 separate pairs have none."""
    rng = np.random.default_rng(7)
    pairs = np.repeat(rng.normal(size=(50, 32)), 2, axis=0) + rng.normal(size=(100, 32)) * 0.01
    group = rng.normal(size=32) + rng.normal(size=(200, 32)) * 0.01
    vectors = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate([*group, *pairs])], "node long, copies long, embedding array<double>")
    counts = spark.createDataFrame([(i, 199 if i < 200 else 0) for i in range(300)], "node long, n_links long")
    assert audit_recall(vectors, counts, 32, 0.95) == pytest.approx(2 / 3)
