"""Rearranged texts, web archives and repaired conversations, against plain versions of each."""

from __future__ import annotations

import gzip
import random
import re
from functools import cache
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shiftcast.llm.conversation_repair import repair_conversations, repair_summary
from shiftcast.llm.fill_middle import BoundarySet, rearrange_middles, restored_text
from shiftcast.llm.web_archive import capture_histories, merge_runs, read_archive, url_key, write_archive

UNITS = re.compile(r"[A-Za-z]+|[^A-Za-z]")


@pytest.mark.parametrize("letters", ["ab ", "é日ab", "a", "日", "ab1 é\n😀@[`{", "a" * 300 + " "])
def test_boundaries_equal_a_list_of_units(letters):
    rng = random.Random(1)
    for size in (0, 1, 5, 65_535, 65_536, 65_537, 140_000):
        text = "".join(rng.choices(letters, k=size))
        found, ends = BoundarySet(text), [0] + [m.end() for m in UNITS.finditer(text)]
        assert len(found) == len(ends) - 1
        assert all(found.end_of(k) == ends[k] for k in {0, len(found), *rng.choices(range(len(ends)), k=50)})


def test_rearranged_texts_come_back(spark):
    texts = ["one two, three!" * 9, "", None, "has <S> inside", "ünits <P", "S> é\r\n", "x" * 70_000 + " y"]
    rows = [(i, texts[i % len(texts)], "plain") for i in range(210)] + [(None, "no id", "x"), (7, "one two", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string")
    done = rearrange_middles(documents).withColumn("back", restored_text()).collect()
    assert len(done) == len(rows) and {r.form for r in done} == {"plain", "psm", "spm"}
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.back) for r in done) == sorted((-1 if i is None else i, t or "") for i, t, _ in rows)
    for row in (r for r in done if r.doc_id is not None and r.doc_id % 7 == 0 and r.back != "one two"):
        units = UNITS.findall(row.back)
        draws = [int(sha256(f"1:{row.doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
        low, high = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        if draws[2] % 100 >= 90:
            want = row.back
        elif draws[3] % 100 < 20:
            want = f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            want = f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (row.n, row.output) == (len(units), want)
    assert rearrange_middles(documents.limit(0)).count() == 0


def test_runs_merge_in_order():
    rng = random.Random(2)
    for size in (0, 1, 2, 3, 7, 40):
        runs = [sorted((rng.randrange(50), run, i) for i in range(rng.randrange(9))) for run in range(size)]
        assert list(merge_runs([iter(run) for run in runs])) == sorted(item for run in runs for item in run)


def test_archive_round_trip(spark, tmp_path):
    page = "<p>ü same page</p>\r\n\r\nWARC/1.1\r\n\r\n" * 4
    rows = [(5, "https://www.b.example.org/x", page), (3, "http://b.example.org:80/x#top", page), (9, None, page), (4, "http://a.example.org", "short"),
            (6, "http://a.example.org\r\n/y", "short"), (7, "no address", None), (8, "http://a.example.org/z", page + "\r\n"), (None, "x://y", page),
            (5, "https://www.b.example.org/x", page), (10, "", "é\n" * 200_000)]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, digest string")
    write_archive(pages, str(tmp_path / "files"), F.to_timestamp(F.lit("2024-03-01 10:00:00")))
    plain = b"".join(gzip.open(file).read() for file in (tmp_path / "files").glob("*.gz"))
    assert plain.startswith(b"WARC/1.1\r\nWARC-Type: ") and plain.endswith(b"\r\n\r\n")
    found = capture_histories(read_archive(spark, str(tmp_path / "files"))).collect()
    want = [(i, len((h or "").encode()), sha256((h or "").encode()).hexdigest(), 3 if h == page and i not in (3, None) else None) for i, _, h in rows]
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in found), key=key) == sorted(want, key=key)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)
    assert [r.url_key for r in found] == sorted(url_key(u and u.replace("\r\n", "%0D%0A")) for _, u, _ in rows)
    assert url_key("https://www.b.example.org/x") == url_key("http://b.example.org/x#top") == "org,example,b)/x"
    write_archive(pages.limit(0), str(tmp_path / "empty"))
    assert capture_histories(read_archive(spark, str(tmp_path / "empty"))).count() == 0


def _plain_repair(turns):
    """Cost and letters of the cheapest edits, by trying all of them."""
    seen, faults = set(), []
    for role, text in turns:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    step = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @cache
    def best(at, state, inserts):
        options = [(0, "")] if at == len(turns) and state in ("", "a") else []
        if inserts < 2:
            cost, letters = best(at, step[state]["a" if state == "u" else "u"], inserts + 1)
            options.append((cost + 3, "I" + letters))
        if at < len(turns):
            ends = [("D", state, 4)]
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                ends += [("R", step[state][r], 3 + more) for r in "ua" if r in step[state]]
                initial = (turns[at][0] or "")[:1]
                ends += [("K", step[state][initial], more)] if initial and initial in step[state] else []
            for letter, end, price in ends:
                cost, letters = best(at + 1, end, 0)
                options.append((cost + price, letter + letters))
        return min(options, default=(10**9, ""))

    return best(0, "", 0), faults


def test_repairs_equal_trying_all_edits(spark):
    """Made-up turns, damaged on purpose, in conversations that are also cut into small pieces."""
    rng, rows, turns = random.Random(4), [], {}
    for conv in range(300):
        size = 90 if conv % 100 == 0 else rng.randrange(1, 9)
        turns[conv] = []
        for turn in range(size):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            text = rng.choice([f"Line {turn}.", f"Line {turn}!\n", "Yes.", "cut off", " \n", "", None, f"What {turn}?"])
            rows.append((conv, turn + (turn > 3), role, text, "x"))
            turns[conv].append((role, text))
    # Repeated rows of one turn, and rows without a number or a conversation.
    rows += [(400, 1, "user", "Same.", "x")] * 3 + [(401, None, "assistant", "Late.", "x"), (401, None, "assistant", "Again.", "x"), (None, 1, "user", "Hm.", "x")]
    turns |= {400: [("user", "Same.")] * 3, 401: [("assistant", "Again."), ("assistant", "Late.")], None: [("user", "Hm.")]}
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    for piece_turns in (512, 4):
        pieces = repair_conversations(table, piece_turns)
        found = {r.conv_id: r for r in repair_summary(pieces).collect()}
        assert set(found) == set(turns)
        for conv, lines in turns.items():
            (cost, audit), faults = _plain_repair(lines)
            row, initials = found[conv], [(role or "")[:1] for role, _ in lines]
            assert (row.cost, row.audit) == (cost, audit), (conv, lines)
            assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            assert row.gaps == (1 if conv is not None and conv < 300 and len(lines) > 4 else 0)
        repaired: dict = {}
        for piece in sorted(pieces.collect(), key=lambda r: r.piece):
            repaired.setdefault(piece.conv_id, []).extend(piece.turns)
        for conv, kept in repaired.items():
            assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in kept))
            assert found[conv].repaired_sha256 == sha256("\n".join(f"{t.role}:{t.text}" for t in kept).encode()).hexdigest()
    assert repair_summary(repair_conversations(table.limit(0))).count() == 0
