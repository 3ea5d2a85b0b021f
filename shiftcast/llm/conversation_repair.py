"""Repair of damaged conversations with the cheapest edits.

A repaired conversation is empty, or pairs of user and assistant turns behind at most one system turn.
Turns can be kept, given another role or deleted, and empty turns inserted. Every edit path is one
integer: its high digits are the cost, and below them each turn has a slot of fixed width that spells
its edits in letters, with zeros behind them. The smallest integer over a graph of four states is then
the cheapest path and, among equals, the one whose letters come first; the letters say what to do.

Conversations are read in order and may be of any length. One that is longer than a piece, or lies
across two tasks, is solved piece by piece for every state it can be entered in; a second graph over
the pieces' few results chooses among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from shiftcast.llm.common import stored
from shiftcast.session import ship_package

#: Turns in one piece of a long conversation.
PIECE = 512
SPACES = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
#: Digits in the order of their letters: delete, insert, keep, change the role. Zero is no letter.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
LETTERS = {digit: letter for letter, digit in DIGITS.items()}
#: A turn's slot: up to two inserted turns and the turn's own letter, three bits each.
SLOT = 9
#: What may follow: at the start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
CUT_SHORT = 3
#: Inserted turns that complete a conversation which ends in a state.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}


def _wanted(state: int) -> str:
    """Initial of the role that an inserted or changed turn takes."""
    return "a" if state == USER else "u"


def _digits(letters: str) -> int:
    return sum(DIGITS[letter] << (6 - 3 * at) for at, letter in enumerate(letters))


def _moves(initial: str, fault: str) -> list[tuple[int, int, int, int]]:
    """``from, to, cost, slot`` of the best edits of one turn between any two states."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for start in FOLLOWS:
        state, letters, extra = start, "", CUT_SHORT if fault == "truncated" else 0
        for _ in range(3):
            ends = {"D": state}
            if fault not in ("blank", "duplicate"):
                ends |= {"R": FOLLOWS[state][_wanted(state)]}
                ends |= {"K": FOLLOWS[state][initial]} if initial in FOLLOWS[state] else {}
            for letter, end in ends.items():
                cost = COSTS["I"] * len(letters) + COSTS[letter] + (extra if letter != "D" else 0)
                path = (cost, _digits(letters + letter))
                best[start, end] = min(best.get((start, end), path), path)
            state, letters = FOLLOWS[state][_wanted(state)], letters + "I"
    return [(*ends, *path) for ends, path in best.items()]


MOVES = {(initial, fault): _moves(initial, fault) for initial in ("s", "u", "a", "") for fault in ("", "blank", "duplicate", "truncated")}


def cheapest_paths(turns: list[tuple[str, str]], entry: int) -> dict[int, int]:
    """The smallest path from state ``entry`` through ``turns`` (initial, fault) to each state."""
    width, paths = SLOT * len(turns), {entry: 0}
    for at, (initial, fault) in enumerate(turns, 1):
        reached: dict[int, int] = {}
        for start, end, cost, slot in MOVES[initial if initial in ("s", "u", "a") else "", fault]:
            if start in paths:
                path = paths[start] + (cost << width) + (slot << (width - SLOT * at))
                if end not in reached or path < reached[end]:
                    reached[end] = path
        paths = reached
    return paths


def _finished(path: int, state: int, width: int) -> int:
    """``path`` with the turns that complete the conversation in one more slot."""
    cost = COSTS["I"] * len(ENDINGS[state])
    return (path << SLOT) + (cost << (width + SLOT)) + _digits(ENDINGS[state])


def _edited(turns: list[dict], state: int, path: int, width: int) -> tuple[int, str, list[dict]]:
    """Cost, letters and resulting turns of a path that was entered in ``state``."""
    audit, kept, at = [], [], 0
    for shift in range(width - 3, -1, -3):
        letter = LETTERS.get((path >> shift) & 7)
        turn = turns[at] if at < len(turns) else None
        if letter:
            audit.append(letter)
            at += letter != "I"
        if letter in ("I", "R"):
            role = _wanted(state)
            kept.append({"role": ROLES[role], "text": "" if letter == "I" else turn["text"]})
            state = FOLLOWS[state][role]
        elif letter == "K":
            kept.append({"role": turn["role"], "text": turn["text"]})
            state = FOLLOWS[state][turn["role"][:1]]
    return path >> width, "".join(audit), kept


def _kinds(turns: list[dict]) -> list[tuple[str, str]]:
    return [((turn["role"] or "")[:1], turn["fault"]) for turn in turns]


_TURN = pa.struct([("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])
_PATH = pa.struct([("entry", pa.int64()), ("exit", pa.int64()), ("cost", pa.int64()), ("rank", pa.int64())])
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "n_turns", "cost")


def _illegal(before: str | None, after: str | None) -> bool:
    return (before or "")[:1] + (after or "")[:1] not in ("su", "ua", "au")


def _piece(turns: list[dict], whole: bool) -> dict:
    """A row about neighbouring turns of a conversation: edited where they are all of it."""
    faults, numbers = [turn["fault"] for turn in turns], [turn["turn"] for turn in turns if turn["turn"] is not None]
    row = {
        "whole": whole, "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None),
        "first_role": turns[0]["role"], "last_role": turns[-1]["role"], "n_turns": len(set(numbers)),
        "illegal": sum(_illegal(a["role"], b["role"]) for a, b in zip(turns, turns[1:])),
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
    }
    kinds, width = _kinds(turns), SLOT * len(turns)
    if whole:
        best = min(_finished(path, state, width) for state, path in cheapest_paths(kinds, START).items())
        row["cost"], row["audit"], kept = _edited(turns, START, best, width + SLOT)
        return row | {"turns": [turn | {"fault": ""} for turn in kept], "paths": []}
    paths = {(entry, end): path for entry in FOLLOWS for end, path in cheapest_paths(kinds, entry).items()}
    letters = (1 << width) - 1
    ranks = {value: rank for rank, value in enumerate(sorted({path & letters for path in paths.values()}))}
    row["paths"] = [{"entry": a, "exit": b, "cost": p >> width, "rank": ranks[p & letters]} for (a, b), p in paths.items()]
    return row | {"cost": 0, "audit": "", "turns": [{k: turn[k] for k in ("role", "text", "fault")} for turn in turns]}


def _pieces(schema: pa.Schema, piece_turns: int):
    """Solves ordered turns, conversation by conversation, in one task."""

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, turns, before = TaskContext.get().partitionId(), [], [], None
        # The first conversation may have begun in the task before, the last may go on in the next.
        number, opened = 0, True

        def close(whole: bool) -> None:
            nonlocal number
            rows.append({"conv_id": before["conv_id"], "part": part, "number": number} | _piece(turns, whole))
            number += 1
            turns.clear()

        for batch in batches:
            for row in batch.to_pylist():
                if before and row["conv_id"] != before["conv_id"]:
                    close(not opened)
                    opened = False
                elif before and row["fault"] != "blank" and all(row[k] == before[k] for k in ("turn", "role", "text")):
                    row["fault"] = "duplicate"
                if len(turns) == piece_turns:
                    close(False)
                    opened = True
                turns.append(row)
                before = row
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows.clear()
        if turns:
            close(False)
            yield pa.RecordBatch.from_pylist(rows, schema)

    return solved


def _chosen(pieces: pa.Table) -> pa.Table:
    """The states in which one long conversation enters and leaves each of its pieces.

    From the last piece back, what follows a state counts by its cost and its rank among the letters
    that may follow, so the numbers stay small however long the conversation is.
    """
    rows = sorted(pieces.to_pylist(), key=lambda row: (row["part"], row["number"]))
    endings = sorted(set(ENDINGS.values()))
    after = {state: (COSTS["I"] * len(ending), endings.index(ending)) for state, ending in ENDINGS.items()}
    choices = []
    for row in reversed(rows):
        best: dict[int, tuple[int, int]] = {}
        for path in row["paths"]:
            cost, rank = after[path["exit"]]
            value = ((path["cost"] + cost) << 16) + (path["rank"] << 8) + rank
            best[path["entry"]] = min(best.get(path["entry"], (value, path["exit"])), (value, path["exit"]))
        ranks = {letters: rank for rank, letters in enumerate(sorted({value & 0xFFFF for value, _ in best.values()}))}
        after = {entry: (value >> 16, ranks[value & 0xFFFF]) for entry, (value, _) in best.items()}
        choices.append({entry: end for entry, (_, end) in best.items()})
    state, before, turn, found = START, None, None, []
    for at, (row, choice) in enumerate(zip(rows, reversed(choices))):
        found.append({
            "part": row["part"], "number": row["number"], "piece": at, "entry": state, "exit": choice[state],
            "last": at == len(rows) - 1, "illegal_join": int(at > 0 and _illegal(before, row["first_role"])),
            "same_turn": int(turn is not None and turn == row["first_turn"]),
        })
        state, before = choice[state], row["last_role"]
        turn = turn if row["last_turn"] is None else row["last_turn"]
    return pa.Table.from_pylist(found, _CHOICE)


_CHOICE = pa.schema([
    *[(name, pa.int64()) for name in ("part", "number", "piece", "entry", "exit")], ("last", pa.bool_()),
    ("illegal_join", pa.int64()), ("same_turn", pa.int64()),
])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit the turns of each piece along the path between its chosen states."""
    for batch in batches:
        edited = []
        for row in batch.to_pylist():
            turns, width = row["turns"], SLOT * len(row["turns"])
            path = cheapest_paths(_kinds(turns), row["entry"])[row["exit"]]
            if row["last"]:
                path, width = _finished(path, row["exit"], width), width + SLOT
            cost, audit, kept = _edited(turns, row["entry"], path, width)
            edited.append({"part": row["part"], "number": row["number"], "cost": cost, "audit": audit, "turns": kept})
        yield pa.RecordBatch.from_pylist(edited, _EDITED)


_KEPT = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_EDITED = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("turns", _KEPT)])


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE) -> DataFrame:
    """Repair every conversation of ``turns`` (``conv_id, turn, role, text``) with the cheapest edits.

    A turn's first fault counts: ``blank`` (no text but white space, or null), ``duplicate`` (an earlier
    turn has the same role and text), ``truncated`` (no stop, question or exclamation mark at its end).
    Blank and duplicate turns have to go; keeping a truncated one costs 3 more. Deleting a turn costs 4,
    another role or an inserted empty turn 3. Roles count by their initial.

    Returns the repaired conversations in pieces, nearly always one, of at most ``piece_turns`` turns: ``conv_id, piece, whole``, the
    faults counted (``illegal``: neighbours whose roles don't follow each other), ``first_turn,
    last_turn, n_turns`` (distinct numbers), ``cost``, ``audit`` (initials of keep, rerole, delete and
    insert, in order) and ``turns``. Turns go by number, null first, equal numbers by role and text. Rows
    without a ``conv_id`` are one conversation. An empty table gives no rows. Other columns are ignored.
    """
    ship_package(turns.sparkSession)
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    said = F.md5(F.concat_ws("\0", F.col("conv_id").cast("string"), F.coalesce("role", F.lit("\1")), "text"))
    place = F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63)))
    read = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", place.alias("place"), said.alias("said"))
    # Where a role and text were said first, for those said more than once.
    repeated = read.groupBy("said").agg(F.min("place").alias("first"), F.max("place").alias("final"))
    repeated = stored(repeated.where("first < final").drop("final"), "repeated-turns")
    fault = (
        F.when(text == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    )
    faulty = read.join(repeated, "said", "left").select("conv_id", "turn", "role", "text", fault.alias("fault"))
    # Ranges go by the start of the text only, which keeps their bounds small and the order the same.
    order = [F.col(name).asc_nulls_first() for name in ("conv_id", "turn", "role")]
    dealt = faulty.repartitionByRange(*order, F.left("text", F.lit(64)).asc_nulls_first())
    dealt = dealt.sortWithinPartitions(*order, F.col("text").asc_nulls_first())
    conv_id = turns.schema["conv_id"].dataType
    schema = pa.schema([
        ("conv_id", to_arrow_type(conv_id)), ("part", pa.int64()), ("number", pa.int64()), ("whole", pa.bool_()),
        *[(name, pa.int64()) for name in ("first_turn", "last_turn")], ("first_role", pa.string()), ("last_role", pa.string()),
        *[(name, pa.int64()) for name in _COUNTS], ("audit", pa.string()), ("turns", pa.list_(_TURN)), ("paths", pa.list_(_PATH)),
    ])
    pieces = stored(dealt.mapInArrow(_pieces(schema, piece_turns), from_arrow_schema(schema)), "conversation-pieces")

    columns = ["conv_id", "piece", "whole", "first_turn", "last_turn", *_COUNTS, "audit", "turns"]
    bare = F.transform("turns", lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
    done = pieces.where("whole").withColumns({"piece": F.lit(0).cast("long"), "turns": bare}).select(columns)
    long = pieces.where("not whole")
    ends = long.select("conv_id", "part", "number", "first_role", "last_role", "first_turn", "last_turn", "paths")
    choices = stored(ends.groupBy("conv_id").applyInArrow(_chosen, from_arrow_schema(_CHOICE)), "piece-choices")
    entered = long.select("part", "number", "turns").join(choices, ["part", "number"])
    edited = entered.select("part", "number", "turns", "entry", "exit", "last").mapInArrow(_apply, from_arrow_schema(_EDITED))
    counted = long.drop("cost", "audit", "turns").join(choices, ["part", "number"]).join(edited, ["part", "number"])
    counted = counted.withColumns({
        "illegal": F.col("illegal") + F.col("illegal_join"), "n_turns": F.col("n_turns") - F.col("same_turn"),
    })
    return done.unionByName(counted.select(columns))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its pieces in order; only one piece's text is held at a time."""
    row, digest, lines, schema = None, None, 0, None
    for batch in batches:
        schema, done = pa.schema([f for f in batch.schema if f.name not in ("piece", "text", "n_lines")] + [("repaired_sha256", pa.string())]), []
        for piece in batch.to_pylist():
            if piece["piece"] == 0:
                if row:
                    done.append(row | {"audit": "".join(row["audit"]), "repaired_sha256": digest.hexdigest()})
                row, digest, lines = piece | {"audit": []} | dict.fromkeys(_COUNTS, 0), sha256(), 0
            for name in _COUNTS:
                row[name] += piece[name]
            row["audit"].append(piece["audit"])
            firsts, lasts = ([n for n in (row[k], piece[k]) if n is not None] for k in ("first_turn", "last_turn"))
            row["first_turn"], row["last_turn"] = min(firsts, default=None), max(lasts, default=None)
            if piece["n_lines"]:
                digest.update((("\n" if lines else "") + piece["text"]).encode())
                lines += piece["n_lines"]
        yield pa.RecordBatch.from_pylist(done, schema)
    if row:
        yield pa.RecordBatch.from_pylist([row | {"audit": "".join(row["audit"]), "repaired_sha256": digest.hexdigest()}], schema)


def repair_summary(pieces: DataFrame) -> DataFrame:
    """One row per repaired conversation: ``conv_id``, its ``gaps`` in the turn numbers, the faults, the
    cost and letters of its edits, and the SHA-256 of its lines ``role:text``.

    A checksum runs over a whole conversation in order, so the pieces of a long one pass through one
    task, one after the other.
    """
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    counts = ["conv_id", "first_turn", "last_turn", *_COUNTS, "audit"]
    written = pieces.select(*counts, "whole", "piece", F.array_join(lines, "\n").alias("text"), F.size("turns").cast("long").alias("n_lines"))
    whole = written.where("whole").select(*counts, F.sha2("text", 256).alias("repaired_sha256"))
    parts = written.where("not whole").drop("whole").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    summed = parts.mapInArrow(_summed, whole.schema)
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("n_turns"), F.lit(0))
    return whole.unionByName(summed).select(
        "conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )
