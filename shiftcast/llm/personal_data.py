"""Find personal data and secrets: exact patterns, and a skip-chain conditional random field beside them.

The field labels every token that holds a digit or an at sign; tokens of letters alone are never
personal data here. Tokens side by side form chains. Tokens further apart that repeat, or end in
the same digits, are joined by skip edges, so that a number clearly marked once is recognised
where it stands unmarked. Loopy message passing settles the labels of a whole document together.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftcast.llm.common import read_table
from shiftcast.session import ship_package

#: ``secret`` is a password, key or token that the text itself calls so.
KINDS = ("email", "ip", "card", "phone", "secret")
#: Labels of the field: 0 for none, then the kinds.
LABELS = len(KINDS) + 1
BUCKETS = 1 << 12
#: The field is fitted on at most this many documents with a digit or an at sign.
TRAINING_DOCUMENTS = 4_000
#: A token is reported beside the patterns' finds where its label is at least this likely.
SURE = 0.9

Span = tuple[int, int, int]  # kind, start, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A name of a secret, a sign that it is given, and a value of 8 or more characters.
_SECRET = re.compile(
    r"""(?i)(?:token|secret|password|passwd|api[_-]?key|access[_-]?key|private[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?([^\s"',;<>()]{8,})"""
)
_EVIDENCE = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"\S+")
_EDGES = " .,;:!?\"'<>[]{}"


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Found from each at sign outwards, which takes linear time on text without spaces."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield 0, start, done
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of every kind that pass its check, by kind and start."""
    spans = list(_emails(text))
    if _EVIDENCE.search(text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        spans += [(2, *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
        taken = list(spans)
        # Letters and digits together tell a secret from a word or a plain number.
        spans += [
            (4, *m.span(1)) for m in _SECRET.finditer(text)
            if re.search("[0-9]", m[1]) and re.search("[A-Za-z]", m[1])
            and not any(a < m.end(1) and m.start(1) < b for _, a, b in taken)
        ]
    return spans


def _shape(token: str) -> str:
    """The token with digits as 9 and letters as a; long runs shortened."""
    shape = re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", token[:60]))
    return re.sub(r"a+", "a", re.sub(r"9{20,}", "9" * 20, shape))


@dataclass
class Tokens:
    """Tokens with a digit or an at sign: places, feature buckets, and edges between them."""

    places: list[tuple[int, int]]
    features: list[list[int]]
    chain: list[tuple[int, int]]
    skip: list[tuple[int, int]]


def evidence_tokens(text: str) -> Tokens:
    found = Tokens([], [], [], [])
    if not _EVIDENCE.search(text):
        return found
    words, last_seen = [], {}
    previous_end = -2
    for match in _TOKEN.finditer(text):
        word = match[0]
        if not _EVIDENCE.search(word):
            continue
        core = word.strip(_EDGES) or word
        start = match.start() + word.find(core)
        number = len(words)
        if match.start() == previous_end + 1:
            found.chain.append((number - 1, number))
        previous_end = match.end()
        digits = _digits(core)
        key = digits[-7:] if len(digits) >= 7 and "@" not in core else core.lower()
        if key in last_seen and found.chain[-1:] != [(last_seen[key], number)]:
            found.skip.append((last_seen[key], number))
        last_seen[key] = number
        words.append(core)
        found.places.append((start, start + len(core)))
    shapes = [_shape(w) for w in words]
    beside: dict[tuple[int, int], str] = {(b, 0): shapes[a] for a, b in found.chain} | {(a, 1): shapes[b] for a, b in found.chain}
    for i, (word, shape) in enumerate(zip(words, shapes)):
        digits = _digits(word)
        parts = word.split(".")
        names = [
            "bias", f"shape {shape}", f"digits {min(20, len(digits))}", f"at {'@' in word}", f"letters {'a' in shape}",
            f"luhn {16 <= len(digits) <= 19 and passes_luhn(digits)} {min(20, len(digits)) // 4}",
            f"octets {len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts)}",
            f"before {beside.get((i, 0))}", f"after {beside.get((i, 1))}",
        ]
        found.features.append([zlib.crc32(name.encode()) % BUCKETS for name in names])
    return found


def token_labels(tokens: Tokens, spans: list[Span]) -> list[int]:
    """The kind of a span that each token overlaps, as a label; what repeats such a token has its kind too."""
    labels = [next((kind + 1 for kind, a, b in spans if a < end and start < b), 0) for start, end in tokens.places]
    for one, two in tokens.skip:
        labels[two] = labels[two] or labels[one]
    for one, two in reversed(tokens.skip):
        labels[one] = labels[one] or labels[two]
    return labels


@dataclass
class Field:
    """Weights of features (bucket, label), of chain edges (left, right) and of skip edges."""

    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def fit_field(features: np.ndarray, labels: np.ndarray, chain: np.ndarray, skip: np.ndarray, passes: int = 200) -> Field:
    """Pseudo-likelihood: each token's label given its features and its neighbours' labels."""
    field = Field(np.zeros((BUCKETS, LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS)))
    if not len(labels):
        return field
    seen = [np.full(w.shape, 1e-6) for w in (field.features, field.chain, field.skip)]
    truth = np.eye(LABELS)[labels]
    for _ in range(passes):
        score = field.features[features].sum(axis=1)
        np.add.at(score, chain[:, 1], field.chain[labels[chain[:, 0]]])
        np.add.at(score, chain[:, 0], field.chain[:, labels[chain[:, 1]]].T)
        for one, two in ((0, 1), (1, 0)):
            np.add.at(score, skip[:, one], field.skip[labels[skip[:, two]]])
        score = np.exp(score - score.max(axis=1, keepdims=True))
        wrong = score / score.sum(axis=1, keepdims=True) - truth
        steps = [1e-4 * w * len(labels) for w in (field.features, field.chain, field.skip)]
        for column in features.T:
            np.add.at(steps[0], column, wrong)
        np.add.at(steps[1], labels[chain[:, 0]], wrong[chain[:, 1]])
        np.add.at(steps[1].T, labels[chain[:, 1]], wrong[chain[:, 0]])
        for one, two in ((0, 1), (1, 0)):
            np.add.at(steps[2], labels[skip[:, two]], wrong[skip[:, one]])
        steps[2] = steps[2] + steps[2].T
        for weights, step, sums in zip((field.features, field.chain, field.skip), steps, seen):
            sums += step**2
            weights -= 0.3 * step / np.sqrt(sums)
    return field


def beliefs(field: Field, features: np.ndarray, chain: np.ndarray, skip: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Label probabilities by damped loopy sum-product over all tokens at once."""
    own = field.features[features].sum(axis=1) if len(features) else np.zeros((0, LABELS))
    source = np.concatenate([chain[:, 0], chain[:, 1], skip[:, 0], skip[:, 1]])
    target = np.concatenate([chain[:, 1], chain[:, 0], skip[:, 1], skip[:, 0]])
    # The message sent the other way along the same edge.
    c, s = len(chain), len(skip)
    back = np.concatenate([np.arange(c) + c, np.arange(c), np.arange(s) + 2 * c + s, np.arange(s) + 2 * c])
    bonds = [field.chain, field.chain.T, field.skip, field.skip]
    ends = np.cumsum([0, c, c, s, s])
    messages = np.zeros((len(source), LABELS))

    def gathered() -> np.ndarray:
        total = own.copy()
        np.add.at(total, target, messages)
        return total

    for _ in range(rounds if len(source) else 0):
        sent = gathered()[source] - messages[back]
        fresh = np.concatenate([np.logaddexp.reduce(sent[a:b, :, None] + w, axis=1) for w, a, b in zip(bonds, ends, ends[1:])])
        messages = 0.5 * messages + 0.5 * (fresh - np.logaddexp.reduce(fresh, axis=1, keepdims=True))
    total = np.exp(gathered() - np.logaddexp.reduce(gathered(), axis=1, keepdims=True))
    return total


def _joined(tokens: list[Tokens]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, chain and skip edges of many documents as one graph."""
    starts = np.cumsum([0] + [len(t.places) for t in tokens])
    features = np.array([f for t in tokens for f in t.features], int).reshape(-1, 9)
    chain, skip = (
        np.array([(a + at, b + at) for t, at in zip(tokens, starts) for a, b in getattr(t, name)], int).reshape(-1, 2)
        for name in ("chain", "skip")
    )
    return features, chain, skip


def field_spans(tokens: Tokens, chances: np.ndarray, known: list[Span]) -> list[Span]:
    """Spans of surely labelled tokens, side by side ones joined, where the patterns found nothing."""
    labels = np.where(chances.max(axis=1) >= SURE, chances.argmax(axis=1), 0) if len(chances) else []
    beside, spans = {b for _, b in tokens.chain}, []
    for i, (label, (start, end)) in enumerate(zip(labels, tokens.places)):
        if label and i in beside and labels[i - 1] == label:
            spans[-1] = (spans[-1][0], spans[-1][1], end)
        elif label:
            spans.append((int(label) - 1, start, end))
    return [s for s in spans if not any(a < s[2] and s[1] < b for _, a, b in known)]


def fit_personal_data(documents: DataFrame, at_most: int = TRAINING_DOCUMENTS) -> Field:
    """Fit the field to the patterns' finds and their unmarked repeats, in at most ``at_most`` documents
    taken by a hash."""
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    sample = texts.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                tokens = evidence_tokens(text)
                rows.append((tokens.features, token_labels(tokens, pattern_spans(text)), tokens.chain, tokens.skip))
            pairs = pa.list_(pa.list_(pa.int32()))
            kinds = (pairs, pa.list_(pa.int32()), pairs, pairs)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["features", "labels", "chain", "skip"]
            )

    fields = "features array<array<int>>, labels array<int>, chain array<array<int>>, skip array<array<int>>"
    rows = sorted(map(tuple, texts.join(sample, "doc_id").select("text").mapInArrow(evidence, fields).toLocalIterator()))
    tokens = [Tokens([(0, 0)] * len(labels), features, chain, skip) for features, labels, chain, skip in rows]
    features, chain, skip = _joined(tokens)
    return fit_field(features, np.array([x for row in rows for x in row[1]], int), chain, skip)


def find_personal_data(documents: DataFrame, field: Field) -> DataFrame:
    """``doc_id, base, spans`` for every row: the patterns' finds, and those with the field's added.

    Both are arrays of ``(kind, start, end)`` by kind as in ``KINDS`` and then start, in code points,
    end exclusive. A null text counts as empty, and an empty table gives an empty one.
    """
    ship_package(documents.sparkSession)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            base, tokens = [pattern_spans(t) for t in texts], [evidence_tokens(t) for t in texts]
            chances = beliefs(field, *_joined(tokens))
            every, at = [], 0
            for known, own in zip(base, tokens):
                upto = at + len(own.places)
                every.append(sorted(known + field_spans(own, chances[at:upto], known)))
                at = upto
            named = [[[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans] for spans in column] for column in (base, every)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(c, span) for c in named]], names=["doc_id", "base", "spans"])

    span = "array<struct<kind: string, start: int, end: int>>"
    return documents.select("doc_id", "text").mapInArrow(found, f"doc_id long, base {span}, spans {span}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every whole document: the patterns' finds by kind, a digest of
    those that are personal data, all spans, and their number ``n_found``."""
    documents = read_table(spark, folder, "documents")
    found = find_personal_data(documents, fit_personal_data(documents))
    found = found.withColumn("personal", F.filter("base", lambda s: s["kind"] != "secret"))
    listed = {
        name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
        for name in ("personal", "spans")
    }
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed["personal"], 256).alias("base_sha256"), listed["spans"].alias("spans"),
        F.size("spans").cast("long").alias("n_found"),
    )
