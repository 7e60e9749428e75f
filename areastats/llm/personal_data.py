"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The patterns find emails, IP addresses, payment cards and international phone numbers.  The
field looks at stretches of text around digits and at signs, scores whole candidate spans
by their features, and chooses boundaries and kinds together by dynamic programming over
spans of bounded length.  What it finds beside the patterns' spans is added to them.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "secret")
#: Longest entity in tokens, and the score above "no entity" that an added span needs.
MAX_TOKENS, MARGIN = 8, 1.0

_BEFORE_AT = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_STRETCH = re.compile(r"\S++(?:[ \t](?=[^\s0-9@]{0,12}[0-9@])\S++)*+")
_TOKEN = re.compile(r"\+?\w(?:[\w.@%+:/-]*\w)?|\S")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the digits' check sum is that of a payment card."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by kind and start, in characters, ends exclusive."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _BEFORE_AT:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((kind, *m.span()))
    return found


_CUES = (
    r"(?i)\b(?:token|secret|key|password|passwd|api)\b", r"(?i)\b(?:card|visa|account|iban|konto|compte|cuenta)\b",
    r"(?i)\b(?:phone|tel|call|mobile|fax)\b", r"(?i)\b(?:mail|contact)\b",
)
#: Yes-or-no features of a span's text; those of its length and its surroundings follow.
_SHAPES = tuple(
    re.compile(p)
    for p in (
        "", r"[^@\s]+@[\w-]+(?:\.[\w-]+)+$", r".*@", r"\d{1,3}(?:\.\d{1,3}){3}$", r"[\d -]+$", r"\+\d", r"\+?[\d ().-]+$", r".*\(.*\)",
        r"[0-9a-fA-F]{20,}$", r"(?=.*\d)(?=.*[A-Za-z])[\w/+-]{16,}$", r"[A-Z]{2}\d\d[A-Z0-9 ]{10,}$", r"\d{4}(?:[ -]?\d{4}){2,3}[ -]?\d{1,4}$",
        r"\W", r".*\W$", r"\d+[.,:/]\d+", r".*\s.*[A-Za-z]{3}",
    )
)
_CUE_PATTERNS = tuple(re.compile(p) for p in _CUES)
_DIGIT_STEPS = (1, 4, 7, 9, 12, 13, 16, 17, 20)
N_FEATURES = len(_SHAPES) + len(_CUES) + len(_DIGIT_STEPS) + 1 + 4


def span_features(text: str, before: str, tokens: int) -> list[int]:
    """Indices of the features that hold for a candidate span after the text ``before``."""
    on = [i for i, p in enumerate(_SHAPES) if p.match(text)]
    base = len(_SHAPES)
    on += [base + i for i, p in enumerate(_CUE_PATTERNS) if p.search(before)]
    base += len(_CUES)
    digits = sum(map(str.isdecimal, text))
    on.append(base + sum(digits >= step for step in _DIGIT_STEPS))
    base += len(_DIGIT_STEPS) + 1
    on.append(base + min(tokens, 4) - 1)
    return on


class SpanField:
    """A semi-Markov conditional random field: a weight for each span feature and kind."""

    def __init__(self) -> None:
        self.weights = np.zeros((N_FEATURES, len(KINDS)))

    def _candidates(self, text: str, start: int, end: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, list[int]]]]:
        tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
        spans = []
        for i, (a, _) in enumerate(tokens):
            before = text[max(0, a - 30) : a]
            for j in range(i, min(i + MAX_TOKENS, len(tokens))):
                inside = text[a : tokens[j][1]]
                if _HINT.search(inside):
                    spans.append((i, j + 1, span_features(inside, before, j + 1 - i)))
        return tokens, spans

    def decode(self, text: str, start: int, end: int) -> list[Span]:
        """The best segmentation of a stretch: its entities with their places in the text."""
        tokens, spans = self._candidates(text, start, end)
        ending: dict[int, list] = {}
        for i, j, on in spans:
            score = self.weights[on].sum(axis=0)
            kind = int(score.argmax())
            if score[kind] > MARGIN:
                ending.setdefault(j, []).append((i, float(score[kind]), kind))
        best, back = [0.0], [None]
        for j in range(1, len(tokens) + 1):
            choice = (best[j - 1], None)
            for i, score, kind in ending.get(j, ()):
                choice = max(choice, (best[i] + score, (i, kind)), key=lambda c: c[0])
            best.append(choice[0])
            back.append(choice[1])
        found, j = [], len(tokens)
        while j:
            if back[j]:
                i, kind = back[j]
                found.append((KINDS[kind], tokens[i][0], tokens[j - 1][1]))
                j = i
            else:
                j -= 1
        return found[::-1]

    def fit(self, examples: list[tuple[str, list[Span]]], epochs: int = 8, rate: float = 0.3) -> SpanField:
        """Follows the gradient of the examples' log likelihood (observed less expected features)."""
        squares = np.full_like(self.weights, 1e-2)
        prepared = []
        for text, truth in examples:
            tokens, spans = self._candidates(text, 0, len(text))
            real = {(a, b): KINDS.index(k) for k, a, b in truth}
            prepared.append((len(tokens), spans, [real.get((tokens[i][0], tokens[j - 1][1]), -1) for i, j, _ in spans]))
        for _ in range(epochs):
            for n, spans, kinds in prepared:
                scores = np.array([self.weights[on].sum(axis=0) for *_, on in spans]).reshape(-1, len(KINDS))
                total = np.logaddexp.reduce(scores, axis=1) if spans else scores
                left, right = np.zeros(n + 1), np.zeros(n + 1)
                by_end, by_start = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
                for s, (i, j, _) in enumerate(spans):
                    by_end[j].append(s)
                    by_start[i].append(s)
                for j in range(1, n + 1):
                    left[j] = np.logaddexp.reduce([left[j - 1], *(left[spans[s][0]] + total[s] for s in by_end[j])])
                for i in range(n - 1, -1, -1):
                    right[i] = np.logaddexp.reduce([right[i + 1], *(right[spans[s][1]] + total[s] for s in by_start[i])])
                slope = -0.002 * self.weights
                for s, (i, j, on) in enumerate(spans):
                    change = -np.exp(left[i] + scores[s] + right[j] - left[n])
                    if kinds[s] >= 0:
                        change[kinds[s]] += 1
                    slope[on] += change
                squares += slope * slope
                self.weights += rate * slope / np.sqrt(squares)
        return self


def made_up_examples(count: int = 500, seed: int = 3) -> list[tuple[str, list[Span]]]:
    """Invented sentences with invented personal data, secrets and harmless numbers, labelled."""
    rng = random.Random(seed)
    n = lambda k: "".join(rng.choices("0123456789", k=k))
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9)))
    cased = lambda text: text.upper() if rng.random() < 0.2 else text
    entities = {
        "email": lambda: f"{word()}.{n(2)}@{word()}.{rng.choice(['com', 'org', 'example.net'])}",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "phone": lambda: rng.choice([f"+1 ({n(3)}) {n(3)}-{n(4)}", f"+{n(2)} {n(3)} {n(7)}", f"({n(3)}) {n(3)}-{n(4)}", f"{n(3)}-{n(3)}-{n(4)}"]),
        "account": lambda: rng.choice([n(16), f"{n(4)} {n(4)} {n(4)} {n(4)}", f"DE{n(2)} {n(4)} {n(4)} {n(4)} {n(4)} {n(2)}"]),
        "secret": lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40, 64]))),
    }
    harmless = [
        lambda: n(4), lambda: f"20{n(2)}-0{rng.randint(1, 9)}-1{n(1)}", lambda: f"{n(1)},{n(3)}", lambda: f"{n(2)}:{n(2)}", lambda: f"{n(1)}.{n(1)}.{n(2)}",
        lambda: n(rng.randint(1, 8)), lambda: f"{n(2)}%", lambda: f"{n(2)} {n(3)} {n(2)}", lambda: f"@{word()}", lambda: f"{word()}{n(2)}", lambda: f"{n(3)}.{n(2)}",
    ]
    lead = {"secret": ['token = "', "api key: ", "secret ", ""], "account": ["account ", "", ""], "phone": ["tel ", "", ""], "email": ["mail ", "", ""]}
    examples = []
    for _ in range(count):
        text, truth = word(), []
        for _ in range(rng.randint(1, 3)):
            text += " " + rng.choice(["", word() + " "])
            if rng.random() < 0.55:
                kind = rng.choice(list(entities))
                entity = cased(entities[kind]())
                # A number that happens to pass the check sum is a card.
                named = "card" if kind == "account" and entity[0].isdigit() and luhn(entity.replace(" ", "")) else kind
                text += cased(rng.choice(lead.get(kind, [""])))
                truth.append((named, len(text), len(text) + len(entity)))
                text += entity + rng.choice(["", "", ".", '"', ","])
            else:
                text += rng.choice(harmless)() + rng.choice(["", ".", ","])
        examples.append((text + " " + word(), truth))
    return examples


@lru_cache(maxsize=1)
def trained_field() -> SpanField:
    """The field fitted to made-up examples; the same weights every time."""
    return SpanField().fit(made_up_examples())


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and these with the field's further spans, by kind and start."""
    base = pattern_spans(text)
    taken = sorted((a, b) for _, a, b in base)
    added, end = [], 0
    hint = _HINT.search(text)
    while hint:
        start = hint.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = _STRETCH.match(text, start).end()
        added += field.decode(text, start, end)
        hint = _HINT.search(text, end)
    spans, i = list(base), 0
    for kind, a, b in added:
        while i < len(taken) and taken[i][1] <= a:
            i += 1
        if not any(x < b and a < y for x, y in taken[i : i + 8]):
            spans.append((kind, a, b))
    return base, sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for whole in batches:
        for i in range(0, whole.num_rows, 500):
            batch = whole.slice(i, 500)
            yield batch, [t or "" for t in batch["text"].to_pylist()]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with counts, a digest and the places of personal data.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the patterns' spans,
    ``base_sha256`` is the digest of their list, and ``spans`` lists all spans as
    ``kind:start:end``.  Null texts are read as empty; ids pass through as they are.
    """
    field = trained_field()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches):
            found = [all_spans(t, field) for t in texts]
            counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in BASE_KINDS]
            digests = [hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found]
            columns = [batch["doc_id"], *counts, pa.array(digests, pa.string()), pa.array([_written(s) for _, s in found], pa.string())]
            yield pa.record_batch(columns, ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    return rows.mapInArrow(run, f"doc_id long, {counts}, base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with every span replaced by its kind in brackets, such as ``[email]``."""
    field = trained_field()
    schema = docs.schema

    def masked(text: str) -> str:
        parts, end = [], 0
        for kind, a, b in sorted(all_spans(text, field)[1], key=lambda s: s[1]):
            if a >= end:
                parts += [text[end:a], f"[{kind}]"]
            end = max(end, b)
        return "".join([*parts, text[end:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(b.rename_columns(["text" if i == at else f"c{i}" for i in range(b.num_columns)]) for b in batches):
            new = [None if old is None else masked(t) for old, t in zip(batch["text"].to_pylist(), texts, strict=True)]
            columns = [pa.array(new, pa.string()) if i == at else batch.column(i) for i in range(batch.num_columns)]
            yield pa.record_batch(columns, schema.names)

    at = schema.names.index(text_col)
    return docs.mapInArrow(run, schema)
