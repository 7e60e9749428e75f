"""Document quality classifier: attention-based multiple-instance learning over passages.

A document is a bag of passages of about 150 words, and only the whole document has a
label.  Every passage is encoded; gated attention weighs the passages, and the weighted
mean of their encodings is scored.  The model learns from a bounded sample of labelled
documents; scoring reads every passage of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm.shingles import text_buffers, word_hashes
from areastats.session import ensure_checkpoint_dir

PASSAGE_WORDS = 150
#: Buckets that word hashes are counted in, beside the style features.
WORD_BUCKETS = 192
#: Labelled documents the model learns from at most, and their passages at most.
SAMPLE_DOCS, SAMPLE_PASSAGES = 5000, 60_000
#: Scores from here on count as good quality.
THRESHOLD = 0.7
ENCODING, GATE, STEPS, RATE, DECAY = 24, 12, 250, 0.01, 1e-4
SLICE_ROWS = 500

_CLASSES = np.zeros(256, np.uint8)
for _code, _chars in enumerate((range(65, 91), range(48, 58), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], range(128, 256)), 1):
    _CLASSES[list(_chars)] = _code


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and per text the index of its first passage (one more at the end).

    A text without words has one passage of zeros.
    """
    data, offsets = text_buffers(column)
    words, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    n = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(n)])
    doc = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - bounds[doc]
    # Words are dealt out evenly, so that no text ends in a stub.
    passage = first[doc] + place * n[doc] // np.maximum(1, counts[doc])
    total = int(first[-1])
    size = np.maximum(1, np.bincount(passage, minlength=total))
    bucket = (words % np.uint64(WORD_BUCKETS)).astype(np.int64)
    bags = np.bincount(passage * WORD_BUCKETS + bucket, minlength=total * WORD_BUCKETS).reshape(total, -1)
    # Characters belong to passages by the share of the text before them.
    length = np.diff(offsets)
    owner = np.repeat(np.arange(len(length)), length)
    inside = np.arange(len(data)) - offsets[owner]
    owner = first[owner] + inside * n[owner] // np.maximum(1, length[owner])
    kinds = np.bincount(owner * 5 + _CLASSES[data], minlength=total * 5).reshape(total, 5)
    chars = np.maximum(1, kinds.sum(axis=1))
    order = np.lexsort((words, passage))
    new = np.ones(len(words), bool)
    new[1:] = (np.diff(words[order]) != 0) | (np.diff(passage[order]) != 0)
    distinct = np.bincount(passage[order][new], minlength=total)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (passage[1:] == passage[:-1])
    style = np.column_stack([
        np.sqrt(kinds[:, 1:] / chars[:, None]), distinct / size,
        np.bincount(passage, again, minlength=total) / size, np.log1p(size) / 6, chars / size / 10,
    ])
    return np.hstack([np.sqrt(bags / size[:, None]), style]).astype(np.float32), first


class PassageAttention:
    """Gated attention over encoded passages, trained by Adam on the log loss of documents."""

    def __init__(self, features: int, seed: int = 17):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.weights = {
            "E": draw(features, ENCODING), "e": np.zeros(ENCODING), "V": draw(ENCODING, GATE), "U": draw(ENCODING, GATE),
            "a": draw(GATE), "w": draw(ENCODING), "b": np.zeros(1),
        }

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict:
        p, starts = self.weights, first[:-1]
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["E"] + p["e"])
        v, u = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        raw = (v * u) @ p["a"]
        doc = np.repeat(np.arange(len(starts)), np.diff(first))
        weight = np.exp(raw - np.maximum.reduceat(raw, starts)[doc])
        weight /= np.add.reduceat(weight, starts)[doc]
        z = np.add.reduceat(h * weight[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(z @ p["w"] + p["b"], -30, 30)))
        return {"x": x, "h": h, "v": v, "u": u, "doc": doc, "weight": weight, "z": z, "score": score}

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(x, first)["score"] if len(first) > 1 else np.zeros(0)

    def fit(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> PassageAttention:
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 0.05
        p = self.weights
        moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
        for step in range(1, STEPS + 1):
            f = self._forward(x, first)
            h, v, u, doc, weight = (f[k] for k in ("h", "v", "u", "doc", "weight"))
            d_out = (f["score"] - labels) / len(labels)
            d_z = d_out[:, None] * p["w"]
            d_h = weight[:, None] * d_z[doc]
            d_weight = (h * d_z[doc]).sum(axis=1)
            d_raw = weight * (d_weight - np.add.reduceat(weight * d_weight, first[:-1])[doc])
            d_v, d_u = d_raw[:, None] * p["a"] * u * (1 - v * v), d_raw[:, None] * p["a"] * v * u * (1 - u)
            d_h = (d_h + d_v @ p["V"].T + d_u @ p["U"].T) * (1 - h * h)
            slope = {
                "E": f["x"].T @ d_h, "e": d_h.sum(axis=0), "V": h.T @ d_v, "U": h.T @ d_u,
                "a": (v * u).T @ d_raw, "w": f["z"].T @ d_out, "b": d_out.sum(keepdims=True),
            }
            for k, g in slope.items():
                m, s = moment[k]
                g = g + DECAY * p[k]
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p[k] = p[k] - RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return self


def held_out(id_col: str = "doc_id"):
    """Whether a document's label is kept for testing: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> PassageAttention:
    """Fits the model to at most ``SAMPLE_DOCS`` labelled documents that are not held out.

    The sample is drawn by a hash of the id.  Rows with a null id or label are left out, as
    are documents beyond ``SAMPLE_PASSAGES`` passages in all.  Of several texts under one id
    one is used.  Raises ``ValueError`` if no labelled document is left.
    """
    usable = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~held_out(id_col))
    usable = usable.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, first = passages(batch["text"])
            rows = [x[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.record_batch([batch["id"], batch["label"], pa.array(rows, pa.binary())], ["id", "label", "bag"])

    ensure_checkpoint_dir(docs.sparkSession)
    # The sample has a fixed size at most, so it is sent to the texts rather than the other way round.
    found = texts.join(F.broadcast(sample), "id").mapInArrow(features, "id long, label double, bag binary")
    found = found.groupBy("id", "label").agg(F.min("bag").alias("bag")).checkpoint()
    width = len(passages(pa.array([""]))[0][0])
    # Lengths are collected first, so that no more passages than the limit reach the driver.
    chosen, held = [], 0
    for row in sorted(found.select("id", F.length("bag").alias("size")).collect()):
        if held + row["size"] // (4 * width) <= SAMPLE_PASSAGES:
            chosen.append((row["id"],))
            held += row["size"] // (4 * width)
    if not chosen:
        raise ValueError("no labelled document to learn from")
    rows = found.join(F.broadcast(docs.sparkSession.createDataFrame(chosen, "id long")), "id").collect()
    rows.sort(key=lambda r: r["id"])
    bags = [np.frombuffer(r["bag"], np.float32).reshape(-1, width) for r in rows]
    answers = [r["label"] for r in rows]
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return PassageAttention(width).fit(np.concatenate(bags), first, np.array(answers))


def score_quality(docs: DataFrame, model: PassageAttention, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    Null texts are scored like empty ones.  ``predicted`` is 1 from a score of ``THRESHOLD`` on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(i, SLICE_ROWS)
                scores = model.score(*passages(batch["text"]))
                yield pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(scores, pa.float64())], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out(id_col).alias("held_out"), F.col(text_col).cast("string").alias("text"))
    scored = rows.mapInArrow(run, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, model: PassageAttention, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with a score of ``THRESHOLD`` or more, unchanged."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(i, SLICE_ROWS)
                yield batch.filter(pa.array(model.score(*passages(batch.column(at))) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)
