"""Aligns the tokens that two tokenizers make of the same texts.

Both split the bytes of a text, so their tokens fall into groups at the offsets where a token
of either ends, and two tokens are linked where their bytes overlap.  Most links join two
tokens with the same bytes.  A map from the first vocabulary to the second, made once, tells
them; they are counted in a vector as long as the vocabulary.  Only the others enter the
shuffle that counts pairs over the whole collection.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm.linking import slices
from areastats.session import fresh_folder, limit_batch_rows

#: Texts encoded together, and pairs that a task gathers before it passes their counts on.
SLICE_ROWS, WAITING_PAIRS = 200, 1_000_000
#: Texts, or their tokens, that Spark and Python hold at a time for a task.
BATCH_ROWS = 1_000
#: Pairs with more than one in so many of all uncommon links; there are fewer than this many.
FREQUENT = 500_000


#: How byte-level tokenizer files split a text into words unless they say otherwise.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabularies:
    """A byte-level tokenizer file (A) and a SentencePiece model (B), with the bytes of their tokens."""

    def __init__(self, a: str, b: str) -> None:
        self.b = sentencepiece.SentencePieceProcessor(model_file=b)
        with open(a, encoding="utf-8") as file:
            spec = json.load(file)
        names = spec["model"]["vocab"]
        letters = _letters()
        self.bytes_a = [b""] * (max(names.values(), default=-1) + 1)
        special = {t["content"] for t in spec.get("added_tokens", [])}
        for name, i in names.items():
            if name not in special:
                self.bytes_a[i] = bytes(letters[c] for c in name)
        # Special tokens written in a text are ordinary text for either library.
        if _merges_by_id(spec):
            ranks = {x: i for i, x in enumerate(self.bytes_a) if x}
            self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        else:
            self.a = tokenizers.Tokenizer.from_file(a)
            self.a.encode_special_tokens = True
        self.bytes_b = [self._piece(i) for i in range(self.b.get_piece_size())]
        same = {piece: i for i, piece in reversed(list(enumerate(self.bytes_b))) if piece and not self.b.is_byte(i)}
        #: For every token of A the token of B with the same bytes, or -1.
        self.same = np.array([same.get(x, -1) for x in self.bytes_a], np.int64)
        self.length_a, self.length_b = (np.array([len(x) for x in table], np.int64) for table in (self.bytes_a, self.bytes_b))

    def _piece(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Tokens of a space and each text by A and of the text by B, which adds the space itself.

        A text has none if it is null or empty, or if either tokenizer changes its bytes.
        """
        full = [" " + t if t else "" for t in texts]
        if isinstance(self.a, tiktoken.Encoding):
            of_a = [self.a.encode_ordinary(t) for t in full]
        else:
            of_a = [e.ids for e in self.a.encode_batch_fast(full, add_special_tokens=False)]
        of_b = self.b.encode([t or "" for t in texts], num_threads=1)
        for i, text in enumerate(full):
            whole = text.encode()
            if any(b"".join([table[t] for t in ids]) != whole for table, ids in ((self.bytes_a, of_a[i]), (self.bytes_b, of_b[i]))):
                of_a[i], of_b[i] = [], []
        return of_a, of_b


def _merges_by_id(spec: dict) -> bool:
    """Whether a tokenizer file only merges bytes within plain words, in the order of the token ids.

    Such a file gives the same tokens in a library that is several times faster.
    """
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    if model["type"] != "BPE" or spec.get("normalizer") or model.get("ignore_merges") or model.get("dropout"):
        return False
    if split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space"):
        return False
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    merged = [model["vocab"]["".join(pair)] for pair in pairs]
    special = sum(t["content"] in model["vocab"] for t in spec.get("added_tokens", []))
    return merged == sorted(merged) and len(merged) + 256 + special == len(model["vocab"])


def _letters() -> dict[str, int]:
    """The byte for each letter of a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves; the others follow from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def vocabularies(a: str, b: str) -> Vocabularies:
    """The two vocabularies, read once in every Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Vocabularies(a, b)


class Links:
    """The links and groups of some texts, given the byte lengths of their tokens in order."""

    def __init__(self, length_a: np.ndarray, length_b: np.ndarray) -> None:
        ends_a, ends_b = np.cumsum(length_a), np.cumsum(length_b)
        size = int(ends_a[-1]) + 1 if len(ends_a) else 0
        is_a, is_b = np.zeros(size, bool), np.zeros(size, bool)
        is_a[ends_a], is_b[ends_b] = True, True
        before = lambda marked: np.cumsum(marked) - marked
        # Between two neighbouring ends lies exactly one overlap.
        ends = np.flatnonzero(is_a | is_b)
        self.at_a, self.at_b = before(is_a)[ends], before(is_b)[ends]
        self.groups = int((is_a & is_b).sum())
        group = before(is_a & is_b)
        self.group_a, self.group_b = group[ends_a], group[ends_b]


def encode_both(docs: DataFrame, a: str, b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every text by both tokenizers and counts their links, in one stored table.

    Rows with a ``row`` number stand for one input row each: ``doc_id`` and the token ids ``a`` and
    ``b`` (empty for null, empty and changed texts; repeated rows come as often as they are).  Rows
    without one hold counts of links: ``a``, ``b`` and ``times`` of the same length.

    The session passes at most ``BATCH_ROWS`` rows at a time to Python from then on, as the tokens
    of more texts would take hundreds of megabytes on either side.
    """
    limit_batch_rows(docs.sparkSession, BATCH_ROWS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(a, b)
        same, uncommon, waiting = np.zeros(len(known.bytes_a), np.int64), [], 0
        for batch in slices(batches, SLICE_ROWS):
            of_a, of_b = (_lists(ids) for ids in known.encode(batch["text"].to_pylist()))
            ids_a, ids_b = (x.values.to_numpy() for x in (of_a, of_b))
            links = Links(known.length_a[ids_a], known.length_b[ids_b])
            left, right = ids_a[links.at_a], ids_b[links.at_b]
            is_same = known.same[left] == right
            same += np.bincount(left[is_same], minlength=len(same))
            uncommon.append(np.unique(_pair(left, right)[~is_same], return_counts=True))
            waiting += len(uncommon[-1][0])
            yield _stored(row=batch["row"], doc_id=batch["doc_id"], a=of_a, b=of_b)
            if waiting > WAITING_PAIRS:
                yield _counts(*_added(uncommon))
                uncommon, waiting = [], 0
        there = np.flatnonzero(same)
        yield _counts(_pair(there, known.same[there]), same[there])
        yield _counts(*_added(uncommon))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    folder = fresh_folder(docs.sparkSession, "tokens")
    rows.mapInArrow(encode, _STORED).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


_STORED = "row long, doc_id long, a array<int>, b array<int>, times array<long>"
_STORED_TYPES = pa.schema(
    {"row": pa.int64(), "doc_id": pa.int64(), "a": pa.list_(pa.int32()), "b": pa.list_(pa.int32()), "times": pa.list_(pa.int64())}
)


def _stored(**columns: pa.Array) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    return pa.record_batch([columns.get(f.name, pa.nulls(rows, f.type)) for f in _STORED_TYPES], schema=_STORED_TYPES)


def _lists(ids: list[list[int]]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    flat = np.concatenate([np.array(x, np.int32) for x in ids]) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int32()))


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for a token of A and a token of B."""
    return left.astype(np.int64) << 32 | right.astype(np.int64)


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs, place = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, place, np.concatenate([n for _, n in parts]))
    return pairs, total


def _counts(pairs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    one = lambda x, kind: pa.array([x], pa.list_(kind))
    return _stored(
        a=one((pairs >> 32).astype(np.int32), pa.int32()), b=one((pairs & 0xFFFFFFFF).astype(np.int32), pa.int32()), times=one(times, pa.int64())
    )


def pair_counts(stored: DataFrame) -> DataFrame:
    """(a, b, times): how many links of the whole collection join two token ids."""
    parts = stored.where("row is null").select(F.explode(F.arrays_zip("a", "b", "times")).alias("x")).select("x.*")
    return parts.groupBy("a", "b").agg(F.sum("times").alias("times"))


def token_groups(stored: DataFrame, a: str, b: str) -> DataFrame:
    """Per row ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``.

    ``groups`` lists the ids of each group in order, as in ``a1,a2|b1;a3|b2,b3``.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(a, b)
        for batch in slices(batches, SLICE_ROWS):
            ids_a, ids_b, n_a, n_b = _flat(batch)
            links = Links(known.length_a[ids_a], known.length_b[ids_b])
            groups = links.groups
            # Within a group A's tokens come first; each token is followed by one separator.
            size_a, size_b = np.bincount(links.group_a, minlength=groups), np.bincount(links.group_b, minlength=groups)
            place_a = np.arange(len(ids_a)) + (np.cumsum(size_b) - size_b)[links.group_a]
            place_b = np.arange(len(ids_b)) + np.cumsum(size_a)[links.group_b]
            ids, marks = np.zeros(len(ids_a) + len(ids_b), np.int32), np.zeros(len(ids_a) + len(ids_b), np.int8)
            ids[place_a], ids[place_b] = ids_a, ids_b
            last_b = np.cumsum(size_a + size_b) - 1
            marks[last_b - size_b], marks[last_b] = 1, 2
            ends = np.concatenate([[0], np.cumsum(n_a + n_b)])
            marks[ends[1:][n_a > 0] - 1] = 3
            written = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pa.array([",", "|", ";", ""]).take(pa.array(marks)), "")
            text = _joined(written, ends)
            by_row = lambda at, n: np.bincount(np.repeat(np.arange(len(n)), n)[at], minlength=len(n))
            firsts = np.searchsorted(links.group_a, np.arange(groups))
            columns = [n_a, n_b, by_row(firsts, n_a), by_row(links.at_a, n_a)]
            yield pa.record_batch([batch["row"], batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns), text], names)

    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
    return stored.where("row is not null").select("row", "doc_id", "a", "b").mapInArrow(describe, schema)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    counts = (pc.list_value_length(batch[c]).to_numpy(zero_copy_only=False).astype(np.int64) for c in "ab")
    return *(batch[c].flatten().to_numpy() for c in "ab"), *counts


def _joined(parts: pa.StringArray, ends: np.ndarray) -> pa.StringArray:
    """The texts made of the parts between neighbouring ends."""
    _, offsets, data = parts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[: len(parts) + 1] if len(parts) else np.zeros(1, np.int32)
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(offsets[ends].copy()), data or pa.py_buffer(b""))


def link_scores(stored: DataFrame, a: str, b: str) -> DataFrame:
    """Per row ``n_best`` and ``count_sum``, by how often each link's ids are linked anywhere.

    ``n_best`` counts the links whose pair is the most frequent one of its B id, ties included;
    ``count_sum`` adds up the frequencies of all links.
    """
    counts = pair_counts(stored).checkpoint()
    # One number for each B id, so their number is that of the vocabulary.
    best = counts.groupBy("b").agg(F.max("times").alias("most"))
    counts = counts.join(F.broadcast(best), "b").select("a", "b", "times", (F.col("times") == F.col("most")).alias("best"))
    total = counts.agg(F.sum("times")).first()[0] or 0
    often = counts.where(F.col("times") * FREQUENT > total).toPandas()
    pairs = _pair(often["a"].to_numpy(), often["b"].to_numpy())
    order = np.argsort(pairs)
    pairs, times, is_best = pairs[order], often["times"].to_numpy()[order], often["best"].to_numpy(bool)[order]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(a, b)
        for batch in slices(batches, SLICE_ROWS):
            ids_a, ids_b, n_a, _ = _flat(batch)
            links = Links(known.length_a[ids_a], known.length_b[ids_b])
            found = _pair(ids_a[links.at_a], ids_b[links.at_b])
            row = np.repeat(np.arange(len(n_a)), n_a)[links.at_a]
            at = np.minimum(np.searchsorted(pairs, found), max(0, len(pairs) - 1))
            there = pairs[at] == found if len(pairs) else np.zeros(len(found), bool)
            sums = np.zeros((2, len(n_a)), np.int64)
            np.add.at(sums[0], row[there], is_best[at[there]])
            np.add.at(sums[1], row[there], times[at[there]])
            ends = np.searchsorted(row[~there], np.arange(len(n_a) + 1)).astype(np.int32)
            rest = pa.ListArray.from_arrays(pa.array(ends), pa.array(found[~there]))
            yield pa.record_batch([batch["row"], *map(pa.array, sums), rest], ["row", "n_best", "count_sum", "rest"])

    scored = stored.where("row is not null").select("row", "a", "b").mapInArrow(score, "row long, n_best long, count_sum long, rest array<long>").checkpoint()
    # Rare pairs remain, none of which holds a large share of the rows.
    rest = scored.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").count()
    rare = counts.where(F.col("times") * FREQUENT <= total)
    rare = rare.select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair"), "times", F.col("best").cast("long").alias("best"))
    rest = rest.join(rare, "pair").select("row", (F.col("best") * F.col("count")).alias("n_best"), (F.col("times") * F.col("count")).alias("count_sum"))
    return scored.drop("rest").unionByName(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
