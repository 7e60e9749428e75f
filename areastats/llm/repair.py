"""Repairs the structure of logged conversations with the cheapest edits.

A conversation should be an optional system turn and then pairs of a user and an assistant
turn.  Turns can be kept, given another role, deleted or inserted; the cheapest edits follow
from a dynamic programme over four states.  A conversation of any length is cut into chunks
that are computed at the same time: each starts from a guess of the costs that lie ahead of
it.  Costs soon stop depending on the guess, but for a constant, so a few passes that rerun
only chunks with a wrong guess make all of them fit together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.session import ensure_checkpoint_dir

#: Turns of a chunk, as a power of two, and chunks handled together.
CHUNK_BITS, SLICE_CHUNKS = 12, 256

#: Costs of the edits; a truncated turn that stays costs ``TRUNCATED`` more.
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: States: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the one turn that may be inserted or renamed to in each state.
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: Costs of ending in each state: a missing turn must be inserted.
END = [0, 2 * INSERT, INSERT, 0]
#: A letter for each turn: first letter of its role (s, u, a or other) and its fault (none, truncated, blank, duplicate).
ROLES, LETTERS = "sua", "ABCDEFGHIJKLMNOP"


class Repaired(NamedTuple):
    """``conversations``: faults, cost and audit of each; ``turns``: what they consist of now."""

    conversations: DataFrame
    turns: DataFrame


def repair(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> Repaired:
    """Repairs the conversations of ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, nulls first, then by role and text.  A null role or text counts as
    a blank.  Rows without a ``conv_id`` are left out; other columns are ignored.

    ``conversations`` has a row for each: ``gaps`` (turn numbers missing between the lowest and the
    highest), the numbers of ``blank``, ``duplicate`` and ``truncated`` turns by their first fault,
    ``illegal`` (neighbours whose roles can't follow each other), the ``cost`` of the cheapest edits
    and their ``audit``: K for keep, R for another role, D for delete and I for insert, the first
    in the alphabet of equally cheap ones.  ``turns`` has the repaired ``role`` and ``text`` in the
    order of ``place`` and ``step``.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    blank = F.lit(" ")
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    rows = rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    # Numbers given after sorting rise with the order, so no task needs a whole conversation.
    rows = rows.withColumns({"place": F.monotonically_increasing_id(), "hash": F.sha2("text", 256)}).drop("copy").checkpoint()
    chunks = _settled(_chunks(rows, chunk_bits), "ahead", "costs", F.lead, END, _costs)
    chunks = _settled(chunks.withColumns({"begin": F.array(F.lit(ASSISTANT)), "end": F.lit(None).cast("array<int>")}), "begin", "end", F.lag, [START], _ends)
    edited = chunks.mapInArrow(_edits, _EDITED).checkpoint()
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    parts = F.array_sort(F.collect_list(F.struct("chunk", "audit")))
    found = edited.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in counts), F.array_join(F.transform(parts, lambda p: p.audit), "").alias("audit"))
    numbers = rows.select("conv_id", "turn").distinct().groupBy("conv_id")
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    kept = edited.select("conv_id", F.explode("turns").alias("t")).select("conv_id", "t.*")
    texts = rows.select("place", F.col("role").alias("old"), "text")
    given = kept.where("role <> 'i'").join(texts, "place")
    named = F.when(F.col("role") == "u", "user").when(F.col("role") == "a", "assistant")
    given = given.select("conv_id", "place", "step", F.coalesce(named, "old").alias("role"), "text")
    # A turn is inserted where the one before it calls for the other role.
    new = kept.where("role = 'i'").select("conv_id", "place", "step", F.when(F.col("user"), "user").otherwise("assistant").alias("role"), F.lit("").alias("text"))
    return Repaired(gaps.join(found, "conv_id").select("conv_id", "gaps", *counts, "audit"), given.unionByName(new))


def _chunks(rows: DataFrame, chunk_bits: int) -> DataFrame:
    """One row for each chunk: its first place and a letter for every turn."""
    first = rows.groupBy("conv_id", "role", "hash").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    seen = r"[^\x20\x09-\x0D]"
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = rows.select("conv_id", "role", "hash", "place", F.col("text").rlike(seen).alias("filled"), last.alias("last"))
    rows = rows.join(first, ["conv_id", "role", "hash"], "left")
    fault = F.when(~F.col("filled"), 2).when(F.col("place") > F.col("first"), 3).when(~F.col("last").isin(".", "!", "?"), 1).otherwise(0)
    initial = F.position(F.substring("role", 1, 1), F.lit(ROLES))
    initial = F.when((F.length("role") == 0) | (initial == 0), 3).otherwise(initial - 1)
    letter = F.substring(F.lit(LETTERS), initial * 4 + fault + 1, F.lit(1))
    turns = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    chunks = rows.groupBy("conv_id", F.shiftright("place", chunk_bits).alias("chunk")).agg(
        F.min("place").alias("place"), F.array_join(F.transform(turns, lambda t: t.letter), "").alias("letters")
    )
    by_chunk = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = chunks.withColumns({"before": F.lag(F.substring("letters", -1, 1)).over(by_chunk), "final": F.lead("chunk").over(by_chunk).isNull()})
    return chunks.withColumns({"ahead": F.array(*map(F.lit, END)), "costs": F.lit(None).cast("array<int>")})


def _settled(chunks: DataFrame, given: str, result: str, neighbour: Callable, outermost: list[int], run: Callable) -> DataFrame:
    """Runs every chunk from its guess ``given``, and again until all start from their neighbour's ``result``."""
    order = Window.partitionBy("conv_id").orderBy("chunk")
    edge = F.array(*map(F.lit, outermost))
    while True:
        chunks = chunks.mapInArrow(_rerun(given, result, run), chunks.schema).checkpoint()
        right = F.coalesce(neighbour(result).over(order), edge)
        chunks = chunks.withColumn("right", right).withColumn(result, F.when(F.col("right") == F.col(given), F.col(result)))
        chunks = chunks.withColumn(given, F.col("right")).drop("right").checkpoint()
        if chunks.where(F.col(result).isNull()).isEmpty():
            return chunks


def _rerun(given: str, result: str, run: Callable) -> Callable:
    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE_CHUNKS):
                part = batch.slice(i, SLICE_CHUNKS)
                old, at = part[result].to_pylist(), part.schema.get_field_index(result)
                stale = [k for k, x in enumerate(old) if x is None]
                if stale:
                    for k, x in zip(stale, run(part.take(pa.array(stale))), strict=True):
                        old[k] = x
                yield part.set_column(at, part.schema.field(at), pa.array(old, pa.list_(pa.int32())))

    return call


def _backward(letters: list[str], ahead: list[list[int]]) -> np.ndarray:
    """Costs (turn, chunk, state) of the cheapest edits from each turn to the chunk's end and beyond."""
    longest = max(map(len, letters))
    found = np.zeros((longest + 1, len(letters), 4), np.int64)
    codes = np.full((longest, len(letters)), -1)
    for k, word in enumerate(letters):
        codes[: len(word), k] = np.frombuffer(word.encode(), np.uint8) - ord(LETTERS[0])
    found[longest] = ahead
    for i in range(longest - 1, -1, -1):
        after, role, fault = found[i + 1], codes[i] // 4, codes[i] % 4
        stay = np.where(fault == 1, TRUNCATED, np.where(fault > 1, 1 << 30, 0))
        cost = np.minimum(after + DELETE, after[:, NEXT] + RENAME + stay[:, None])
        for state, wanted in ((START, 1), (SYSTEM, 1), (USER, 2), (ASSISTANT, 1)):
            cost[:, state] = np.where(role == wanted, np.minimum(cost[:, state], after[:, NEXT[state]] + stay), cost[:, state])
        cost[:, START] = np.where(role == 0, np.minimum(cost[:, START], after[:, SYSTEM] + stay), cost[:, START])
        for _ in range(2):
            cost = np.minimum(cost, cost[:, NEXT] + INSERT)
        # A shorter chunk has not begun yet.
        found[i] = np.where(codes[i][:, None] < 0, after, cost)
    return found


def _costs(chunks: pa.RecordBatch) -> list[list[int]]:
    """Costs by the state before each chunk, the least of them taken as zero."""
    first = _backward(chunks["letters"].to_pylist(), chunks["ahead"].to_pylist())[0]
    return (first - first.min(axis=1, keepdims=True)).tolist()


def _trace(word: str, costs: np.ndarray, state: int, final: bool) -> tuple[str, int, int, list[tuple[int, int, str, bool]]]:
    """The first cheapest edits from a state: letters, cost, last state and (turn, step, role, user) of what stays."""
    audit, total, turns, step = [], 0, [], 0
    at = 0
    while at < len(word) or (final and state in (SYSTEM, USER)):
        here = costs[at][state]
        role, fault = divmod(ord(word[at]) - ord(LETTERS[0]), 4) if at < len(word) else (3, 2)
        after = NEXT[state]
        extra = TRUNCATED if fault == 1 else 0
        if at < len(word) and here == costs[at + 1][state] + DELETE:
            edit, cost = "D", DELETE
        elif here == costs[at][after] + INSERT:
            edit, cost = "I", INSERT
            turns.append((at, step, "i", bool(after == USER)))
        else:
            system = state == START and role == 0
            kept = SYSTEM if system else after
            if (system or role == kept - 1) and here == costs[at + 1][kept] + extra:
                edit, cost, after = "K", extra, kept
                turns.append((at, step, "k", False))
            else:
                edit, cost = "R", RENAME + extra
                turns.append((at, step, "u" if after == USER else "a", False))
        audit.append(edit)
        total, step = total + cost, step + 1
        at += edit != "I"
        state = state if edit == "D" else int(after)
    return "".join(audit), total, state, turns


def _traces(chunks: pa.RecordBatch) -> Iterator[tuple]:
    words = chunks["letters"].to_pylist()
    costs = _backward(words, chunks["ahead"].to_pylist())
    for k, (word, begin, final) in enumerate(zip(words, chunks["begin"].to_pylist(), chunks["final"].to_pylist(), strict=True)):
        own = np.vstack([costs[: len(word), k], costs[-1:, k]]).tolist()
        yield _trace(word, own, begin[0], final)


def _ends(chunks: pa.RecordBatch) -> list[list[int]]:
    return [[state] for _, _, state, _ in _traces(chunks)]


_EDITED = (
    "conv_id long, chunk long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<place: long, step: int, role: string, user: boolean>>"
)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"place": pa.int64(), "step": pa.int32(), "role": pa.string(), "user": pa.bool_()}))
    allowed = {"su", "ua", "au"}
    for batch in batches:
        for i in range(0, batch.num_rows, SLICE_CHUNKS):
            part = batch.slice(i, SLICE_CHUNKS)
            rows = []
            details = (part[c].to_pylist() for c in ("letters", "before", "place"))
            for word, before, place, (audit, cost, _, turns) in zip(*details, _traces(part), strict=True):
                codes = [LETTERS.index(x) for x in word]
                roles = "".join("suao"[LETTERS.index(x) // 4] for x in (before or "") + word)
                faults = [sum(c % 4 == f for c in codes) for f in (2, 3, 1)]
                illegal = sum(roles[j : j + 2] not in allowed for j in range(len(roles) - 1))
                # Turns inserted after the last one of a chunk follow it.
                turns = [{"place": place + min(at, len(word) - 1), "step": s, "role": r, "user": u} for at, s, r, u in turns]
                rows.append((*faults, illegal, cost, audit, turns))
            *numbers, audits, turns = zip(*rows, strict=True)
            columns = [pa.array(n, pa.int64()) for n in numbers] + [pa.array(audits, pa.string()), pa.array(turns, kind)]
            names = ["conv_id", "chunk", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]
            yield pa.record_batch([part["conv_id"], part["chunk"], *columns], names)


def turn_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256): a digest of each conversation's ``role:text`` lines, read turn by turn."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda: pa.record_batch([pa.array([last], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "sha256"])
        last, state = None, None
        for batch in batches:
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv != last:
                    if state:
                        yield row()
                    last, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
        if state:
            yield row()

    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return rows.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")
