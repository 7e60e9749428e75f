"""Exact Jaccard self-join of documents on five-word shingles, returned as components.

Two sets with a Jaccard similarity of at least t must share one of their first
n - ceil(t * n) + 1 members under *every* fixed order of all shingles.  The join uses
several orders.  All put shingles that many documents hold last, as measured by a sketch
of fixed size, and differ in how they order the rest.  The first order supplies candidates
through the shingles of its prefixes; small bitmaps of the other prefixes tell whether a
candidate may share a member there too.  Only what passes all of them, and differs in few
enough bits of a parity sketch, is compared text by text (see ``linking``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm.linking import connect, mentioned, slices
from areastats.llm.shingles import mix, shingle_sets, signatures
from areastats.session import ensure_checkpoint_dir

#: Cells of the sketch that counts shingles, and the parts it travels in.
SKETCH_BITS, SKETCH_PARTS = 22, 64
#: Cells of the parity sketch that travels with each class, and of a prefix's bitmap.  Pairs that
#: the sketch lets pass are compared by the bitmaps and by a parity sketch as large as their sets.
PARITY_BITS, PREFIX_BITS = 512, 256
#: Seeds of the orders; the first one supplies the candidates.
ORDERS = (1, 2, 3)
#: Bits of a shingle's place in the first order that name it, and how many names meet in one
#: bucket or wait in a task.  Shingles that share a name cost time, never a link.
NAME_BITS, BUCKET_NAMES, WAITING_NAMES = 40, 1_000_000, 1_000_000
#: Shingles of this frequency class or a higher one are shared for certain and enter no bucket.
FREQUENT = 16


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80
) -> DataFrame:
    """Links documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable by links, its own included.  Null and
    wordless texts have an empty set, link with nothing and keep their own id.  Repeated
    rows appear as often as they come in.  A row without an id belongs to its exact copies
    and gets their component; a text that only such rows hold has a null component.
    """
    return copy_groups(docs, id_col, text_col, percent).select("doc_id", "n_shingles", "component_id")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The rows of ``jaccard_components`` with ``text_hash`` and ``copy_group``.

    ``text_hash`` is the text's ``xxhash64`` and tells rows of one id apart.  ``copy_group`` is the
    same for all documents of a component, with or without ids, and null for texts without words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    described = docs.mapInArrow(_describe, _DESCRIBED).checkpoint()
    found = described.where("part is null").select("doc_id", "text_hash", "n_shingles", "class")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    classes = found.where("class is not null").groupBy("class").agg(first, F.any_value("n_shingles").alias("size"))
    classes = classes.select("class", "first.doc_id", "first.text_hash", "size").checkpoint()
    frequency = frequency_classes(described.where("part is not null"))
    # One text of each class is enough; the few others that come along repeat its names.
    texts = docs.withColumn("row", F.xxhash64("doc_id", "text_hash"))
    texts = mentioned(texts, classes.select(F.xxhash64("doc_id", "text_hash").alias("row"))).where("maybe").select("text")
    names = (classes.agg(F.sum("size")).first()[0] or 0) * (100 - percent) // 100
    buckets = 1 + names // BUCKET_NAMES
    prefixes = texts.withColumn("node", F.monotonically_increasing_id()).mapInArrow(_prefixes(frequency, percent, buckets), _PREFIXES).checkpoint()
    members = prefixes.where("bucket is not null").groupBy("bucket").applyInArrow(lambda block: _merged(_shared(block)), "group long, class long, count long")
    frequent = prefixes.select(F.explode("frequent").alias("group"), F.col("node").alias("class"), F.lit(1 << FREQUENT).cast("long").alias("count"))
    # Row numbers stand for the classes from here on: they take a fraction of a signature's room.
    nodes = prefixes.where("bucket is null").groupBy("class").agg(F.min_by(F.struct("node", "marks", "details"), "node").alias("first"))
    nodes = classes.join(nodes, "class").select(F.col("first.node").alias("class"), "doc_id", "text_hash", "size", "first.marks", "first.details", F.col("class").alias("signature")).checkpoint()
    known = connect(docs, nodes.drop("signature"), members.unionByName(frequent), _near(percent), shingle_sets, percent, _alike(percent))
    joined = known.join(nodes.select(F.col("class").alias("node"), "doc_id", "signature"), "node")
    lowest = joined.groupBy("root").agg(F.min("doc_id").alias("lowest"), F.min("signature").alias("copies"))
    linked = joined.join(lowest, "root").select(F.col("signature").alias("class"), "copies", "lowest")
    named = classes.select("class", "doc_id").join(linked, "class", "left")
    named = named.select(
        "class", F.coalesce("lowest", "doc_id").alias("component_id"), F.coalesce("copies", "class").alias("copy_group")
    )
    full = found.where("class is not null").join(named, "class")
    # Documents without words carry no class, so that they do not meet in one partition.
    empty = found.where("class is null").withColumns({"component_id": F.col("doc_id"), "copy_group": F.col("class")})
    columns = ["doc_id", "text_hash", "n_shingles", "component_id", "copy_group"]
    return full.select(columns).unionByName(empty.select(columns))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each component left: that with the smallest id.

    Of repeated rows (same id and text) one stays.  Another text under the same id stays unless it
    is similar too.  Documents without words stay unless they repeat each other.
    """
    found = copy_groups(docs, id_col, text_col, percent).select("doc_id", "text_hash", "copy_group")
    found = found.withColumn("row", F.xxhash64("doc_id", "text_hash")).checkpoint()
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = found.where("copy_group is not null").groupBy("copy_group").agg(F.min(place).alias("first"))
    extra = found.join(first, "copy_group").where("row <> first.row").select("row")
    repeated = found.groupBy("row").count().where("count > 1").select("row")
    row = F.xxhash64(F.col(id_col).cast("long"), F.xxhash64(F.col(text_col).cast("string")))
    # Most rows are neither extra nor repeated, and stay where they are.
    marked = mentioned(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), row.alias("row")), extra.unionByName(repeated))
    doubtful = marked.where("maybe").join(extra.distinct(), "row", "left_anti").dropDuplicates(["row"])
    return marked.where("not maybe").select("doc.*").unionByName(doubtful.select("doc.*"))


class _Sketch:
    """Counts shingles by cell; it has the same size for any number of values."""

    def __init__(self) -> None:
        self.counts = np.zeros(1 << SKETCH_BITS, np.int32)
        self.waiting: list[np.ndarray] = []

    def add(self, values: np.ndarray) -> None:
        self.waiting.append(_cells(values))
        if sum(map(len, self.waiting)) >= 1 << SKETCH_BITS:
            self._count()

    def _count(self) -> None:
        if self.waiting:
            self.counts += np.bincount(np.concatenate(self.waiting), minlength=len(self.counts)).astype(np.int32)
            self.waiting = []

    def parts(self) -> dict[str, pa.Array]:
        self._count()
        blocks = [pa.compress(b.tobytes(), "zstd", asbytes=True) for b in self.counts.reshape(SKETCH_PARTS, -1)]
        return {"part": pa.array(range(SKETCH_PARTS), pa.int32()), "counts": pa.array(blocks, pa.binary())}


def _cells(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _summed(sketches: DataFrame) -> np.ndarray:
    """The sum of the sketches of all tasks, given as rows (part, counts)."""
    width = (1 << SKETCH_BITS) // SKETCH_PARTS
    read = lambda block: np.frombuffer(pa.decompress(block, width * 4, "zstd"), np.int32)

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                total[part] = total.get(part, 0) + read(counts)
        if total:
            blocks = [pa.compress(c.tobytes(), "zstd", asbytes=True) for c in total.values()]
            yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array(blocks, pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    counts = np.zeros((SKETCH_PARTS, width), np.int32)
    for part, block in sketches.select("part", "counts").repartition(SKETCH_PARTS, "part").mapInArrow(add, schema).collect():
        counts[part] = read(bytes(block))
    return counts.ravel()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every text, and at the end the frequency sketch of all texts of the task."""
    sketch = _Sketch()
    for batch in slices(batches):
        sets = list(shingle_sets(batch["text"]))
        sketch.add(np.concatenate(sets))
        yield _table(
            _DESCRIBED_TYPES,
            doc_id=batch["doc_id"],
            text_hash=batch["text_hash"],
            n_shingles=pa.array([len(s) for s in sets], pa.int64()),
            **{"class": pa.array(signatures(sets), mask=np.array([not len(s) for s in sets]))},
        )
    yield _table(_DESCRIBED_TYPES, **sketch.parts())


_DESCRIBED = "doc_id long, text_hash long, n_shingles long, class long, part int, counts binary"
_DESCRIBED_TYPES = pa.schema(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "n_shingles": pa.int64(), "class": pa.int64(), "part": pa.int32(), "counts": pa.binary()}
)


def _table(schema: pa.Schema, **columns: pa.Array) -> pa.RecordBatch:
    """Rows of a schema; columns that are not given are null."""
    rows = len(next(iter(columns.values())))
    return pa.record_batch([columns.get(f.name, pa.nulls(rows, f.type)) for f in schema], schema=schema)


_PREFIXES = "class long, node long, marks array<long>, details array<long>, frequent array<long>, bucket int, block binary"
_PREFIXES_TYPES = pa.schema(
    {
        "class": pa.int64(), "node": pa.int64(), "marks": pa.list_(pa.int64()), "details": pa.list_(pa.int64()),
        "frequent": pa.list_(pa.int64()), "bucket": pa.int32(), "block": pa.binary(),
    }
)


def _prefixes(frequency: np.ndarray, percent: int, buckets: int):
    """A function giving the sets of texts by their prefixes: names of the first order's shingles, bitmaps of the others'.

    Names travel in blocks, one for each bucket and task, as they take least room together.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in slices(batches):
            sets = list(shingle_sets(batch["text"]))
            classes, firsts = np.unique(signatures(sets), return_index=True)
            rows = [(c, i) for c, i in zip(classes.tolist(), firsts.tolist(), strict=True) if len(sets[i])]
            if not rows:
                continue
            sets, nodes = [sets[i] for _, i in rows], batch["node"].to_numpy()[[i for _, i in rows]]
            ends = np.cumsum([len(s) for s in sets])[:-1]
            members = np.concatenate(sets)
            often = frequency[_cells(members)].astype(np.uint64) << np.uint64(56)
            first, *others = ([_first(p, percent) for p in np.split(_places(members, often, order), ends)] for order in ORDERS)
            own = [parity(s, max(PARITY_BITS, 1 << (len(s) - 1).bit_length())) for s in sets]
            # Cells of a longer sketch that fall on one of a shorter sketch add up to it.
            marks = [np.bitwise_xor.reduce(o.reshape(-1, PARITY_BITS // 8)) for o in own]
            details = [np.concatenate([*map(filled, prefixes), o]) for *prefixes, o in zip(*others, own, strict=True)]
            sizes = np.array([len(p) for p in first])
            first, holders = np.concatenate(first), np.repeat(nodes, sizes)
            names = first << np.uint64(8) >> np.uint64(64 - NAME_BITS)
            certain = first >= np.uint64(FREQUENT << 56)
            waiting.append((names[~certain], holders[~certain]))
            held += len(waiting[-1][0])
            yield _table(_PREFIXES_TYPES, **{
                "class": pa.array([c for c, _ in rows], pa.int64()),
                "node": pa.array(nodes, pa.int64()),
                "marks": _lists(np.concatenate(marks), [len(m) // 8 for m in marks]),
                "details": _lists(np.concatenate(details), [len(d) // 8 for d in details]),
                "frequent": _lists(names[certain], np.add.reduceat(certain, np.cumsum(sizes) - sizes, dtype=np.int64)),
            })
            if held >= WAITING_NAMES:
                yield _blocks(waiting, buckets)
                waiting, held = [], 0
        if waiting:
            yield _blocks(waiting, buckets)

    return describe


def _lists(values: np.ndarray, sizes) -> pa.Array:
    """A column of lists of the given sizes, from the bytes of all their 64-bit numbers."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _blocks(waiting: list[tuple[np.ndarray, np.ndarray | int]], buckets: int) -> pa.RecordBatch:
    """A row for each bucket with the names that fall in it, in order, and the nodes that hold them."""
    names = np.concatenate([n for n, _ in waiting])
    nodes = np.concatenate([np.broadcast_to(node, len(n)) for n, node in waiting]).astype(np.uint64)
    bucket = names % np.uint64(buckets)
    # Names leave the highest bits free for the bucket.
    order = np.argsort(bucket << np.uint64(NAME_BITS) | names)
    names, nodes, bucket = names[order], nodes[order], bucket[order]
    there, starts = np.unique(bucket, return_index=True)
    blocks = []
    for a, b in zip(starts, np.append(starts, len(names))[1:], strict=True):
        # Steps between neighbours are small; with equal bytes side by side they compress well.
        steps = np.diff(names[a:b], prepend=np.uint64(0))
        blocks.append(pa.compress(np.stack([steps, nodes[a:b]]).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True))
        blocks[-1] = int(b - a).to_bytes(8, "little") + blocks[-1]
    return _table(_PREFIXES_TYPES, bucket=pa.array(there.astype(np.int32)), block=pa.array(blocks, pa.binary()))


def _shared(table: pa.Table) -> pa.Table:
    """The names of a bucket that several nodes hold, as rows (group, class, count)."""
    parts = []
    for block in table["block"].to_pylist():
        n = int.from_bytes(block[:8], "little")
        planes = np.frombuffer(pa.decompress(block[8:], 16 * n, "zstd"), np.uint8).reshape(8, -1)
        steps, nodes = np.ascontiguousarray(planes.T).view(np.uint64).reshape(2, n)
        parts.append((np.cumsum(steps, dtype=np.uint64), nodes))
    names, nodes = (np.concatenate(x).view(np.int64) for x in zip(*parts, strict=True))
    order = np.argsort(names, kind="stable")
    names, nodes = names[order], nodes[order]
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    sizes = np.diff(starts, append=len(names))
    counts = np.repeat(sizes, sizes)
    several = counts > 1
    return pa.table({"group": names[several], "class": nodes[several], "count": counts[several]})


def _merged(rows: pa.Table) -> pa.Table:
    """The rows of ``_shared`` with one group for all names that the same nodes hold.

    Copies share many names, and one of them says as much as all.  The group's number comes from
    its nodes, so equal groups of different buckets get the same one; ``count`` adds up.
    """
    names, nodes, counts = (rows[c].to_numpy() for c in ("group", "class", "count"))
    if not len(names):
        return rows
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    sizes = np.diff(starts, append=len(names))
    held = mix(np.add.reduceat(mix(nodes.view(np.uint64), 21), starts), 22).view(np.int64)
    _, firsts, times = np.unique(held, return_index=True, return_counts=True)
    repeats = np.zeros(len(starts), np.int64)
    repeats[firsts] = times
    repeats = np.repeat(repeats, sizes)
    kept = repeats > 0
    return pa.table({"group": np.repeat(held, sizes)[kept], "class": nodes[kept], "count": (counts * repeats)[kept]})


def _near(percent: int) -> str:
    """What every similar pair meets: close sizes and close parities."""
    differ = " + ".join(f"bit_count(marks[{i}] ^ marks_a[{i}])" for i in range(PARITY_BITS // 64))
    return f"100 * least(size, size_a) >= {percent} * greatest(size, size_a) and {_few(differ, percent)}"


def _few(differ: str, percent: int) -> str:
    return f"{100 + percent} * ({differ}) <= {100 - percent} * (size + size_a)"


def _alike(percent: int) -> str:
    """What every similar pair meets besides: a shared prefix under every further order and close parities of their own size."""
    tests, words = [], PREFIX_BITS // 64
    for start in range(0, words * (len(ORDERS) - 1), words):
        tests.append("(" + " | ".join(f"(details[{i}] & details_a[{i}])" for i in range(start, start + words)) + ") <> 0")
    start = words * (len(ORDERS) - 1)
    least = f"(least(size(details), size(details_a)) - {start})"
    # The halves of a sketch twice as long add up to the shorter one's cells.
    word = lambda x: f"({x}[i] ^ if(size({x}) - {start} > {least}, {x}[i + {least}], 0L))"
    differ = f"aggregate(sequence({start}, {start} + {least} - 1), 0, (n, i) -> n + bit_count({word('details')} ^ {word('details_a')}))"
    far = f"greatest(size(details), size(details_a)) - {start} > 2 * {least}"
    return " and ".join([*tests, f"({far} or {_few(differ, percent)})"])


def parity(shingles: np.ndarray, bits: int = PARITY_BITS) -> np.ndarray:
    """For each of ``bits`` cells, whether it holds an odd number of members.

    Two sets differ in at least as many members as their parities differ in bits.
    """
    cells = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(cells, minlength=bits) & 1).astype(np.uint8))


def filled(shingles: np.ndarray, bits: int = PREFIX_BITS) -> np.ndarray:
    """For each of ``bits`` cells, whether it holds a member; sets without a common cell share none."""
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) > 0)


def frequency_classes(sketches: DataFrame) -> np.ndarray:
    """How much more often than usual each cell of shingles occurs, in powers of two.

    It only shapes the orders: cells that mix rare and frequent shingles cost time, never a link.
    """
    counts = _summed(sketches)
    usual = np.median(counts)
    over = np.maximum(0, counts - usual - 5 * np.sqrt(usual) - 4)
    return np.ceil(np.log2(1 + over)).astype(np.uint8)


def prefix(shingles: np.ndarray, often: np.ndarray, order: int, percent: int) -> np.ndarray:
    """Places of the first members of a set under an order, enough that similar sets must share one.

    ``often`` has the frequency class of each member in its highest byte, and so have the places.
    """
    return _first(_places(shingles, often, order), percent)


def _places(shingles: np.ndarray, often: np.ndarray, order: int) -> np.ndarray:
    return often | mix(shingles, order) >> np.uint64(8)


def _first(places: np.ndarray, percent: int) -> np.ndarray:
    size = len(places) + (-percent * len(places) // 100) + 1
    return np.partition(places, size - 1)[:size]
