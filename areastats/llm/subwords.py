"""SentencePiece encoding and decoding with batched numpy dynamic programming.

Texts are cut into words where no piece can reach across.  Words of equal length advance
together, one character at a time: hashes of the substrings that end there are looked up
among the sorted hashes of all pieces, and the best piece is stored as a back pointer.

A unigram model takes the segmentation with the highest total score.  A merge-ranked (BPE)
model takes the only segmentation whose neighbouring pieces are all what merging their joint
text would give, which is the result of merging the whole word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
SLICE_ROWS = 1000
#: Pieces of words kept from batch to batch; beyond them the memory starts anew.
KEPT_PIECES = 1 << 23
#: Characters handled together, so that long texts need bounded memory.
SEGMENT_CHARS = 1 << 21
#: Words with more characters are segmented one by one, as hardly any other has their length.
LONG_WORD = 256
#: Size of the tables that spare most look-ups of pieces and of neighbouring pieces.
_FILTER_BITS, _PAIR_BITS = 20, 22
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CHAR = np.uint64(0xD6E8FEB86659FD93)
#: Stands for a character that no piece covers.
_UNKNOWN = -1


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceCoder:
    """Encodes and decodes with the pieces and scores of a SentencePiece model."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        special = lambda i: self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)
        size = self.model.get_piece_size()
        self.ids = {self.model.id_to_piece(i): i for i in range(size) if not special(i)}
        self.scores = np.array([self.model.get_score(i) for i in range(size)])
        self.merges = all(self.scores[i] == int(self.scores[i]) for i in self.ids.values())
        self.longest = max(map(len, self.ids))
        codes, bounds = _codes(list(self.ids))
        hashes = _hashes(codes, bounds[:-1], bounds[1:])
        order = np.argsort(hashes)
        self.keys, self.key_ids = hashes[order], np.array(list(self.ids.values()))[order]
        # Most substrings are no pieces; this table tells so for nearly all of them.
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        self.pieces = {i: p for p, i in self.ids.items()}
        self.asked, self.fits = np.full(1 << _PAIR_BITS, -1), np.zeros(1 << _PAIR_BITS, bool)
        self._forget()
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = self.model.is_byte(self.byte_ids[0])
        spelled = [self.pieces.get(i, "").replace(BLANK, " ").encode() for i in range(size)]
        for b, i in enumerate(self.byte_ids):
            if self.model.is_byte(i):
                spelled[i] = bytes([b])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_sizes = np.array([len(x) for x in spelled])
        self.spelled_at = np.cumsum(self.spelled_sizes) - self.spelled_sizes
        # Pieces hold blanks only in front, so a word ends where a blank follows.
        self.cut_at_blanks = not any(BLANK in p.lstrip(BLANK) for p in self.ids)
        self.cut_at_lines = not any("\n" in p for p in self.ids)

    def _forget(self) -> None:
        """Starts the memory of words anew: a number for each word's hash, and the pieces by number."""
        self.known: dict[int, int] = {}
        self.flat, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _merged(self, text: str) -> list[str]:
        """Merges a short text's characters by the rank of the joint piece, the first of equals first."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [(-self.scores[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.ids]
            if not ranks:
                break
            i = min(ranks)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _allowed(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether two neighbouring pieces stay apart when their joint text is merged."""
        size = len(self.scores) + 1
        pairs = (before + 1) * size + piece
        slots = ((pairs.astype(np.uint64) * _BASE) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)
        answers = self.fits[slots]
        open_ = np.flatnonzero(self.asked[slots] != pairs)
        if len(open_):
            new, first, back = np.unique(pairs[open_], return_index=True, return_inverse=True)
            found = np.array([self._apart(*divmod(pair, size)) for pair in new.tolist()])
            answers[open_] = found[back]
            # A slot holds the latest pair that fell into it.
            slots, last = np.unique(slots[open_[first]], return_index=True)
            self.asked[slots], self.fits[slots] = new[last], found[last]
        return answers

    def _apart(self, before: int, piece: int) -> bool:
        if not before:
            return True
        a, b = self.pieces[before - 1], self.pieces[piece]
        return self._merged(a + b) == [a, b]

    def _segment(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of one length, given as rows of characters: all in a row, and their number for each word."""
        n, length = codes.shape
        prefixes = np.zeros((length + 1, n), np.uint64)
        for j in range(length):
            prefixes[j + 1] = prefixes[j] * _BASE + (codes[:, j] + np.uint64(1)) * _CHAR
        start, piece = np.zeros((length + 1, n), np.int32), np.full((length + 1, n), _UNKNOWN)
        best = np.full((length + 1, n), -np.inf)
        best[0] = 0
        unknown = self.scores.min() - 10
        powers = np.multiply.accumulate(np.array([1] + self.longest * [_BASE], np.uint64))
        for end in range(1, length + 1):
            start[end], best[end] = end - 1, best[end - 1] + unknown
            done = np.zeros(n, bool)
            for size in range(min(self.longest, end), 0, -1):
                begin = end - size
                hashes = prefixes[end] - prefixes[begin] * powers[size]
                rows = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)] & ~done)
                at = np.minimum(np.searchsorted(self.keys, hashes[rows]), len(self.keys) - 1)
                hit = self.keys[at] == hashes[rows]
                rows, found = rows[hit], self.key_ids[at[hit]]
                if self.merges:
                    good = np.ones(len(rows), bool) if not begin else self._allowed(piece[begin, rows], found)
                    done[rows[good]] = True
                else:
                    good = best[begin, rows] + self.scores[found] > best[end, rows]
                    best[end, rows[good]] = best[begin, rows[good]] + self.scores[found[good]]
                start[end, rows[good]], piece[end, rows[good]] = begin, found[good]
        return self._followed(codes, start, piece)

    def _segment_long(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``_segment`` for one long word: pieces are looked up at all places at once, then weighed place by place."""
        length = len(codes)
        ends, sizes, found = [], [], []
        for size in range(min(self.longest, length), 0, -1):
            begins = np.arange(length - size + 1)
            hashes = _hashes(codes, begins, begins + size)
            rows = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
            at = np.minimum(np.searchsorted(self.keys, hashes[rows]), len(self.keys) - 1)
            hit = self.keys[at] == hashes[rows]
            ends.append(rows[hit] + size)
            sizes.append(np.full(hit.sum(), size))
            found.append(self.key_ids[at[hit]])
        ends, sizes, found = map(np.concatenate, (ends, sizes, found))
        # By end; the longest piece comes first, as before.
        order = np.argsort(ends, kind="stable")
        limits = np.searchsorted(ends[order], np.arange(1, length + 2)).tolist()
        sizes, found = sizes[order].tolist(), found[order].tolist()
        start, piece, best = [0] * (length + 1), [_UNKNOWN] * (length + 1), [0.0] * (length + 1)
        scores, apart = self.scores.tolist(), {}
        unknown = min(scores) - 10
        for end in range(1, length + 1):
            start[end], best[end] = end - 1, best[end - 1] + unknown
            for i in range(limits[end - 1], limits[end]):
                begin, new = end - sizes[i], found[i]
                if self.merges:
                    pair = (piece[begin] + 1, new)
                    if begin and pair not in apart:
                        apart[pair] = self._apart(*pair)
                    if not begin or apart[pair]:
                        start[end], piece[end] = begin, new
                        break
                elif best[begin] + scores[new] > best[end]:
                    start[end], piece[end], best[end] = begin, new, best[begin] + scores[new]
        steps, characters = [], codes.tolist()
        while end:
            steps.append(piece[end] if piece[end] != _UNKNOWN else -2 - characters[end - 1])
            end = start[end]
        return self._spelled_out(np.array(steps[::-1]), np.array([len(steps)]))

    def _followed(self, codes: np.ndarray, start: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follows the back pointers of all words at once."""
        rows, end, steps = np.arange(len(codes)), np.full(len(codes), codes.shape[1]), []
        while end.any():
            found = piece[end, rows]
            lone = -2 - codes[rows, end - 1].astype(np.int64)
            steps.append(np.where(end == 0, _UNKNOWN, np.where(found == _UNKNOWN, lone, found)))
            end = start[end, rows]
        steps = np.stack(steps[::-1], axis=1)
        return self._spelled_out(steps[steps != _UNKNOWN], (steps != _UNKNOWN).sum(axis=1))

    def _spelled_out(self, flat: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replaces characters without a piece, which stand as -2 less their code, by the pieces of their bytes."""
        lone = flat < 0
        if lone.any():
            spelled = [self._bytes_of(-2 - c) for c in flat[lone].tolist()]
            count = np.ones(len(flat), np.int64)
            count[lone] = [len(x) for x in spelled]
            sizes = np.add.reduceat(count, np.cumsum(sizes) - sizes)
            flat, lone = np.repeat(flat, count), np.repeat(lone, count)
            flat[lone] = np.concatenate(spelled)
        return flat, sizes

    def _bytes_of(self, code: int) -> list[int]:
        return [self.byte_ids[b] for b in chr(code).encode("utf-8", "replace")] if self.has_bytes else [self.model.unk_id()]

    def _word_starts(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where words begin: in front of a run of blanks, and around line breaks, where no piece reaches across."""
        first = np.zeros(len(codes) + 1, bool)
        if self.cut_at_blanks:
            blank = codes == ord(BLANK)
            first[1:-1] = blank[1:] & ~blank[:-1]
            if self.cut_at_lines:
                line = codes == ord("\n")
                first[:-1] |= line
                first[1:] |= line
        first[bounds] = True
        return np.flatnonzero(first[:-1])

    def _encode_words(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of the words of a stretch of text; only words not yet known are segmented."""
        if len(self.flat) > KEPT_PIECES:
            self._forget()
        names, first, place = np.unique(_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        number = np.array([self.known.get(name, -1) for name in names.tolist()])
        new = np.flatnonzero(number < 0)
        lengths = (ends - starts)[first[new]]
        flats, sizes, n = [self.flat], [self.sizes], len(self.sizes)
        for row in new[lengths > LONG_WORD].tolist():
            flat, size = self._segment_long(codes[starts[first[row]] : ends[first[row]]])
            flats.append(flat)
            sizes.append(size)
            number[row] = n
            n += 1
        for length in np.unique(lengths[lengths <= LONG_WORD]).tolist():
            rows = new[lengths == length]
            flat, size = self._segment(codes[starts[first[rows]][:, None] + np.arange(length)])
            flats.append(flat)
            sizes.append(size)
            number[rows] = np.arange(n, n + len(rows))
            n += len(rows)
        self.known.update(zip(names[new].tolist(), number[new].tolist(), strict=True))
        self.flat, self.sizes = np.concatenate(flats), np.concatenate(sizes)
        number = number[place]
        counts = self.sizes[number]
        return _gathered(self.flat, (np.cumsum(self.sizes) - self.sizes)[number], counts), counts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of every text."""
        codes, bounds = _codes([self.model.normalize(t) for t in texts])
        starts = self._word_starts(codes, bounds)
        ends = np.append(starts[1:], len(codes))
        flats, counts, i = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], 0
        while i < len(starts):
            low = starts[i]
            j = max(i + 1, int(np.searchsorted(ends, low + SEGMENT_CHARS, "right")))
            flat, count = self._encode_words(codes[low : ends[j - 1]], starts[i:j] - low, ends[i:j] - low)
            flats.append(flat)
            counts.append(count)
            i = j
        cuts = np.cumsum(np.concatenate(counts))[np.searchsorted(starts, bounds)]
        return np.split(np.concatenate(flats).astype(np.int32), cuts[1:-1]) if texts else []

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the blank that encoding puts in front."""
        return _gathered(self.spelled, self.spelled_at[ids], self.spelled_sizes[ids]).tobytes().decode("utf-8", "replace").removeprefix(" ")


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts in a row, and where each text begins (one more entry at the end)."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return codes, np.cumsum([0, *map(len, texts)])


def _hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of stretches of characters, equal for equal stretches wherever they stand."""
    powers = np.full(len(codes) + 1, _BASE, np.uint64)
    back = np.full(len(codes) + 1, pow(int(_BASE), -1, 1 << 64), np.uint64)
    powers[0] = back[0] = 1
    powers, back = np.multiply.accumulate(powers), np.multiply.accumulate(back)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * _CHAR * back[:-1], out=total[1:])
    # The last character counts once, the one before it by the base, and so on.
    return (total[ends] - total[starts]) * powers[np.maximum(ends, 1) - 1]


def _gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Stretches of ``values``, one after the other."""
    total = np.cumsum(counts)
    return values[np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + counts, counts)]


@lru_cache(maxsize=1)
def _coder(model: bytes) -> PieceCoder:
    """A process keeps its coder, and with it the words met so far, from task to task."""
    return PieceCoder(model)


def encode_texts(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_pieces``, ``piece_ids`` and ``restored``.

    ``restored`` tells whether decoding the ids gives the text back.  A null text has null
    ids; an empty one has none.  The model file is read once, where the job is started.
    """
    with open(model_file or default_model(), "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for whole in batches:
            for i in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(i, SLICE_ROWS)
                texts = batch["text"].to_pylist()
                ids = coder.encode([t or "" for t in texts])
                restored = [t is not None and coder.decode(x) == t for t, x in zip(texts, ids, strict=True)]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                flat = pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]), pa.int32())
                lists = pa.ListArray.from_arrays(pa.array(offsets), flat, mask=pa.array([t is None for t in texts]))
                columns = [batch["doc_id"], pa.array([len(x) for x in ids], pa.int64()), lists, pa.array(restored)]
                yield pa.record_batch(columns, ["doc_id", "n_pieces", "piece_ids", "restored"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_pieces long, piece_ids array<int>, restored boolean")
