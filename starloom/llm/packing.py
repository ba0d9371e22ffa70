"""Packing of tokenised documents into full sequences.

Only the histogram of piece lengths decides how pieces are combined, so the plan takes the same time
for any number of documents:

1. Enumerate the patterns of two or three lengths that fill a sequence exactly.
2. Fit repeat counts of the patterns to the histogram by non-negative least squares, and round them.
3. Place what is left by best fit, longest first, many equal pieces at a time.

The plan says which ranks of each length go where.  Spark numbers the pieces of each length and looks
their places up.

A document ends with one end token.  A document longer than a sequence is cut into full pieces; its
first piece takes the odd length.  Null and empty texts are packed as a lone end token.  Repeated
rows are packed separately.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The matcher of ``tiktoken`` gives up on about a million blanks in a row.
LONG_BLANK = 200_000
#: Pieces of one length are numbered in groups of about this many rows.
NUMBERED_ROWS = 20_000


class Slots(NamedTuple):
    """Runs of places: the ``count`` pieces of ``length`` from rank ``first`` on go to ``offset`` of one
    sequence each, from ``sequence`` on."""

    length: np.ndarray
    first: np.ndarray
    count: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


class Encoder:
    """Token ids of a byte-level BPE file of the ``tokenizers`` library.

    ``tiktoken`` gives the same ids from the same vocabulary in a fifth of the time.  Texts that hold one
    of the file's added tokens go through ``tokenizers`` itself, which treats them specially, and so do texts with
    a run of white space that is too long for the pattern matcher.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.path = path
        self.added = [t["content"] for t in content["added_tokens"]]
        # The file writes each byte as a printable character: printable bytes as they are, the rest from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        ranks = {
            bytes(letters[c] for c in token): rank
            for token, rank in content["model"]["vocab"].items()
            if token not in self.added
        }
        self.fast = tiktoken.Encoding("file", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def whole(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> np.ndarray:
        long_blank = len(text) >= LONG_BLANK and re.search(rf"\s{{{LONG_BLANK}}}", text)
        if long_blank or any(token in text for token in self.added):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


def tokenize(documents: DataFrame, tokenizer: str, capacity: int, end_token: int = 0) -> DataFrame:
    """(``doc_id``, ``piece``, ``start``, ``length``, ``ids``): the pieces of every document.

    ``ids`` holds little-endian unsigned 32-bit token ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    tokens = np.append(encoder.encode(text or ""), np.uint32(end_token)).astype("<u4")
                    first = len(tokens) % capacity or capacity
                    cuts = [0, *range(first, len(tokens) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append(i)
                        pieces.append(piece)
                        starts.append(a)
                        lengths.append(b - a)
                        ids.append(tokens[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(rows, pa.int64())),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def filling_patterns(capacity: int) -> np.ndarray:
    """All sets of two or three lengths that add up to ``capacity``, one row each; 0 stands for no third."""
    a = np.arange(1, capacity // 2 + 1)
    pairs = np.stack([a, capacity - a, np.zeros_like(a)], axis=1)
    a, b = np.triu_indices(capacity // 2 + 1)
    c = capacity - a - b
    triples = np.stack([a, b, c], axis=1)[(a > 0) & (c >= b)]
    return np.concatenate([pairs, triples])


def fit_repeats(patterns: np.ndarray, stock: np.ndarray, steps: int = 150) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that the lengths used match ``stock``.

    Solved by accelerated projected gradient steps; ``stock[n]`` counts the pieces of length ``n``.
    """
    target = stock.astype(float)
    target[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(column, x, len(stock)) for column in patterns.T)
        total[0] = 0
        return total

    x = np.ones(len(patterns))
    for _ in range(20):
        back = used(x)[patterns].sum(axis=1)
        largest = float(np.linalg.norm(back) / np.linalg.norm(x))
        x = back / np.linalg.norm(back)
    x = np.zeros(len(patterns))
    ahead, pace = x, 1.0
    for _ in range(steps):
        following = np.maximum(ahead - (used(ahead) - target)[patterns].sum(axis=1) / (1.05 * largest), 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = following + (pace - 1) / next_pace * (following - x)
        x, pace = following, next_pace
    return x


def plan_packing(stock: np.ndarray, capacity: int) -> Slots:
    """Places for ``stock[n]`` pieces of each length ``n`` up to ``capacity``, in few sequences."""
    left = stock.astype(np.int64).copy()
    left[0] = 0
    placed = np.zeros(capacity + 1, np.int64)
    slots: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        slots.append((length, int(placed[length]), count, sequence, offset))
        placed[length] += count
        left[length] -= count

    if left[capacity]:
        sequences = int(left[capacity])
        put(capacity, sequences, 0, 0)
    if left.any() and capacity > 2:
        patterns = filling_patterns(capacity)
        patterns = patterns[(left[patterns] > 0)[:, :2].all(axis=1) & ((patterns[:, 2] == 0) | (left[patterns[:, 2]] > 0))]
        if len(patterns):
            # Running sums are rounded, so that many small repeat counts keep their total.
            order = np.random.default_rng(5).permutation(len(patterns))
            repeats = np.diff(np.floor(np.cumsum(fit_repeats(patterns, left)[order])), prepend=0).astype(np.int64)
            for k in np.flatnonzero(repeats):
                lengths = [int(n) for n in patterns[order[k]] if n]
                count = min(int(repeats[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
                if count:
                    offset = 0
                    for n in lengths:
                        put(n, count, sequences, offset)
                        offset += n
                    sequences += count
    # Best fit for the rest: runs of sequences with the same room left are filled together.
    rooms: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def open_run(room: int, first: int, count: int) -> None:
        if room and count:
            if not runs[room]:
                insort(rooms, room)
            runs[room].append((first, count))

    for length in range(capacity - 1, 0, -1):
        while left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-int(left[length]) // (capacity // length))
                open_run(capacity, sequences, new)
                sequences += new
                continue
            room = rooms[at]
            first, count = runs[room].pop()
            if not runs[room]:
                rooms.pop(at)
            filled = min(count, int(left[length]))
            put(length, filled, first, capacity - room)
            open_run(room - length, first, filled)
            open_run(room, first + filled, count - filled)
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    return Slots(*table.T.copy())


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece`` and ``length``) and their ``sequence_id`` and ``offset``.

    Every column is kept.  Lengths must lie between 1 and ``capacity``.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    stock = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        stock[length] = count
    slots = plan_packing(stock, capacity)
    # Ranks are given in groups of bounded size, so that a very common length is no single task.
    groups = max(int(stock.max()) // NUMBERED_ROWS, 1)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")
    sizes = sizes.select("length", "_group", before.alias("_before"))
    ranked = grouped.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    )
    ranked = ranked.join(sizes, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before"))

    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = slots.length << 44 | slots.first
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | rank, "right") - 1
            places = [slots.sequence[at] + rank - slots.first[at], slots.offset[at]]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), *map(pa.array, places)],
                [*columns, "sequence_id", "offset"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.select(*columns, "_rank").mapInArrow(run, f"{fields}, sequence_id long, offset long")
