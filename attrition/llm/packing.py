"""Pack tokenised documents into sequences of fixed length by best-two-fit."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.arrow_text import portions
from attrition.llm.byte_pairs import byte_pairs
from attrition.llm.common import number_rows, stored

PIECES = "piece int, start long, length int, ids_crc32 long"


def cut_into_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """The pieces of each document's ids: its text's, then ``end_id``, cut every ``capacity`` ids.

    ``docs`` has ``doc_id`` and ``text``. With ``keep_ids``, a column ``ids``
    holds the piece's ids as an array.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECES}" + ", ids array<int>" * keep_ids
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = byte_pairs(definition).words
        for part, texts in portions(batches):
            rows: dict[str, list] = {name: [] for name in ("of", "piece", "start", "length", "ids_crc32", "ids")}
            for i, ids in enumerate(words.join(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    for name, value in zip(rows, (i, piece, at // 4, len(own) // 4, zlib.crc32(own)), strict=False):
                        rows[name].append(value)
                    if keep_ids:
                        rows["ids"].append(np.frombuffer(own, dtype="<i4"))
            columns = [
                part.column("doc_id").take(pa.array(rows["of"], pa.int64())),
                pa.array(rows["piece"], pa.int32()),
                pa.array(rows["start"], pa.int64()),
                pa.array(rows["length"], pa.int32()),
                pa.array(rows["ids_crc32"], pa.int64()),
                *([pa.array(rows["ids"], pa.list_(pa.int32()))] if keep_ids else []),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def fill_pattern(left: np.ndarray, capacity: int) -> dict[int, int]:
    """The lengths for one sequence, as ``{length: how many}``, from the counts ``left`` by length.

    The sequence is filled greedily with the longest piece that fits. Then its
    shortest piece may give way to two unpacked ones that fit the larger gap
    more tightly.
    """
    room, chosen = capacity, []
    taken = np.zeros_like(left)
    while room:
        fitting = np.flatnonzero(left[: room + 1] > taken[: room + 1])
        if not len(fitting):
            break
        length = int(fitting[-1])
        number = min(room // length, int(left[length] - taken[length]))
        chosen += [length] * number
        taken[length] += number
        room -= length * number
    if room and chosen:
        smallest = chosen[-1]
        gap = room + smallest
        free = left - taken
        ones = np.flatnonzero(free[: gap + 1] > 0)
        best, pair = smallest, None
        for first in ones[::-1].tolist():
            if 2 * first < best:
                break
            seconds = ones[: bisect_right(ones, min(gap - first, first))]
            if len(seconds) and seconds[-1] == first and free[first] < 2:
                seconds = seconds[:-1]
            if len(seconds) and first + int(seconds[-1]) > best:
                best, pair = first + int(seconds[-1]), [first, int(seconds[-1])]
                if best == gap:
                    break
        if pair:
            chosen[-1:] = pair
    return {length: chosen.count(length) for length in sorted(set(chosen), reverse=True)}


def packing_plan(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """Sequences for pieces known only by how many there are of each length.

    A pattern is repeated as long as its lengths last, so there are at most
    about as many patterns as lengths, whatever the number of pieces. Returns
    for each length ``(rank, sequence, offset, copies)``: from that rank on,
    pieces of the length go to the sequence and its successors, ``copies`` to
    each, from ``offset`` on.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    used, sequence = np.zeros_like(left), 0
    plan: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in counts}
    while left.any():
        pattern = fill_pattern(left, capacity)
        repeats = min(int(left[length]) // copies for length, copies in pattern.items())
        offset = 0
        for length, copies in pattern.items():
            plan[length].append((int(used[length]), sequence, offset, copies))
            used[length] += repeats * copies
            left[length] -= repeats * copies
            offset += length * copies
        sequence += repeats
    return plan


def place(plan: dict[int, list[tuple[int, int, int, int]]]) -> Callable:
    """A function for ``mapInArrow`` that turns ``length`` and ``rank`` into ``sequence_id`` and ``offset``."""
    table = {length: np.array(rows, dtype=np.int64).reshape(-1, 4) for length, rows in plan.items()}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                rows = table[int(length)]
                first, start, at, copies = rows[np.searchsorted(rows[:, 0], ranks[own], side="right") - 1].T
                turn, copy = np.divmod(ranks[own] - first, copies)
                sequence[own], offset[own] = start + turn, at + copy * length
            kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "rank"]
            names, columns = zip(*kept, ("sequence_id", pa.array(sequence)), ("offset", pa.array(offset)), strict=True)
            yield pa.RecordBatch.from_arrays(list(columns), names=list(names))

    return placed


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = 4096,
    end_id: int = 1,
    keep_ids: bool = False,
) -> DataFrame:
    """Place every document in one of few sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file for separate words. Returns a
    row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``, and ``ids`` if asked for. Only documents over the capacity have
    more than one piece. A null text counts as empty: its piece is the end id.
    Rows that repeat an id are packed each.

    Only the number of pieces of each length, at most ``capacity`` counts,
    reaches the driver, which plans patterns of lengths by best-two-fit. The
    pieces of a length are numbered and look their place up in that plan.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    pieces = stored(cut_into_pieces(named, definition, capacity, end_id, keep_ids), "token-pieces")
    plan = packing_plan(dict(pieces.groupBy("length").count().collect()), capacity)
    keyed = pieces.withColumn("_key", F.xxhash64("doc_id", "piece"))
    ranked = number_rows(keyed, "length", "_key", "rank").select(*pieces.columns, "rank")
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema]
    return ranked.mapInArrow(place(plan), ", ".join([*fields, "sequence_id long", "offset long"]))
