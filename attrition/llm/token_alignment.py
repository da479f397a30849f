"""Align two tokenizers over a corpus: which of their tokens cover the same bytes, and in how many documents."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from attrition.llm.arrow_text import portions
from attrition.llm.byte_pairs import byte_letters
from attrition.llm.common import stored
from attrition.llm.perfect_hash import PerfectHash

#: How the byte-level vocabulary cuts a text before merging: English endings, letters, digits, other characters, white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Chunks held in the cache of a worker, and pairs held while counting.
HELD = 300_000
#: Bytes of new chunks given to the tokenizers at a time.
AT_ONCE = 1 << 16
#: Counts in a block of a count vector.
BLOCK = 1 << 16
#: Count vectors added up in one step.
FAN = 32
#: Bytes of packed links read at a time.
LINKS_AT_ONCE = 1 << 19
#: A pair is one number: the first vocabulary's id and, in the lower bits, the second's.
SHIFT = 20


def chunks_of(text: bytes) -> list[bytes]:
    """The text with a space ahead, cut before every run of spaces.

    Neither tokenizer has a token across such a place, so that a chunk has the
    same tokens in every text. Spaces at the end of the text stay with its last word.
    """
    if not text:
        return []
    parts = text.split(b" ")
    if b"" not in parts:
        return [b" " + p for p in parts]
    joined: list[bytes] = []
    ahead = b" "
    for p in parts:
        if p:
            joined.append(ahead + p)
            ahead = b" "
        else:
            ahead += b" "
    if len(ahead) > 1:
        joined[-1:] = [b"".join(joined[-1:]) + ahead[:-1]]
    return joined


class Alignment:
    """The tokens of a list of chunks, in flat arrays.

    ``groups`` has, for each group of tokens that cover the same bytes, its
    chunk; ``first`` and ``second`` the ids, ``of_first`` and ``of_second``
    their groups.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray, ends: tuple[np.ndarray, np.ndarray], chunk_ends: np.ndarray):
        cuts = np.intersect1d(*ends, assume_unique=True)
        self.first, self.second = first, second
        self.of_first, self.of_second = (np.searchsorted(cuts, e) for e in ends)
        self.groups = np.searchsorted(chunk_ends, cuts)
        self.n_first, self.n_second = (np.bincount(g, minlength=len(cuts)) for g in (self.of_first, self.of_second))
        self.chunks = len(chunk_ends)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens that share a group, as a number, and its chunk."""
        times = self.n_second[self.of_first]
        starts = (np.cumsum(self.n_second) - self.n_second)[self.of_first]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        pairs = np.repeat(self.first << SHIFT, times) | self.second[np.repeat(starts, times) + within]
        return pairs, np.repeat(self.groups[self.of_first], times)

    def texts(self) -> list[str]:
        """The groups of every chunk, each as ``1,2|3;``: the first tokenizer's ids, then the second's."""
        ids = np.empty(len(self.first) + len(self.second), np.int64)
        marks = np.full(len(ids), ",")
        before = np.cumsum(self.n_second) - self.n_second
        at_first = np.arange(len(self.first)) + before[self.of_first]
        at_second = np.arange(len(self.second)) + np.cumsum(self.n_first)[self.of_second]
        ids[at_first], ids[at_second] = self.first, self.second
        size = np.cumsum(self.n_first + self.n_second)
        marks[size - 1 - self.n_second], marks[size - 1] = "|", ";"
        parts = [f"{i}{m}" for i, m in zip(ids.tolist(), marks.tolist(), strict=True)]
        stops = np.zeros(self.chunks, np.int64)
        np.maximum.at(stops, self.groups, size)
        return ["".join(parts[a:b]) for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]


class TokenizerPair:
    """A byte-level vocabulary (JSON text) and a SentencePiece model that puts a space ahead of a text."""

    def __init__(self, byte_level: str, pieces: bytes):
        definition = json.loads(byte_level)
        letters = {c: b for b, c in enumerate(byte_letters())}
        special = {t["content"] for t in definition["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in definition["model"]["vocab"].items() if t not in special}
        self.byte_level = tiktoken.Encoding("byte level", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.model = SentencePieceProcessor(model_proto=pieces)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.sizes[i] = len(token)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [
            bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]
        self.piece_sizes = np.array([len(p) for p in self.pieces])

    def align(self, chunks: list[bytes]) -> tuple[Alignment, list[int]]:
        """The alignment of the chunks whose bytes both tokenizers keep, and the places of those chunks."""
        good: list[int] = []
        ids: tuple[list[int], list[int]] = ([], [])
        start = held = 0
        # spaces at the end of a chunk would run into the next one
        for i, chunk in enumerate(chunks):
            held += len(chunk)
            if held > AT_ONCE or i + 1 == len(chunks) or chunk.endswith(b" "):
                self._add(chunks, start, i + 1, good, ids)
                start, held = i + 1, 0
        first, second = (np.array(x, np.int64) for x in ids)
        ends = np.cumsum(self.sizes[first]), np.cumsum(self.piece_sizes[second])
        return Alignment(first, second, ends, np.cumsum([len(chunks[i]) for i in good], dtype=np.int64)), good

    def _add(self, chunks: list[bytes], start: int, stop: int, good: list[int], ids: tuple[list[int], list[int]]) -> None:
        if start == stop:
            return
        text = b"".join(chunks[start:stop])
        second = self.model.encode(text[1:].decode(), num_threads=1)
        if b"".join(map(self.pieces.__getitem__, second)) == text:
            ids[0].extend(self.byte_level.encode_ordinary(text.decode()))
            ids[1].extend(second)
            good.extend(range(start, stop))
        elif stop - start > 1:
            middle = (start + stop) // 2
            self._add(chunks, start, middle, good, ids)
            self._add(chunks, middle, stop, good, ids)


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


@dataclass(eq=False)
class PairTable:
    """In how many documents each pair is linked, by the index that the hash gives it."""

    indexes: PerfectHash
    counts: np.ndarray

    def best(self) -> np.ndarray:
        """The highest count of each of the first vocabulary's ids."""
        best = np.zeros((int(self.indexes.keys.max(initial=-1)) >> SHIFT) + 1, np.int64)
        np.maximum.at(best, self.indexes.keys >> SHIFT, self.counts)
        return best

    def of(self, pairs: np.ndarray) -> np.ndarray:
        return self.counts[self.indexes.index(pairs)]


class AlignedTexts:
    """Alignment of whole texts, which keeps that of the chunks seen before."""

    def __init__(self, tokenizers: TokenizerPair):
        self.tokenizers = tokenizers
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.numbers = np.zeros((0, 4), np.int64)
        self.texts: list[str] = []
        self.links: list[bytes] = []

    def learn(self, new: list[bytes]) -> None:
        """Add the figures of new chunks: a chunk that loses bytes has a 1 in the last column."""
        aligned, good = self.tokenizers.align(new)
        pairs, of = aligned.links()
        rows = np.zeros((len(new), 4), np.int64)
        rows[:, 3] = 1
        own = [
            np.bincount(aligned.groups, aligned.n_first, len(good)),
            np.bincount(aligned.groups, aligned.n_second, len(good)),
            np.bincount(aligned.groups, minlength=len(good)),
            np.zeros(len(good)),
        ]
        rows[good] = np.stack(own, axis=1).astype(np.int64)
        texts, links = [""] * len(new), [b""] * len(new)
        flat = pairs.astype("<i8").tobytes()
        stops = (8 * np.cumsum(np.bincount(of, minlength=len(good)))).tolist()
        for i, text, a, b in zip(good, aligned.texts(), [0, *stops], stops, strict=False):
            texts[i], links[i] = text, flat[a:b]
        self.known.update(zip(new, range(len(self.texts), len(self.texts) + len(new)), strict=True))
        self.numbers = np.concatenate([self.numbers, rows])
        self.texts += texts
        self.links += links

    def rows(self, texts: list[bytes]) -> Iterator[tuple]:
        """(n_a, n_b, n_groups, n_links, links, groups_sha256) of each text; links are packed pairs, as little-endian 64-bit numbers."""
        cut = [chunks_of(t) for t in texts]
        if len(self.known) > HELD:
            self.forget()
        new = list(set().union(*cut) - self.known.keys())
        if new:
            self.learn(new)
        for own in cut:
            at = list(map(self.known.__getitem__, own))
            sums = self.numbers[at].sum(axis=0).tolist() if at else [0] * 4
            if not at or sums[3]:
                yield 0, 0, 0, 0, b"", ""
            else:
                groups = "".join(map(self.texts.__getitem__, at))[:-1]
                links = b"".join(map(self.links.__getitem__, at))
                yield *sums[:3], len(links) // 8, packed(links), hashlib.sha256(groups.encode()).hexdigest()


@lru_cache(maxsize=1)
def aligned_texts(byte_level: str, pieces: bytes) -> AlignedTexts:
    """The aligner of a worker, which keeps its cache from task to task."""
    return AlignedTexts(tokenizer_pair(byte_level, pieces))


def added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and their counts from several lists of both."""
    pairs, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    distinct, at = np.unique(pairs, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def packed(links: bytes) -> bytes:
    """Links in few bytes: those of 10,000 texts travel together and would take 100 MB."""
    return pa.compress(links, codec="zstd", asbytes=True) if links else b""


def unpacked(part: pa.RecordBatch, links: list[bytes]) -> Iterator[bytes]:
    """The links of every text of ``part``, from its packed ones and its column ``n_links``."""
    for own, n in zip(links, part.column("n_links").to_pylist(), strict=True):
        yield pa.decompress(own, 8 * n, codec="zstd", asbytes=True) if n else b""


def linked_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the task's texts each pair is linked; a pair may come in several rows."""
    # all texts are aligned by now, and the worker may still hold what that took
    aligned_texts.cache_clear()
    tokenizer_pair.cache_clear()
    parts: list[tuple[np.ndarray, np.ndarray]] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in parts[0]], names=["pair", "n"])

    for part, links in portions(batches, LINKS_AT_ONCE, "links"):
        own = np.concatenate([np.unique(np.frombuffer(x, "<i8")) for x in unpacked(part, links)])
        parts.append(np.unique(own, return_counts=True))
        if sum(len(pairs) for pairs, _ in parts) > 4 * HELD:
            parts = [added_up(parts)]
            if len(parts[0][0]) > HELD:
                yield batch()
                parts = []
    if parts:
        parts = [added_up(parts)]
        yield batch()


def summed(vectors: DataFrame) -> DataFrame:
    """One vector of each block from those of all ``part``, added up in two steps so that no task gets all of them."""

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(v.as_py(), "<i8") for v in table.column("counts")], axis=0)
        part = pa.array([table.column("part")[0].as_py() // FAN], pa.int32())
        return pa.table({"block": table.column("block")[:1], "part": part, "counts": [total.tobytes()]})

    schema = "block int, part int, counts binary"
    some = vectors.groupBy("block", F.floor(F.col("part") / FAN)).applyInArrow(add, schema)
    return some.groupBy("block").applyInArrow(add, schema)


def pair_counts(seen: DataFrame) -> PairTable:
    """The table of distinct pairs, and in how many documents each is linked, from counts of parts of the corpus.

    Every task scatters its counts into a dense vector indexed by the hash; the
    vectors are added up block by block.
    """
    keys = seen.select("pair").distinct().toArrow().column("pair").to_numpy()
    table = PerfectHash(keys)
    shared = seen.sparkSession.sparkContext.broadcast(table)

    def scattered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            np.add.at(counts, shared.value.index(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        part = TaskContext.get().partitionId()
        blocks = [counts[i : i + BLOCK].astype("<i8").tobytes() for i in range(0, len(counts), BLOCK)]
        columns = [pa.array(range(len(blocks)), pa.int32()), pa.array([part] * len(blocks), pa.int32()), pa.array(blocks, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "part", "counts"])

    # at most FAN vectors meet in a task of either step
    vectors = seen.coalesce(FAN * FAN).mapInArrow(scattered, "block int, part int, counts binary")
    blocks = summed(vectors).orderBy("block").toArrow().column("counts")
    return PairTable(table, np.array(np.frombuffer(b"".join(b.as_py() for b in blocks), "<i8")))


def align_tokens(
    docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Align the tokens of two tokenizers in every whole text.

    ``byte_level`` is the path of a byte-level vocabulary's JSON file (A), which
    gets the text with a space ahead, ``pieces`` that of a SentencePiece model
    (B). The bytes at which a token of A and one of B both end cut the tokens
    into groups; the tokens of A and B in a group are linked.

    Returns for each row ``doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256``. The count of a pair of ids is the number of
    documents that have it linked; ``count_sum`` adds the counts of all links
    up, ``n_best`` are the links whose count is the highest of their id of A.
    A null or empty text, and one whose bytes a tokenizer changes, has zeros
    and an empty digest, and does not count.

    Texts are aligned once, and their links written; the counts are looked up
    when all links are known. What every task holds is the table of distinct pairs, at
    most one for each two ids of the vocabularies and about 20 bytes each.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    definitions = Path(byte_level).read_text(encoding="utf-8"), Path(pieces).read_bytes()
    shared = spark.sparkContext.broadcast(definitions)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligned_texts(*shared.value)
        for part, texts in portions(batches):
            columns = [pa.array(c) for c in zip(*aligner.rows(texts), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", *numbers, "links", "groups_sha256"])

    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    key = f"doc_id {named.schema['doc_id'].dataType.simpleString()}, "
    schema = key + ", ".join(f"{n} long" for n in numbers) + ", links binary, groups_sha256 string"
    texts = stored(named.mapInArrow(aligned, schema), "token-links")
    seen = stored(texts.select("n_links", "links").mapInArrow(linked_pairs, "pair long, n long"), "token-pairs")
    table = spark.sparkContext.broadcast(pair_counts(seen))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = table.value.best()
        for part, links in portions(batches, LINKS_AT_ONCE, "links"):
            pairs = np.frombuffer(b"".join(unpacked(part, links)), "<i8")
            sizes = part.column("n_links").to_numpy()
            of = np.repeat(np.arange(len(links)), sizes)
            counts = table.value.of(pairs)
            sums = [np.bincount(of, x, len(links)).astype(np.int64) for x in (counts == best[pairs >> SHIFT], counts)]
            columns = [*map(part.column, ["doc_id", *numbers]), *map(pa.array, sums), part.column("groups_sha256")]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *names, "groups_sha256"])

    names = [*numbers, "n_best", "count_sum"]
    return texts.mapInArrow(counted, key + ", ".join(f"{n} long" for n in names) + ", groups_sha256 string")
