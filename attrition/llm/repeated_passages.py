"""Remove passages that earlier documents have, found with automata of recurring phrases."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from attrition.llm.arrow_text import portions
from attrition.llm.common import stored
from attrition.llm.shingles import run_hashes, word_hashes

#: Words of the shortest passage, and of the phrases that lead to it.
WINDOW, PHRASE = 50, 8
#: Text that one automaton is for.
SHARD_BYTES = 4 << 20
#: The low bits of a phrase's key hold its place in the text.
PLACE = np.uint64(2**28 - 1)


def phrase_places(hashes: np.ndarray) -> np.ndarray:
    """For each window of a text's word hashes, where the phrase that stands for it begins.

    It is the phrase of smallest hash in the window, so equal windows have
    equal phrases, and neighbouring windows mostly share theirs.
    """
    phrases = run_hashes(hashes, PHRASE)
    least = (phrases & ~PLACE) | np.arange(len(phrases), dtype=np.uint64)
    wanted, size = WINDOW - PHRASE + 1, 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return (least & PLACE).astype(np.int64)


def measure(docs: DataFrame) -> DataFrame:
    """``(doc_id, words, n_words, n_bytes, phrases)``: a digest of the words, and the phrases that stand for windows."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in portions(batches):
            rows = []
            for text in texts:
                words = text.split()
                places = np.unique(phrase_places(word_hashes(words))) if len(words) >= WINDOW else np.zeros(0, int)
                phrases = {b" ".join(words[p : p + PHRASE]) for p in places.tolist()}
                rows.append((xxh3_128_digest(b" ".join(words)), len(words), len(text), list(phrases)))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.binary()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            names = ["doc_id", "words", "n_words", "n_bytes", "phrases"]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        measured, f"doc_id {kind}, words binary, n_words long, n_bytes long, phrases array<binary>"
    )


def locate(docs: pa.Table, wanted: pa.Table) -> pa.Table:
    """The windows of a shard's documents that recurring phrases stand for.

    ``wanted`` has the shard's recurring phrases, and the ids of the documents
    to search. One automaton of all phrases reads each document once.
    """
    automaton = ahocorasick.Automaton()
    for phrase in wanted.column("phrase").drop_null().to_pylist():
        # one character for each byte, with the spaces that bound the words
        automaton.add_word(f" {phrase.decode('latin-1')} ", len(phrase) + 1)
    ids = set(wanted.column("doc_id").drop_null().to_pylist())
    automaton.make_automaton()
    found: list[tuple] = []
    texts = zip(docs.column("doc_id").to_pylist(), docs.column("text").cast(pa.binary()), strict=True)
    for doc_id, text in texts if len(automaton) else ():
        words = (text.as_py() or b"").split() if doc_id in ids else []
        if len(words) < WINDOW:
            continue
        hits = [end - size for end, size in automaton.iter(f" {b' '.join(words).decode('latin-1')} ")]
        if hits:
            begins = np.cumsum([0, *[len(w) + 1 for w in words]])
            recurring = np.zeros(len(words), dtype=bool)
            recurring[np.searchsorted(begins, hits)] = True
            hashes = word_hashes(words)
            at = np.flatnonzero(recurring[phrase_places(hashes)])
            found.append((np.full(len(at), len(found)), doc_id, at, run_hashes(hashes, WINDOW)[at].view(np.int64)))
    of, starts, windows = (np.concatenate([np.zeros(0, np.int64), *[f[i] for f in found]]) for i in (0, 2, 3))
    ids_found = pa.array([f[1] for f in found], docs.schema.field("doc_id").type)
    return pa.table({"doc_id": ids_found.take(pa.array(of)), "start": pa.array(starts), "window": pa.array(windows)})


def remove_covered(docs: DataFrame) -> DataFrame:
    """Drop the words of the windows that begin at ``starts``, or all words of a ``copy``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in portions(batches):
            rows = []
            flags = zip(texts, part.column("copy").to_pylist(), part.column("starts"), strict=True)
            for text, copy, starts in flags:
                words = text.split()
                kept = words
                if copy:
                    kept = []
                elif starts.is_valid:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    at = starts.values.to_numpy()
                    edges[at] += 1
                    np.subtract.at(edges, at + WINDOW, 1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string()))]
            names = ["doc_id", "n_words", "n_removed", "kept_text"]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every passage of 50 words or more that a document with a smaller id has too.

    Returns ``doc_id, n_words, n_removed, kept_text`` for each row: a word goes
    if it lies in a window of 50 words that also starts in a document with a
    smaller id; the rest is joined by single spaces. A null or empty text has
    no words. Rows that repeat an id have to repeat its text and get the same
    result.

    A phrase of eight words stands for each window. Phrases of two or more
    distinct texts recur. Shards of documents get the recurring phrases that
    they hold, compile them into an automaton, and stream their texts through
    it to locate every occurrence. Only windows with such a phrase are hashed
    and compared across documents. Of equal texts only the first takes part;
    the others are copies as a whole.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    table = stored(measure(named), "phrases")
    size = table.agg(F.sum("n_bytes")).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(size // SHARD_BYTES + 1)).alias("shard")
    firsts = table.filter(F.col("n_words") >= WINDOW).groupBy("words").agg(F.min("doc_id").alias("first"))
    phrases = table.select("words", shard, F.explode("phrases").alias("phrase"))
    recurring = phrases.groupBy("phrase").agg(F.min("words").alias("x"), F.max("words").alias("y")).filter("x < y")
    nothing = F.lit(None)
    kind = named.schema["doc_id"].dataType
    wanted = (
        phrases.select("shard", "phrase")
        .join(recurring.select("phrase"), "phrase")
        .select("shard", "phrase", nothing.cast(kind).alias("doc_id"))
        .distinct()
        .unionByName(
            firsts.select(F.col("first").alias("doc_id")).select(shard, nothing.cast("binary").alias("phrase"), "doc_id")
        )
    )
    located = (
        named.select(shard, "doc_id", "text")
        .groupBy("shard")
        .cogroup(wanted.groupBy("shard"))
        .applyInArrow(locate, f"doc_id {kind.simpleString()}, start long, window long")
    )
    windows = stored(located, "windows")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).filter("x < y")
    covered = (
        windows.join(earliest.select("window", "x"), "window")
        .filter("doc_id > x")
        .groupBy("doc_id")
        .agg(F.collect_set("start").alias("starts"))
    )
    copies = (
        table.join(firsts, "words").filter("doc_id > first").select("doc_id", F.lit(True).alias("copy")).distinct()
    )
    marked = covered.join(copies, "doc_id", "full")
    return remove_covered(named.join(marked, "doc_id", "left"))
