"""Count tokens by looking pre-tokens up: first in a broadcast table, then in a worker's cache."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from attrition.llm.arrow_text import portions

#: A pre-token is frequent if it is at least this share of a task's and of all pre-tokens, so there are at most 20,000.
FREQUENT = 1 / 20_000
#: Pre-tokens held while counting, and in the cache of a worker.
HELD = 500_000

#: With an added space ahead, a text is a row of these: spaces and what follows, or a line break and what follows.
PRE_TOKEN = re.compile(rb" +[^ \n]*|\n[^ \n]*")


#: The character that stands for a space in the vocabulary.
MARK = "\u2581".encode()


def pre_tokens(text: bytes) -> list[bytes]:
    """Parts of a text whose token counts add up to the text's.

    The vocabulary has no piece with a space after another character and none
    with a line break, so tokens never cross these places. The usual one space
    ahead of a part is left out. The tokenizer reads its own mark for a space,
    where a text has it, as a space too.
    """
    if not text:
        return []
    text = text.replace(MARK, b" ")
    if b"  " in text or b" \n" in text or text[:1] in b" \n" or text[-1:] == b" ":
        return [p.removeprefix(b" ") for p in PRE_TOKEN.findall(b" " + text)]
    return text.replace(b"\n", b" \n").split(b" ")


@lru_cache(maxsize=1)
def piece_model(definition: bytes) -> tuple[SentencePieceProcessor, dict[bytes, int]]:
    """The tokenizer and the worker's cache of pre-token lengths."""
    return SentencePieceProcessor(model_proto=definition), {}


def lengths_of(parts: list[bytes], model: SentencePieceProcessor) -> list[int]:
    """How many tokens each pre-token has.

    The tokenizer puts a space ahead of a text. A part after a line break has
    none in its text, so that one token is taken off; a lone space is one.
    """
    found = model.encode([p.decode() for p in parts], num_threads=1)
    return [len(ids) - (p[:1] == b"\n") if p else 1 for p, ids in zip(parts, found, strict=True)]


def frequent_pre_tokens(docs: DataFrame) -> list[bytes]:
    """The pre-tokens that make up at least ``FREQUENT`` of all, by a count of every text.

    What is frequent overall is so in some task; each task reports only those
    that are frequent there, which is a bounded list.
    """

    def frequent_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        total = 0
        for _, texts in portions(batches):
            for text in texts:
                parts = pre_tokens(text)
                counts.update(parts)
                total += len(parts)
            if len(counts) > HELD:
                counts = Counter({p: n for p, n in counts.items() if n >= total * FREQUENT / 2})
        often = [(p, n) for p, n in counts.items() if n >= total * FREQUENT]
        parts, numbers = zip(*often, strict=True) if often else ((), ())
        columns = [pa.array([*parts, None], pa.binary()), pa.array([*numbers, total], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "n"])

    counted = docs.mapInArrow(frequent_here, "part binary, n long").groupBy("part").agg(F.sum("n").alias("n"))
    totals = counted.orderBy(F.col("part").isNotNull(), F.desc("n")).limit(round(1 / FREQUENT) + 1).collect()
    return [bytes(row.part) for row in totals[1:] if row.n >= totals[0].n * FREQUENT]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the tokens of every whole text.

    ``tokenizer`` is the path of a SentencePiece model. Returns ``doc_id,
    n_bytes, n_tokens, over_limit`` for each row; ``over_limit`` tells if there
    are more than ``limit`` tokens. A null or empty text has none.

    Pre-token lengths come from a broadcast table of at most 20,000 frequent
    ones, else from the worker's cache, which runs the tokenizer once for each
    new one. Texts and pre-tokens are not shuffled.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    definition = Path(tokenizer).read_bytes()
    often = frequent_pre_tokens(named.select("text"))
    table = spark.sparkContext.broadcast(dict(zip(often, lengths_of(often, piece_model(definition)[0]), strict=True)))
    shared = spark.sparkContext.broadcast(definition)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = table.value
        model, cache = piece_model(shared.value)
        for part, texts in portions(batches):
            cut = [pre_tokens(t) for t in texts]
            if len(cache) > HELD:
                cache.clear()
            new = list(set().union(*cut) - frequent.keys() - cache.keys())
            cache.update(zip(new, lengths_of(new, model), strict=True))
            tokens = [sum(frequent[p] if p in frequent else cache[p] for p in parts) for parts in cut]
            columns = [
                part.column("doc_id"),
                pa.array([len(t) for t in texts], pa.int64()),
                pa.array(tokens, pa.int64()),
                pa.array([n > limit for n in tokens], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = named.schema["doc_id"].dataType.simpleString()
    return named.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
