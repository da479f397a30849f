"""Byte-pair encoding and decoding of whole texts, with merges done for many words at once."""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.arrow_text import portions
from attrition.llm.word_cache import WordCache

#: Unicode white space, which separates words and has no token.
WHITE = r"\t-\r \x85\xa0  -     　"
#: What the tokenizer merges within: English endings, letters, single digits, and runs of other characters.
UNIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary.

    Printable bytes stand for themselves; the others get the characters from
    256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class BytePairs:
    """The encoder and decoder of one tokenizer definition (JSON text) whose words end in ``</w>``."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary: dict[str, int] = parts["model"]["vocab"]
        suffix = parts["model"]["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], dtype=np.int64)
        self.final = np.array([vocabulary[c + suffix] for c in letters], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
        names = vocabulary | self.special
        self.names = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.names[i] = name.encode()
        self.units: dict[str, bytes] = {}
        self.words = WordCache(self.encode_words)

    def merge(self, units: list[bytes]) -> list[bytes]:
        """The ids of each unit, as little-endian 32-bit numbers.

        All units lie in one flat array of symbols. A round finds the rank of
        every neighbouring pair by binary search, then merges the pairs of
        lowest rank of every unit. Units without a mergeable pair leave.
        """
        sizes = np.array([len(u) for u in units], dtype=np.int64)
        flat = np.frombuffer(b"".join(units), dtype=np.uint8)
        symbols = self.inner[flat]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[flat[ends]]
        of = np.repeat(np.arange(len(units)), sizes)
        none = len(self.pairs)
        done: list[bytes] = [b""] * len(units)
        while len(symbols):
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), none - 1)
            ranks = np.full(len(symbols), none)
            ranks[:-1] = np.where((self.pairs[at] == keys) & (of[:-1] == of[1:]), self.ranks[at], none)
            starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            lengths = np.diff(np.r_[starts, len(of)])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            ended = lowest == none
            if ended.any():
                closed = symbols[ended].astype("<u4").tobytes()
                finished = np.flatnonzero(ended[starts])
                stops = 4 * np.cumsum(lengths[finished])
                for unit, a, b in zip(of[starts[finished]].tolist(), [0, *stops[:-1].tolist()], stops.tolist()):
                    done[unit] = closed[a:b]
                symbols, of, ranks, lowest = (x[~ended] for x in (symbols, of, ranks, lowest))
            chosen = np.flatnonzero(ranks == lowest)
            if len(chosen):
                # in a run such as "aaa" only every other pair can merge, from the left
                first = np.r_[True, np.diff(chosen) != 1]
                place = np.arange(len(chosen))
                chosen = chosen[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
                symbols[chosen] = self.merged[ranks[chosen]]
                keep = np.ones(len(symbols), dtype=bool)
                keep[chosen + 1] = False
                symbols, of = symbols[keep], of[keep]
        return done

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of texts without ASCII white space."""
        cut: list[list[str | int]] = []
        for word in words:
            parts: list[str | int] = []
            for k, text in enumerate(self.special_text.split(word.decode())):
                if k % 2:
                    parts.append(self.special[text])
                elif text:
                    composed = unicodedata.normalize("NFC", text)
                    # letter by letter, as a sigma keeps its form at a word's end
                    lower = composed.lower() if "Σ" not in composed else "".join(c.lower() for c in composed)
                    parts.extend(UNIT.findall(lower))
            cut.append(parts)
        if len(self.units) > self.words.limit:
            self.units.clear()
        new = list({p for parts in cut for p in parts if isinstance(p, str)} - self.units.keys())
        self.units.update(zip(new, self.merge([u.encode() for u in new]), strict=True))
        ids = lambda p: self.units[p] if isinstance(p, str) else p.to_bytes(4, "little")
        return [b"".join(map(ids, parts)) for parts in cut]

    def decode(self, ids: bytes) -> bytes:
        """The tokens' names with spaces between, in UTF-8: this vocabulary's definition has no decoder of its own."""
        return b" ".join(map(self.names.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def byte_pairs(definition: str) -> BytePairs:
    return BytePairs(definition)


def encode_and_decode(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", keep: bool = False
) -> DataFrame:
    """Encode every whole text and decode it again.

    ``tokenizer`` is the path of the vocabulary's JSON file. Returns ``doc_id,
    n_tokens, ids_sha256, decoded_sha256`` for each row: the digests of the
    ids as little-endian 32-bit numbers and of the decoded text; with
    ``keep``, also ``ids`` and ``decoded``. A null text counts as empty and
    has no ids. Rows are independent, so nothing is shuffled.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>, decoded string" * keep

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(definition)
        for part, texts in portions(batches):
            rows: list[tuple] = []
            for ids in coder.words.join(texts):
                decoded = coder.decode(ids)
                digests = hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()
                own = (np.frombuffer(ids, dtype="<i4"), decoded.decode()) if keep else ()
                rows.append((len(ids) // 4, *digests, *own))
            kinds = (pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=False)]
            names = [f.split()[0] for f in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=names)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(encoded, schema)
