"""Token alignment against a plain version that encodes whole texts with the libraries."""

import hashlib
import json
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from attrition.llm.byte_pairs import byte_letters
from attrition.llm.perfect_hash import PerfectHash
from attrition.llm.token_alignment import align_tokens, packed, unpacked


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Made up for the test: odd white space, marks that a tokenizer changes, special strings, long runs, many scripts.
TEXTS = [
    "the unbelievable internationalisation of tokenisers",
    "the unbelievable internationalisation of tokenisers",
    "  two  spaces   and\ttabs \n\n new lines \n",
    "été Straße ΟΔΟΣ 漢字かな交じり文 🙂🙂 naïve",
    "a▁b changed by the pieces",
    "<|endoftext|> </s> <s> <unk> it's don't 12345 3.14",
    "a\xa0 b\xa0\xa0 c　d \x85 e",
    "z" * 5000 + " " + "=" * 3000,
    " ",
    "   ",
    "\n",
    "x ",
    "",
    None,
    "nul \x00 and \x1c controls",
    "word " * 4000,
]


def plain(texts):
    first = Tokenizer.from_file(path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    names = {i: t for t, i in json.load(open(path("byte_bpe_50k.json"), encoding="utf-8"))["model"]["vocab"].items()}
    letters = {c: b for b, c in enumerate(byte_letters())}
    second = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    aligned = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        sides = []
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            sides = [[(i, bytes(letters[c] for c in names[i])) for i in a], [(i, piece(i)) for i in b]]
        if not sides or any(b"".join(t for _, t in s) != whole for s in sides):
            aligned.append([])
            continue
        ends = [np.cumsum([len(t) for _, t in s]).tolist() for s in sides]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[i for (i, _), e in zip(s, own) if lo < e <= hi] for s, own in zip(sides, ends)] for lo, hi in zip([0, *cuts], cuts)]
        aligned.append(groups)
    counts = Counter(p for groups in aligned for p in {(x, y) for a, b in groups for x in a for y in b})
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    for groups in aligned:
        links = [(x, y) for a, b in groups for x in a for y in b]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )


def test_alignment_is_that_of_whole_texts(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, pair string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in align_tokens(docs, path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).collect()}
    assert got == dict(enumerate(plain(TEXTS)))
    assert align_tokens(docs.limit(0), path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).count() == 0


def test_perfect_hash_gives_every_key_its_own_index():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**40, 50_000))
    table = PerfectHash(keys)
    assert sorted(table.index(keys)) == list(range(len(keys)))
    assert (table.keys[table.index(keys)] == keys).all()
    unknown = np.setdiff1d(np.arange(100_000), keys)
    assert (table.index(unknown) == -1).all() and len(PerfectHash(keys[:0]).index(unknown)) == len(unknown)


def test_links_travel_packed():
    links = np.tile(np.arange(50, dtype="<i8") << 20 | 7, 40).tobytes()
    own = [packed(links), packed(b"")]
    assert len(own[0]) < len(links) / 4
    part = pa.RecordBatch.from_arrays([pa.array([len(links) // 8, 0])], names=["n_links"])
    assert list(unpacked(part, own)) == [links, b""]
