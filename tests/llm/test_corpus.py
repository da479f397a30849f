"""The corpus operators against brute force on small, partly odd, tables made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter
from functools import reduce

import pytest
from tokenizers import Tokenizer
from sentencepiece import SentencePieceProcessor

from attrition.llm import common, exact_copies, licences, line_quality, near_copies, packing, repeated_passages
from attrition.llm import byte_pairs, sharding, token_counts

WORDS = ["alpha", "Beta,", "gamma.", "été", "Straße", "12", "don't", "ΟΔΟΣ", "x", "delta", "the", "of"]


def prose(seed: int, count: int) -> str:
    """Words in an order that the seed decides."""
    return " ".join(WORDS[zlib.crc32(f"{seed}-{i}".encode()) % len(WORDS)] + str(seed % 7) * (i % 3) for i in range(count))


BASE = prose(1, 300)
TEXTS = [
    BASE,
    BASE,
    BASE.replace(" ", "\n  ", 40),
    BASE + " one more",
    prose(2, 80) + " " + " ".join(BASE.split()[50:110]) + " " + prose(3, 80),
    " ".join(BASE.split()[20:69]),
    " ".join(BASE.split()[20:70]),
    None,
    "",
    " \t\n",
    "one",
    "one",
    "a  b\n\n c \x1c d\x85e <|endoftext|>f </s> " + "z" * 300,
    "Licensed under the MIT licence!\n" + prose(4, 30),
    "RELEASED under the  MIT-License",
    prose(5, 6000),
    "same line\n" * 30,
]


@pytest.fixture(scope="module")
def docs(spark):
    os.environ["PYTHONPATH"] = os.getcwd()
    rows = [(i, t, None if i % 5 == 0 else f"h{i % 2}", i, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, label long, weight string").repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies(docs):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    found = by_id(exact_copies.exact_copies(docs))
    assert len(found) == len(TEXTS)
    for i, text in enumerate(normal):
        row = found[i]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert (row.keep_id, row.group_size, row.text_sha256) == (normal.index(text), normal.count(text), digest)


def test_text_measures(docs):
    rows = by_id(docs.select("doc_id", line_quality.text_measures(docs.text).alias("m")))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        m = rows[i].m
        assert (m.n_words, m.word_chars, m.n_dup_lines, m.n_repeat_words) == expected


def test_lines_of_a_host_go_but_copies_stay(spark):
    menu = "Home | About | Contact 12"
    rows = [(i, f"{prose(i, 40)}\n{menu}\n{prose(i + 100, 40)}", "a") for i in range(20)]
    rows += [(i, f"{menu}\nshort {i}", "a") for i in range(20, 25)] + [(i, prose(7, 60), "a") for i in range(25, 60)]
    found = by_id(line_quality.line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    for i in range(20):
        assert found[i].quality.kept and found[i].quality.clean_text == rows[i][1].replace(f"{menu}\n", "")
    assert not any(found[i].quality.kept for i in range(20, 25))
    assert all(found[i].quality.clean_text == rows[i][1] and found[i].quality.kept for i in range(25, 60))


def test_template_lines_go(spark):
    """Made-up hosts: three in ten pages share ten lines and have one of their own."""
    letters = lambda n: "".join(chr(97 + int(d)) for d in str(n))
    template = {h: [f"menu {letters(h)} entry {letters(k)}" for k in range(10)] for h in range(6)}
    rows = [
        (h * 100 + i, "\n".join([*(template[h] if i < 30 else []), f"own {letters(h)} page {letters(i)}"]), f"h{h}")
        for h in range(6)
        for i in range(100)
    ]
    judged = by_id(line_quality.line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(judged[i].quality.clean_text == text.split("\n")[-1] for i, text, _ in rows)


def test_licences(spark, docs):
    found = by_id(licences.scan_licences(docs, licences.known_licences(spark)))
    assert found[13].line_licences == ["MIT"] and found[13].text_licences == []
    assert found[14].text_licences == ["MIT"]
    assert sum(bool(r.line_licences) for r in found.values()) == 2


def test_full_licences(spark):
    """Whole MIT and BSD texts with made-up holders, in other case, punctuation and line breaks."""
    mit, bsd = ((licences.TEXTS / f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause"))
    mit = mit.replace("<year> <copyright holders>", "2019 Example Ltd.").upper().replace(",", " ;")
    body = bsd.partition("All rights reserved.")[2]
    bsd = "Copyright 2001-2004 The Example Authors. All rights reserved.\n" + "\n".join(body.replace('"', "``").split())
    texts = [(0, mit), (1, bsd), (2, mit + "\nExcept on Sundays.")]
    rows = by_id(licences.scan_licences(spark.createDataFrame(texts, "doc_id long, text string"), licences.known_licences(spark)))
    assert [rows[i].text_licences for i in range(3)] == [["MIT"], ["BSD-3-Clause"], []]


def test_packing(docs):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in TEXTS]
    rows = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), keep_ids=True).collect()
    for i, own in enumerate(ids):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert reduce(list.__add__, (r.ids for r in pieces)) == own
        assert all(r.length == 4096 for r in pieces[:-1])
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 4096


def test_best_two_fit_replaces_the_smallest():
    plan = packing.packing_plan({6: 1, 3: 1, 2: 2}, capacity=10)
    assert sorted((length, at[0][1]) for length, at in plan.items()) == [(2, 0), (3, 1), (6, 0)]


def test_byte_pairs(docs):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for i, row in by_id(byte_pairs.encode_and_decode(docs, vocabulary("word_bpe_49k.json"), keep=True)).items():
        ids = tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_counts(docs):
    model = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    for i, row in by_id(token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model"), limit=100)).items():
        n = len(model.encode(TEXTS[i] or ""))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((TEXTS[i] or "").encode()), n, n > 100)


def test_repeated_passages(docs):
    found, seen = by_id(repeated_passages.repeated_passages(docs)), set()
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        left = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(words), len(gone), left)


def shingles(text):
    words = (text or "").encode().split()
    return Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)))


def classes(texts):
    """Classes of linked texts, by comparing all pairs."""
    bags, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = (bags[i] & bags[j]).total()
            if common >= 0.8 * (bags[i].total() + bags[j].total() - common):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_copies(spark, docs):
    found = by_id(near_copies.near_copies(docs))
    assert [found[i].class_id for i in range(len(TEXTS))] == classes(TEXTS)


def test_signatures_do_not_depend_on_other_texts():
    bags = [near_copies.multiset(prose(seed, 20).encode(), near_copies.SHINGLE) for seed in range(1500)]
    together = near_copies.signatures(bags, 130)
    assert all((near_copies.signatures([bag], 130) == row).all() for bag, row in zip(bags[:100], together, strict=False))


def test_near_copies_in_a_large_band(spark):
    base = prose(9, 120).split()
    edited = lambda i, n: " ".join(f"new{i}-{k}" if k in range(7, 7 + 15 * n, 15) else w for k, w in enumerate(base))
    texts = [edited(i, i % 6) for i in range(40)]
    found = by_id(near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].class_id for i in range(len(texts))] == classes(texts)


def test_shards(spark, docs):
    rows = sharding.shuffle_into_shards(docs, "doc_id", shards=4).collect()
    places = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sorted(map(len, places.values())) == [4, 4, 4, 5]
    assert all(slots == list(range(len(slots))) for slots in places.values())
    matrix = sharding.communication_matrix([5, 0, 7, 3 * 10**9], [10**9 + 4] * 3, seed=1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 7, 3 * 10**9] and matrix.sum(axis=0).tolist() == [10**9 + 4] * 3
