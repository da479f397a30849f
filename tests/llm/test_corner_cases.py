"""Cases that are easy to get wrong: marks for spaces, nothing to learn from, exact draws, columns of the same name."""

import math
import os
import zlib

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from attrition.llm import byte_pairs, line_quality, sharding, token_counts


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_the_mark_for_a_space_counts_as_one(spark):
    # texts made up for the test
    texts = ["a▁b", "▁", "▁▁ ▁x", "end▁", "two ▁ three\n▁four", "▁ ", "été▁漢字"]
    model = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model"), limit=3).collect():
        assert (r.n_bytes, r.n_tokens) == (len(texts[r.doc_id].encode()), len(model.encode(texts[r.doc_id])))


def test_merges_give_the_ids_of_the_library():
    letters = ["a", "B", "é", "ß", "Σ", "ς", "漢", "1", "23", "'s", "'", ".", "...", "🙂", "\xa0", "İ", "ﬁ", "<|endoftext|>", "-", "the", "ing"]
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(letters, rng.integers(1, 9))) for _ in range(5000)]
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        coder = byte_pairs.byte_pairs(file.read())
    expected = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(words, add_special_tokens=False)]
    assert list(coder.words.join([w.encode() for w in words])) == expected


def test_draws_follow_the_exact_law():
    for good, bad, draws in ((5, 7, 4), (30, 2, 20), (400, 900, 300), (1, 0, 1), (3, 9, 12)):
        counts, chances = sharding.count_chances(good, bad, draws)
        exact = [math.comb(good, int(k)) * math.comb(bad, draws - int(k)) / math.comb(good + bad, draws) for k in counts]
        assert np.allclose(chances, exact, atol=1e-12) and abs(sum(exact) - 1) < 1e-12
    rng = np.random.default_rng(2)
    drawn = [sharding.draw_hypergeometric(rng, 4 * 10**9, 6 * 10**9, 10**6) for _ in range(300)]
    assert abs(np.mean(drawn) - 400_000) < 150 and 400 < np.std(drawn) < 580


def test_columns_with_the_names_of_results(spark):
    docs = spark.createDataFrame([(1, "some words", "h", "x", 7, 9)], "doc_id long, text string, source string, quality string, shard int, slot int")
    judged = line_quality.line_quality(docs, into="verdict").first()
    assert judged.quality == "x" and judged.verdict.n_words == 2
    dealt = sharding.shuffle_into_shards(docs, "doc_id", shards=2).first()
    assert dealt.slot == 0 and dealt.shard in (0, 1) and dealt.quality == "x"
