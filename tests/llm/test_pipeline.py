"""The corpus pipeline on a small table made up for the test, with odd rows and columns."""

import os

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_corpus import prose


def test_stages_keep_clean_documents_and_drop_copies(spark, scratch):
    texts = {i: prose(i, 90) for i in range(1, 13)}
    texts[20] = texts[3]
    texts[21] = texts[4] + " one more word"
    texts[22] = "too short"
    texts[23] = texts[5] + " " + prose(50, 60)
    texts[24] = None
    rows = [(i, t, "host", "good") for i, t in texts.items()] + [(None, prose(99, 80), None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, quality string").write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id or 0 for r in packed) == [0, *range(1, 13), 23]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = texts | {None: prose(99, 80), 23: prose(50, 60)}
    for r in packed:
        assert r.ids == [*tokenizer.encode(expected[r.doc_id], add_special_tokens=False).ids, 1]
