"""Corpus jobs over a folder of Parquet tables: functions of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.byte_pairs import encode_and_decode
from attrition.llm.common import whole_text
from attrition.llm.exact_copies import exact_copies
from attrition.llm.licences import known_licences, scan_licences
from attrition.llm.line_quality import line_quality
from attrition.llm.manifest import fold, merkle_manifest, proof_digest, row_digest
from attrition.llm.near_copies import near_copies
from attrition.llm.neighbour_votes import neighbour_scores
from attrition.llm.packing import pack_documents
from attrition.llm.repeated_passages import repeated_passages
from attrition.llm.sharding import shuffle_into_shards
from attrition.llm.text_scores import score_texts
from attrition.llm.token_alignment import align_tokens
from attrition.llm.token_counts import count_tokens
from attrition.sources.tables import read_table


def vocabulary(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of the line-frequency rules for every document."""
    judged = line_quality(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[f"quality.{f}" for f in fields], "quality.n_words_left")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return exact_copies(read_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences and licence notices in every document."""
    return scan_licences(read_table(spark, folder, "documents"), known_licences(spark))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4,096."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_and_decode(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and whether it is longer than 4,096."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"), limit=4096)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, of eight with equal row counts, and the place there of every document."""
    text = whole_text(F.col("text"))
    sizes = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    dealt = shuffle_into_shards(sizes, "doc_id", shards=8)
    return dealt.withColumn("grown_shard", F.lit(None).cast("int"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-equal texts that every document belongs to."""
    return near_copies(read_table(spark, folder, "documents"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    left = repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model of the corpus, beside that of word frequencies."""
    return score_texts(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    return align_tokens(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a Merkle manifest by language, with a check that finds altered documents.

    The check is put to the test: one document in seven claims one character more than it has, and must not verify.
    """
    fields = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    claimed = F.when(altered, row_digest(list((fields | {"n_chars": F.col("n_chars") + 1}).values())))
    placed = merkle_manifest(read_table(spark, folder, "documents"), tuple(fields), keep={"claimed": claimed})
    checked = placed.withColumn("folded_root", fold(F.coalesce("claimed", "leaf"), F.col("path")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, by the labels of similar ones.

    A fifth of the documents is held out: their labels are never learned, so they can measure the scores.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = neighbour_scores(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out), label="quality"
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
