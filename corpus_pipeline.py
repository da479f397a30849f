"""From raw documents to packed training sequences, one stage after the other.

Verdicts go by ``doc_id``: rows that share an id stay if one of them does, and
so do rows without an id. The documents may have any other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.common import stored
from attrition.llm.exact_copies import exact_copies
from attrition.llm.jobs import vocabulary
from attrition.llm.line_quality import line_quality
from attrition.llm.near_copies import near_copies
from attrition.llm.packing import pack_documents
from attrition.llm.repeated_passages import repeated_passages
from attrition.sources.tables import read_table


def with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The documents' own columns, with their text taken from the column ``text``."""
    new = {"text": F.col(text)}
    if "n_chars" in columns:
        new["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return docs.select(*[new.get(c, F.col(c)).alias(c) for c in columns])


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the lines that a host repeats, and the documents that are poor or left with little text."""
    return with_text(line_quality(docs, into="_judged").filter("_judged.kept"), "_judged.clean_text", docs.columns)


def keep_rows(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents that were judged as ``kept``; there is no verdict on those without an id, which stay."""
    kept = judged.filter("coalesce(kept, true)").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return keep_rows(docs, exact_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near-equal texts."""
    return keep_rows(docs, near_copies(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the passages that earlier documents have, and the documents that are nothing else."""
    changed = repeated_passages(docs).filter("n_removed > 0").select("doc_id", F.col("kept_text").alias("_left"))
    left = docs.join(changed, "doc_id", "left").withColumn("_left", F.coalesce("_left", "text"))
    return with_text(left.filter("_left <> ''"), "_left", docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 4,096."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each reads what the one before has written."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
