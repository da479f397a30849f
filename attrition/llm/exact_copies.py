"""Exact deduplication by recipes: lists of the content-defined chunks that a text is made of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm.common import stored, whole_text

#: A chunk has at least 1,024 characters, if the text has, and ends before the next word that starts
#: with one of these pairs of letters, or else after 16,384 characters.
CHUNK = "(?s).{1024,16384}?(?= (?i:[a-f][l-z]|[p-t][h-k]))|.+"


def one_space(text: Column) -> Column:
    """The text with each run of white space replaced by one space."""
    return F.regexp_replace(whole_text(text), "[\\x20\\x09-\\x0D]{2,}|[\\x09-\\x0D]", " ")


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for white space.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every
    document: the smallest id of its group, the group's size, whether it is
    the one to keep, and the digest of the text with single spaces.

    Each text is cut into chunks at places that its content decides, and only
    the chunks' SHA-256 digests leave the task that read it. Equal digests get
    one identifier, the first place where the chunk occurs; texts are equal
    when their lists of identifiers are. So long documents never move.

    A null text counts as empty, and empty texts form one group. Rows that
    repeat both id and text are one document.
    """
    normal = docs.select(F.col(doc_id).alias("doc_id"), one_space(F.col(text)).alias("text"))
    chunks = stored(
        normal.select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.posexplode_outer(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))).alias("position", "chunk"),
        ).select("doc_id", "digest", "position", F.unhex(F.sha2("chunk", 256)).alias("chunk")),
        "chunks",
    )
    identifiers = (
        chunks.filter("chunk is not null")
        .groupBy("chunk")
        .agg(F.min(F.struct("doc_id", "position")).alias("identifier"))
    )
    placed = F.when(F.col("position").isNotNull(), F.struct("position", "identifier"))
    recipes = (
        chunks.join(identifiers, "chunk", "left")
        .groupBy("doc_id", "digest")
        .agg(F.sort_array(F.collect_set(placed)).alias("placed"))
        .select("doc_id", "digest", F.transform("placed", lambda x: x["identifier"]).alias("recipe"))
    )
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
