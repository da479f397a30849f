"""Quality rules: drop lines that a host repeats across its documents, and documents that this depletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm.common import let, stored, whole_text, words_of

WINDOW = 8


def repeated_window_words(words: Column) -> Column:
    """How many words lie in 8-word windows that the array holds twice or more.

    Windows are compared by 64-bit hash. Most texts repeat none, which their
    count of distinct hashes shows; for the rest, sorted (hash, position)
    pairs bring equal windows together.
    """

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            same = lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"])
            return F.sort_array(F.transform(F.filter(s, same), lambda x: x["i"]))

        def union(at: Column) -> Column:
            last = F.lit(2**30)
            return F.aggregate(
                F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1), last) - p, F.lit(WINDOW))),
                F.lit(0),
                lambda total, n: total + n,
            )

        return let(let(pairs, positions), union)

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def count(w: Column) -> Column:
        repeats = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))
        return F.when(F.size(w) <= WINDOW, 0).otherwise(let(windows(w), repeats))

    return let(words, count)


def text_measures(text: Column) -> Column:
    """A struct of the counts that judge a text by itself; all are 0 for a null or empty text."""
    lines = F.filter(F.split(whole_text(text), "\n"), lambda line: F.trim(line, F.lit(" \t\x0b\f\r")) != "")
    return let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole_text(text), F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def line_hashes(text: Column) -> Column:
    """A hash for each line of the text, null for lines without a letter.

    Lines are compared by their letters alone, so that case, numbers, spacing
    and punctuation do not tell them apart.
    """
    letters = F.regexp_replace(F.lower(whole_text(text)), "[^\\p{L}\\n]+", " ")
    return F.transform(
        F.split(letters, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))
    )


def common_lines(docs: DataFrame, text: str, host: str, min_documents: int, max_share: float) -> DataFrame:
    """``(host, common)``: the hashes of the lines above the limits of each host that has any.

    A line counts once for each distinct document of the host. Documents with
    the same set of lines count as one, so that a page with many copies is
    left to deduplication instead of losing all its lines here. A marker
    line (null) that every document has gives the number of documents.
    """
    per_document = docs.select(
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.array_sort(F.array_compact(F.array_distinct(line_hashes(F.col(text))))).alias("lines"),
    ).select("host", F.xxhash64("lines").alias("document"), "lines")
    with_marker = F.array_append("lines", F.lit(None).cast("long"))
    counts = stored(
        per_document.filter("size(lines) > 0")
        .select("host", "document", F.explode(with_marker).alias("line"))
        .groupBy("host", "line")
        .agg(F.count_distinct("document").alias("documents"))
        .filter((F.col("documents") >= min_documents) | F.col("line").isNull()),
        "line-counts",
    )
    totals = counts.filter("line is null").select("host", F.col("documents").alias("of"))
    return stored(
        counts.filter("line is not null")
        .join(totals, "host")
        .filter(F.col("documents") > F.col("of") * max_share)
        .groupBy("host")
        .agg(F.collect_set("line").alias("common")),
        "common-lines",
    )


def line_quality(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    min_documents: int = 10,
    max_share: float = 0.05,
    min_words: int = 20,
    min_left: float = 0.5,
    max_repeats: float = 0.3,
    into: str = "quality",
) -> DataFrame:
    """Judge every document by its own text and by the lines that its host repeats.

    Adds a struct column named ``into``, in place of one of that name, to the
    rows, which are all kept:

    - the counts of :func:`text_measures`;
    - ``base_failed``: under ``min_words`` words, or over ``max_repeats`` of
      them in repeated 8-word windows;
    - ``clean_text``: the text without the lines found in at least
      ``min_documents`` distinct documents and over ``max_share`` of all
      documents of its host; equal to the text if there are none;
    - ``n_words_left``: the words of that;
    - ``kept``: false if ``base_failed``, or if the removed lines leave under
      ``min_words`` words or under ``min_left`` of the words.

    A null text counts as empty and fails; a null host is a host of its own;
    repeated rows get the same verdict. At most ``lines per document /
    max_share`` lines of a host can be above the limit, so each host has a
    short list, and only these lists are joined to the documents.
    """
    lists = common_lines(docs, text, host, min_documents, max_share).withColumnRenamed("common", "_common")
    joined = (
        docs.withColumn("_measures", text_measures(F.col(text)))
        .withColumn("_host", F.coalesce(F.col(host).cast("string"), F.lit("")))
        .join(lists.withColumnRenamed("host", "_host"), "_host", "left")
    )
    lines = F.arrays_zip(F.split(whole_text(F.col(text)), "\n").alias("line"), line_hashes(F.col(text)).alias("hash"))
    left = F.filter(lines, lambda x: x["hash"].isNull() | ~F.array_contains(F.col("_common"), x["hash"]))
    clean = F.when(F.col("_common").isNull(), F.col(text)).otherwise(
        F.array_join(F.transform(left, lambda x: x["line"]), "\n")
    )
    measures = F.col("_measures")
    n_left = F.when(F.col("_clean") == F.col(text), measures["n_words"]).otherwise(F.size(words_of(F.col("_clean"))))
    failed = (measures["n_words"] < min_words) | (
        measures["n_repeat_words"] * 100 > measures["n_words"] * F.lit(round(max_repeats * 100))
    )
    kept = ~failed & (F.col("_left") >= min_words) & (F.col("_left") >= measures["n_words"] * min_left)
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (
        joined.withColumn("_clean", clean)
        .withColumn("_left", n_left.cast("long"))
        .withColumn(
            into,
            F.struct(
                *[measures[f].alias(f) for f in fields],
                failed.alias("base_failed"),
                F.col("_clean").alias("clean_text"),
                F.col("_left").alias("n_words_left"),
                kept.alias("kept"),
            ),
        )
        .drop("_host", "_common", "_measures", "_clean", "_left")
    )
