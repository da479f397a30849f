"""Near-duplicate documents by BagMinHash: signatures of word-run multisets, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from attrition.llm.arrow_text import portions
from attrition.llm.common import stored
from attrition.llm.components import components
from attrition.llm.shingles import mix, multiset, run_hashes
from attrition.session import cut_lineage

#: Words in a shingle.
SHINGLE = 5
#: With these, two texts of similarity 0.8 share no band in one case of 30,000.
BANDS, ROWS = 26, 5
#: Random points drawn at a time, over all shingles of a portion.
POINTS = 200_000


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """A row of ``registers`` numbers for each multiset of ``(hashes, counts)``.

    Two multisets agree in a register with a probability of their weighted
    Jaccard similarity. Every element has a Poisson process of points in time
    and weight, the same in every multiset, and a register keeps the earliest
    point that fell to it below the element's count. The weights are cut into
    ranges of doubling width with a process each, so that a heavy element
    needs few points. Points come in order of time and end when all registers
    hold earlier ones.
    """
    hashes = np.concatenate([h for h, _ in bags])
    counts = np.concatenate([c for _, c in bags])
    of = np.repeat(np.arange(len(bags)), [len(h) for h, _ in bags])
    first = np.full((len(bags), registers), np.inf)
    parts = []
    low, width = 0, 1
    while (inside := counts > low).any():
        seeds = mix(hashes[inside] + np.uint64(low))
        parts.append((seeds, of[inside], counts[inside], np.full(len(seeds), low), np.full(len(seeds), width)))
        low += width
        width = low
    seeds, of, counts, lows, widths = (np.concatenate(x) for x in zip(*parts, strict=True))
    times, drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        number = max(1, min(registers, POINTS // len(seeds)))
        steps = np.arange(drawn + 1, drawn + number + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        draws = mix(seeds[:, None] + steps)
        waits = -np.log(((draws >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / widths[:, None]
        # added one after another, so that the sums do not depend on how many points are drawn at a time
        waits[:, 0] += times
        at = np.cumsum(waits, axis=1)
        second = mix(draws ^ np.uint64(0xD6E8FEB86659FD93))
        level = lows[:, None] + (second & np.uint64(0xFFFFFFFF)) * 2.0**-32 * widths[:, None]
        register = ((second >> np.uint64(32)) % np.uint64(registers)).astype(np.int64)
        fits = level < counts[:, None]
        np.minimum.at(first.reshape(-1), (of[:, None] * registers + register)[fits], at[fits])
        times, drawn = at[:, -1], drawn + number
        open_ = times < first.max(axis=1)[of]
        seeds, of, counts, lows, widths, times = (x[open_] for x in (seeds, of, counts, lows, widths, times))
    return first.view(np.uint64)


def sign(docs: DataFrame) -> DataFrame:
    """``(doc_id, bag, weight, bands)``: a digest of the text's multiset, its size, and a hash for each band."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in portions(batches):
            bags = [multiset(t, SHINGLE) for t in texts]
            rows = signatures(bags, BANDS * ROWS).reshape(-1, ROWS)
            bands = mix(run_hashes(rows.reshape(-1), ROWS)[::ROWS]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([xxh3_128_digest(h.tobytes() + c.tobytes()) for h, c in bags], pa.binary()),
                    pa.array([int(c.sum()) for _, c in bags], pa.int64()),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands), BANDS).cast(pa.list_(pa.int64())),
                ],
                names=["doc_id", "bag", "weight", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(signed, f"doc_id {kind}, bag binary, weight long, bands array<long>")


def verified(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose texts' multisets overlap by ``threshold`` or more."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            left, last = (np.zeros(0), np.zeros(0)), None
            for a, b in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                one, other = ((x.as_py() or "").encode() for x in (a, b))
                if one != last:
                    left, last = multiset(one, SHINGLE), one
                right = multiset(other, SHINGLE)
                _, i, j = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
                common = int(np.minimum(left[1][i], right[1][j]).sum())
                found.append(common >= threshold * (int(left[1].sum() + right[1].sum()) - common))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    text = lambda side: docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return pairs.join(text("b"), "b").join(text("a"), "a").mapInArrow(similar, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """Group documents that are linked by near-equal texts.

    Returns ``doc_id, class_id, kept`` for every id: the smallest id of its
    class, and whether it is that one. Texts are linked when the multisets of
    their runs of five words have a weighted Jaccard similarity of at least
    ``threshold``; classes are the connected components. Texts of under five
    words are linked when equal, as are null and empty ones.

    Equal multisets count as one text. The others are compared if they share a
    band, at first only with one member of the band, whose links unite nearly
    all of it. What is left, pairs of different classes within a band, is then
    compared in full unless their shingles rule a link out, so that none is
    missed however large a band is.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    table = stored(sign(named), "signatures")
    same = table.groupBy("bag").agg(F.min("doc_id").alias("doc_id"))
    banded = table.join(same.select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", "weight", F.posexplode("bands").alias("n", "value")
    ).select("doc_id", "weight", F.xxhash64("n", "value").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).filter("x < y")
    members = stored(banded.join(shared.select("band"), "band").distinct(), "bands")
    labels = members.select("doc_id", F.col("doc_id").alias("label")).distinct()
    for step in ("first", "last", "rest"):
        labelled = members.join(labels, "doc_id")
        pairs = rest_pairs(labelled, named, threshold) if step == "rest" else leader_pairs(labelled, step)
        close = F.least("weight_a", "weight_b") >= F.greatest("weight_a", "weight_b") * threshold
        links = cut_lineage(verified(pairs.filter(close).select("a", "b").distinct(), named, threshold))
        label = lambda side: labels.select(F.col("doc_id").alias(side), F.col("label").alias(f"label_{side}"))
        merged = components(
            links.join(label("a"), "a").join(label("b"), "b").select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
        )
        labels = cut_lineage(
            labels.join(merged, labels["label"] == merged["node"], "left").select(
                "doc_id", F.coalesce("root", "label").alias("label")
            )
        )
    classes = same.join(labels, "doc_id", "left").select("bag", F.coalesce("label", "doc_id").alias("class_id"))
    return (
        table.join(classes, "bag")
        .groupBy("doc_id")
        .agg(F.min("class_id").alias("class_id"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id"))
    )


def leader_pairs(labelled: DataFrame, which: str) -> DataFrame:
    """Each member of a band with the band's first or last one, where their labels differ."""
    one = F.struct("doc_id", "weight", "label")
    leaders = labelled.groupBy("band").agg((F.min(one) if which == "first" else F.max(one)).alias("leader"))
    return (
        labelled.join(leaders, "band")
        .filter("label <> leader.label")
        .select(
            F.col("leader.doc_id").alias("a"),
            F.col("leader.weight").alias("weight_a"),
            F.col("doc_id").alias("b"),
            F.col("weight").alias("weight_b"),
        )
    )


def shingle_rows(docs: DataFrame) -> DataFrame:
    """``(doc_id, shingle, n)`` for every distinct shingle of each document."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in portions(batches):
            bags = [multiset(t, SHINGLE) for t in texts]
            of = pa.array(np.repeat(np.arange(len(bags)), [len(h) for h, _ in bags]))
            hashes, counts = (np.concatenate(x) for x in zip(*bags, strict=True))
            columns = [part.column("doc_id").take(of), pa.array(hashes.view(np.int64)), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "shingle", "n"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(listed, f"doc_id {kind}, shingle long, n long")


def rest_pairs(labelled: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs of documents with different labels in a band that can be similar enough.

    Shingles are put in one order, rare ones first. The first that two texts
    share bounds what they can have in common: no more than what comes from
    there on in either. So only early shingles are joined, and the members of
    a large group whose own changes come first meet nobody.
    """
    mixed = labelled.groupBy("band").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.count("*").alias("members"))
    open_ = cut_lineage(
        labelled.join(mixed.filter("x < y and members > 3").select("band"), "band").select("doc_id", "weight", "label").distinct()
    )
    rows = stored(shingle_rows(docs.join(open_.select("doc_id"), "doc_id", "left_semi")), "shingles")
    before = Window.partitionBy("doc_id").orderBy("uses", "shingle")
    early = stored(
        rows.join(rows.groupBy("shingle").agg(F.count("*").alias("uses")), "shingle")
        .withColumn("ahead", F.sum("n").over(before) - F.col("n"))
        .filter("uses > 1")
        .join(open_, "doc_id")
        .withColumn("common", F.col("weight") - F.col("ahead"))
        .filter(F.col("common") >= F.col("weight") * threshold),
        "early-shingles",
    )
    sizes = early.groupBy("shingle", "label").agg(F.count("*").alias("size"))
    tops = sizes.groupBy("shingle").agg(F.max(F.struct("size", "label")).alias("top"), F.count("*").alias("labels"))
    tops = tops.filter("labels > 1").select("shingle", F.col("top.label").alias("top"))
    columns = ("weight", "label", "common")
    few = early.join(tops, "shingle").filter("label <> top")
    few = few.select("shingle", F.col("doc_id").alias("a"), *[F.col(c).alias(f"{c}_a") for c in columns], "top")
    others = early.select(F.col("shingle").alias("same"), F.col("doc_id").alias("b"), *[F.col(c).alias(f"{c}_b") for c in columns])
    once = (F.col("label_a") != F.col("label_b")) & ((F.col("label_b") == F.col("top")) | (F.col("a") < F.col("b")))
    needed = (F.col("weight_a") + F.col("weight_b")) * (threshold / (1 + threshold)) - 1e-6
    return few.join(others, (few["shingle"] == others["same"]) & once & (F.least("common_a", "common_b") >= needed))
