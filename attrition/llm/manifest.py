"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs to it.

Rows are leaves. Each group of rows, such as a language, has a tree of its own,
and the roots of these are the leaves of one more tree. A parent is the digest
of its two children's digests; the last node of a level may be an only child.

Every node carries the interval of leaf ranks that it covers. A leaf's ancestors
are the nodes whose interval contains its rank, and the sibling on the way up is
what the parent covers besides. Trees are built and joined eight levels at a
time, so that 256 nodes at most share a key, however large a tree is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.common import let, stored

#: Levels that are built and joined at a time.
BAND = 8


def row_digest(values: Sequence[Column]) -> Column:
    """The digest of a row: SHA-256 of its values, each as its length in bytes, a colon and the value; a null as ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""

    def up(own: Column, step: Column) -> Column:
        other = F.coalesce(step["sibling"], F.lit(""))
        return F.sha2(F.when(step["ahead"], F.concat(other, own)).otherwise(F.concat(own, other)), 256)

    return F.aggregate(path, leaf, up)


def proof_digest(path: Column) -> Column:
    """The digest of all siblings on a path, from the leaf to the root."""
    return F.sha2(F.array_join(path["sibling"], ""), 256)


def ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the interval ``lo, hi`` of each leaf's rank in its ``tree``, and the tree's ``size``.

    Rows are sorted by ranges of all trees together. A rank is the place in its
    range and the number of the tree's rows in earlier ranges.
    """
    keys = ["tree", *order]
    placed = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    placed = stored(placed, "manifest-leaves").withColumn("_range", F.shiftright("_at", 33))
    ranges = placed.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.partitionBy("tree").orderBy("_range")) - F.col("_rows")
    starts = ranges.select(
        "tree", "_range", (earlier - F.col("_first")).alias("_shift"), F.sum("_rows").over(Window.partitionBy("tree")).alias("size")
    )
    rank = F.col("_at") + F.col("_shift")
    return (
        placed.join(starts, ["tree", "_range"])
        .withColumns({"lo": rank, "hi": rank + 1})
        .drop("_at", "_range", "_shift")
    )


def parents(nodes: Column) -> Column:
    """The nodes one level up, of an array of neighbouring nodes in order."""

    def parent(pair: Column) -> Column:
        digest = F.sha2(F.array_join(pair["digest"], ""), 256)
        return F.struct(pair[0]["lo"].alias("lo"), F.element_at(pair, -1)["hi"].alias("hi"), digest.alias("digest"))

    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(2))
    return F.transform(starts, lambda i: let(F.slice(nodes, i, F.lit(2)), parent))


def band_of_nodes(bottom: DataFrame, base: int) -> DataFrame:
    """All nodes (``tree, size, level, lo, hi, digest, top``) from level ``base`` up to the top of the band or tree."""
    across = F.ceil(F.col("size") / F.lit(float(1 << base))).cast("long")
    height = F.when(across == 1, 0).otherwise(F.least(F.lit(BAND), F.length(F.bin(across - 1))))
    block = F.shiftright("lo", base + BAND)
    own = F.array_sort(F.collect_list(F.struct("lo", "hi", "digest")))
    blocks = bottom.groupBy("tree", "size", block.alias("block")).agg(own.alias("own")).withColumn("height", height)
    steps = F.filter(F.sequence(F.lit(1), F.lit(BAND)), lambda k: k <= F.col("height"))
    levels = F.aggregate(steps, F.array("own"), lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))
    each = blocks.select("tree", "size", "height", F.posexplode(levels).alias("k", "nodes"))
    return each.select(
        "tree", "size", (F.col("k") + base).alias("level"), (F.col("k") == F.col("height")).alias("top"), F.inline("nodes")
    )


def paths(bottom: DataFrame, largest: int, base: int = 0) -> DataFrame:
    """``tree, lo, root, path`` of each node at level ``base``; the path has the sibling at every level up to the root.

    ``largest`` is the size of the largest tree.
    """
    step = "array<struct<level:int,sibling:string,ahead:boolean>>"
    if largest <= 1 << base:
        return bottom.select("tree", "lo", F.col("digest").alias("root"), F.array().cast(step).alias("path"))
    nodes = stored(band_of_nodes(bottom, base), "manifest-nodes")
    inner = nodes.where(~F.col("top"))
    family = F.expr("shiftright(lo, level + 1)")

    # every level on the way up whose node has a parent in this band
    levels = F.explode(F.sequence(F.lit(base), F.lit(base + BAND - 1))).alias("level")
    tops = nodes.where("top").select("tree", "lo", "size", "digest", F.col("level").alias("end"))
    start = F.shiftright("lo", base + BAND)
    ends = tops.select("tree", start.alias("block"), "end")
    ways = nodes.where(F.col("level") == base).select("tree", "lo", start.alias("block")).join(ends, ["tree", "block"])
    ways = ways.select("tree", "lo", "end", levels).where(F.col("level") < F.col("end")).withColumn("family", family)
    others = inner.select(
        "tree", "level", family.alias("family"), F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("digest").alias("sibling")
    )
    outside = ~((F.col("from") <= F.col("lo")) & (F.col("lo") < F.col("to")))
    same = [ways[c] == others[c] for c in ("tree", "level", "family")]
    found = ways.join(others, [*same, outside], "left").select(
        ways["tree"], ways["lo"], F.struct(ways["level"], "sibling", F.coalesce(F.col("from") < F.col("lo"), F.lit(False)).alias("ahead")).alias("step")
    )
    own = found.groupBy("tree", "lo").agg(F.sort_array(F.collect_list("step")).cast(step).alias("own"))

    above = paths(tops.withColumn("hi", F.col("lo") + 1), largest, base + BAND).withColumn("block", start).drop("lo")
    all_nodes = bottom.select("tree", "lo", start.alias("block")).join(own, ["tree", "lo"], "left")
    path = F.concat(F.coalesce("own", F.array().cast(step)), "path")
    return all_nodes.join(above, ["tree", "block"]).select("tree", "lo", "root", path.alias("path"))


def merkle_manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    tree: str = "lang",
    doc_id: str = "doc_id",
    keep: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The place of every row in a Merkle manifest of the table.

    A leaf is the digest of the named ``columns`` (see :func:`row_digest`). Rows
    with the same value of ``tree`` form a tree, in the order of ``doc_id`` (null
    first, rows of equal id by their digest); the trees' roots, by value and
    null first, form the upper one. Returns ``doc_id, leaf, subroot, root, path``
    for each row: ``path`` has for each level the sibling's digest, null for an
    only child, and whether it comes ahead. :func:`fold` leads from a leaf to the
    root. ``keep`` names further columns to work out of each row and return.
    An empty table gives no rows.
    """
    keep = keep or {}
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    kept = {f"_keep_{i}": c for i, c in enumerate(keep.values())}
    digest = row_digest([F.col(c) for c in columns])
    rows = docs.select(F.col(doc_id).alias("doc_id"), key.alias("tree"), digest.alias("digest"), *[c.alias(n) for n, c in kept.items()])
    leaves = stored(ranked(stored(rows, "manifest-rows"), ["doc_id", "digest"]), "manifest-ranks")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    lower = stored(paths(leaves, largest), "manifest-paths")

    roots = lower.where("lo = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    roots = stored(ranked(roots, ["name"]), "manifest-roots")
    upper = roots.join(paths(roots, roots.count()), ["tree", "lo"]).select(
        F.col("name").alias("tree"), F.col("root").alias("top"), F.col("path").alias("upper")
    )
    return leaves.join(lower, ["tree", "lo"]).join(upper, "tree").select(
        "doc_id",
        F.col("digest").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
        F.concat("path", "upper").alias("path"),
        *[F.col(n).alias(name) for n, name in zip(kept, keep, strict=True)],
    )
