"""The Merkle manifest against a plain version that builds each tree in a list."""

import hashlib
import zlib

from pyspark.sql import functions as F

from attrition.llm import jobs
from attrition.llm.manifest import fold, merkle_manifest, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root, and for every leaf its (sibling or None, comes ahead) by level."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            paths[i].append((nodes[k ^ 1] if k ^ 1 < len(nodes) else None, k % 2 == 1))
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
        at = [k // 2 for k in at]
    return nodes[0], paths


def plain(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: tree([leaf(r) for r in trees[lang]]) for lang in order}
    root, upper = tree([built[lang][0] for lang in order])
    for lang, above in zip(order, upper):
        for row, path in zip(trees[lang], built[lang][1]):
            yield row[0], leaf(row), built[lang][0], root, [tuple(s) for s in path + above]


def made_up(count):
    """Rows in six languages of very different sizes, with nulls."""
    sizes = [("en", count), (None, 300), ("de", 257), ("", 3), ("é", 2), ("fr", 1)]
    rows = [(lang, i) for lang, n in sizes for i in range(n)]
    return [
        (k * 7 - 50, f"s{k % 3}" if k % 5 else None, lang, k if k % 4 else None, f"text {i} ü" if i % 6 else None)
        for k, (lang, i) in enumerate(rows)
    ]


def test_proofs_are_those_of_the_plain_trees(spark):
    for rows in (made_up(1500), made_up(1)[:1], [(1, None, "en", None, ""), (2, "x", "en", 1, None)]):
        docs = spark.createDataFrame(rows, SCHEMA).withColumn("level", F.lit("clash")).withColumn("tree", F.lit(1)).repartition(5)
        got = merkle_manifest(docs).withColumn("folded", fold(F.col("leaf"), F.col("path"))).withColumn("proof", proof_digest(F.col("path")))
        found = {r.doc_id: r for r in got.collect()}
        assert len(found) == len(rows)
        for doc_id, own, subroot, root, path in plain(rows):
            r = found[doc_id]
            assert (r.leaf, r.subroot, r.root, r.folded) == (own, subroot, root, root)
            assert [(s.sibling, s.ahead) for s in r.path if s.sibling] == [s for s in path if s[0]]
            assert len(r.path) == len(path) and r.proof == digest(*[s for s, _ in path if s])
    assert merkle_manifest(docs.limit(0)).count() == 0


def test_altered_documents_do_not_verify(spark, scratch):
    spark.createDataFrame(made_up(100), SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    sizes = {r[0]: r[3] for r in made_up(100)}
    for r in jobs.document_proofs(spark, scratch).collect():
        assert r.verified == (zlib.crc32(str(r.doc_id).encode()) % 7 != 0 or sizes[r.doc_id] is None)
