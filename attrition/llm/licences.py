"""Licence scans: look up the canonical digest of whole texts and of their lines among known licences."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.common import whole_text

#: Spellings that mean the same in a licence: each first form is read as the second.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "sub-license": "sublicense",
    "non-commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "authorised": "authorized",
    "organisation": "organization",
    "favour": "favor",
    "whilst": "while",
    "https://": "http://",
    "per cent": "percent",
    "version 2.0": "version 2",
    "version 3.0": "version 3",
    "version 4.0": "version 4",
    "by-nc 4.0": "by-nc 4",
    "by-sa 4.0": "by-sa 4",
    "by 4.0": "by 4",
    "gnu gpl": "gnu general public license",
}

#: Short licences and the notices that stand for a longer one, by SPDX identifier.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n"
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
        "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
        "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
        "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
]


#: Full texts, a file for each SPDX identifier.
TEXTS = Path(__file__).parent / "licence_texts"
TERMS_END = "END OF TERMS AND CONDITIONS"

#: A line that says who holds the rights since when; the terms themselves may also have a line that starts with "copyright".
RIGHTS_LINE = (
    "(?m)^[^\\p{L}\\n(©]*(?:copyright\\s(?!(?:holder|owner|notice|law|licen[cs]e|statement|interest|disclaimer|permission"
    "|treat|and|or|in|to|on|for|is|as|by)s?\\b)|\\(c\\)(?=.*(?:copyright|\\b\\d{4}\\b))|©).*$|^\\W*all rights reserved\\W*$"
)


def full_texts() -> list[tuple[str, str]]:
    """The full licences by SPDX identifier, also without their title and without the advice after their terms."""
    found = []
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text(encoding="utf-8").strip()
        terms = text.partition(TERMS_END)[0] + TERMS_END if TERMS_END in text else text
        found += [(path.stem, form) for whole in (text, terms) for form in (whole, whole.partition("\n\n")[2])]
    return found


def canonical(text: Column) -> Column:
    """The text without copyright lines, in lower case, with one spelling of each term and single spaces.

    Line breaks stay, so that the result can be cut into lines.
    """
    plain = F.lower(whole_text(text))
    plain = F.regexp_replace(plain, RIGHTS_LINE, "")
    for other, usual in EQUIVALENT.items():
        first, _, rest = other.partition(" ")
        if rest:  # a line may break within the term
            new = first + "$1" + usual.removeprefix(first + " ") if usual.startswith(first + " ") else usual + "$1"
            plain = F.regexp_replace(plain, f"{re.escape(first)}(\\s+){re.escape(rest)}", new)
        else:
            plain = F.replace(plain, F.lit(other), F.lit(usual))
    return F.regexp_replace(plain, "[^\\p{L}\\p{N}\\n]+", " ")


def digest_of(canonical_text: Column) -> Column:
    """The digest of a canonical text, wherever its lines break; null if it has no letter or number."""
    line = F.trim(F.regexp_replace(canonical_text, "[ \\n]+", " "))
    return F.when(line != "", F.unhex(F.sha2(line, 256)))


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``(digest, licence)`` of each known text: by default the notices and the full licences."""
    texts = [*KNOWN, *full_texts()] if texts is None else texts
    rows = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in texts])
    table = spark.range(1).select(F.inline(rows))
    return table.select(digest_of(canonical(F.col("text"))).alias("digest"), "licence").distinct()


def scan_licences(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the documents that are a known licence, or that have a line which is one.

    Returns ``doc_id, text_licences, line_licences`` for every id: sorted
    arrays of the licences whose canonical digest is that of the whole text,
    and of one of its lines. ``known`` has ``digest`` and ``licence``, from
    :func:`known_licences` or a larger table of the same form. Null and empty
    texts match nothing; rows that repeat an id give one row with the licences
    of all.

    Digests of lines join the known ones; only lines that match go on, at most
    one for each licence and document.
    """
    prepared = docs.select(F.col(doc_id).alias("doc_id"), canonical(F.col(text)).alias("text"))
    units = prepared.select(
        "doc_id",
        F.explode(
            F.array_append(
                F.transform(
                    F.array_distinct(F.split("text", "\n")),
                    lambda line: F.struct(F.lit(False).alias("whole"), digest_of(line).alias("digest")),
                ),
                F.struct(F.lit(True).alias("whole"), digest_of(F.col("text")).alias("digest")),
            )
        ).alias("unit"),
    ).select("doc_id", "unit.*")
    found = (
        units.filter("digest is not null")
        .join(known, "digest")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.when(F.col("whole"), F.col("licence")))).alias("text_licences"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("line_licences"),
        )
    )
    none = F.array().cast("array<string>")
    return (
        docs.select(F.col(doc_id).alias("doc_id"))
        .distinct()
        .join(found, "doc_id", "left")
        .select("doc_id", *[F.coalesce(c, none).alias(c) for c in ("text_licences", "line_licences")])
    )
