"""Find known licence texts by looking up the digest of a canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling, title and
the names of the owners.  The canonical form removes all of that, so one hash join
against the digests of known texts finds every copy.  Whole texts are looked
up, and so is every single line, because short licence notices stand as lines of their
own in larger documents.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence matching treats as equal: written form and canonical form, in canonical text.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sub license": "sublicense",
    "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability",
    "per cent": "percent",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "favour": "favor",
    "organisation": "organization",
    "whilst": "while",
    "noncommercial": "non commercial",
    "https": "http",
}

#: Short public licence texts and the usual one-line notices, by SPDX identifier; longer texts are in license_texts.
KNOWN_TEXTS = [
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

#: A line that names the owner.  Licence texts also have lines that begin with "copyright holders" or with an item "(c)".
COPYRIGHT_LINE = (
    r"^[^\p{L}]*?(?:(?i:copyright[\s:,]*(?:\(c\)|©|[\[<{(]|\d{4})|\(c\)\s*(?:[\[<{]|\d{4}))|©|"
    r"Copyright (?!Holder|Owner|Notice|Licen|Law|Act|Treat|Right|Interest|Statement|Disclaimer)\p{Lu})"
    r".*?(?=$|(?i:\b(?:everyone|permission|redistribution)\b))"
)
NOT_A_WORD = r"[^\p{L}\p{N}]+"

#: Canonical texts with one of these phrases have parts that differ between copies of one licence.
VARIED_TEXTS = [
    "permission is hereby granted",
    "permission to use copy",
    "redistribution and use in source",
    "everyone is permitted to copy",
    "end of terms and conditions",
    "provided as is without any express",
]
#: Such parts and what stands for them: title, notice of the publisher, advice after the terms, item numbers and names.
VARIED_PARTS = {
    r"^(?:(?:the|mit|expat|isc|x11|bsd|0bsd|zlib|new|modified|simplified|revised|free|[0-4]|zero|two|three|clause|software|"
    r"license) )*(?:copyright .{0,200}?|(?:.{0,100}? )?all rights reserved )?"
    r"(?=permission is hereby |permission to use |redistribution and use |this software is provided )": "",
    r"^.{0,600}?everyone is permitted to copy and distribute verbatim copies of this license document but changing it is "
    r"not allowed ": "",
    r"end of terms and conditions (?:appendix )?how to apply .{0,3500}(?:limitations under the license|"
    r"instead of this license|why not lgpl html|that s all there is to it|president of vice)$": "end of terms and conditions",
    r"gnu general public license terms and conditions for": "terms and conditions for",
    r"gnu library general public license instead": "gnu lesser general public license instead",
    r" (?:[1-4]|[a-d]|i{1,3}|iv) (?=redistributions |neither the name |all advertising )": " ",
    r"neither the names? .{1,200}? nor the names? of (?:(?:its|their|the|any|other) )*contributors": "neither name",
    r"provided by .{1,200}? as is and any express": "provided as is and any express",
    r"(?<=purpose are disclaimed )in no event shall .{1,200}? be liable": "in no event shall they be liable",
}


def canonical_line(line: Column) -> Column:
    """One line in lower case, only words with single spaces, equal spellings unified; copyright lines are empty."""
    words = F.regexp_replace(F.lower(F.regexp_replace(line, COPYRIGHT_LINE, "")), NOT_A_WORD, " ")
    return F.trim(words)


def _equal_spelling(text: Column) -> Column:
    text = F.concat(F.lit(" "), text, F.lit(" "))
    for written, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(f" {written} "), F.lit(f" {canonical} "))
    return F.trim(text)


def _without_varied_parts(text: Column) -> Column:
    changed = text
    for part, fixed in VARIED_PARTS.items():
        changed = F.regexp_replace(changed, part, fixed)
    varied = reduce(or_, [text.contains(x) for x in VARIED_TEXTS])
    return F.when(varied, changed).otherwise(text)


def canonical_digests(text: Column) -> Column:
    """Digests of the canonical whole text (first) and of each of its canonical lines; NULL where nothing is left."""
    lines = F.transform(F.split(text, r"\r\n|\r|\n"), canonical_line)
    whole = F.array_join(F.filter(lines, lambda x: x != ""), " ")
    texts = F.transform(F.transform(F.concat(F.array(whole), lines), _equal_spelling), _without_varied_parts)
    return F.transform(texts, lambda x: F.when(x != "", F.sha2(x, 256)))


def known_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of every known licence and notice."""
    stored = [x for x in files("recobro.llm").joinpath("license_texts").iterdir() if x.name.endswith(".txt")]
    return KNOWN_TEXTS + [(x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in stored]


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``license_id`` and ``digest`` of each known text, made by the same canonical form."""
    known = spark.createDataFrame(texts or known_texts(), "license_id string, text string")
    return known.select("license_id", canonical_digests(F.col("text"))[0].alias("digest")).distinct()


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per licence text found: ``doc_id``, ``license_id``, ``whole_text`` and ``line``.

    ``whole_text`` is true where the entire document is that licence; otherwise ``line``
    is the number of the matching line, from 1.  A one-line document counts as whole.
    NULL, empty and word-free texts match nothing; repeated rows are each reported.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    known = known if known is not None else known_digests(docs.sparkSession)
    units = docs.select("doc_id", canonical_digests(F.col("text")).alias("digests")).select(
        "doc_id", F.col("digests")[0].alias("whole"), F.posexplode("digests").alias("line", "digest")
    )
    part = (F.col("line") == 0) | (F.col("digest") != F.col("whole"))
    return (
        units.where(F.col("digest").isNotNull() & part)
        .join(known, "digest")
        .select(
            "doc_id",
            "license_id",
            (F.col("line") == 0).alias("whole_text"),
            F.when(F.col("line") > 0, F.col("line")).alias("line"),
        )
    )
