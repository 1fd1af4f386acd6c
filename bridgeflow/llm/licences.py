"""Finds texts that are a known licence or notice, by digests of their canonical form.

Two texts of one licence may differ in case, punctuation, line breaks, copyright lines and
spelling.  The canonical form has none of these differences, so one hash join tells which
licence a text is.  Whole documents are looked up, and each of their lines, since notices
are often one line of a longer text.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in licence texts; the first is written as the second.
SPELLINGS = {
    "licence": "license", "organisation": "organization", "favour": "favor", "honour": "honor",
    "whilst": "while", "wilful": "willful", "http:": "https:", "©": "(c)",
}
# The same for words that a line break may part.
PHRASES = {"sub license": "sublicense", "non infringement": "noninfringement", "per cent": "percent"}

# BSD texts name their holder in three places; any name there is written as these words.
HOLDERS = {
    r"neither the names? of .{1,300}? nor the names of (its|the|their) contributors":
        "neither the name of the copyright holder nor the names of its contributors",
    r"this software is provided by .{1,300}? as is and any express":
        "this software is provided by the copyright holders and contributors as is and any express",
    r"in no event shall .{1,300}? be liable": "in no event shall the copyright holder or contributors be liable",
}

# Licences by SPDX identifier, with the names that notices call them by.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
}
NOTICES = ["{}", "Released under the {}", "Licensed under {}", "Licensed under the {}", "Distributed under the {}",
           "This work is licensed under the {}", "This work is licensed under {}",
           "This software is released under the {}", "This project is licensed under the {}"]

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

TEXTS = {"MIT": MIT, "ISC": ISC} | {p.stem: p.read_text("utf-8") for p in sorted(
    (Path(__file__).parent / "licence_texts").glob("*.txt"))}

# Titles that are put above texts which have none of their own.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "ISC License (ISCL)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License",
                     "Simplified BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License",
                     "Modified BSD License", 'BSD 3-Clause "New" or "Revised" License'],
}
BSD_TITLES = ["BSD License", "The BSD License"]
# Texts are also passed on from the first of these on, or up to one of the second.
STARTS = ["Creative Commons Attribution", "CC0 1.0 Universal"]
ENDS = ["END OF TERMS AND CONDITIONS", "APPENDIX: How to apply", "How to Apply These Terms", "Exhibit A - Source",
        "Creative Commons is not a party to its public", "Creative Commons may be contacted"]
# Addresses that the Free Software Foundation has had.
ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307",
             "675 Mass Ave, Cambridge, MA 02139"]


def usual_forms(licence: str) -> set[str]:
    """The full text of ``licence`` in the forms in which it is usually passed on."""
    text = TEXTS[licence]
    starts = [0] + [text.find(s) for s in STARTS if s in text]
    ends = [len(text)] + [text.find(e) for e in ENDS if e in text]
    forms = {text[a:b] for a, b in product(starts, ends)}
    forms |= {f.replace(ADDRESSES[0], a) for f in forms for a in ADDRESSES}
    if licence.startswith("BSD"):  # clauses have numbers, letters or bullets
        forms |= {re.sub(r"(?m)^(\d)\.", lambda m: mark[int(m[1])], f) for f in forms for mark in (" abc", [""] * 4)}
    titles = TITLES.get(licence, []) + (BSD_TITLES if licence.startswith("BSD") else [])
    forms |= {f"{t}\n{f}" for f in forms for t in [*titles, "License"]}
    # On a single line, the text's own copyright line is not one any more.
    return forms | {" ".join(f.split()) for f in forms}


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in list: licence and text.  Further rows may be added to it.

    AGPL-3.0 and CC-BY-NC-4.0 are listed by their notices only, all others by their full
    texts as well.
    """
    rows = [(licence, form.format(name)) for licence, names in NAMES.items() for name in names for form in NOTICES]
    rows += [(licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES]
    rows += [(licence, form) for licence in TEXTS for form in sorted(usual_forms(licence))]
    return spark.createDataFrame(rows, "licence string, text string")


# A copyright line names a year, "(c)" or a holder.  Sentences of a licence may wrap before "copyright"
# or "(c)" as well; these are the words that go on with them.
SENTENCES = (r"(?:and|are|also|disclaimer|doctrines|holders?|if|in|including|interest|laws?|licenses?|line|notices?|on|or|"
             r"owners?|ownership|permissions?|resulting|statements?|treaty|under|you|the(?: software\b|[^\p{L}\n]*$))\b")
# The lines within the GNU licences are part of their texts.
COPYRIGHT_LINE = (
    r"(?m)^(?![^\n]*(?:free software|name of author))[^\p{L}\n]*(?:copyright\b[^\p{L}\n]*(?:\(c\)|\b\d{4}\b)|\(c\)[^\p{L}\n]*\b\d{4}\b"
    rf"|(?:copyright|\(c\))[ \t:<\[{{]+(?!{SENTENCES})\p{{L}})[^\n]*$"
    r"|^[^\p{L}\n]*all rights reserved\W*$")


def _spelled(text: Column, spellings: dict[str, str]) -> Column:
    return reduce(lambda t, s: F.replace(t, F.lit(s[0]), F.lit(s[1])), spellings.items(), text)


def _words(text: Column) -> Column:
    """``text`` without copyright lines, in lower case and without punctuation, on its own lines."""
    text = _spelled(F.lower(text), SPELLINGS)
    text = F.when(text.contains("copyright") | text.contains("(c)") | text.contains("all rights reserved"),
                  F.regexp_replace(text, COPYRIGHT_LINE, " ")).otherwise(text)
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def _form(words: Column) -> Column:
    """The canonical form of words with single spaces between them."""
    words = _spelled(words, PHRASES)
    named = reduce(lambda t, h: F.regexp_replace(t, *h), HOLDERS.items(), words)
    return F.when(words.contains("redistribution and use in source and binary forms"), named).otherwise(words)


def _parts(text: Column) -> Column:
    """Canonical forms of ``text`` and of each of its lines that has words."""
    lines = F.filter(F.transform(F.split(_words(text), "\n"), lambda x: F.trim(x)), lambda x: x != "")
    return F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.array_join(lines, " ").alias("words"))),
                    F.transform(lines, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("words"))))


def licence_matches(documents: DataFrame, known: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Documents that are a known licence text, or have a line that is one.

    Columns: the id, licence, whole_text (the licence is all of the document) and lines (how
    many lines are that licence).  NULL, empty and other texts give no row; rows that repeat
    an id are counted together.
    """
    listed = known.select("licence", F.inline(_parts(F.col("text")))).where("whole AND words != ''").select(
        "licence", _form(F.col("words")).alias("form")).select(
        "licence", F.length("form").alias("size"), F.sha2(F.col("form").cast("binary"), 256).alias("digest")).distinct()
    # Only texts as long as some listed one need a digest; there are few different lengths.
    sizes = [r["size"] for r in listed.select("size").distinct().collect()]
    text = F.col(text_column)
    forms = documents.where(text.isNotNull()).select(F.col(id_column).alias("id"), F.inline(_parts(text))).select(
        "id", "whole", _form(F.col("words")).alias("form")).where(F.length("form").isin(sizes))
    found = forms.select("id", "whole", F.sha2(F.col("form").cast("binary"), 256).alias("digest")).join(listed, "digest")
    return found.groupBy("id", "licence").agg(
        F.bool_or("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("lines")).select(
        F.col("id").alias(id_column), "licence", "whole_text", "lines")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Known licences and licence notices in all documents."""
    return licence_matches(spark.read.parquet(f"{root}/documents.parquet"), known_licences(spark))
