"""Finding licence texts and notices by the digest of their canonical form.

Copies of a licence differ in case, line breaks, punctuation, copyright
holder and spelling. With these made equal, a text is a known licence exactly
if its digest is known, so a hash join finds it. Whole documents are looked
up, and each of their lines, since a notice usually stands on a line of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import broadcast_if_small

# Spellings that count as equal, as whole words: the second replaces the first.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "organisation": "organization", "organisations": "organizations", "authorised": "authorized", "favour": "favor", "behaviour": "behavior",
    "whilst": "while", "wilful": "willful", "acknowledgement": "acknowledgment", "merchantibility": "merchantability", "non infringement": "noninfringement",
    "non commercial": "noncommercial", "per cent": "percent", "copyright owner": "copyright holder", "copyright owners": "copyright holders", "v": "version",
}

# Words after "copyright" in the sentences of licences, which may be wrapped before it; any other word there names a holder.
SENTENCE_WORDS = (
    "a also an and any are as be claims? disclaimers? doctrines for from has have holders? if in including infringement interests? is it laws? licen[sc]es? like "
    "lines? materials? may more not notices? of on or owners? ownership patents? permissions? protection resulting rights? shall statements? status that then "
    "this those to trademarks? treaty under which will with"
).replace(" ", "|")
COPYRIGHT_LINE = (
    r"^(c |portions )?(copyright )+(c\b|\d|by )|^c \d{4}|^all rights reserved$"
    rf"|^(copyright )+(?!(copyright|the|{SENTENCE_WORDS})\b)|^(copyright )+the .*\b(19|20)\d\d( all rights reserved)?$"
)

WARRANTY = """IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission."""
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_TERMS = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""
ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Whole licences, each in a file named by its identifier; what follows an underscore tells wordings apart.
TEXTS = Path(__file__).parent / "licence_texts"
END = re.compile(r"\s*END OF TERMS AND CONDITIONS")
RULE = re.compile(r"={20,}")
# The publisher of the GNU licences has moved, and their texts name the address of their time.
ADDRESS = re.compile(r"51\s+Franklin\s+St(reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA")
ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA")


def whole_texts() -> Iterator[tuple[str, str]]:
    """Identifiers and texts of the licences in ``TEXTS``, also without the advice printed before and after their terms."""
    for file in sorted(TEXTS.glob("*.txt")):
        text = file.read_text("utf-8")
        wordings = [text]
        if end := END.search(text):
            wordings += [text[: end.start()], text[: end.end()]]
        if len(parts := RULE.split(text)) == 4:
            title, _, terms, _ = parts
            wordings += [terms, title + terms]
        for wording in wordings:
            for address in ADDRESSES if ADDRESS.search(wording) else [""]:
                yield file.stem.split("_")[0], ADDRESS.sub(address, wording)


# Licence identifiers with a full text or a usual notice, one pair for each wording.
KNOWN = (
    *whole_texts(),
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("BSD-2-Clause", f"{BSD_START}\n{BSD_END} {WARRANTY}"),
    ("BSD-3-Clause", f"{BSD_START}\n{BSD_NAMES}\n{BSD_END} {WARRANTY}"),
    ("ISC", f"{ISC_TERMS}, provided that the above copyright notice and this permission notice appear in all copies.\n{ISC_END}"),
    ("0BSD", f"{ISC_TERMS}.\n{ISC_END}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
)


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in texts, as ``licence`` and ``text``."""
    return spark.createDataFrame(list(KNOWN), "licence string, text string")


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without copyright lines and lines that have no letter or digit."""
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, "©", " copyright ")), r"[^\p{L}\p{N}\n]+", " "))
    lines = F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))
    return F.transform(lines, lambda line: _respelled(line, SPELLINGS))


def whole(lines: Column) -> Column:
    """The canonical form of a whole text; spellings of two words may lie on two lines."""
    return _respelled(F.array_join(lines, " "), {old: new for old, new in SPELLINGS.items() if " " in old})


def _respelled(text: Column, spellings: dict[str, str]) -> Column:
    """Equal spellings made equal; only texts that have one pay for it."""
    changed = text
    for old, new in spellings.items():
        changed = F.regexp_replace(changed, rf"\b{old}\b", new)
    return F.when(text.rlike(r"\b(" + "|".join(spellings) + r")\b"), changed).otherwise(text)


def digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def find_licences(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``licence`` (of the whole text) and ``notices`` (licences on single lines), sorted lists, one row for each key.

    ``known`` has ``licence`` and ``text``, one row for each wording. Texts
    without a licence, NULL and empty ones included, get two empty lists.
    Rows with equal keys, NULL as well, are reported together.
    """
    lines = canonical_lines(F.col("text"))
    table = known.select("licence", digest(whole(lines)).alias("digest")).where("licence is not null").distinct()
    units = docs.select(F.col(key).alias("id"), lines_of(text).alias("lines"))
    entire = F.struct(digest(whole(F.col("lines"))).alias("digest"), F.lit(True).alias("is_whole"))
    single = F.transform(F.array_distinct("lines"), lambda line: F.struct(digest(line).alias("digest"), F.lit(False).alias("is_whole")))
    parts = units.select("id", F.explode(F.concat(F.array(entire), single)).alias("u")).select("id", "u.*")
    # Known texts are few: where they fit, lines meet them in place, and only those with a licence go on.
    found = parts.join(broadcast_if_small(table), "digest", "left").where("is_whole OR licence IS NOT NULL")
    return found.groupBy("id").agg(
        F.sort_array(F.collect_set(F.when(F.col("is_whole"), F.col("licence")))).alias("licence"),
        F.sort_array(F.collect_set(F.when(~F.col("is_whole"), F.col("licence")))).alias("notices"),
    ).withColumnRenamed("id", key)


def lines_of(text: str) -> Column:
    return canonical_lines(F.coalesce(F.col(text), F.lit("")))
