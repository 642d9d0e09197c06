"""Licence of every file: from its own notice, or from the nearest directory above.

Whole files, and lines that may belong to a notice, are compared with headers and texts of
well-known licences by the cosine of their sparse TF-IDF vectors.  Version numbers and words such
as "Affero" decide between licences with similar texts.  A licence file (``LICENSE``, ``COPYING``)
covers its directory and everything below, down to the next licence file.  Files without
a notice of their own take the licence of their nearest ancestor directory, found by a
join on paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow_text import slices
from .names import unused

#: Whole texts of the short licences.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the
Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this
permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior
written permission.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def gnu(name: str, version: str, title: str) -> tuple[str, ...]:
    """How files state a GNU licence, and how the licence itself begins."""
    header = (
        f"it under the terms of the GNU {title} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
    )
    return (
        f"This work is licensed under the GNU {title}, version {version}", f"SPDX-License-Identifier: {name}", header,
        f"This program is free software: you can redistribute it and/or modify {header}This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
        f"without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {title} for more details.",
        f"GNU {title} Version {version} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, "
        "but changing it is not allowed",
    )


def creative_commons(code: str, terms: str) -> tuple[str, ...]:
    return f"Licensed under CC {code} 4.0", f"This work is licensed under a Creative Commons {terms} 4.0 International License", f"Creative Commons {terms} 4.0 International Public License"


#: How the licences are stated, by SPDX identifier: notices, headers, and whole texts or, of long licences, their beginnings.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ),
    "MIT": (
        "Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", MIT_TEXT,
    ),
    "ISC": ("Licensed under the ISC License", "SPDX-License-Identifier: ISC", ISC_TEXT),
    "GPL-2.0": gnu("GPL-2.0", "2", "General Public License"),
    "GPL-3.0": gnu("GPL-3.0", "3", "General Public License"),
    "LGPL-2.1": gnu("LGPL-2.1", "2.1", "Lesser General Public License"),
    "LGPL-3.0": gnu("LGPL-3.0", "3", "Lesser General Public License"),
    "AGPL-3.0": gnu("AGPL-3.0", "3", "Affero General Public License"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause", BSD_START + BSD_END),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause", BSD_START + BSD_THIRD_CLAUSE + BSD_END),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions",
    ),
    "CC-BY-4.0": creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC0-1.0": ("Dedicated to the public domain under the CC0 1.0 Universal licence", "SPDX-License-Identifier: CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
}
#: Every notice has one of these in lower case; other lines are not compared.
MARKS = ("licen", "permission is hereby", "permission to use, copy", "redistribution and use", "legal code")
MIN_COSINE = 0.7
#: Lines that a wrapped notice, and a short licence, may span; blank ones don't count.
SPANS = (3, 30)
#: What tells licences with similar texts apart, besides the version that is named first.
DECIDING = {
    name: re.compile(pattern)
    for name, pattern in {
        "lesser": r"lesser|library general|lgpl", "affero": r"affero|agpl", "three clauses": r"3.clause|endorse",
        "no commerce": r"noncommercial|by-nc", "no derivatives": r"noderiv|-nd\b", "share alike": r"sharealike|-sa\b",
    }.items()
}
VERSION = re.compile(r"(?:version|\bv\.?|gpl|\bby|-nc|-sa|-nd|attribution|alike|commercial|derivatives|apache|mpl|cc0)[\s,-]*([0-9](?:\.[0-9])?)\b")
WORD = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)?")
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)(\.(txt|md|rst))?$"


def terms(text: str) -> tuple[str | None, frozenset[str]]:
    """Version named first in a text in lower case, and its deciding terms."""
    version = VERSION.search(text)
    return version and version[1].removesuffix(".0"), frozenset(name for name, pattern in DECIDING.items() if pattern.search(text))


class NoticeIndex:
    """Inverted lists of the notices' weighted words."""

    def __init__(self, notices: dict[str, tuple[str, ...]] = NOTICES):
        self.notices = [(name, Counter(WORD.findall(text.lower())), terms(text.lower())) for name, texts in notices.items() for text in texts]
        held = Counter(word for _, words, _ in self.notices for word in words)
        self.rarity = {word: 1 + math.log((1 + len(self.notices)) / (1 + n)) for word, n in held.items()}
        self.unknown = 1 + math.log(1 + len(self.notices))
        self.lists: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for i, (_, words, _) in enumerate(self.notices):
            for word, weight in self.vector(words).items():
                self.lists[word].append((i, weight))

    def vector(self, words: Counter) -> dict[str, float]:
        weights = {word: n * self.rarity.get(word, self.unknown) for word, n in words.items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {word: w / length for word, w in weights.items()}

    def closest(self, text: str) -> tuple[float, str | None]:
        """Largest cosine with any notice of the same terms, and its licence; ties go to the first in the table."""
        cosine: dict[int, float] = defaultdict(float)
        for word, weight in self.vector(Counter(WORD.findall(text))).items():
            for i, other in self.lists.get(word, ()):
                cosine[i] += weight * other
        near, own = [i for i, value in cosine.items() if value >= MIN_COSINE], terms(text)
        best = max((i for i in near if self.notices[i][2] == own), key=lambda i: (round(cosine[i], 9), -i), default=None)
        return (0.0, None) if best is None else (cosine[best], self.notices[best][0])

    def licence(self, text: str | None) -> tuple[str | None, float | None]:
        """Licence that a text states, with the cosine; none below ``MIN_COSINE``.

        The whole text is compared, and the lines around every mark.
        """
        lower = (text or "").lower()
        if not any(mark in lower for mark in MARKS):
            return None, None
        lines = [line for line in lower.split("\n") if line.strip()]
        best = self.closest(lower)
        for i, line in enumerate(lines):
            if any(mark in line for mark in MARKS):
                for first, last in ((i, i + 1), (max(0, i - 1), i + SPANS[0] - 1), *((i, i + span) for span in SPANS)):
                    best = max(best, self.closest(" ".join(lines[first:last])), key=lambda b: b[0])
        return (best[1], best[0]) if best[1] else (None, None)


def own_licence(text: Column | str) -> Column:
    """Struct of ``name`` and ``cosine`` of the licence that a text states; nulls if none."""
    index = NoticeIndex()

    def licences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("name", pa.string()), ("cosine", pa.float64())])
        for texts in batches:
            found = [index.licence(t) for part in slices(texts) for t in part.to_pylist()]
            yield pa.array([{"name": name, "cosine": cosine} for name, cosine in found], kind)

    return F.arrow_udf(licences, "name string, cosine double")(text)


def directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def file_licences(files: DataFrame) -> DataFrame:
    """Files (``path``, ``text``, more columns) with ``licence``, ``cosine`` and ``licence_path``.

    ``licence_path`` is the file that states the licence: the file itself or the licence
    file it inherits from.  Files that find none have nulls there.  Of several licence
    files in one directory the first by path counts.  ``text`` is left out of the result;
    input columns with the new names are replaced.
    """
    new = ("licence", "cosine", "licence_path")
    kept = [c for c in files.columns if c.lower() not in (*new, "text")]
    own, folder, above_it, covering_it = unused(files, "own", "folder", "above", "covering")
    found = files.select(*kept, own_licence("text").alias(own), directory(F.col("path")).alias(folder))
    is_licence_file = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)
    covering = (
        found.where(is_licence_file & F.col(own)["name"].isNotNull())
        .groupBy(F.col(folder).alias(above_it))
        .agg(F.min(F.struct("path", F.col(own)["name"].alias("name"), F.col(own)["cosine"].alias("cosine"))).alias(covering_it))
    )
    folders = found.select(folder).distinct()
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        folders.select(folder, F.explode(F.array_distinct(above)).alias(above_it))
        .join(covering, above_it)
        .groupBy(folder)
        .agg(F.max_by(covering_it, F.length(above_it)).alias(covering_it))
    )
    states = F.col(own)["name"].isNotNull()
    return found.join(nearest, folder, "left").select(
        *kept,
        F.coalesce(F.col(own)["name"], F.col(covering_it)["name"]).alias("licence"),
        F.coalesce(F.col(own)["cosine"], F.col(covering_it)["cosine"]).alias("cosine"),
        F.when(states, F.col("path")).otherwise(F.col(covering_it)["path"]).alias("licence_path"),
    )
