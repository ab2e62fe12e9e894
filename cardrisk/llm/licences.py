"""Licence notices in whole texts, by likeness to templates.

Texts and templates are reduced to lower-case words of letters and digits. A passage
carries a licence if the Dice coefficient of its word pairs and those of the template,
2 * shared / (pairs of both), is at least ``LIKENESS``. That bounds the size of a passage
for each template and the number of pairs they must share, so a template is compared only
where enough of its pairs lie close enough together. Of overlapping passages the one
that shares the most pairs counts, so that licences with like notices are told apart.
Where a template names a version, the passage must name it too; a version without a
template is not reported as another.

Null and empty texts have no notices.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.words import slices, word_table
from cardrisk.session import ship_package

LIKENESS = 0.8

#: The licences of the GNU family: the kind of work their notices name, the title and version.
GNU = {
    "GPL-1.0": ("program", "General Public License", "1"),
    "GPL-2.0": ("program", "General Public License", "2"),
    "GPL-3.0": ("program", "General Public License", "3"),
    "LGPL-2.0": ("library", "Library General Public License", "2"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("library", "Lesser General Public License", "3"),
    "AGPL-3.0": ("program", "Affero General Public License", "3"),
}
#: The Creative Commons licences with the spellings of their titles, and the versions with
#: the word that follows the number.
COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"],
    "BY-NC-ND": [
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
        "Attribution-Noncommercial-No Derivative Works",
    ],
}
COMMONS_VERSIONS = {"1.0": "", "2.0": "", "2.5": "", "3.0": "Unported ", "4.0": "International "}


def gnu_notices(work: str, title: str, version: str) -> list[str]:
    return [
        f"This work is licensed under the GNU {title}, version {version}.",
        f"""This {work} is free software: you can redistribute it and/or modify it under the
        terms of the GNU {title} as published by the Free Software Foundation,
        either version {version} of the License, or (at your option) any later version.""",
        f"""This {work} is free software; you can redistribute it and/or modify it under the
        terms of the GNU {title} version {version} as published by the Free Software Foundation.""",
    ]


def commons_notices(kind: str, titles: list[str], version: str, suffix: str) -> list[str]:
    long = [f"This work is licensed under a Creative Commons {t} {version} {suffix}License." for t in titles]
    return [f"Licensed under CC {kind} {version}.", *long]


#: The usual notices of widespread licences, as projects print them in files and pages.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed
        to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
        License for the specific language governing permissions and limitations under the
        License.""",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in
        all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
        WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
        NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
        OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
        OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR
        DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
        OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
        OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
        ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ],
    "BSD": [
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "BSD-2-Clause": [
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source
        code must retain the above copyright notice, this list of conditions and the following
        disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT
        HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
        NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
        PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
        FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
        (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
        USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
        LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
        OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
        POSSIBILITY OF SUCH DAMAGE.""",
    ],
    "BSD-3-Clause": [
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source
        code must retain the above copyright notice, this list of conditions and the following
        disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. 3. Neither the name of the copyright holder
        nor the names of its contributors may be used to endorse or promote products derived
        from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED
        BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
        INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
        A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
        CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
        CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
        ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
        NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
        ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ],
    "MPL-1.1": [
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License.""",
    ],
    "Apache-1.1": [
        "Licensed under the Apache License, Version 1.1.",
    ],
    "EPL-1.0": [
        """This program and the accompanying materials are made available under the terms of the
        Eclipse Public License v1.0 which accompanies this distribution""",
    ],
    "EPL-2.0": [
        """This program and the accompanying materials are made available under the terms of the
        Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/""",
    ],
    "Zlib": [
        """This software is provided 'as-is', without any express or implied warranty. In no event
        will the authors be held liable for any damages arising from the use of this software.
        Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions: 1. The origin of this software must not be misrepresented; you
        must not claim that you wrote the original software. If you use this software in a
        product, an acknowledgment in the product documentation would be appreciated but is not
        required. 2. Altered source versions must be plainly marked as such, and must not be
        misrepresented as being the original software. 3. This notice may not be removed or
        altered from any source distribution.""",
    ],
    "Unlicense": [
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial,
        and by any means.""",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "This work is licensed under a Creative Commons CC0 1.0 Universal License.",
        "This work is marked with CC0 1.0 Universal.",
        """To the extent possible under law, the author has waived all copyright and related or
        neighboring rights to this work.""",
    ],
    "all rights reserved": ["All rights reserved."],
    **{name: gnu_notices(*parts) for name, parts in GNU.items()},
    **{
        f"CC-{kind}-{version}": commons_notices(kind, titles, version, suffix)
        for kind, titles in COMMONS.items()
        for version, suffix in COMMONS_VERSIONS.items()
    },
}
NOTICES = "array<struct<licence: string, start: int, end: int, likeness: double>>"
_KIND = pa.list_(
    pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("likeness", pa.float64())])
)


def plain(word: str) -> str:
    return re.sub(r"[\W_]", "", word.lower())


class NoticeSearch:
    """Word numbers and word pairs of all templates."""

    def __init__(self, templates: dict[str, list[str]], likeness: float):
        texts = [(name, [w for w in map(plain, t.split()) if w]) for name, some in templates.items() for t in some]
        self.likeness, self.numbers = likeness, {}
        for _, words in texts:
            for word in words:
                self.numbers.setdefault(word, len(self.numbers) + 1)
        self.base = len(self.numbers) + 1
        coded = [(name, [self.numbers[w] for w in words]) for name, words in texts]
        self.templates = [(name, Counter(a * self.base + b for a, b in zip(c, c[1:], strict=False))) for name, c in coded]
        self.pairs = np.array(sorted({pair for _, template in self.templates for pair in template}), np.int64)
        self.member = np.array([np.isin(self.pairs, list(template)) for _, template in self.templates]).T
        self.sizes = np.array([template.total() for _, template in self.templates])
        self.needed = np.ceil(self.sizes * likeness / (2 - likeness) - 1e-9).astype(np.int64)
        versions = {number for word, number in self.numbers.items() if re.search("[0-9]", word)}
        self.versions = {pair for pair in self.pairs.tolist() if versions & {pair // self.base, pair % self.base}}

    def passages(self, places: np.ndarray, pairs: np.ndarray) -> list[tuple[int, int, int, str, float]]:
        """Shared pairs, start and end word, name and likeness of every like passage that
        begins and ends with a pair of the template."""
        found, least = [], self.likeness
        member = self.member[np.searchsorted(self.pairs, pairs)]
        for number in np.flatnonzero(member.sum(axis=0) >= self.needed):
            name, template = self.templates[number]
            size, needed = int(self.sizes[number]), int(self.needed[number])
            longest = int(size * (2 - least) / least)
            versions = self.versions & template.keys()
            own = member[:, number]
            hits, codes = places[own], pairs[own].tolist()
            if versions and versions.isdisjoint(codes):
                continue
            close = hits[needed - 1 :] - hits[: len(hits) - needed + 1] < longest
            for first in np.flatnonzero(close):
                left, shared, named, best = Counter(template), 0, not versions, None
                for i in range(first, int(np.searchsorted(hits, hits[first] + longest))):
                    shared += left[codes[i]] > 0
                    left[codes[i]] -= 1
                    named = named or codes[i] in versions
                    dice = 2 * shared / (size + int(hits[i] - hits[first]) + 1)
                    if named and dice >= least and (best is None or dice >= best[4]):
                        best = (shared, int(hits[first]), int(hits[i]) + 2, name, dice)
                if best:
                    found.append(best)
        return found

    def notices(self, places: np.ndarray, pairs: np.ndarray) -> list[dict]:
        """The notices of a text whose word pairs at ``places`` occur in templates."""
        kept: list[tuple] = []
        for passage in sorted(self.passages(places, pairs), key=lambda p: (-p[0], -p[4], p[1], p[3])):
            if all(passage[2] <= k[1] or k[2] <= passage[1] for k in kept):
                kept.append(passage)
        return [
            {"licence": name, "start": start, "end": end, "likeness": dice}
            for _, start, end, name, dice in sorted(kept, key=lambda k: k[1])
        ]


def with_notices(
    docs: DataFrame,
    templates: dict[str, list[str]] = TEMPLATES,
    likeness: float = LIKENESS,
    text: str = "text",
    notices: str = "notices",
) -> DataFrame:
    """``docs`` with the licence notices of each whole text, in order; ``start`` and
    ``end`` count its words of letters and digits."""
    ship_package(docs.sparkSession)
    search = docs.sparkSession.sparkContext.broadcast(NoticeSearch(templates, likeness))

    def run(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = []
        for a, b in slices(texts):
            table = word_table(texts.slice(a, b - a))
            words = pc.replace_substring_regex(pc.utf8_lower(table.words), r"[^\p{L}\p{M}\p{N}]+", "")
            numbers = search.value.numbers
            known = np.array([numbers.get(w, 0) if w else -1 for w in words.to_pylist()], np.int64)
            codes = known[table.codes]
            bounds = np.concatenate([[0], np.cumsum(codes >= 0)])[table.bounds]
            codes = codes[codes >= 0]
            pairs = np.append(codes[:-1] * search.value.base + codes[1:], 0)
            pairs[bounds[1:][bounds[1:] > 0] - 1] = 0
            places = np.flatnonzero(np.isin(pairs, search.value.pairs))
            parts = np.searchsorted(places, bounds)
            found += [
                search.value.notices(places[i:j] - start, pairs[places[i:j]]) if j > i else []
                for start, i, j in zip(bounds, parts, parts[1:], strict=False)
            ]
        return pa.array(found, _KIND)

    return docs.withColumn(notices, F.arrow_udf(run, NOTICES)(F.col(text)))
