"""Licence findings against a comparison of every window with every template."""

from __future__ import annotations

from textwrap import wrap

import pytest

from adcast.llm.licence_texts import LICENCE_TEXTS
from adcast.llm.licences import WORD, Templates, bigrams, document_licences, find_licences
from tests.conftest import tables_dir


def best_window(words, template, least):
    """The largest coefficient of any window with the template's telling words."""
    found = [0.0]
    for i in range(len(words)):
        for j in range(i + 2, min(len(words), i + template.longest + 1) + 1):
            text = " ".join(words[i:j])
            shared = {w for pair in bigrams(text) & template.pairs for w in pair}
            if template.telling <= shared:
                found.append(2 * len(bigrams(text) & template.pairs) / (len(bigrams(text)) + len(template.pairs)))
    return max(found) if max(found) >= least else None


def test_size_bounds_lose_nothing():
    texts = [t for options in LICENCE_TEXTS.values() for t in options if len(t) < 100]
    variants = [t[:len(t) * k // 10] for t in texts for k in range(1, 11)] + [a + " " + b for a, b in zip(texts, texts[1:])]
    for least in (0.5, 0.8, 1.0):
        templates = Templates({"x": texts}, least)
        for n, text in enumerate(variants):
            words = WORD.findall(f"so it is {text} under the sun".lower())
            pairs = list(zip(words, words[1:]))
            for k in (n % len(texts), n // 10 % len(texts)):
                rare = [i for i, pair in enumerate(pairs) if k in templates.rare.get(pair, ())]
                found = templates.windows(templates.all[k], pairs, rare)
                assert (found[0].dice if found else None) == best_window(words, templates.all[k], least)


def test_every_template_finds_itself():
    templates = Templates(LICENCE_TEXTS, 0.8)
    for licence, options in LICENCE_TEXTS.items():
        for text in options:
            for around in ("{}", "An aside. {} And so on.", "One, {}\n\nTwo"):
                found = list(templates.scan(around.format(text)))
                assert [(m.licence, m.dice) for m in found] == [(licence, 1.0)], text


def test_licences_with_other_words_around(spark):
    mit = " ".join(LICENCE_TEXTS["MIT"][3:5])
    gpl = LICENCE_TEXTS["GPL-3.0-or-later"][0]
    # Source files made up for the test.
    texts = ["/*\n * Copyright (c) 2020 A. Writer\n *\n * " + "\n * ".join(wrap(mit, 70)) + "\n */\nint main() { return 0; }\n",
             "# tool.py - does things\n# Copyright 2020 A. Writer\n#\n# " + "\n# ".join(wrap(gpl, 60)) + "\nimport os\n",
             "We wrote a small tool. Released under the MIT License. It is fast.",
             "İ: licensed under the MIT License. Licensed under the MIT License.",
             "Licensed under the Apache License, Version 1.1.", gpl.replace("version 3", "version 9")]
    rows = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in rows) == [(0, "MIT"), (0, "MIT"), (1, "GPL-3.0-or-later"), (2, "MIT"), (3, "MIT"), (3, "MIT")]
    assert {texts[r.doc_id][r.start:r.start + r.length].lower() for r in rows if r.doc_id > 1} == {
        "released under the mit license.", "licensed under the mit license."}


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
THIRD = """
3. Neither the name of Example Inc. nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission.
"""
GNU = """{0} is free software; you can redistribute it and/or
modify it under the terms of the GNU {1} Public License
as published by the Free Software Foundation; {2}.

{0} is distributed in the hope that it will be useful."""


@pytest.mark.parametrize("text, licence", [
    ("// SPDX-License-Identifier: MIT", "MIT"),
    ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"),
    ("SPDX-License-Identifier: LGPL-2.1-only", "LGPL-2.1-only"),
    ("/* SPDX-License-Identifier: BSD-3-Clause */", "BSD-3-Clause"),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", "MIT OR Apache-2.0"),
    ("SPDX-License-Identifier: CC-BY-NC-SA-4.0", "CC-BY-NC-SA-4.0"),
    ("This crate is dual-licensed under MIT and Apache 2.0, see LICENSE.", "MIT OR Apache-2.0"),
    ("Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)", "BSL-1.0"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
     "available at https://www.eclipse.org/legal/epl-2.0/", "EPL-2.0"),
    (BSD.format(""), "BSD-2-Clause"),
    (BSD.format(THIRD), "BSD-3-Clause"),
    (BSD.format("")[:600], "BSD-2-Clause"),
    *[(GNU.format(what, kind, f"either version {v} of the\nLicense, or {option}any later version"), f"{name}-or-later")
      for option in ("(at your option) ", "")
      for what, kind, v, name in [("This program", "General", "1", "GPL-1.0"), ("This program", "General", "2", "GPL-2.0"),
                                  ("Foo", "General", "3", "GPL-3.0"), ("This library", "Library General", "2", "LGPL-2.0"),
                                  ("This library", "Lesser General", "2.1", "LGPL-2.1"), ("Foo", "Lesser General", "3", "LGPL-3.0"),
                                  ("This program", "Affero General", "3", "AGPL-3.0")]],
    *[(GNU.format("This program", kind, f"version {v}{end}"), f"{name}-only") for end in ("", " of the License", " of the License only")
      for kind, v, name in [("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"), ("Lesser General", "2.1", "LGPL-2.1"),
                            ("Lesser General", "3", "LGPL-3.0"), ("Affero General", "3", "AGPL-3.0")]],
])
def test_standard_wording(text, licence):
    assert [m.licence for m in Templates(LICENCE_TEXTS, 0.8).scan(f"Copyright 2020 A. Writer\n\n{text}\nmore")] == [licence]


def test_whole_texts():
    scan = Templates(LICENCE_TEXTS, 0.8).scan
    assert [m.licence for m in scan("\n\n".join(LICENCE_TEXTS["MIT"][-4:-1]))] == ["MIT"] * 3
    assert [m.licence for m in scan("\n\n".join([LICENCE_TEXTS["ISC"][1], LICENCE_TEXTS["ISC"][-2]]))] == ["ISC"]


def test_odd_rows(spark):
    mit = LICENCE_TEXTS["MIT"][3]
    wrapped = mit.replace(" a copy", "\na  COPY").replace("rights to", "rights\nto")
    texts = [None, "", "word", f"Some prose.\nreleased under the MIT license\nmore prose", f"Intro\n\n{wrapped}\n\nThe end", "x y " * 50_000,
             "Licensed under CC BY-SA 4.0.", "The licence of this text is unknown."]
    docs = spark.createDataFrame([(i if i else None, t, "x", 1) for i, t in enumerate(texts)] + [(6, texts[6], "x", 1)],
                                 "doc_id int, text string, licence string, start int")
    rows = find_licences(docs).collect()
    assert sorted((r.doc_id, r.licence) for r in rows) == [(3, "MIT"), (4, "MIT"), (6, "CC-BY-SA-4.0"), (6, "CC-BY-SA-4.0")]
    assert {texts[r.doc_id][r.start:r.start + r.length] for r in rows} == {"released under the MIT license", wrapped, texts[6]}
    assert find_licences(docs.limit(0)).count() == 0


def test_notices_in_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.1')}/documents.parquet").collect()
    notices = {(r.doc_id, line.strip()) for r in docs for line in (r.text or "").split("\n")
               if line.startswith(("Licensed under", "Released under", "This work is licensed"))}
    texts = {r.doc_id: r.text for r in docs}
    found = {(r.doc_id, texts[r.doc_id][r.start:r.start + r.length].strip()) for r in document_licences(spark, tables_dir("sf0.1")).collect()}
    assert notices and notices == found
