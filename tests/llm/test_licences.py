"""Stated licences are recognised, and inherited from the nearest directory above."""

import textwrap

import pytest
from pyspark.sql import functions as F

from basketlens.llm import licences
from basketlens.llm.licences import NOTICES, NoticeIndex, file_licences


def test_every_notice_is_its_own_licence():
    index = NoticeIndex()
    for name, texts in NOTICES.items():
        for text in texts:
            assert index.licence(f"// first line\n// {text}.\ncode")[0] == name
    assert index.licence("He lost his driving licence in the permission office last year.") == (None, None)


def test_nearest_directory(spark):
    # Made-up source tree.
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/one.py", "x = 1"),
        ("a/b/two.py", None),
        ("a/b/c/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/d/three.py", ""),
        ("a/b/c/four.py", "# This work is licensed under the GNU General\n# Public License, version 3.\n"),
        ("ab/five.py", "x"),
        ("six.py", "x"),
        (None, "Licensed under CC BY-NC 4.0."),
        (None, "x"),
        ("a/one.py", "x = 1"),
    ]
    files = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "path string, text string, licence int")
    numbered = files.withColumnRenamed("licence", "n").withColumn("licence", F.lit(0))
    got = {r.n: (r.licence, r.licence_path) for r in file_licences(numbered).collect()}
    assert got == {
        0: ("MIT", "a/LICENSE"), 1: ("MIT", "a/LICENSE"), 2: ("MIT", "a/LICENSE"), 3: ("Apache-2.0", "a/b/c/COPYING"),
        4: ("Apache-2.0", "a/b/c/COPYING"), 5: ("GPL-3.0", "a/b/c/four.py"), 6: (None, None), 7: (None, None),
        8: ("CC-BY-NC-4.0", None), 9: (None, None), 10: ("MIT", "a/LICENSE"),
    }
    assert file_licences(files.limit(0)).count() == 0


def test_root_licence_covers_all(spark):
    files = spark.createDataFrame([("LICENSE", "Licensed under the MIT License"), ("x/y/z.py", "")], "path string, text string")
    assert [r.licence for r in file_licences(files).collect()] == ["MIT", "MIT"]


GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation;
either version {} of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} for more details."""
STATED = {
    "GPL-2.0": GNU_HEADER.format("General Public License", "2", "General Public License"),
    "GPL-3.0": GNU_HEADER.format("General Public License", "3", "General Public License"),
    "AGPL-3.0": GNU_HEADER.format("Affero General Public License", "3", "Affero General Public License"),
    "LGPL-2.1": GNU_HEADER.format("Lesser General Public License", "2.1", "Lesser General Public License"),
    "BSD-2-Clause": "Copyright (c) 2020, A. Person\n" + licences.BSD_START + licences.BSD_END,
    "BSD-3-Clause": "Copyright (c) 2020, A. Person\n" + licences.BSD_START + licences.BSD_THIRD_CLAUSE + licences.BSD_END,
    "CC-BY-ND-4.0": "This work is licensed under CC BY-ND 4.0.",
    "ISC": "ISC License\n\nCopyright (c) 2021, A. Person\n" + licences.ISC_TEXT,
    "MIT": "The MIT License (MIT)\nCopyright (c) 2021 A. Person\n" + licences.MIT_TEXT,
}


@pytest.mark.parametrize("name", STATED)
def test_licences_with_similar_texts(name):
    index = NoticeIndex()
    wrapped = textwrap.fill(" ".join(STATED[name].split()), 72)
    assert index.licence(STATED[name])[0] == index.licence(wrapped)[0] == name
    assert index.licence("#!/bin/sh\n" + textwrap.indent(wrapped, "# ") + "\n\nset -e\nfor x in 1 2 3; do echo $x; done\n" * 3)[0] == name


def test_unknown_versions_have_no_name():
    index = NoticeIndex()
    assert index.licence("Licensed under the Apache License, Version 1.1")[0] is None
    assert index.licence("This work is licensed under the GNU General Public License, version 1.")[0] is None
