"""Licence notices in small texts made up for the test."""

from __future__ import annotations

import textwrap

from innflow.llm.licenses import find_licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD_2 = """Copyright (c) 2020, A. Person
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_3 = BSD_2 + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
GPL = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""


def test_notices_and_their_wording(spark):
    rows = [
        (1, "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore prose.", "a"),
        (2, "This work is licensed under the GNU General Public License, version 2.", "a"),
        (3, "x\nThis work is now licensed under the GNU General Public License, version 3.", "a"),
        (4, "He lost his driving license and felt free.", "a"),
        (5, "licensed under cc by-nc 4.0. " + "word " * 5000, None),
        (6, None, None),
        (7, "", None),
        (1, "Released under the MIT License.\n\nLicensed under CC BY 4.0.", "a"),
    ]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    assert sorted((r.doc_id, r.line, r.license, r.changes, r.added) for r in got) == [
        (1, 0, "MIT", 0, []),
        (1, 1, "Apache-2.0", 0, []),
        (1, 2, "CC-BY-4.0", 0, []),
        (2, 0, "GPL-2.0", 0, []),
        (3, 1, "GPL-3.0", 1, ["now"]),
        (5, 0, "CC-BY-NC-4.0", 0, []),
    ]


def test_neighbouring_notices_are_each_found(spark):
    rows = [
        (1, "Released under the MIT License.\nLicensed under the Apache License, Version 2.0."),
        (2, "Released under the MIT License. Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0."),
        (3, "Licensed under the MIT License or the Apache License, Version 2.0."),
        (4, "\n".join(["Licensed under CC BY-NC 4.0.", "Released under the MIT License."] * 3)),
        (5, "Released under the Sample License."),
    ]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in got) == [
        (1, 0, "MIT"),
        (1, 1, "Apache-2.0"),
        (2, 0, "CC-BY-4.0"),
        (2, 0, "CC-BY-SA-4.0"),
        (2, 0, "MIT"),
        (3, 0, "Apache-2.0"),
        (3, 0, "MIT"),
        *((4, k, "MIT" if k % 2 else "CC-BY-NC-4.0") for k in range(6)),
    ]


def test_standard_texts_are_found_however_they_are_wrapped(spark):
    texts = [
        ("MIT", MIT),
        ("BSD-2-Clause", BSD_2),
        ("BSD-3-Clause", BSD_3),
        ("GPL-2.0", GPL.format(";", "", ";", 2)),
        ("GPL-3.0", GPL.format(":", "", ",", 3)),
        ("LGPL-2.1", GPL.format(";", "Lesser ", ";", "2.1")),
        ("AGPL-3.0", GPL.format(":", "Affero ", ",", 3)),
        ("Apache-2.0", APACHE),
    ]
    rows = []
    for name, text in texts:
        paragraphs = text.split("\n\n")
        narrow = "\n\n".join(textwrap.fill(p, 30) for p in paragraphs)
        for form in (text, narrow, textwrap.indent(narrow, " * ", lambda line: True), textwrap.indent(text, "# ", lambda line: True)):
            rows.append((len(rows), "import os\n\n" + form + "\n\ndef run(): pass", name))
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, name string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, name) for i, _, name in rows]
