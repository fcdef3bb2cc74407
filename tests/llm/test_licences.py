"""Licences by notice and by directory; the files are made up."""

from __future__ import annotations

from emporium.llm.licences import find_licences, licence_templates


def test_notice_then_nearest_directory(spark):
    files = [
        ("a/LICENSE", "Some project\nReleased under the MIT License.\nmore"),
        ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a/x.txt", "nothing here is said under the sun"),
        ("a/b/c/d.txt", None),
        ("a/b/own.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("z/x.txt", "Licensed to thrill, the version"),
        ("top.txt", ""),
        (None, "Released under the MIT License."),
        ("a/x.txt", "nothing here is said under the sun"),
    ]
    rows = find_licences(spark.createDataFrame([(*f, "clash") for f in files], "path string, text string, licence string")).collect()
    assert sorted(((r["path"], r["licence"], r["found_in"]) for r in rows), key=str) == sorted(
        [
            ("a/LICENSE", "MIT", "a/LICENSE"), ("a/b/COPYING", "Apache-2.0", "a/b/COPYING"), ("a/x.txt", "MIT", "a"), ("a/x.txt", "MIT", "a"),
            ("a/b/c/d.txt", "Apache-2.0", "a/b"), ("a/b/own.txt", "GPL-3.0", "a/b/own.txt"), ("z/x.txt", None, None), ("top.txt", None, None), (None, None, None),
        ],
        key=str,
    )


def test_versions_headers_and_texts(spark):
    texts = {name: text for name, text, exact in licence_templates() if not exact and len(text) > 700}
    mit = texts["MIT"].split("\n\n")
    header = _commented(
        """This program is free software: you can redistribute it and/or modify
        it under the terms of the GNU General Public License as published by
        the Free Software Foundation, either version 2 of the License, or
        (at your option) any later version."""
    )
    cases = {
        "a.txt": ("GNU General Public License, version 2", "GPL-2.0"),
        "b.txt": ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
        "c.txt": ("This work is licensed under the GNU General Public License, version 1.", None),
        "m/LICENSE": ("Copyright (c) 2020 Some Body\n\n" + mit[1], "MIT"),
        "m/x.py": ("x = 1", "MIT"),
        "h.py": (f"#!/usr/bin/python\n{header}\nimport os\nprint(os.name)\n", "GPL-2.0"),
        "bsd.c": (_commented("Copyright 2020 Some Body\n\n" + texts["BSD-2-Clause"]) + "\nint main() {}\n", "BSD-2-Clause"),
        "long.txt": ("All rights are given by permission of the author. " * 20_000, None),
    }
    cases |= {f"full/{name}/LICENSE": ("Copyright 2020 Some Body\n\n" + text, name) for name, text in texts.items()}
    rows = find_licences(spark.createDataFrame([(p, t) for p, (t, _) in cases.items()], "path string, text string")).collect()
    assert {r["path"]: r["licence"] for r in rows} == {p: name for p, (_, name) in cases.items()}


def _commented(text):
    return "\n".join(f"# {line.strip()}" for line in text.split("\n"))


def test_empty_table(spark):
    assert find_licences(spark.createDataFrame([], "path string, text string")).collect() == []
