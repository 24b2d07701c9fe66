import textwrap

from vidpulse.llm.licenses import TEMPLATES, licenses, long_notices

PROSE = "the quick brown fox jumps over a lazy dog while licensed drivers wait under the old general store\n"


def test_notices_and_folders(spark):
    rows = [("a/LICENSE", TEMPLATES["MIT"][3] + "\nmore text"), ("a/x.py", PROSE), ("a/b/c/y.py", PROSE * 50 + "released under the mit licence"),
            ("a/b/COPYING.txt", "Copyright\n" + TEMPLATES["GPL-3.0"][0]), ("a/b/z.py", PROSE * 2000 + "# Licensed under CC BY-NC 4.0.\n" + PROSE * 2000),
            ("ab/x.py", PROSE), ("top.py", None), ("a/empty", ""), (None, "Licensed under the Apache License, Version 2.0."), (None, None),
            ("a/x.py", PROSE), ("d/LICENSE", PROSE), ("d/e", PROSE)]
    rows += [(f"z/{i}", PROSE) for i in range(50)]
    found = licenses(spark.createDataFrame(rows, "path string, text string").selectExpr("*", "1 score", "2 folder", "3 license")).collect()
    expected = {"a/LICENSE": ("MIT", None), "a/x.py": ("MIT", "a/LICENSE"), "a/b/COPYING.txt": ("GPL-3.0", None), "a/b/z.py": ("CC-BY-NC-4.0", None),
                "ab/x.py": (None, None), "top.py": (None, None), "a/empty": ("MIT", "a/LICENSE"), "d/LICENSE": (None, None), "d/e": (None, None)}
    assert len(found) == len(rows)
    assert {r.path: (r.license, r.inherited_from) for r in found if r.path in expected} == expected
    assert sorted(str(r.license) for r in found if r.path is None) == ["Apache-2.0", "None"]


def test_every_notice_finds_its_licence(spark):
    rows = [(f"{name}|{i}", f"{PROSE}{text}\n{PROSE}") for name, texts in TEMPLATES.items() for i, text in enumerate(texts)]
    found = licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert [r.path for r in found if r.path.split("|")[0] != r.license] == []


def test_texts_and_headers_however_they_are_wrapped(spark):
    rows = []
    for i, (name, text) in enumerate(long_notices()):
        for width in (50, 76, 10**6):
            wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(" ".join(text.split()), width))
            rows += [(f"{name}|{i}/{width}/LICENSE", f"Copyright (c) 2020 Some Holder\n\n{wrapped}"), (f"{name}|{i}/{width}.c", f"/*\n{wrapped}\n */\n{PROSE * 30}")]
    found = licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.license for r in found} >= {"BSD-2-Clause", "BSD-3-Clause", "ISC", "AGPL-3.0", "LGPL-2.1", "GPL-2.0", "GPL-3.0"}
    assert [(r.path, r.license, r.score) for r in found if r.path.split("|")[0] != r.license] == []


def test_no_files(spark):
    assert licenses(spark.createDataFrame([], "path string, text string")).count() == 0
