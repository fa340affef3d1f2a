from sessionflow.llm.licenses import file_licences, licence_texts

MIT, GPL = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
FILES = [(1, f"some code\n# {MIT}\nmore", "a/x.py"), (2, GPL, "a/LICENSE"), (3, "plain text", "a/b/c/y.py"),
         (4, MIT.upper(), "a/b/COPYING.txt"), (5, "plain words", "a/z.py"), (6, "the public version", "q/z.py"), (7, None, None),
         (8, "", "w.py"), (9, "nothing", "/a/x"), (10, "other words", "ab/x.py")]


def test_own_and_inherited_licences(spark):
    filler = [(100 + i, f"the work of this day {i} is under way to the public", f"r{i}/f.txt") for i in range(40)]
    df = spark.createDataFrame(FILES + filler, "doc_id bigint, text string, path string")
    rows = {r.doc_id: (r.licence, r.origin) for r in file_licences(df).collect()}
    assert len(rows) == len(FILES) + 40
    assert rows[1] == ("MIT", "notice") and rows[2] == ("GPL-3.0", "notice") and rows[4] == ("MIT", "notice")
    assert rows[3] == ("MIT", "directory") and rows[5] == ("GPL-3.0", "directory")
    assert {rows[i] for i in (6, 7, 8, 9, 10, *range(100, 140))} == {(None, None)}
    assert file_licences(df.limit(0)).count() == 0


def test_a_header_that_every_file_has(spark):
    rows = [(i, f"# {MIT}\ncode {i}", f"p/{i}.py") for i in range(3)] + [(3, f"{MIT}\nSee the terms under the license", "LICENSE")]
    for df in (spark.createDataFrame(rows, "doc_id bigint, text string, path string"),
               spark.createDataFrame(rows[:1], "doc_id bigint, text string, path string")):
        assert {(r.licence, r.origin) for r in file_licences(df).collect()} == {("MIT", "notice")}
    plain = [(4, "limitations under the license", "q/x.py")]
    found = file_licences(spark.createDataFrame(rows[:3] + plain, "doc_id bigint, text string, path string"))
    assert {r.doc_id: r.licence for r in found.collect()} == {0: "MIT", 1: "MIT", 2: "MIT", 4: None}


def scan(spark, rows):
    return file_licences(spark.createDataFrame(rows, "doc_id bigint, text string, path string"))


def test_whole_licence_files_and_what_lies_below_them(spark):
    texts = {name: text for name, text in licence_texts().items() if not name.endswith(".header")}
    rows = []
    for i, (name, text) in enumerate(sorted(texts.items())):
        rows += [(i, text, f"{name}/LICENSE"), (100 + i, "plain code", f"{name}/src/deep/x.py")]
    found = {r.doc_id: (r.licence, r.origin) for r in scan(spark, rows).collect()}
    for i, name in enumerate(sorted(texts)):
        assert found[i] == (name, "text") and found[100 + i] == (name, "directory")


def test_altered_texts_and_headers(spark):
    texts = licence_texts()
    mit, bsd = texts["MIT"], texts["BSD-3-Clause"]
    gpl, lgpl = texts["GPL-3.0.header"], texts["LGPL-3.0.header"]
    marked = lambda text, mark: "\n".join(f"{mark} {line}".rstrip() for line in text.splitlines())
    rows = [(1, mit.split("\n", 3)[3].upper(), "a/LICENSE"),
            (2, bsd.replace("The Regents of the University of California", "Jane Example"), "b/COPYING"),
            (3, f"#!/bin/sh\n\n{marked(gpl, '#')}\necho yes\n", "c/x.sh"),
            (4, f"/*\n{marked(lgpl, ' *')}\n */\nint main;", "d/x.c"),
            (5, f"{marked(mit, '//')}", "e/x.js"), (6, f'"""\n{gpl}\n"""\nimport os', "f/x.py"),
            (7, f"<!--\n{mit}-->\n<p>", "g/x.html"),
            # a text in the middle of a file that isn't a licence file names none
            (8, f"words\n{mit}", "h/x.txt"), (9, "# just a comment on software\ncode", "h/y.py"),
            (10, "the terms of this program are long " * 20_000, "i/LICENSE")]
    found = {r.doc_id: r.licence for r in scan(spark, rows).collect()}
    assert found == {1: "MIT", 2: "BSD-3-Clause", 3: "GPL-3.0", 4: "LGPL-3.0", 5: "MIT", 6: "GPL-3.0", 7: "MIT", 8: None,
                     9: None, 10: None}


def test_repeated_and_missing_ids(spark):
    apache = "Licensed under the Apache License, Version 2.0"
    rows = [(1, MIT, "a/x"), (1, apache, "b/x"), (None, MIT, "c/x"), (None, None, "d/x"), (2, MIT, "a/x"), (2, MIT, "a/x"),
            (3, licence_texts()["MIT"], "e/LICENSE"), (3, licence_texts()["MIT"], "e/LICENSE")]
    found = sorted((r.path, r.licence or "", round(r.score or 0, 6)) for r in scan(spark, rows).collect())
    assert [f[:2] for f in found] == [("a/x", "MIT")] * 3 + [("b/x", "Apache-2.0"), ("c/x", "MIT"), ("d/x", "")] + [
        ("e/LICENSE", "MIT")] * 2
    assert found[-1][2] == 1
