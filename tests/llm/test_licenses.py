import re
import textwrap

from recobro.llm.licenses import KNOWN_TEXTS, find_licenses, known_texts

MIT = KNOWN_TEXTS[0][1]


def test_copies_in_other_dress_are_found(spark):
    rows = [
        (1, f"Copyright (c) 1999 Someone\n\n{MIT.upper()}"),
        (2, MIT.replace(",", " ;").replace("\n", "\r\n").replace("COPYRIGHT HOLDERS", "COPYRIGHT OWNERS")),
        (3, "An article.\nLICENSED under CC-BY 4.0\nMore of it."),
        (4, MIT.replace("free of charge", "for a fee")),
        (5, None), (6, ""), (7, "...\n"),
        (8, "Released under the MIT Licence!"), (8, "Released under the MIT Licence!"),
    ]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, "MIT", True, None), (2, "MIT", True, None), (3, "CC-BY-4.0", False, 2), (8, "MIT", True, None), (8, "MIT", True, None),
    ]


def test_whole_licenses_are_found_with_any_line_breaks(spark):
    texts = [(name, text) for name, text in known_texts() if len(text) > 400]
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= {x for x, _ in texts}
    rows = []
    for name, text in texts:
        paragraphs = [" ".join(x.split()) for x in re.split(r"\n\s*\n", text)]
        rows += [(name, text), (name, "\n\n".join(paragraphs))]
        rows += [(name, "\n\n".join(textwrap.fill(x, width, break_long_words=False) for x in paragraphs)) for width in (50, 66, 79)]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = [(r.doc_id, r.license_id) for r in find_licenses(docs).collect() if r.whole_text]
    assert sorted(got) == [(k, name) for k, (name, _) in enumerate(rows)]


def test_titles_and_owners_do_not_matter(spark):
    bsd = dict(known_texts())["BSD-3-Clause"]
    named = re.sub(r"(?i)the regents|the university", "Example Ltd.", bsd)  # a made-up owner
    rows = [
        (1, f"MIT License\n\nCopyright (c) 2020 Someone\n\n{MIT}"), (2, f"The MIT License (MIT)\n\nCopyright Some One\n\n{MIT}"),
        (3, f"BSD 3-Clause License\n\n{named}"), (4, f"{MIT}\n\nMore text follows."),
        (5, " ".join(f"MIT License Copyright (c) 2020 Someone {MIT}".split())),
    ]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license_id) for r in got) == [(1, "MIT"), (2, "MIT"), (3, "BSD-3-Clause"), (5, "MIT")]


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
