from riverbed.llm import licenses

def test_licence_headings_and_identifiers(spark, sf):
    stated = {
        "MIT License": "mit",
        "License: MIT": "mit",
        "Licensed under MIT": "mit",
        "// SPDX-License-Identifier: MIT": "mit",
        "This project is made available under the MIT licence.": "mit",
        "Apache License, Version 2.0": "apache",
        '"license": "Apache-2.0",': "apache",
        "GNU GENERAL PUBLIC LICENSE": "gpl",
        "License: GPLv3": "gpl",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "gpl",
        "BSD 3-Clause License": "bsd",
        "SPDX-License-Identifier: BSD-2-Clause": "bsd",
        "Creative Commons Attribution 4.0 International": "cc",
        "Text: CC BY-SA 3.0": "cc",
        "Mozilla Public License Version 2.0": "mpl",
        "License: MPL-2.0": "mpl",
        "SPDX-License-Identifier: CC0-1.0": "public domain",
        "The author released it into the public domain.": "public domain",
    }
    both = "Dual licensed under MIT or Apache-2.0"
    ordinary = ["Students of MIT met an Apache pilot.", "Eine License mit Zusatz", "A public library needs no license plate.", "Write to her and cc by mail."]
    model = licenses.fit_license_model(spark.read.parquet(f"{sf}/documents.parquet"))
    df = spark.createDataFrame([(line,) for line in [*stated, both, *ordinary]], "text string")
    found = licenses.find_licenses(df.selectExpr("text", "text AS body"), model, "text", "body").collect()
    assert {(r.text, r.family) for r in found} == {*stated.items(), (both, "mit"), (both, "apache")}


def test_every_ordinary_paragraph_teaches(table):
    """Each rare phrase stands in one of 6,000 ordinary paragraphs only, some of them far behind its beginning."""
    words = ["work", "source", "binary", "person", "copy", "domain", "terms", "forms", "rights", "free"]
    rare = [f"{a} {b} {c}" for a in words for b in words for c in words if len({a, b, c}) == 3][:300]
    lines = [f"the general public saw number {i}" for i in range(5700)] + ["the general public " + "saw " * (i % 2 * 200) + f"; saw {r}" for i, r in enumerate(rare)]
    docs = table([(i, "\n".join(lines[i::20])) for i in range(20)], "doc_id long, text string")
    counted = next(s for s in licenses.fit_license_model(docs).pipeline.stages if hasattr(s, "vocabulary"))
    assert set(rare) <= set(counted.vocabulary)
