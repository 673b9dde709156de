import hashlib
import re

from pyspark.sql import functions as F

from riverbed.llm import licenses, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def plain_spans(text):
    """The plain formats found with Python's own expressions."""
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if good[kind]:
                spans.append((m.start(), rank, m.end()))
    return sorted(spans)


# Invented data: no real address, card or number.
TEXTS = [
    None,
    "",
    "nothing here",
    "mail a.b+c@host.example.com, or x@y.zz.",
    "a@b.c_d@e.f @x.y @@ a@b a@b.c@d.e",
    "ü😀 1.2.3.4 and 1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.02.3.0004 and 99999999999999999999.1.1.1",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 411111111111111111111111 and 0000000000000000",
    "+1 (555) 010-9999 or +44 20 7946 0958. or +12 3 or ++1 555 010 9999 +1.......5550109999",
    "4111 1111 1111 1111 10.0.0.1 +4111 1111 1111 1111",
    "a" * 50_000 + " " + "1" * 50_000 + " " + "+1" * 20_000,
    "x@" * 20_000 + "y.z",
]


def test_plain_formats_equal_the_patterns(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    found = personal_data.find_personal_data(df, None).collect()
    assert {r.id: [(s.start, s.rank, s.end) for s in r.spans] for r in found} == {i: plain_spans(t) for i, t in enumerate(TEXTS)}


def test_redaction_replaces_spans(spark):
    text = "ü mail a@b.cc or call +1 555 010 9999!"
    df = spark.createDataFrame([(text,), (None,), ("clean",)], "text string")
    found = personal_data.find_personal_data(df, None, out="s").select(personal_data.redacted(F.col("text"), F.col("s")))
    assert [r[0] for r in found.collect()] == ["ü mail [email] or call [phone]!", None, "clean"]


def made_up_notes():
    """Invented notes with addresses and numbers, and with order numbers that look alike."""
    rows = []
    for i in range(150):
        rows.append((i, f"Note {i}. Write to person{i}@mail{i % 7}.example or call +1 (555) 010-{1000 + i} today."))
        rows.append((1000 + i, f"Order {i}: part 12-{i:03}-77-{i * 37 % 1000:03} and batch {i * 7919 % 10**9:09} shipped."))
    return rows


def test_learned_spans_are_added_and_plain_ones_stay(table):
    rows = made_up_notes()
    df = table(rows, "doc_id long, text string")
    judge = personal_data.fit_judge(df)
    assert judge is not None
    loose = [(1, "Write to someone (at) mail3 dot example soon."), (2, "mail a@b.cc or someone (at) mail3 dot example"), (2, "mail a@b.cc or someone (at) mail3 dot example"), (3, None)]
    found = personal_data.find_personal_data(table([(i, t, 1) for i, t in loose], "doc_id long, text string, spans int"), judge).collect()
    assert len(found) == 4
    for r in found:
        base = [(s.start, s.rank, s.end) for s in r.spans if s.base]
        assert base == plain_spans(r.text)
        assert [s.start for s in r.spans] == sorted(s.start for s in r.spans)
    assert any(not s.base and s.rank == 0 for r in found if r.doc_id == 1 for s in r.spans)


def test_national_phone_numbers_are_found(table):
    """Numbers without a plus sign occur in the texts that the judge learns from, and are found all the same."""
    # Invented notes; no real number.
    national = [(5000 + i, f"Reach the office at (555) 010-{2000 + i} or 555-010-{3000 + i} after noon.") for i in range(150)]
    df = table(made_up_notes() + national, "doc_id long, text string")
    judge = personal_data.fit_judge(df)
    found = personal_data.find_personal_data(df, judge).select("doc_id", personal_data.redacted(F.col("text"), F.col("spans")).alias("text"))
    texts = {r.doc_id: r.text for r in found.collect()}
    assert {texts[i] for i, _ in national} == {"Reach the office at [phone] or [phone] after noon."}
    assert all("[" not in text for i, text in texts.items() if 1000 <= i < 5000)


def test_nothing_to_learn_from(table):
    assert personal_data.fit_judge(table([], "text string")) is None
    assert personal_data.find_personal_data(table([], "text string"), None).count() == 0


def test_personal_data_of_the_documents(spark, sf):
    rows = personal_data.document_personal_data(spark, sf).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        listed = [f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in spans) for i in range(4)]
        assert set(listed) <= set(r.spans.split(","))


def test_licence_statements(spark, sf):
    documents = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text")
    model = licenses.fit_license_model(documents)
    rows = [
        (1, "Intro\nLicensed under the Apache License, Version 2.0.\nmore", 0),
        (2, "This work is licensed under the GNU General Public License, version 3.", 0),
        (3, "The general public may license a boat to work under the bridge.", 0),
        (4, None, 0),
        (5, "", 0),
        (6, "word " * 100_000 + "\nReleased under the MIT License.", 0),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, family int")
    found = {(r.doc_id, r.paragraph_no, r.family) for r in licenses.find_licenses(df, model).collect()}
    assert found == {(1, 1, "apache"), (2, 0, "gpl"), (6, 1, "mit")}
    marks = r"(?i)under the (?:apache|mit) license|under cc by|gnu general public|all rights reserved"
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n"))).filter(F.col("col").rlike(marks))
    assert {(r.doc_id, r.pos) for r in lines.collect()} == {(r.doc_id, r.paragraph_no) for r in licenses.find_licenses(documents, model).collect()}
