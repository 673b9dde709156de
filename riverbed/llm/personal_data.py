r"""Find personal data: fixed formats first, then candidates judged by boosted trees.

E-mail addresses, IP addresses, card numbers and phone numbers in their plain formats
are found by patterns and checks (the base spans). Personal data also comes in looser
spellings, which a pattern cannot tell from order numbers or version strings. For
these, high-recall generators propose spans that may overlap, and gradient-boosted
trees judge each by its format and the words around it. They learn from the base spans:
the same numbers and addresses, written loosely, must be told from what fails the
checks. What no check confirms but looks like a phone number, card number or address
may be one, so it teaches nothing. A candidate is kept if its score reaches the
threshold that had the wanted precision on all other candidates of the texts.

Positions are in characters from the start of the text, the end exclusive. Everything
runs as SQL functions and ML pipeline stages without Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.llm.scratch import Scratch

KINDS = ("email", "ip", "card", "phone")

# Plain formats. Possessive quantifiers and the look-behinds keep them linear on long runs of the same characters.
_BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser spellings: "name (at) host dot com", numbers without a plus sign or with other separators.
_LOOSE = {
    "email": r"(?i)(?<![\w.%+-])[a-z0-9._%+-]{1,64}+\s?(?:@|[\[({<]\s?at\s?[\])}>]|\sat\s)\s?[a-z0-9-]{1,63}+(?:\s?(?:\.|[\[({<]\s?dot\s?[\])}>]|\sdot\s)\s?[a-z0-9-]{2,63}+)++",
    "phone": r"(?<![\w+.-])(?:\+|00|\()?[0-9][0-9()./\x20-]{6,22}[0-9](?!\w)",
    "card": r"(?<![\w-])[0-9]{4}(?:[\x20._/-]?[0-9]{3,6}){2,4}(?!\w)",
}
# What every valid match of these patterns holds. Most texts have none of it, which is quicker to see than to look for matches.
_NEEDED = {
    _BASE["email"]: "@",
    _BASE["ip"]: r"[0-9]\.[0-9]++\.[0-9]",
    _BASE["card"]: r"[0-9](?:[\x20-]?[0-9]){13}",
    _BASE["phone"]: "+",
    _LOOSE["email"]: r"(?i)(?:@|[\[({<]\s?at\s?[\])}>]|\sat\s)\s?[a-z0-9-]{1,63}+\s?(?:\.|[\[({<]\s?dot\s?[\])}>]|\sdot\s)\s?[a-z0-9-]{2}",
    _LOOSE["phone"]: r"[0-9][0-9()./\x20-]{6}",
    _LOOSE["card"]: r"[0-9]{4}[\x20._/-]?[0-9]{3}",
}
_HINTS = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|address|adresse|correo|courriel)\b",
    "phone": r"(?i)\b(?:tel|phone|call|mobile|cell|fax|telefon|t[eé]l[eé]phone|tel[eé]fono|whatsapp|sms)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|iban|karte|carte|tarjeta)\b",
}
_AROUND = 24
_BLOCK = 256
# Formats of national phone numbers: with an area code in parentheses or after a zero, or in the usual groups.
_NATIONAL = (
    r"^(?:\(0?[1-9][0-9]{1,4}\)|00?[1-9][0-9]*[\x20./()-]|1?[\x20.-]?[2-9][0-9]{2}[\x20.-][0-9]{3}[\x20.-][0-9]{4}$"
    r"|[6-9][0-9]{2}(?:[\x20.-][0-9]{2,3}){2,3}$)"
)
_DATE = r"^[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|^(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}"
_SPELLED_OUT = r"(?i)@|[\[({<]\s?(?:at|dot)\s?[\])}>]|\sdot\s"


def _record(**fields: Column) -> Column:
    """A struct with the given field names, also inside array functions."""
    return F.named_struct(*[part for name, value in fields.items() for part in (F.lit(name), value)])


def _positions(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of a pattern as an array of (value, start, end, before, after).

    A text without what a valid match needs (``_NEEDED``) has none.
    ``before`` and ``after`` are the characters around a match, up to 24 on each side.
    """
    # The text between matches has as many pieces as there are matches, plus one; their lengths give the positions.
    pieces = _record(gaps=F.split(text, pattern, -1), found=F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    none = F.array().cast("array<struct<value:string,start:int,end:int,before:string,after:string>>")

    def walked(parts: Column) -> Column:
        gaps, found = parts["gaps"], parts["found"]

        def step(done: Column, i: Column) -> Column:
            before, match = F.concat(done["tail"], F.get(gaps, i)), F.get(found, i)
            start = done["at"] + F.length(F.get(gaps, i))
            end = start + F.length(match)
            # No match is shorter than six characters, so four of them and what lies between are enough.
            following = [F.coalesce(F.get(side, i + k), F.lit("")) for k in range(1, 5) for side in (gaps, found)]
            span = _record(value=match, start=start, end=end, before=_last(before), after=F.substring(F.concat(*following), 1, _AROUND))
            return _record(at=end, tail=_last(F.concat(before, match)), spans=F.concat(done["spans"], F.array(span)))

        def block(done: Column, first: Column) -> Column:
            # Matches are gathered in blocks, so that adding one never copies all those before it.
            places = F.sequence(first, F.least(first + _BLOCK, F.size(found)) - 1)
            inside = F.aggregate(places, _record(at=done["at"], tail=done["tail"], spans=none), step)
            return _record(at=inside["at"], tail=inside["tail"], blocks=F.concat(done["blocks"], F.array(inside["spans"])))

        firsts = F.sequence(F.lit(0), F.size(found) - 1, F.lit(_BLOCK))
        begin = _record(at=F.lit(0), tail=F.lit(""), blocks=F.array().cast("array<array<struct<value:string,start:int,end:int,before:string,after:string>>>"))
        return F.when(F.size(found) > 0, F.flatten(F.aggregate(firsts, begin, block)["blocks"])).otherwise(none)

    # The pieces are bound once, as the only element of an array, and not cut anew for every match.
    needed = _NEEDED[pattern]
    possible = text.contains(needed) if len(needed) == 1 else text.rlike(needed)
    return F.when(possible, F.transform(F.array(pieces), walked)[0]).otherwise(none)


def _last(text: Column) -> Column:
    return F.right(text, F.lit(_AROUND))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the checksum of card numbers."""
    each = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), lambda d: d.cast("int"))

    def weighed(d: Column, i: Column) -> Column:
        doubled = F.when(i % 2 == 1, d * 2).otherwise(d)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(each, weighed), F.lit(0), lambda a, b: a + b)
    return (F.length(digits) > 0) & (total % 10 == 0)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & luhn_valid(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Personal data in plain formats, as an array of (start, rank, end) in text order; rank is the kind's place in KINDS."""

    def of_kind(rank: int, kind: str) -> Column:
        spans = F.filter(_positions(text, _BASE[kind]), lambda s: _valid(kind, s["value"]))
        return F.transform(spans, lambda s: _record(start=s["start"], rank=F.lit(rank), end=s["end"]))

    return F.array_sort(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(KINDS)]))


def candidates(text: Column) -> Column:
    """Spans that may be personal data in a looser spelling, with the text around them; they may overlap each other."""

    def of_kind(kind: str, pattern: str) -> Column:
        fields = ("start", "end", "value", "before", "after")
        return F.transform(_positions(text, pattern), lambda s: _record(kind=F.lit(kind), **{f: s[f] for f in fields}))

    return F.concat(*[of_kind(kind, pattern) for kind, pattern in _LOOSE.items()])


def _hinted() -> Column:
    """Whether the words around a candidate speak of its kind."""
    hint = F.lit(False)
    for kind, words in _HINTS.items():
        hint = hint | ((F.col("kind") == kind) & F.concat_ws(" ", "before", "after").rlike(words))
    return hint


def _plausible() -> Column:
    """Whether a candidate (kind, value, before, after) may well be personal data by its format or the words around it."""
    value, digits = F.col("value"), _digits(F.col("value"))
    phone = ~value.rlike(_DATE) & F.length(digits).between(7, 15) & (_hinted() | value.rlike(_NATIONAL) & (F.length(digits) >= 9))
    card = F.length(digits).between(14, 19) & luhn_valid(digits)
    return F.when(F.col("kind") == "phone", phone).when(F.col("kind") == "card", card).otherwise(value.rlike(_SPELLED_OUT))


def _described(spans: DataFrame) -> DataFrame:
    """Add ``features``, the numbers that describe a candidate (kind, value, before, after)."""
    value, digits = F.col("value"), _digits(F.col("value"))
    numbers = {
        "digits": F.length(digits),
        "length": F.length(value),
        "separators": F.length(F.regexp_replace(value, r"[^\x20./-]", "")),
        "plus": value.startswith("+"),
        "parentheses": value.contains("("),
        "luhn": luhn_valid(digits),
        "dotted": value.rlike(r"^[0-9]+(\.[0-9]+)+$"),
        "at_sign": value.contains("@"),
        "spelled_out": value.rlike(_SPELLED_OUT),
        "hint": _hinted(),
        "own_line": F.col("before").rlike(r"(^|\n)\s*$") & F.col("after").rlike(r"^\s*(\n|$)"),
        "is_email": F.col("kind") == "email",
        "is_phone": F.col("kind") == "phone",
        "is_card": F.col("kind") == "card",
        "groups": F.size(F.split(value, r"[^0-9A-Za-z]+")),
    }
    wide = spans.withColumns({f"f_{name}": c.cast("double") for name, c in numbers.items()})
    return VectorAssembler(inputCols=[f"f_{name}" for name in numbers], outputCol="features").transform(wide)


@dataclass(frozen=True)
class SpanJudge:
    """Boosted trees with the score from which a candidate counts as personal data."""

    trees: GBTClassificationModel
    threshold: float


def _loose_spellings() -> Column:
    """Other spellings of a confirmed candidate (kind, value)."""
    value = F.col("value")
    bracketed = F.regexp_replace(F.regexp_replace(value, "@", " (at) "), r"\.(?=[A-Za-z]+$)", " dot ")
    worded = F.regexp_replace(F.regexp_replace(value, "@", " at "), r"\.", " dot ")
    abroad = F.regexp_replace(F.regexp_replace(value, r"^\+", "00"), r"[()]", "")
    # Without the country code; most countries then write a zero before the area code.
    national = F.regexp_replace(value, r"^\+(?:1[\x20.-]+|[0-9]{1,3}[\x20.-]*(?=\())", "")
    national = F.regexp_replace(national, r"^\+[0-9]{1,3}[\x20.-]+", "0")
    plain = F.regexp_replace(F.regexp_replace(national, r"\)[\x20.-]*", "-"), r"\(", "")
    card = F.regexp_replace(F.regexp_replace(value, r"[\x20-]", ""), r"([0-9]{4})(?=[0-9])", "$1.")
    spellings = F.when(F.col("kind") == "email", F.array(bracketed, worded)).when(F.col("kind") == "phone", F.array(abroad, national, plain))
    return F.array_distinct(spellings.otherwise(F.array(card)))


def _loose_examples(texts: DataFrame) -> DataFrame:
    """All distinct candidates that teach something, with labels.

    Those that the plain formats confirm count in looser spellings, which the plain
    formats do not match. Against them stand those that the formats refuse and that
    do not look like personal data either.
    """
    found = texts.select(base_spans(F.col("text")).alias("base"), F.explode(candidates(F.col("text"))).alias("c"))
    touching = F.filter("base", lambda b: (b["start"] < F.col("c.end")) & (b["end"] > F.col("c.start")))
    rows = found.select("c.kind", "c.value", "c.before", "c.after", F.transform(touching, lambda b: b["rank"]).alias("ranks"))
    own = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int") - 1
    confirmed = F.exists("ranks", lambda r: r == own)
    refused = F.forall("ranks", lambda r: r == KINDS.index("ip")) & ~_plausible()
    rows = rows.withColumn("label", F.when(confirmed, 1.0).when(refused, 0.0)).filter("label IS NOT NULL").drop("ranks").distinct()
    rows = Scratch(texts.sparkSession, "personal_data_examples").write(rows)
    respelled = rows.filter("label = 1").withColumn("value", F.explode(_loose_spellings())).filter(F.size(base_spans(F.col("value"))) == 0)
    # Hints make a refused candidate plausible, so none of those has any. Masked words keep the trees from asking for a hint.
    masked = respelled.withColumns({side: F.regexp_replace(side, r"\p{L}", "x") for side in ("before", "after")})
    return rows.filter("label = 0").unionByName(respelled).unionByName(masked)


def fit_judge(texts: DataFrame, max_rows: int = 20_000, precision: float = 0.98) -> SpanJudge | None:
    """Train the trees on about ``max_rows`` candidates of the column ``text``, and calibrate the threshold on all others.

    At least a fifth of the examples, by hash, is kept for the calibration. Returns None
    if there is nothing to tell apart, or if no score has the wanted precision.
    """
    examples = _loose_examples(texts)
    examples = Scratch(texts.sparkSession, "personal_data_features").write(
        _described(examples).select("features", "label", F.pmod(F.xxhash64("kind", "value", "before"), F.lit(1 << 30)).alias("place"))
    )
    share = min(0.8, max_rows / max(examples.count(), 1))
    train = examples.filter(F.col("place") < share * (1 << 30)).cache()
    if train.select("label").distinct().count() < 2:
        train.unpersist()
        return None
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(train)
    train.unpersist()
    others = trees.transform(examples.filter(F.col("place") >= share * (1 << 30)))
    scored = others.select(F.round(vector_to_array("probability")[1], 2).alias("score"), "label")
    counts = scored.groupBy("score").agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    right = n = 0.0
    threshold = None
    for row in counts:
        right, n = right + row["right"], n + row["n"]
        if right >= precision * n:
            threshold = row["score"] - 0.005
    return SpanJudge(trees, max(threshold, 0.5)) if threshold is not None else None


def find_personal_data(docs: DataFrame, judge: SpanJudge | None, text_col: str = "text", out: str = "spans") -> DataFrame:
    """Add ``out``: the personal data of each text as an array of (start, rank, end, base), in text order.

    ``rank`` is the kind's place in ``KINDS`` and ``base`` whether the plain formats
    found the span. Spans of the judge are those candidates that it accepts and that
    no base span touches; of candidates that overlap, the longest is taken. A null
    or empty text has no spans. An existing column named ``out`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.transform(base_spans(text), lambda s: _record(start=s["start"], rank=s["rank"], end=s["end"], base=F.lit(True)))
    found = docs.withColumn(out, plain)
    if judge is None:
        return found

    # Spans depend on the text alone, so equal texts are judged once, under the hash of their text.
    def free_of(base: Column) -> Column:
        return F.filter(candidates(text), lambda c: ~F.exists(base, lambda b: (b["start"] < c["end"]) & (b["end"] > c["start"])))

    # The base spans are bound once, and not looked for anew for every candidate.
    free = F.transform(F.array(out), free_of)[0]
    open_ = found.select(F.sha2(text, 256).alias("_text"), F.explode(free).alias("c")).select("_text", "c.*").distinct()
    scored = judge.trees.transform(_described(open_))
    accepted = scored.filter(vector_to_array("probability")[1] >= judge.threshold)
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int") - 1
    spans = accepted.groupBy("_text").agg(F.collect_set(F.struct((F.col("start") - F.col("end")).alias("size"), "start", rank.alias("rank"), "end")).alias("_more"))
    spans = Scratch(docs.sparkSession, "personal_data").write(spans)

    def without_overlaps(more: Column) -> Column:
        def add(taken: Column, s: Column) -> Column:
            overlaps = F.exists(taken, lambda t: (t["start"] < s["end"]) & (t["end"] > s["start"]))
            return F.when(overlaps, taken).otherwise(F.concat(taken, F.array(s)))

        return F.aggregate(F.array_sort(more), F.slice(more, 1, 0), add)

    more = F.transform(without_overlaps(F.col("_more")), lambda s: _record(start=s["start"], rank=s["rank"], end=s["end"], base=F.lit(False)))
    joined = found.withColumn("_key", F.sha2(text, 256)).join(spans, F.col("_key") == F.col("_text"), "left")
    both = F.when(F.col("_more").isNull(), F.col(out)).otherwise(F.array_sort(F.concat(out, more)))
    return joined.withColumn(out, both).select(*found.columns)


def redacted(text: Column, spans: Column) -> Column:
    """A text with every span replaced by its kind in brackets, such as ``[email]``; overlapping spans are one replacement."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        name = F.when(s["start"] >= done["at"], F.get(names, s["rank"])).otherwise(F.lit(""))
        return _record(at=F.greatest(done["at"], s["end"]), text=F.concat(done["text"], gap, name))

    walked = F.aggregate(spans, _record(at=F.lit(0), text=F.lit("")), step)
    rest = F.transform(F.array(walked), lambda w: F.concat(w["text"], F.substring(text, w["at"] + 1, F.length(text))))[0]
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain formats, and the list of all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(documents, fit_judge(documents))
    base = F.filter("spans", lambda s: s["base"])

    def count(rank: int, kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    counts = [count(rank, kind) for rank, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
