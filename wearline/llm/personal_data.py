"""Find e-mail addresses, IP addresses, card, phone and bank-account numbers in texts.

Regular expressions propose spans, checksums (Luhn for cards, mod 97 for IBANs) and ranges confirm
them, and words nearby raise or lower a score. Everything is a Spark SQL expression, so a text never
leaves the JVM and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each pattern starts only where a leftmost search could start, and never gives back characters, so
# that long runs of digits or letters take linear time.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])(?=[0-9](?:[ -]?[0-9]){11})[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Account numbers are as long as their country says, so that a capitalised word after one isn't taken for
# a part of it. Numbers of countries not listed here go on for as long as letters and digits do.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?: ?[A-Z0-9]){11})"
WHOLE_IBAN = ("^(?:" + "|".join(f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, codes in IBAN_LENGTHS.items())
              + f"|(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}+)(?![A-Za-z0-9])")

KINDS = ["email", "ip", "card", "phone", "iban"]
CONTEXT = {
    "email": "mail|contact|write to", "ip": "ip|host|server|address", "card": "card|visa|master|credit|pay|cvv",
    "phone": "phone|call|tel|fax|mobile|whatsapp", "iban": "iban|bank|account|transfer|bic|swift",
}
AGAINST = "version|build|isbn|order|ticket|serial|invoice no"
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7}
NEAR = 40


def _located(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with its start in code points."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,value:string>>)").alias("found"))

    def step(seen, part):
        begin = seen["at"] + F.length(part["gap"])
        hit = F.struct(begin.alias("start"), part["hit"].alias("value"))
        return F.struct((begin + F.coalesce(F.length(part["hit"]), F.lit(0))).alias("at"),
                        F.when(part["hit"].isNull(), seen["found"]).otherwise(
                            F.concat(seen["found"], F.array(hit))).alias("found"))

    return F.aggregate(parts, start, step, lambda seen: seen["found"])


def _whole_ibans(text: Column, starts: Column) -> Column:
    """The account number that begins at each of ``starts``; empty where there is none."""
    return F.transform(starts, lambda x: F.struct(x["start"].alias("start"), F.regexp_extract(
        F.substring(text, x["start"] + 1, F.lit(68)), WHOLE_IBAN, 0).alias("value")))


def _apart(spans: Column) -> Column:
    """``spans`` without those that begin inside an earlier one."""
    def step(kept, x):
        last = F.try_element_at(kept, F.lit(-1))
        inside = F.coalesce(x["start"] < last["start"] + F.length(last["value"]), F.lit(False))
        return F.when(inside, kept).otherwise(F.concat(kept, F.array(x)))

    return F.aggregate(spans, F.expr("cast(array() as array<struct<start:int,value:string>>)"), step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """12 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.reverse(_digits(value))

    def add(total, at):
        d = F.substring(digits, at, F.lit(1)).cast("int")
        twice = F.when(d > 4, d * 2 - 9).otherwise(d * 2)
        return total + F.when(at % 2 == 0, twice).otherwise(d)

    size = F.length(digits)
    return F.when(size.between(12, 19), F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add) % 10 == 0).otherwise(False)


def _mod97(value: Column) -> Column:
    """15 to 34 letters and digits that leave 1 when read as an IBAN modulo 97."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4))

    def add(rest, at):
        c = F.ascii(F.substring(turned, at, F.lit(1)))
        return F.when(c >= 65, (rest * 100 + c - 55) % 97).otherwise((rest * 10 + c - 48) % 97)

    size = F.length(turned)
    return F.when(size.between(15, 34), F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add) == 1).otherwise(False)


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        def small(part):
            bare = F.ltrim(part, F.lit("0"))
            return (F.length(bare) <= 3) & (F.coalesce(bare.try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return _mod97(value)
    return F.lit(True)


def _score(kind: str, text: Column, start: Column, value: Column) -> Column:
    around = F.lower(F.concat(
        F.substring(text, F.greatest(start + 1 - NEAR, F.lit(1)), F.least(start, F.lit(NEAR))), F.lit(" "),
        F.substring(text, start + F.length(value) + 1, F.lit(NEAR))))
    score = (F.lit(START_SCORE[kind]) + F.when(around.rlike(CONTEXT[kind]), 0.2).otherwise(0.0)
             - F.when(around.rlike(AGAINST), 0.3).otherwise(0.0))
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 2)


def _spans_of(text: Column, kind: str, rank: int, pattern: str) -> Column:
    found = _located(text, pattern)
    if kind == "iban":
        found = _whole_ibans(text, found)
    valid = F.filter(found, lambda x: _confirmed(kind, x["value"]))
    if kind == "iban":
        valid = _apart(valid)
    return F.transform(valid, lambda x: F.struct(
        x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
        (x["start"] + F.length(x["value"])).alias("end"), x["value"].alias("value"),
        _score(kind, text, x["start"], x["value"]).alias("score")))


def personal_data_spans(text: Column, min_iban_score: float = 0.5) -> Column:
    """Array of (kind, start, end, value, score) in ``text``, ordered by start, then kind.

    Offsets count code points, the end is exclusive. Matches of one kind don't overlap; a match that
    fails its check is dropped. The score tells how far the words around support the finding; only
    account numbers need ``min_iban_score`` to be kept. A null or empty text has no spans.
    """
    text = F.coalesce(text, F.lit(""))
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "iban": IBAN}
    none = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int,value:string,score:double>>)")
    found = []
    for rank, kind in enumerate(KINDS):
        spans = _spans_of(text, kind, rank, patterns[kind])
        if kind == "iban":
            spans = F.filter(spans, lambda x: x["score"] >= min_iban_score)
        present = F.contains(text, F.lit("@")) if kind == "email" else text.rlike(patterns[kind])
        found.append(F.when(present, spans).otherwise(none))
    return F.transform(F.array_sort(F.concat(*found)), lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"),
        x["score"].alias("score")))


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data") -> DataFrame:
    """``docs`` with the spans of each row's ``text`` in column ``out``.

    An input column named ``out`` is replaced; all others, and repeated rows, stay. An empty table
    gives an empty one.
    """
    return docs.withColumn(out, personal_data_spans(F.col(text)))


def span_digest(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
