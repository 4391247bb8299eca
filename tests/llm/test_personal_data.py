"""Personal data in texts made up for the tests; no number belongs to anybody."""

import random
import re

from wearline.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_search(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")) or kind == "phone" and 9 <= len(digits) <= 15
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)):
                found.append((m.start(), list(PATTERNS).index(kind), kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_same_as_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["a.b@c.de", "@x", "x@y", "x@y.z.", "@a.bc@d.ef", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004",
             "+49 (30) 123-4567", "+1", "+1 2", "0", "12", "-", " ", "  ", ".", "é", "😀", "\n", "word", "+", "@", "(", "00000000000000", "1.1.1.1@a.b"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_personal_data(docs, out="found").collect():
        assert [(x.kind, x.start, x.end) for x in row["found"] if x.kind != "iban"] == plain_search(row["text"]), row["text"]


def test_account_numbers_and_context(spark):
    texts = ["Transfer to IBAN GB82 WEST 1234 5698 7654 32 today", "Transfer to IBAN GB83 WEST 1234 5698 7654 32 today", "call +49 30 1234567", "build +49 30 1234567"]
    rows = find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), out="found").collect()
    by_text = {r["text"]: [(x.kind, x.value, x.score) for x in r["found"]] for r in rows}
    assert ("iban", "GB82 WEST 1234 5698 7654 32", 0.9) in by_text[texts[0]]
    assert not any(kind == "iban" for kind, *_ in by_text[texts[1]])
    assert by_text[texts[2]][0][2] > by_text[texts[3]][0][2]


def test_account_numbers_beside_capitals_and_digits(spark):
    german, british = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    texts = {f"IBAN {german} BIC COBADEFF": [german], f"{british} Please pay": [british], f"Konto {german} 250 EUR": [german],
             f"Ref AB12 {german}": [german], f"{british} {german} {british}": [british, german, british], f"{british}X": [],
             "NO93 8601 1117 947 NOK": ["NO93 8601 1117 947"], "MT84 MALT 0110 0001 2345 MTLC AST0 01S OK": ["MT84 MALT 0110 0001 2345 MTLC AST0 01S"]}
    rows = find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), out="found").collect()
    for r in rows:
        found = [x for x in r["found"] if x.kind == "iban"]
        assert [x.value for x in found] == texts[r["text"]] and all(r["text"][x.start: x.end] == x.value for x in found), r["text"]


def test_odd_rows(spark):
    long_text = "7" * 200_000 + " a@b.cd " + "x" * 200_000
    rows = [(1, None, "x"), (2, "", "x"), (3, long_text, None), (4, "a@b.cd", "x"), (4, "a@b.cd", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal_data string")
    found = find_personal_data(docs)
    sizes = sorted((r.doc_id, len(r.personal_data)) for r in found.collect())
    assert sizes == [(1, 0), (2, 0), (3, 1), (4, 1), (4, 1)] and found.columns == docs.columns
    assert find_personal_data(docs.where("doc_id > 9")).count() == 0
