"""Personal data against plain regular expressions and checksums, on made-up numbers and addresses."""

import hashlib
import random
import re
import time

from martlet.llm import personal

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if passes(kind, m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_base_spans(spark):
    r = random.Random(6)
    parts = ["ab", "é", "😀", "a.b@c", "@", ".", "x.y", "-", "_", "+", " ", "12", "0", "255", "256", "007", "1.2.3.4", "(", "4111 1111 1111 1111",
             "5500-0000-0000-0004", "+1 (212) 555-0100", "\n", "a@b.example"]
    texts = [None, "", *("".join(r.choices(parts, k=r.randint(1, 40))) for _ in range(1500)), " ".join(f"a{i}@b.example" for i in range(3000))]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, personal string")
    for row in personal.personal_data_digests(table).collect():
        spans = plain_spans(texts[row["doc_id"]])
        assert [row[f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in spans) for k in PATTERNS]
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row["base_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert ",".join(s for s in row["spans"].split(",") if s.split(":")[0] in PATTERNS) == text
    assert personal.personal_data_digests(table.limit(0)).count() == 0


def test_checksums_and_words_nearby(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "GB82WEST12345698765433", "SSN 123-45-6789", "part 123-45-6789", "Phone: (212) 555-0100", "order 212 555 0100",
             "mail me: a@b.example", "a@b.example", "call +1 (212) 555-0100"]
    rows = personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(s["kind"], texts[i][s["start"]:s["end"]]) for s in row["personal"]] for i, row in enumerate(rows)] == [
        [("iban", "GB82 WEST 1234 5698 7654 32")], [], [("social_security", "123-45-6789")], [], [("local_phone", "(212) 555-0100")], [],
        [("email", "a@b.example")], [("email", "a@b.example")], [("phone", "+1 (212) 555-0100")]]
    assert rows[6]["personal"][0]["score"] > rows[7]["personal"][0]["score"]


def test_long_runs_take_no_longer_than_others(spark):
    texts = ["a" * 1_000_000, "1" * 1_000_000, "1." * 500_000, "a." * 500_000 + "@", "+1" + "(" * 1_000_000, "a@b" * 300_000, "1 " * 500_000]
    start = time.time()
    found = personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).selectExpr("doc_id", "size(personal) n")
    assert {r["doc_id"]: r["n"] for r in found.collect()} == {0: 0, 1: 0, 2: 125_000, 3: 0, 4: 0, 5: 0, 6: 0}
    assert time.time() - start < 60
