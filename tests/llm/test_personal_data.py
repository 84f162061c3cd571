"""Personal data in texts. All addresses and numbers are made up for the tests."""

import random
import re
import time
from hashlib import sha256

from soclake.llm.personal_data import find_personal_data, known_mentions
from tests.llm.conftest import prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> list[tuple]:
    def fits(kind: str, value: str) -> bool:
        digits = [int(d) for d in value if d in "0123456789"]
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    return sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if fits(kind, m[0]))


def test_known_patterns_equal_plain_ones():
    r = random.Random(4)
    pieces = ["a.b", "@", "x-1", ".", "..", " ", "-", "+", "4111 1111-1111 1111", "10.0.0.1", "256", "(0)", "+49 30", "5551234567", "0", "é", "%", "007.1.2.3", "\n"]
    for _ in range(4000):
        text = "".join(r.choice(pieces) for _ in range(r.randrange(1, 14)))
        assert [(s, k - 1, e) for s, k, e in known_mentions(text)] == plain_spans(text), text


def test_other_mentions_of_known_data(spark, odd, odd_rows, empty):
    mail, phone, ip, card = "jo.ash@mail.example.org", "+49 170 555 0134", "10.20.30.40", "4111 1111 1111 1111"
    cases = [(f"Write to {mail}, or jo.ash (at) mail.example.org, {prose(1, 60)} look at other.example.org", ["jo.ash (at) mail.example.org"]), (f"{phone}. {prose(2, 90)} 0170/555.0134", ["0170/555.0134"]),
             (f"é {ip} {prose(3, 5)} 10-20-30-40 and 10-20-30-41", ["10-20-30-40"]), (f"4111.1111.1111.1111 {prose(4, 9)} {card}", ["4111.1111.1111.1111"]),
             ("Order 0170/555.0134, look at shop.example.org, 10-20-30-40, 4111.1111.1111.1111 of 2026-03-01 12", []), (None, [])]
    plain = [(100 + i, f"{prose(i, 8)} +1 212 555 {1000 + i} {prose(i, 9)} a{i}@b.example {prose(i, 5)} 12.0.0.{i} and 4111 1111 1111 1111, not {10**9 + i}") for i in range(40)]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)] + plain, "doc_id long, text string")).collect()}
    for i, (text, others) in enumerate(cases):
        known = [f"{list(PATTERNS)[k]}:{s}:{e}" for s, k, e in plain_spans(text or "")]
        spans = found[i].spans.split(",") if found[i].spans else []
        assert set(known) <= set(spans) and found[i].base_sha256 == sha256(",".join(known).encode()).hexdigest()
        added = [x.split(":") for x in spans if x not in known]
        assert [text[int(a):int(b)] for _, a, b in added] == others and found[i].n_linked == len(others), (i, spans)
    assert all(found[i].n_linked == 0 and (found[i].n_email, found[i].n_ip, found[i].n_card, found[i].n_phone) == (1, 1, 1, 1) for i, _ in plain)
    assert find_personal_data(odd).count() == len(odd_rows)
    assert find_personal_data(empty).count() == 0


def test_time_grows_with_the_length(spark):
    texts = ["1" * 400_000, "a" * 400_000 + "@", "1." * 200_000, "+1" + " " * 400_000, "x@y.example 12-34-56-78 " * 20_000, "a@" * 200_000, "at a.b" * 60_000, "(1 " * 130_000]
    begun = time.monotonic()
    assert find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count() == len(texts)
    assert time.monotonic() - begun < 60
