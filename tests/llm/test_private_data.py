"""Personal data against plain regular expressions in Python, and identifiers found by their patterns."""

from __future__ import annotations

import random
import re

from railmine.llm import private_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def brute_force(text):
    spans = [(m.start(), k, kind, m.end()) for k, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text or "") if valid(kind, m.group())]
    return sorted(spans)


def made_up_texts():
    """Invented addresses and numbers between random characters that come close to them."""
    rng = random.Random(2)
    parts = ["ann@mail.example.com", "1.2.3.4", "255.0256.1.0001", "4111 1111-1111 1111", "4111111111111112", "+1 (555) 010-9999", "+44", "é", "😀",
             ".", "-", "@", "+", "_", "a", "7", " ", "\n", "a@b.c", "5500005555555559", "(", "b.c", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
    return texts + [None, "", "7" * 50_000, "a" * 100_000, "1.2.3.4 " * 3000, "+" + "1 " * 20_000]


def test_base_spans_equal_plain_expressions(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [tuple(x) for x in r["base"]] for r in private_data.find_private_data(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == brute_force(text), text[:200]


def test_patterns_find_identifiers_of_unknown_form(spark):
    """Made-up support mails: after "card number", even a number that fails the check digit is a card."""
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000000000004", "4012888888881881"]
    rows = [(i, f"Please charge my card number {c} today.") for i, c in enumerate(cards)]
    rows += [(10, "Wrong card number 4111111111111112 again"), (11, "See the order 4111111111111113 again"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in private_data.find_private_data(docs).collect()}
    assert got[10]["base"] == [] and [tuple(x) for x in got[10]["spans"]] == [(18, 2, "card", 34)]
    assert got[11]["spans"] == [] and got[None]["spans"] == []
    assert len(got[0]["spans"]) == 1


def test_patterns_find_numbers_written_in_groups(spark):
    """Made-up support mails with cards and phones in groups of digits, alone and beside other numbers."""
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000000000004", "4012888888881881"] * 3
    mails = [f"Please charge my card number {c} today." for c in cards] + [f"If in doubt please call +1 555 010 {n} today." for n in range(1000, 1040)]
    # Text, what patterns find in it, and the masked text.
    grouped = [
        ("My card number 4111 1111 1111 1112 fails", ["4111 1111 1111 1112"], "My card number [card] fails"),
        ("So please call 415 555 0123 or please call 555 0123.", ["415 555 0123", "555 0123"], "So please call [phone] or please call [phone]."),
        ("So please call (415) 555-0123, thanks", ["(415) 555-0123"], "So please call [phone], thanks"),
        ("So please call (41555) 10.0.0.1 2nd", ["41555"], "So please call ([phone]) [ip] 2nd"),
        ("So please call 4155550124 2nd floor", ["4155550124"], "So please call [phone] 2nd floor"),
        ("My card number 55512 costs 9955512.37", ["55512"], "My card number [card] costs 9955512.37"),
        ("So please call 12 34 times", [], "So please call 12 34 times"),
        ("See the order 4111 1111 1111 1113 again", [], "See the order 4111 1111 1111 1113 again"),
    ]
    docs = spark.createDataFrame(list(enumerate([g[0] for g in grouped] + mails)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in private_data.find_private_data(docs).collect()}
    masked = {r["doc_id"]: r["text"] for r in private_data.mask_private_data(docs).collect()}
    for i, (text, values, hidden) in enumerate(grouped):
        assert [text[x["start"] : x["end"]] for x in found[i]["spans"] if x not in found[i]["base"]] == values
        assert masked[i] == hidden


def test_masking_keeps_everything_else(spark):
    rows = [(1, "Mail ann@mail.example.com or +1 (555) 010-9999, not 1.2.3.999.", "a"), (2, None, "b"), (2, "", "c"), (None, "at 1.2.3.4", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _found string")
    got = sorted(map(tuple, private_data.mask_private_data(docs).collect()), key=lambda r: r[2])
    assert got == [(1, "Mail [email] or [phone], not 1.2.3.999.", "a"), (2, None, "b"), (2, "", "c"), (None, "at [ip]", "d")]
