"""Spans of personal data; all numbers and addresses here are made up for the test."""

import random
import re

import pytest

from tabreg.llm import personal_data as p

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            if kind == "email" or p._valid(kind, m[0]):
                found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], p.KINDS.index(s[0])))


def test_anchored_patterns_find_what_the_plain_ones_find():
    r = random.Random(7)
    for _ in range(20_000):
        text = "".join(r.choice("ab.@1 2-+().4 11,é\n") for _ in range(r.randint(0, 40)))
        assert [s[:3] for s in p.personal_spans(text) if s[0] in p.PROVEN] == plain_spans(text)


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("4111 1111 1111 1111", ["card"]),
        ("4111 1111 1111 1112", []),
        ("IBAN GB82 WEST 1234 5698 7654 32.", ["iban"]),
        ("GB83 WEST 1234 5698 7654 32", []),
        ("10.0.0.256 and 10.0.0.255", ["ip"]),
        ("0" * 5000 + ".0.0.1", ["ip"]),
        ("token = 0123456789abcdef0123456789abcdef", ["secret"]),
        ("commit 0123456789abcdef0123456789abcdef", []),
        ('TOKEN = "0123456789ABCDEF0123456789ABCDEF"', ["secret"]),
        ("api key: q7Rt2LmXw9ZpK4vNc8Yb", ["secret"]),
        ("build q7Rt2LmXw9ZpK4vNc8Yb", []),
        ("password internationalisation2024", []),
        ("secret 20240131235959202401", []),
        ("", []),
    ],
)
def test_validators_and_context(text, kinds):
    assert [s[0] for s in p.personal_spans(text)] == kinds


@pytest.mark.parametrize(
    "before, iban, after",
    [
        ("", "DE89 3704 0044 0532 0130 00", " BIC COBADEFFXXX"),
        ("pay to ", "DE89370400440532013000", " 250 EUR"),
        ("REF DE12 3456 ", "GB82 WEST 1234 5698 7654 32", " AND 7 MORE"),
        ("", "NO93 8601 1117 947", " NO93 8601 1117 948"),
    ],
)
def test_account_numbers_end_where_their_country_says(before, iban, after):
    spans = [s[1:3] for s in p.personal_spans(before + iban + after) if s[0] == "iban"]
    assert spans == [(len(before), len(before + iban))]


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "@" * 500_000, "+1" * 500_000, "DE12 " * 200_000, "a1" * 1_000_000, "token a1b " * 200_000):
        p.personal_spans(text)


def test_odd_documents(odd_docs, no_docs):
    assert {len(r["spans"]) for r in p.find_personal_data(odd_docs).collect()} == {0}
    assert p.find_personal_data(no_docs).count() == 0
