"""Finding personal data: patterns propose spans, validators and context decide.

Patterns find candidates of six kinds. E-mail addresses, IPv4 addresses, card
numbers and phone numbers have a shape or a checksum that proves them, and count
wherever they stand: an address part is at most 255, a card number passes the
Luhn test. IBANs must pass the mod-97 test. Secrets such as tokens are mere
strings of letters and digits: 32 or more hexadecimal digits in either case, or 20
or more of any kind with a digit between letters. They count only with a word
nearby that says so.

Every span has a score: a start value per kind, raised when one of the kind's
context words stands within ``NEARBY`` characters. Spans scoring below
``ACCEPTED`` are dropped.

Spans are code-point positions, end exclusive; those of one kind never overlap,
and a candidate that fails its validator uses up its text, except that another
IBAN may begin inside a failed one. An IBAN is as long as its country has them,
whatever words follow. Null text is empty.
Texts are searched whole, in time proportional to their length: each pattern is
anchored so that a long run of letters or digits is read once. Repeated rows give
equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.text import add_columns
from tabreg.sources.tables import read_table

NEARBY = 40
ACCEPTED = 0.5

# Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "secret")
# Kinds that count wherever they stand.
PROVEN = KINDS[:4]

# Score of a valid span without context, and the words that raise it by 0.4.
SCORES = {"email": 0.6, "ip": 0.5, "card": 0.6, "phone": 0.5, "iban": 0.6, "secret": 0.2}
CONTEXT = {
    "email": "mail|contact|write to",
    "ip": "ip|address|host|server",
    "card": "card|visa|mastercard|credit|debit",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|bank|account",
    "secret": "token|secret|password|passwd|api[_ -]?key|credential",
}
_CONTEXT = {kind: re.compile(rf"\b(?:{words})", re.IGNORECASE) for kind, words in CONTEXT.items()}

# Characters in the account numbers of each country, spaces aside.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers of their country's length; those of other countries end with the run of capitals and digits."""
    known = [rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items()]
    other = rf"(?!{'|'.join(' '.join(IBAN_LENGTHS.values()).split())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
# A match of these never ends inside a run of digits, so none can begin inside one.
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
    "secret": re.compile(r"(?<![0-9A-Za-z])[0-9A-Za-z]{20,128}(?![0-9A-Za-z])"),
}
_KEY = re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}|[0-9A-Za-z]*[A-Za-z][0-9]+[A-Za-z][0-9A-Za-z]*")
_IBAN = re.compile(_iban_pattern())
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")


def luhn(digits: str) -> bool:
    """True if the last digit is right for the others, every second one doubled."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    """True if the account number with its head moved behind it is 1 modulo 97."""
    code = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split("."))
    if kind == "secret":
        return _KEY.fullmatch(found) is not None
    digits = _NOT_DIGIT.sub("", found)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: the domain is found first, then as much as can stand before it."""
    done = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost account numbers that pass their test; after one that fails, the search goes on inside it."""
    found = _IBAN.search(text)
    while found:
        valid = mod97(found[0])
        if valid:
            yield found.span()
        found = _IBAN.search(text, found.end() if valid else found.start() + 1)


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all accepted spans, by start, then kind."""
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        found += [("iban", *span) for span in _ibans(text)]
        for kind, pattern in _PATTERNS.items():
            found += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    scored = []
    for kind, start, end in found:
        around = f"{text[max(0, start - NEARBY) : start]}\n{text[end : end + NEARBY]}"
        score = round(SCORES[kind] + (0.4 if _CONTEXT[kind].search(around) else 0.0), 2)
        if kind in PROVEN or score >= ACCEPTED:
            scored.append((kind, start, end, score))
    return sorted(scored, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = "spans array<struct<kind:string,start:bigint,end:bigint,score:double>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``spans`` (kind, start, end, score) of every document."""

    def search(block: pa.RecordBatch) -> list[pa.Array]:
        names = ("kind", "start", "end", "score")
        found = [[dict(zip(names, s)) for s in personal_spans(t or "")] for t in block.column("text").to_pylist()]
        return [pa.array(found, _SPANS)]

    return add_columns(docs, SPANS, search, keep)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of personal data per document and where it stands; a digest covers the proven kinds."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    proven = F.filter("spans", lambda s: s["kind"].isin(*PROVEN))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PROVEN],
        F.sha2(_listed(proven), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        *[count(kind).alias(f"n_{kind}") for kind in KINDS if kind not in PROVEN],
    )
