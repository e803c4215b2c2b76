"""Find personal data in texts.

Patterns propose spans, check digits and number ranges confirm them, and words
nearby adjust a score from 0 to 1.

* The kinds email, ip, card and phone have strict patterns whose confirmed
  matches are always reported (``strict``), whatever stands around them.
* Looser patterns add IBANs confirmed by their mod-97 check, phone numbers
  without a country code, and US social security numbers. These are reported
  only where their score reaches ``LEAST_SCORE``; the last two need a word such
  as "call" or "SSN" nearby.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rendertrack.llm.rows import map_rows

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
STRICT_KINDS = KINDS[:4]

#: Score of a confirmed match by itself, what a fitting word nearby adds and
#: what an unfitting one takes away, and the score a loose match needs.
OWN_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3}
LOOSE_PHONE_SCORE = 0.3
WORD_NEARBY = 0.3
LEAST_SCORE = 0.5

#: Characters before and after a span in which words count.
NEARBY = 40

#: Words that make a kind likelier, and those that make any number less likely
#: to be personal, in the corpus languages.
FITTING = {
    "email": r"e-?mail|contact|write|kontakt|correo|courriel",
    "ip": r"ip|host|address|login|adresse",
    "card": r"card|visa|mastercard|credit|karte|carte|tarjeta",
    "phone": r"phone|tel|call|mobile|cell|fax|whatsapp|telefon|telefono|teléfono|téléphone|anruf|appelez|llame",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "ssn": r"ssn|social security",
}
UNFITTING = r"version|isbn|issn|order|invoice|item|model|figure|page|vol"

_FITTING = {kind: re.compile(rf"\b(?:{words})\b", re.I) for kind, words in FITTING.items()}
_UNFITTING = re.compile(rf"\b(?:{UNFITTING})\b", re.I)

# The possessive repeats and the look-behind change no match; they keep the
# time in proportion to the text, however long its runs of digits are.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
_LOOSE_PHONE = re.compile(r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z.-]*[0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

#: What all number kinds but phones with a country code have somewhere.
_TWO_DIGITS = re.compile(r"[0-9][^0-9]{0,3}[0-9]")

#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}

# What follows the check digits: as much as the country's length says, or for
# other countries all that can belong to it.
_IBAN_REST = {
    country: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])")
    for length, countries in IBAN_COUNTRIES.items()
    for country in countries.split()
}
_ANY_IBAN_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long words are not searched again
    from each of their letters."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Spans that pass the check, tried from every start, so that neither words
    in capitals nor another IBAN beside one hide it."""
    end = 0
    for start in _IBAN_START.finditer(text):
        rest = _IBAN_REST.get(start[1], _ANY_IBAN_REST).match(text, start.end())
        if rest and start.start() >= end and passes_mod97((start[0] + rest[0]).replace(" ", "")):
            end = rest.end()
            yield start.start(), end


def strict_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in emails(text):
        yield "email", start, end
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(digits_of(m[0])) <= 15:
                yield "phone", *m.span()
    if not _TWO_DIGITS.search(text):
        return
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            yield "card", *m.span()


def loose_spans(text: str) -> Iterator[tuple[str, int, int, float]]:
    if not _TWO_DIGITS.search(text):
        return
    for start, end in ibans(text):
        yield "iban", start, end, OWN_SCORE["iban"]
    for m in _LOOSE_PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 12:
            yield "phone", *m.span(), LOOSE_PHONE_SCORE
    for m in _SSN.finditer(text):
        yield "ssn", *m.span(), OWN_SCORE["ssn"]


def score(text: str, kind: str, start: int, end: int, own: float) -> float:
    around = f"{text[max(0, start - NEARBY) : start]} {text[end : end + NEARBY]}"
    more = WORD_NEARBY * bool(_FITTING[kind].search(around)) - WORD_NEARBY * bool(_UNFITTING.search(around))
    return round(min(1.0, max(0.0, own + more)), 2)


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that overlap as one."""
    whole: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if whole and start < whole[-1][1]:
            start, end = whole[-1][0], max(end, whole.pop()[1])
        whole.append((start, end))
    return whole


def find_in_text(text: str | None) -> list[dict]:
    """All spans of a text, by kind and start. Loose spans that overlap a
    reported one are left out."""
    text = text or ""
    found = [(kind, a, b, score(text, kind, a, b, OWN_SCORE[kind]), True) for kind, a, b in strict_spans(text)]
    taken = joined([span[1:3] for span in found])
    for kind, a, b, own in loose_spans(text):
        likely, at = score(text, kind, a, b, own), bisect(taken, (a, len(text)))
        free = (at == 0 or taken[at - 1][1] <= a) and (at == len(taken) or taken[at][0] >= b)
        if likely >= LEAST_SCORE and free:
            taken.insert(at, (a, b))
            found.append((kind, a, b, likely, False))
    found.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
    return [dict(zip(("kind", "start", "end", "score", "strict"), span)) for span in found]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start and end (characters, end
    exclusive), score, and whether a strict pattern found it. A null text is an
    empty one; every row of ``docs`` gives one row."""

    def rows(doc_ids, texts) -> Iterator[tuple]:
        return ((doc_id, find_in_text(text)) for doc_id, text in zip(doc_ids, texts))

    span = "struct<kind:string,start:long,end:long,score:double,strict:boolean>"
    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), rows, f"doc_id long, spans array<{span}>")
