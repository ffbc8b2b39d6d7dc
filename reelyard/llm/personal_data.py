"""Detect personal data (PII) using regex matching, checksum validation and context scoring.

Email addresses, IPv4 addresses, card numbers and international phone numbers are always reported
once validated. The other kinds are prone to false positives and are reported only if their score
reaches `MIN_SCORE`, which for most requires a context keyword nearby. Every pattern runs in linear
time, even on adversarial input, and no shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from ipaddress import AddressValueError, IPv6Address
from itertools import cycle
from typing import NamedTuple

import regex

from reelyard.llm.spans import SpanScanner, filter_uncovered_spans

CORE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5
CONTEXT_BEFORE = 48
CONTEXT_AFTER = 24
CONTEXT_SCORE_ADJUSTMENT = 0.3

# Words suggesting that a nearby number is a reference or sample value rather than PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy example invoice isbn order sample serial sku test version".split()
)

# IBAN lengths for the most common countries. For others, the entire match must pass the checksum.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GR": 27,
    "HU": 28,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "RO": 24,
    "SE": 24,
    "TR": 26,
}

_NOT_DIGITS = regex.compile(r"[^0-9]+")
_LETTERS = regex.compile(r"\p{L}+")
_PHONE_CONTEXT_WORDS = (
    "call cell fax handy mobile móvil phone portable tel telefon telephone teléfono tél"
)


class PiiMatch(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    weighted = (
        int(digit) * weight for digit, weight in zip(reversed(digits), cycle((1, 2)))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Return whether an IBAN passes the mod-97 checksum."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _extract_digits(match: str) -> str:
    return _NOT_DIGITS.sub("", match)


def _is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        return not IPv6Address(match).is_unspecified
    except AddressValueError:
        return False


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _is_routing_number(match: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(match, cycle((3, 7, 1)))) % 10
        == 0
    )


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _build_iban_pattern() -> str:
    country_patterns = (
        f"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for country, length in IBAN_LENGTHS.items()
    )
    fallback_pattern = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7} ?[A-Z0-9]{1,4}"
    return (
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(country_patterns)}|{fallback_pattern})\b"
    )


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII. Valid matches get a base `score`, boosted by nearby `context` words."""

    kind: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[str], bool] = bool

    def find(self, text: str) -> list[PiiMatch]:
        """Return the leftmost non-overlapping matches. Those that fail validation are not retried."""
        return [
            PiiMatch(self.kind, *match.span(), self._score(text, *match.span()))
            for match in regex.finditer(self.pattern, text)
            if self.confirm(match[0])
        ]

    def _score(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
        words = set(_LETTERS.findall(context_text.lower()))
        context_sign = bool(words.intersection(self.context.split())) - bool(
            words & NEGATIVE_CONTEXT_WORDS
        )
        return round(
            min(max(self.score + CONTEXT_SCORE_ADJUSTMENT * context_sign, 0.0), 1.0), 6
        )


# (*SKIP) resumes the search after a run that failed to match, instead of retrying every suffix.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        score=0.8,
        context="contact correo courriel email kontakt mail write",
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        score=0.6,
        context="address adresse client host ip login server",
        confirm=_is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9]++(?:[ -][0-9]++)*",
        score=0.7,
        context="amex card carte credit cvv debit karte kreditkarte mastercard tarjeta visa",
        confirm=_is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
        confirm=_is_phone,
    ),
    Recognizer(
        "iban",
        _build_iban_pattern(),
        score=0.8,
        context="account bank bic compte cuenta iban konto transfer",
        confirm=passes_mod97,
    ),
    Recognizer(
        "routing_number",
        r"(?<![\w.-])[0-9]{9}\b",
        score=0.3,
        context="aba routing rtn wire",
        confirm=_is_routing_number,
    ),
    Recognizer(
        "social_security",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.4,
        context="security social ssn taxpayer",
        confirm=_is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,8}){0,3}\b",
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
        confirm=_is_phone,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        score=0.4,
        context="address adresse client host inet ip ipv login server",
        confirm=_is_ipv6,
    ),
)


def find_personal_data(text: str) -> list[PiiMatch]:
    """Return the PII matches in a text, ordered by kind as in `RECOGNIZERS`, then by start offset.

    Different kinds may overlap, but non-core matches contained in a `CORE_KINDS` match are dropped.
    """
    matches = [match for recognizer in RECOGNIZERS for match in recognizer.find(text)]
    core_matches = [match for match in matches if match.kind in CORE_KINDS]
    return core_matches + filter_uncovered_spans(
        [match for match in matches if match.score >= MIN_SCORE], core_matches
    )


PII_SCANNER = SpanScanner(
    find_personal_data, "score double", hint=r"[0-9@]|:[A-Fa-f]*:"
)
