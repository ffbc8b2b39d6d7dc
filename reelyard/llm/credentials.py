"""Detect credentials in text and pair the parts that together grant access.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
unambiguous, so their matches are always reported. Weak matches, such as a username, host or
high-entropy string, are inconclusive alone and are only reported near a complementary match.

Each match has a proximity window of `PROXIMITY_CHARS` characters on either side, clipped to its
scope: a paragraph or a configuration file [section]. An interval join between windows and matches
finds the pairs. Scopes never span documents, so the join runs locally without a shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from reelyard.llm.spans import SpanScanner, filter_uncovered_spans

CORE_KINDS = ("assign", "access", "hex")
COMPLEMENTARY_ROLES = {
    "identifier": {"secret"},
    "secret": {"identifier", "endpoint"},
    "endpoint": {"secret"},
}
PROXIMITY_CHARS = 256
MIN_BITS_PER_CHARACTER = 3.5

_SCOPE_BOUNDARY = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]{1,80}\][ \t\r]*\n)")
_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_PRIVATE_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY-----"
_SCHEMES = r"amqps?|jdbc:\w{1,16}|ldaps?|mongodb(?:\+srv)?|mysql|postgres(?:ql)?|redis|s?ftp|ssh"


class CredentialMatch(NamedTuple):
    kind: str
    start: int
    end: int
    role: str
    partner_start: int | None = None


def _has_high_entropy(match: re.Match) -> bool:
    value = match[0]
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_mixed_chars = all(
        any(map(predicate, value))
        for predicate in (str.isupper, str.islower, str.isdigit)
    )
    return (
        has_mixed_chars
        and -sum(p * math.log2(p) for p in probabilities) >= MIN_BITS_PER_CHARACTER
    )


@dataclass(frozen=True)
class CredentialPattern:
    """Detection rule for one `kind` of credential. `pattern` must work in both Python and RE2."""

    kind: str
    role: str
    pattern: str
    accept: Callable[[re.Match], bool] = bool

    def find(self, text: str) -> list[CredentialMatch]:
        """Return the leftmost non-overlapping matches. Spans failing `accept` are not rescanned."""
        matches = filter(self.accept, re.finditer(self.pattern, text, re.ASCII))
        return [
            CredentialMatch(self.kind, *match.span(), self.role) for match in matches
        ]


STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[1]) >= 6,
    ),
    CredentialPattern("access", "identifier", "AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", "secret", "[0-9a-f]{24,}"),
    CredentialPattern(
        "service_token",
        "secret",
        r"\b(?:gh[opsru]_|glpat-|xox[abpr]-|[rs]k_live_)[\w-]{20,}",
    ),
    CredentialPattern(
        "private_key",
        "secret",
        rf"-----BEGIN {_PRIVATE_KEY_LABEL}[\w+/=\s]+-----END {_PRIVATE_KEY_LABEL}",
    ),
    CredentialPattern(
        "login_url",
        "secret",
        rf"\b(?:https?|{_SCHEMES})://[^\s:/@]*:[^\s/@]+@[\w.-]*\w",
    ),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "account",
        "identifier",
        rf"(?i:user(?:_?name)?|login|(?:client|app|key)_?id|account_?sid){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}\w",
    ),
    CredentialPattern(
        "host",
        "endpoint",
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?:https?://)?[\w.-]+\w(?::[0-9]+)?",
    ),
    CredentialPattern(
        "service_url", "endpoint", rf"\b(?:{_SCHEMES})://[\w.-]*\w(?::[0-9]+)?"
    ),
    CredentialPattern(
        "short_assign",
        "secret",
        rf"(?i:pwd|pass|passphrase|auth|_key){_ASSIGNMENT_PATTERN}[^\s\"',;]{{4,}}",
    ),
    CredentialPattern(
        "random", "secret", "[A-Za-z0-9+/_-]{20,}={0,2}", _has_high_entropy
    ),
)


def find_credentials(text: str) -> list[CredentialMatch]:
    """Return the credential matches in `text`, sorted by start offset and then pattern order.

    `partner_start` is the start offset of a complementary match in the proximity window, or None.
    Weak matches contained in a match of an earlier pattern are redundant and are dropped.
    """
    strong_matches = [
        match for pattern in STRONG_PATTERNS for match in pattern.find(text)
    ]
    weak_matches = []
    for pattern in WEAK_PATTERNS:
        weak_matches += filter_uncovered_spans(
            pattern.find(text), strong_matches + weak_matches
        )
    scope_boundaries = [
        0,
        *(match.start() for match in _SCOPE_BOUNDARY.finditer(text)),
        len(text),
    ]
    partner_starts = dict(
        _pair_complementary_matches(strong_matches + weak_matches, scope_boundaries)
    )
    reported_matches = strong_matches + [
        match for match in weak_matches if match in partner_starts
    ]
    annotated_matches = (
        match._replace(partner_start=partner_starts.get(match))
        for match in reported_matches
    )
    return sorted(annotated_matches, key=lambda match: match.start)


def _pair_complementary_matches(
    matches: Sequence[CredentialMatch], scope_boundaries: list[int]
) -> Iterator[tuple[CredentialMatch, int]]:
    """Yield `(match, partner_start)` for each match whose window overlaps a complementary match.

    Of the candidates that start before the window ends, only the one with the largest end offset
    needs checking. This avoids enumerating all pairs in texts with many matches.
    """
    matches = sorted(matches, key=lambda match: match.start)
    for role, partner_roles in COMPLEMENTARY_ROLES.items():
        candidates = [match for match in matches if match.role in partner_roles]
        candidate_starts = [candidate.start for candidate in candidates]
        prefix_max = [
            (0, 0),
            *accumulate(
                ((candidate.end, candidate.start) for candidate in candidates), max
            ),
        ]
        for match in (match for match in matches if match.role == role):
            window_start = max(
                match.start - PROXIMITY_CHARS,
                scope_boundaries[bisect_right(scope_boundaries, match.start) - 1],
            )
            window_end = min(
                match.end + PROXIMITY_CHARS,
                scope_boundaries[bisect_left(scope_boundaries, match.end)],
            )
            partner_end, partner_start = prefix_max[
                bisect_left(candidate_starts, window_end)
            ]
            if partner_end > window_start:
                yield match, partner_start


CREDENTIAL_SCANNER = SpanScanner(
    find_credentials,
    "role string, partner_start long",
    hint="|".join(pattern.pattern for pattern in (*STRONG_PATTERNS, *WEAK_PATTERNS)),
)
