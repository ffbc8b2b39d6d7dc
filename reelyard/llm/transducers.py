"""A grammar for abusive clauses, composed of five small finite-state transducers.

Each transducer reads tokens as sets of tags. For every token it transitions to a new state and
emits the input tags plus any of its own, which feed the next transducer. The first three tag
negated, reported and targeted spans. The last two emit the matched pattern, such as "aimed insult"
or "reported threat", at the end of each clause. An arc carries the weights of its patterns.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass

Tags = frozenset[str]

WORD_ROLES = (
    "word",
    "insult",
    "mild insult",
    "violence",
    "intent",
    "target",
    "negation",
    "report",
)
ROLES = (*WORD_ROLES, "quote", "pause", "stop", "line")
TRIGGER_ROLES = frozenset({"insult", "mild insult", "violence"})
CLAUSE_END_ROLES = frozenset({"stop", "line"})
NEGATION_SCOPE = 3

# Ordered by increasing severity. If a clause has several matches, the most severe one is used.
_STANCES = ("negated", "reported", "plain")
_INSULT_PATTERNS = (
    None,
    *(f"{stance} {kind}" for stance in _STANCES for kind in ("mild insult", "insult")),
)
_THREAT_PATTERNS = (None, *(f"{stance} threat" for stance in _STANCES))


@dataclass(frozen=True)
class Transducer:
    """A `start` state and a `step` function from (state, input tags) to (state, output tags)."""

    start: Hashable
    step: Callable[[Hashable, Tags], tuple[Hashable, Tags]]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into `other`."""

        def step(states: tuple, tags: Tags) -> tuple[tuple, Tags]:
            first_state, tags = self.step(states[0], tags)
            second_state, tags = other.step(states[1], tags)
            return (first_state, second_state), tags

        return Transducer((self.start, other.start), step)

    def arcs(self, weights: dict[str, float]) -> list[list[tuple[int, tuple]]]:
        """Build the transition table: (next state, outputs) for each reachable state and role.

        States are numbered from 0, the start state, and roles are indexed as in `ROLES`. Outputs
        are (tag, weight) pairs; tags without a weight are omitted.
        """
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        arc_cache = {}
        for state in states:
            table.append([])
            for role in ROLES:
                next_state, tags = self.step(state, frozenset({role}))
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                outputs = tuple(
                    (tag, weights[tag]) for tag in sorted(tags & weights.keys())
                )
                arc = state_ids[next_state], outputs
                table[-1].append(arc_cache.setdefault(arc, arc))
        return table


def _tag_negation(left: int, tags: Tags) -> tuple[int, Tags]:
    """Tag the next few tokens after a negation, up to a pause, clause end or second negation."""
    if "negation" in tags:
        return 0 if left else NEGATION_SCOPE, tags
    if not left or tags & {"pause", *CLAUSE_END_ROLES}:
        return 0, tags
    return left - 1, tags | {"negated"}


def _tag_reported_speech(
    state: tuple[bool, bool], tags: Tags
) -> tuple[tuple[bool, bool], Tags]:
    """Tag tokens as reported inside quotes and from a reporting verb to the end of its clause."""
    after_verb = (state[0] or "report" in tags) and not tags & CLAUSE_END_ROLES
    in_quotes = state[1] != ("quote" in tags) and "line" not in tags
    return (after_verb, in_quotes), (
        tags | {"reported"} if after_verb or in_quotes else tags
    )


def _tag_target(seen: bool, tags: Tags) -> tuple[bool, Tags]:
    """Tag the end of a clause as "aimed" if the clause contains a target word."""
    if tags & CLAUSE_END_ROLES:
        return False, tags | {"aimed"} if seen else tags
    return seen or "target" in tags, tags


def _tag_insult(worst: str | None, tags: Tags) -> tuple[str | None, Tags]:
    """Track a clause's most severe insult, including its stance, and emit it at the clause end."""
    if tags & CLAUSE_END_ROLES:
        return None, _add_pattern_tag(tags, worst)
    for kind in tags & {"insult", "mild insult"}:
        worst = max(worst, f"{_get_stance(tags)} {kind}", key=_INSULT_PATTERNS.index)
    return worst, tags


def _tag_threat(
    state: tuple[bool, str | None], tags: Tags
) -> tuple[tuple[bool, str | None], Tags]:
    """Detect threats, defined as a violence word after an intent word in the same clause."""
    has_intent, worst = state
    if tags & CLAUSE_END_ROLES:
        return (False, None), _add_pattern_tag(tags, worst)
    if has_intent and "violence" in tags:
        worst = max(worst, f"{_get_stance(tags)} threat", key=_THREAT_PATTERNS.index)
    return (has_intent or "intent" in tags, worst), tags


def _get_stance(tags: Tags) -> str:
    return (
        "negated"
        if "negated" in tags
        else "reported" if "reported" in tags else "plain"
    )


def _add_pattern_tag(tags: Tags, pattern: str | None) -> Tags:
    if pattern is None:
        return tags
    return tags | {pattern.replace("plain", "aimed") if "aimed" in tags else pattern}


GRAMMAR = (
    Transducer(0, _tag_negation)
    .then(Transducer((False, False), _tag_reported_speech))
    .then(Transducer(False, _tag_target))
    .then(Transducer(None, _tag_insult))
    .then(Transducer((False, None), _tag_threat))
)
