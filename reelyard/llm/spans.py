"""Detect and redact text spans. Offsets are in code points, and the end is exclusive."""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelyard.functions.columns import ColumnOrName
from reelyard.llm.text import map_texts


@dataclass(frozen=True)
class SpanScanner:
    """Applies `find` to a text column. Spans are tuples of `kind`, `start`, `end` and extra `fields`.

    `hint` is an RE2 prefilter that must match every text containing a span. It runs on whole slices
    in native code, so only the matching texts are processed in Python.
    """

    find: Callable[[str], Sequence[tuple]]
    fields: str
    hint: str

    def spans(self, text: ColumnOrName) -> Column:
        """Return an array column of each text's spans. A null text gives an empty array."""
        return_type = f"array<struct<kind string, start long, end long, {self.fields}>>"
        arrow_type = to_arrow_type(DataType.fromDDL(return_type))

        def scan(texts: pa.Array) -> pa.Array:
            spans_per_text = [
                self.find(text) if text else [] for text in self._suspects(texts)
            ]
            return pa.array(spans_per_text, arrow_type)

        return map_texts(text, scan, return_type)

    def redacted(self, text: ColumnOrName) -> Column:
        """Replace each span with a placeholder for its kind, such as "[EMAIL]". Nulls are preserved.

        Overlapping spans are merged and labelled with the kind of the first.
        """

        def redact(texts: pa.Array) -> pa.Array:
            redacted_texts = [
                text and _redact_spans(text, self.find(text))
                for text in self._suspects(texts)
            ]
            return pa.array(redacted_texts, pa.string())

        return F.coalesce(map_texts(text, redact, "string"), text)

    def _suspects(self, texts: pa.Array) -> list[str | None]:
        hint_mask = pc.match_substring_regex(texts, self.hint).to_pylist()
        return [
            text.as_py() if has_hint else None
            for text, has_hint in zip(texts, hint_mask)
        ]


def filter_uncovered_spans(
    candidates: Sequence[tuple], existing_spans: Sequence[tuple]
) -> list[tuple]:
    """Return the `candidates` that are not fully contained in any one of the `existing_spans`."""
    existing_spans = sorted(existing_spans, key=lambda span: span.start)
    starts = [span.start for span in existing_spans]
    max_ends = [0, *accumulate((span.end for span in existing_spans), max)]
    return [
        span
        for span in candidates
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def _redact_spans(text: str, spans: Sequence[tuple]) -> str | None:
    if not spans:
        return None
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
