"""Credential detection and redaction over full texts, without a shuffle.

High-confidence matches are always reported. Weak candidates, such as a username, a short password
or a server address, are only sensitive in combination. They are linked by an interval join within
their paragraph or section, and reported only if a match with a complementary role is nearby.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cotaste.llm.batches import map_values
from cotaste.llm.columns import valid_utf8_text, expand_struct_fields

# Maximum number of characters between two parts of the same credential.
MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTARY_ROLES = {
    IDENTIFIER: {SECRET},
    SECRET: {IDENTIFIER, ENDPOINT},
    ENDPOINT: {SECRET},
}
# A blank line or a section heading starts a new scope.
SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n)")


class Detector(NamedTuple):
    """A regex whose only group captures part of a credential, subject to length and plausibility checks.

    ``runs_on`` marks assigned values, which may continue with characters that the pattern does not match.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    is_plausible: Callable[[str], bool] = bool
    runs_on: bool = False


class Span(NamedTuple):
    """A finding's code point offsets, end exclusive. The sensitive value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def _assignment_pattern(names: str, value: str) -> str:
    return rf"""{names}["']? *[:=] *["']?({value})"""


def _quoted_assignment_pattern(names: str) -> str:
    return rf"""{names}["']? *[:=] *["']([^"'\n]+)["']"""


def _looks_random(value: str) -> bool:
    has_all_char_classes = all(
        any(map(predicate, value))
        for predicate in (str.isupper, str.islower, str.isdigit)
    )
    return has_all_char_classes and len(set(value)) >= 20


def _is_not_word_or_placeholder(value: str) -> bool:
    return not value.rstrip(".").isalpha() and not value.startswith(PLACEHOLDER)


_VALUE_PATTERN = "[A-Za-z0-9+/_.=-]+"
_NAME_PATTERN = "[A-Za-z0-9_.@%+-]+"
_HOST_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::[0-9]+)?"
_PASSWORD_PATTERN = r"[!#-&(-+\--.0-:<-?A-~]+"
_SECRET_NAMES = "(?i:password|passwd|secret|token|api_?key)"
_WEAK_SECRET_NAMES = (
    r"(?i:(?:\b|_)(?:pass(?:phrase)?|pwd|pin|auth)|(?:access|account|private)_?key)"
)
_IDENTIFIER_NAMES = (
    r"(?i:(?:\b|_)(?:user|uid|login|(?:user|client|app|key|account)_?(?:s?id|name)))"
)
_ENDPOINT_NAMES = r"(?i:(?:\b|_)(?:host(?:name)?|server|endpoint(?:_url)?))"
_KEY_LABEL = "[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_AUTHORIZATION = r"""(?i:authorization["']? *[:=] *["']?(?:bearer|basic) +)"""
_SERVICE_SCHEMES = r"(?i:\b(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|ldaps?|smtps?|s3))"

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _assignment_pattern(_SECRET_NAMES, _VALUE_PATTERN),
        min_length=6,
        runs_on=True,
    ),
    Detector("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})"),
    Detector("hex", SECRET, "([0-9a-f]{24,})"),
)
# A key body never contains consecutive dashes, so matching an unterminated block stops at the next block.
PRIVATE_KEY_DETECTOR = Detector(
    "private_key",
    SECRET,
    f"(-----BEGIN {_KEY_LABEL}[^-]+(?:-[^-]+)*-----END {_KEY_LABEL})",
    min_length=100,
)
HIGH_CONFIDENCE_DETECTORS = (*STRONG_DETECTORS, PRIVATE_KEY_DETECTOR)
WEAK_DETECTORS = (
    Detector(SECRET, SECRET, "([A-Za-z0-9+/_-]{32,}=*)", is_plausible=_looks_random),
    Detector(SECRET, SECRET, f"://[A-Za-z0-9_.%+-]*:({_PASSWORD_PATTERN})@"),
    Detector(
        SECRET,
        SECRET,
        _quoted_assignment_pattern(f"(?:{_SECRET_NAMES}|{_WEAK_SECRET_NAMES})"),
        4,
        _is_not_word_or_placeholder,
        True,
    ),
    Detector(
        SECRET,
        SECRET,
        _assignment_pattern(_SECRET_NAMES, r"""[^\s"',;]+"""),
        4,
        _is_not_word_or_placeholder,
        True,
    ),
    Detector(
        SECRET,
        SECRET,
        _assignment_pattern(_WEAK_SECRET_NAMES, r"""[^\s"',;]+"""),
        4,
        _is_not_word_or_placeholder,
        True,
    ),
    Detector(
        SECRET,
        SECRET,
        f"{_AUTHORIZATION}({_VALUE_PATTERN})",
        8,
        _is_not_word_or_placeholder,
        True,
    ),
    Detector(
        IDENTIFIER,
        IDENTIFIER,
        _assignment_pattern(_IDENTIFIER_NAMES, _NAME_PATTERN),
        min_length=2,
    ),
    Detector(IDENTIFIER, IDENTIFIER, r"\b(ASIA[A-Z0-9]{16})\b"),
    Detector(IDENTIFIER, IDENTIFIER, f"://([A-Za-z0-9_.%+-]+):{_PASSWORD_PATTERN}@"),
    Detector(
        ENDPOINT,
        ENDPOINT,
        _assignment_pattern(_ENDPOINT_NAMES, f"(?:https?://)?{_HOST_PATTERN}"),
        min_length=2,
    ),
    Detector(
        ENDPOINT,
        ENDPOINT,
        rf"{_SERVICE_SCHEMES}://({_HOST_PATTERN})(?:[^A-Za-z0-9:@_%+-]|$)",
    ),
    Detector(
        ENDPOINT,
        ENDPOINT,
        f"://[A-Za-z0-9_.%+-]*:{_PASSWORD_PATTERN}@({_HOST_PATTERN})",
    ),
    Detector(ENDPOINT, ENDPOINT, rf"https?://(api\.{_HOST_PATTERN})"),
)
STRONG_KINDS = tuple(detector.kind for detector in STRONG_DETECTORS)
KINDS = (*STRONG_KINDS, PRIVATE_KEY_DETECTOR.kind, IDENTIFIER, SECRET, ENDPOINT)

# A text can only have findings if it contains a high-confidence match or a weak secret candidate.
_PREFILTER_DETECTORS = (
    *HIGH_CONFIDENCE_DETECTORS,
    *(detector for detector in WEAK_DETECTORS if detector.role == SECRET),
)
_PREFILTER_PATTERN = "|".join(detector.pattern for detector in _PREFILTER_DETECTORS)
_SPANS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(Span._fields, pa.int64()) | {"kind": pa.string()})
)
# Keyed by opening quote; each pattern matches the rest of a value up to the closing quote or end of line.
_QUOTED_TAIL_PATTERNS = {
    quote: re.compile(rf"[^{quote}\\\r\n]*(?:\\.[^{quote}\\\r\n]*)*") for quote in "\"'"
}
_UNQUOTED_TAIL_PATTERN = re.compile(r"\S*", re.ASCII)


class _IntervalIndex:
    """Index of sorted spans supporting overlap and containment queries by binary search."""

    def __init__(self, spans: Iterable[Span]):
        intervals = sorted((span.start, span.end) for span in spans)
        self._starts = [start for start, _ in intervals]
        self._farthest = list(
            accumulate((end for _, end in intervals), max, initial=-1)
        )

    def overlap(self, start: int, end: int) -> bool:
        return self._farthest[bisect_left(self._starts, end)] > start

    def contain(self, span: Span) -> bool:
        return self._farthest[bisect_right(self._starts, span.start)] >= span.end


def _run_detectors(
    text: str, detectors: Iterable[Detector], group: int
) -> dict[Span, Detector]:
    """Map the span of regex group ``group`` in each valid match to the last detector that produced it."""
    return {
        Span(detector.kind, *match.span(group), match.start(1)): detector
        for detector in detectors
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[1]) >= detector.min_length and detector.is_plausible(match[1])
    }


def _collect_findings(text: str, max_distance: int) -> dict[Span, Detector]:
    strong = _run_detectors(text, HIGH_CONFIDENCE_DETECTORS, group=0)
    weak = _run_detectors(text, WEAK_DETECTORS, group=1)
    candidates = strong | weak
    strong_index = _IntervalIndex(strong)
    complement_indexes = {
        role: _IntervalIndex(
            span for span in candidates if candidates[span].role in complement_roles
        )
        for role, complement_roles in COMPLEMENTARY_ROLES.items()
    }
    scope_bounds = [
        0,
        *(match.end() for match in SCOPE_BREAK.finditer(text)),
        len(text),
    ]

    def is_linked(span: Span) -> bool:
        scope = bisect_right(scope_bounds, span.start)
        complements = complement_indexes[weak[span].role]
        start = max(span.start - max_distance - 1, scope_bounds[scope - 1])
        end = min(span.end + max_distance + 1, scope_bounds[scope])
        return complements.overlap(start, span.start) or complements.overlap(
            span.end, end
        )

    return strong | {
        span: weak[span]
        for span in weak
        if is_linked(span) and not strong_index.contain(span)
    }


def find_secrets(text: str, max_distance: int = MAX_LINK_DISTANCE) -> list[Span]:
    """Return the findings in a text, sorted by start offset and then by ``KINDS`` order."""
    return sorted(
        _collect_findings(text, max_distance),
        key=lambda span: (span.start, KINDS.index(span.kind), span.end),
    )


def _redact_text(text: str, findings: dict[Span, Detector]) -> str:
    segments, cursor, next_space = [], 0, 0
    for span in sorted(findings, key=lambda span: span.value_start):
        start, end = span.value_start, span.end
        if findings[span].runs_on and (
            tail_pattern := _QUOTED_TAIL_PATTERNS.get(text[start - 1])
        ):
            end = max(end, tail_pattern.match(text, start).end())
        elif findings[span].runs_on:
            # Reuse the last whitespace position so that values preceding it do not rescan the same text.
            end = next_space = _UNQUOTED_TAIL_PATTERN.match(
                text, max(end, next_space)
            ).end()
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*segments, text[cursor:]])


def _apply_with_prefilter(
    func: Callable[[str], object], default: object, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to texts that match a linear-time regex prefilter, and use ``default`` for the rest."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [default] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            results[i] = func(texts[i].as_py())
        return pa.array(results, return_type)

    return map_values(
        valid_utf8_text(), scan_batch, from_arrow_type(return_type).simpleString()
    )


def scan_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return ``doc_id, spans`` for every document; a null or empty text has no spans.

    Spans have the fields of ``Span`` and may overlap. Four kinds are always reported: ``assign``, a
    password, secret, token or API key assignment with a value of six or more characters, from the
    name to the end of the value; ``access``, a cloud access key id; ``hex``, 24 or more hexadecimal
    digits; and ``private_key``, a complete ASCII-armoured key block.
    The kinds ``identifier`` and ``endpoint`` require a secret, and ``secret`` requires one of those two,
    within ``max_distance`` characters and with no blank line or section heading in between.

    Spans with the same start are ordered by kind as listed above. Texts and secrets may have any length.
    Duplicate rows and null ids are scanned too, extra columns are dropped, and empty input produces empty output.
    """
    spans = _apply_with_prefilter(
        lambda text: find_secrets(text, max_distance), [], _SPANS_TYPE
    )
    return expand_struct_fields(docs, "doc_id", F.struct(spans.alias("spans")))


def redact_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Replace values found by ``scan_secrets`` with a placeholder, merging overlapping or adjacent spans.

    Assigned secrets are redacted in full: quoted values up to the closing quote (or the end of the line
    if there is none), and unquoted values up to the next whitespace. All rows are preserved, including
    duplicates. Null texts, texts without findings and all other columns are unchanged.
    """

    def redact(text: str) -> str | None:
        findings = _collect_findings(text, max_distance)
        return _redact_text(text, findings) if findings else None

    return docs.withColumn(
        "text", F.coalesce(_apply_with_prefilter(redact, None, pa.string()), "text")
    )
