"""Detection and redaction of personally identifiable information (PII).

For each PII type, a regex finds candidate spans, a validator such as the Luhn or mod-97 checksum
confirms them, and nearby context words raise or lower their confidence score. Every search runs in
time linear in the text length, regardless of content.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.llm import frames

_CONTEXT_CHARACTERS = 40
_CONTEXT_BOOST = 35
_CONTEXT_PENALTY = 20

_DIGIT = re.compile(r"[0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """A PII match, with code point offsets (end exclusive) and a confidence score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    A match of ``pattern`` that passes the ``confirm`` validator gets a base score of ``points`` out
    of 100. Context words in ``cues`` raise the score, and those in ``doubts`` lower it. ``needs``
    is a prefilter: every match contains at least one of its characters. ``run`` is the repeated
    character class at the start of the pattern.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    points: int
    cues: str
    doubts: str = ""
    needs: str = "0123456789"
    run: str | None = None

    def spans(self, text: str) -> Iterator[Span]:
        """Yield validated, leftmost, non-overlapping matches. Rejected matches are not retried."""
        if not any(character in text for character in self.needs):
            return
        regex = re.compile(self.pattern)
        # A match that fails at the start of a run also fails mid-run, so skip those positions.
        guarded_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}") if self.run else regex
        )
        end = 0
        while match := regex.match(text, end) or guarded_regex.search(text, end):
            start, end = match.span()
            if self.confirm(match[0]):
                yield Span(self.kind, start, end, self._score(text, start, end))

    def _score(self, text: str, start: int, end: int) -> float:
        left_context = text[max(0, start - _CONTEXT_CHARACTERS) : start]
        context_words = set(
            _LETTERS.findall(
                f"{left_context} {text[end : end + _CONTEXT_CHARACTERS]}".lower()
            )
        )
        score = self.points
        if not context_words.isdisjoint(self.cues.split()):
            score += _CONTEXT_BOOST
        if not context_words.isdisjoint(self.doubts.split()):
            score -= _CONTEXT_PENALTY
        return min(100, max(0, score)) / 100


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in _DIGIT.findall(text)]


def passes_luhn(digits: Sequence[int]) -> bool:
    """Return whether the digits end in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len([group for group in text.split(":") if group]) >= 3


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def _is_local_phone(text: str) -> bool:
    digits = _extract_digits(text)
    return digits[0] >= 2 and digits[3] >= 2


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(text: str) -> bool:
    return len(set(text)) >= 6 and 2 <= len(_extract_digits(text)) < len(text)


_PHONE_CONTEXT_WORDS = (
    "phone tel telephone mobile cell call fax telefon téléphone teléfono"
)

# The context penalty never drops the first four types below the default threshold. The last three
# only reach it with a context boost.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        bool,
        points=85,
        cues="email mail mailto contact correo courriel",
        doubts="git ssh",
        needs="@",
        run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        _is_ipv4,
        points=70,
        cues="ip address host server client",
        doubts="version release section",
        run="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9]([\x20-]?[0-9])++",
        _is_card,
        points=80,
        cues="card credit debit visa mastercard karte carte tarjeta",
        doubts="order invoice tracking isbn",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone,
        points=70,
        cues=_PHONE_CONTEXT_WORDS,
        needs="+",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod97,
        points=85,
        cues="iban account bank konto compte cuenta",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        _is_ipv6,
        points=60,
        cues="ip ipv address host server client",
        needs=":",
    ),
    Recognizer(
        "access_key",
        r"A[KS]IA[0-9A-Z]{16}\b",
        bool,
        points=75,
        cues="key access",
        needs="I",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        points=40,
        cues="ssn social security",
        doubts="order invoice part",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _is_local_phone,
        points=40,
        cues=_PHONE_CONTEXT_WORDS,
        doubts="order invoice part",
    ),
    Recognizer(
        "secret",
        r"[A-Za-z0-9_+/-]{16,}",
        _looks_random,
        points=25,
        cues="password passwd pwd secret token key apikey bearer",
        doubts="commit checksum",
        run="[A-Za-z0-9_+/-]",
    ),
)


def find_spans(
    text: str, threshold: float = 0.5, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> list[Span]:
    """Return spans scoring at least ``threshold``, sorted by start, then by recognizer order."""
    spans = (span for recognizer in recognizers for span in recognizer.spans(text))
    return sorted(
        (span for span in spans if span.score >= threshold), key=lambda span: span.start
    )


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each of the sorted spans with a tag. Overlapping spans merge under the first tag."""
    parts, end = [], 0
    for span in spans:
        if span.start >= end:
            parts += [text[end : span.start], f"<{span.kind.upper()}>"]
        end = max(end, span.end)
    return "".join([*parts, text[end:]])


def find_personal_data(
    docs: DataFrame,
    *,
    threshold: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the PII ``spans`` and the ``redacted`` text per row, without a shuffle.

    Spans of different types may overlap. Null text is treated as empty, and long texts are never
    truncated. Ids are passed through unchanged, so they may be null or duplicated.
    """

    def detect_and_redact(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        decoded = text.decode(errors="replace")
        spans = find_spans(decoded, threshold, recognizers)
        yield doc_id, spans, redact(decoded, spans)

    return frames.flat_map_rows(
        frames.select_utf8_text(docs, id_col, text_col),
        detect_and_redact,
        "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>, "
        "redacted string",
    )
