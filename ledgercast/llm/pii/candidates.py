"""Find candidate PII spans. Those that pass strict format validation are *verified*; the rest need classification."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

VERIFIED_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *VERIFIED_KINDS,
    "name",
    "address",
    "birth_date",
    "national_id",
    "iban",
    "secret",
)


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    verified: bool = False


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_ipv4(value: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (part.lstrip("0") for part in value.split("."))
    )


# A match may start only at the beginning of a run of allowed characters, or where the previous match ended. This
# finds the same leftmost matches as the unanchored patterns while avoiding quadratic time on long runs.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_STRICT_PATTERNS = {
    "email": (
        regex.compile(
            rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"), _is_valid_ipv4),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 13 <= len(digits := extract_digits(value)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

_CAPITALISED = "[A-ZÀ-Þ][a-zß-ÿ]{1,30}"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_STREET = (
    "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Way|Place)"
)
_KEY_PREFIX = "(?:AKIA|ghp_|xox[bp]-|sk-|sk_live_)"

# Loose patterns, grouped by a cheap prefilter that any match must pass. Capture group 1, if present, is the span.
_LOOSE_PATTERNS = {
    re.compile(prefilter): [(kind, re.compile(pattern)) for kind, pattern in patterns]
    for prefilter, patterns in {
        "[0-9]": (
            ("card", r"\b[0-9](?:[ -]?[0-9]){12,18}\b"),
            (
                "phone",
                r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-]?)[0-9]{3,4}[ .-]?[0-9]{4}\b",
            ),
            ("ip", r"\b(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}\b"),
            ("national_id", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
            ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
            (
                "birth_date",
                rf"\b(?:[0-9]{{1,2}}(?:[./][0-9]{{1,2}}[./]| {_MONTH} )|{_MONTH} [0-9]{{1,2}}, )[0-9]{{4}}",
            ),
            ("birth_date", r"\b[0-9]{4}-[0-9]{2}-[0-9]{2}\b"),
            ("address", rf"\b[0-9]{{1,5}}[A-Z]? (?:{_CAPITALISED} ){{1,3}}{_STREET}\b"),
        ),
        "[=:]": (("secret", r"""[=:] ?["']?([A-Za-z0-9_+/-]{16,}+)"""),),
        _KEY_PREFIX: (("secret", rf"\b{_KEY_PREFIX}[A-Za-z0-9_-]{{16,}}+"),),
        r"at[\])]": (
            (
                "email",
                r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,64}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,64}){1,4}",
            ),
        ),
        "": (
            (
                "name",
                rf"[DMP](?<!\w.)(?:rs?|s|rof)\.? ({_CAPITALISED}(?: {_CAPITALISED})?)",
            ),
            ("name", rf"{_CAPITALISED}(?: [A-Z]\.)? {_CAPITALISED}\b"),
        ),
    }.items()
}


def find_verified_spans(text: str) -> list[Candidate]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Failed matches are not retried."""
    kinds = VERIFIED_KINDS if "@" in text else VERIFIED_KINDS[1:]
    return [
        Candidate(kind, *match.span(), verified=True)
        for kind in kinds
        for match in _STRICT_PATTERNS[kind][0].finditer(text)
        if _STRICT_PATTERNS[kind][1](match[0])
    ]


def find_candidates(text: str) -> list[Candidate]:
    """Return verified spans plus loose matches that do not overlap them. Loose matches may overlap each other."""
    verified = find_verified_spans(text)
    mask = bytearray(len(text))
    for span in verified:
        mark_span_taken(mask, span)
    return verified + [
        span
        for span in dict.fromkeys(_find_loose_matches(text))
        if is_span_free(mask, span)
    ]


def is_span_free(mask: bytearray, span: Candidate) -> bool:
    return mask.find(1, span.start, span.end) < 0


def mark_span_taken(mask: bytearray, span: Candidate) -> None:
    mask[span.start : span.end] = b"\x01" * (span.end - span.start)


def _find_loose_matches(text: str) -> Iterator[Candidate]:
    for kind, pattern in (
        entry
        for prefilter, patterns in _LOOSE_PATTERNS.items()
        if prefilter.search(text)
        for entry in patterns
    ):
        position = 0
        while match := pattern.search(text, position):
            yield Candidate(kind, *match.span(match.lastindex or 0))
            # Allow overlapping name matches: any two adjacent capitalised words could be a name.
            position = match.start() + 1 if kind == "name" else match.end()
