"""Cheap, noisy labeling functions using patterns, gazetteers and context. Each returns 1 (PII), -1 or 0 (abstain)."""

import re
from collections.abc import Callable
from typing import NamedTuple

from ledgercast.llm.pii.candidates import Candidate, extract_digits, passes_luhn

CONTEXT_CHARS = 48

# Common given and family names in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    "alice ana andreas anna anne antonio barbara bob carlos carmen charles claire daniel david elizabeth emily emma "
    "francisco hans james jane javier jean jennifer jessica john jose josé joseph juan julia jürgen klaus laura linda "
    "lucas luis manuel maria maría marie mark mary michael michel nicolas olivia patricia paul peter philippe pierre "
    "richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang".split()
)
FAMILY_NAMES = frozenset(
    "anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gonzález hernández "
    "jackson johnson jones lee leroy lópez martin martínez meyer miller moore moreau müller pérez petit rodríguez "
    "sánchez schmidt schneider smith taylor thompson wagner weber white williams wilson".split()
)
# Words indicating that a capitalized phrase is a location, organization or sentence opener rather than a person.
NON_PERSON_WORDS = frozenset(
    "airport avenue bank bridge church city college company county dear foundation group hall hospital hotel inc "
    "institute lake library ltd museum new park river road saint san school station street the university".split()
)

# Keywords that precede each kind of PII, followed by keywords that precede similar-looking non-PII values.
CONTEXT_KEYWORDS = {
    "email": frozenset("email mail contact write courriel correo".split()),
    "ip": frozenset("ip ipv6 host client server login address".split()),
    "card": frozenset(
        "card visa mastercard amex credit debit carte karte tarjeta".split()
    ),
    "phone": frozenset(
        "phone tel call mobile cell fax telephone téléphone telefon teléfono".split()
    ),
    "name": frozenset(
        "mr mrs ms dr prof name named dear patient contact signed herr frau monsieur señor".split()
    ),
    "address": frozenset("address lives live living resides home ship deliver".split()),
    "birth_date": frozenset("born birth birthday dob geboren née nacimiento".split()),
    "national_id": frozenset("ssn social security taxpayer".split()),
    "iban": frozenset("iban account transfer konto compte cuenta".split()),
    "secret": frozenset(
        "password passwd token secret key apikey authorization".split()
    ),
}
NEGATIVE_KEYWORDS = frozenset(
    "build checksum commit invoice isbn order part published released serial sha sku ticket tracking updated "
    "version".split()
)
UNITS = frozenset("bytes dollars eur euros items kg km ms rows units usd views".split())
SPEECH_VERBS = frozenset("asked explained replied said says told wrote".split())

_COMMON_FORMATS = {
    "email": r".+(?:@|at[\])]).+",
    "ip": r"(?:\w+[.:]){3,}\w+",
    "card": r"\d{4}([ -])\d{4,6}\1\d{4,5}(?:\1\d{3,4})?",
    "phone": r"\+.+|\(\d+\).+|\d{3}([.-])\d{3}\1\d{4}",
    "address": r"\d+\w? .+",
    "national_id": r"\d{3}-\d{2}-\d{4}",
}
# Card number prefixes of the major networks and API key prefixes of well-known services.
_KNOWN_PREFIX = {
    "card": r"4|5[1-5]|2[2-7]|3[04-8]|6[025]",
    "secret": r"AKIA|ghp_|xox[bp]-|sk[-_]",
}
_PLACEHOLDER = re.compile(r"(\w)\1{6}|1234567|(?i:example$|placeholder|your_)")


class Mention(NamedTuple):
    """A candidate with its text, adjacent characters, and up to four preceding and two following tokens."""

    kind: str
    verified: bool
    value: str
    neighbours: str
    before: list[str]
    after: list[str]

    @classmethod
    def of(cls, text: str, span: Candidate) -> "Mention":
        left = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
        right = text[span.end : span.end + CONTEXT_CHARS]
        value = text[span.start : span.end]
        adjacent_chars = left[-1:] + right[:1]
        return cls(
            span.kind,
            span.verified,
            value,
            adjacent_chars,
            tokenize(left)[-4:],
            tokenize(right)[:2],
        )


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def strict_format(mention: Mention) -> int:
    return int(mention.verified)


def usual_layout(mention: Mention) -> int:
    return int(
        mention.kind in _COMMON_FORMATS
        and bool(re.fullmatch(_COMMON_FORMATS[mention.kind], mention.value))
    )


def check_digits(mention: Mention) -> int:
    if mention.kind == "card":
        is_valid = passes_luhn(extract_digits(mention.value))
    elif mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        is_valid = (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    elif mention.kind == "national_id" and re.match(
        r"000|666|9|.*-00-|.*-0000", mention.value
    ):
        is_valid = False
    else:
        return 0
    return 1 if is_valid else -1


def placeholder(mention: Mention) -> int:
    return -bool(_PLACEHOLDER.search(re.sub(r"[ .()-]", "", mention.value)))


def inside_a_token(mention: Mention) -> int:
    return -any(map(str.isalnum, mention.neighbours))


def known_prefix(mention: Mention) -> int:
    if mention.kind in _KNOWN_PREFIX and re.match(
        _KNOWN_PREFIX[mention.kind], mention.value
    ):
        return 1
    return -(mention.kind == "card")


def given_name(mention: Mention) -> int:
    return int(
        mention.kind == "name"
        and not GIVEN_NAMES.isdisjoint(tokenize(mention.value)[:1])
    )


def family_name(mention: Mention) -> int:
    return int(
        mention.kind == "name"
        and not FAMILY_NAMES.isdisjoint(tokenize(mention.value)[-1:])
    )


def place_or_body(mention: Mention) -> int:
    return -(
        mention.kind == "name"
        and not NON_PERSON_WORDS.isdisjoint(tokenize(mention.value))
    )


def cue_before(mention: Mention) -> int:
    """Vote based on the nearest positive or negative keyword preceding the span."""
    for word in reversed(mention.before):
        if word in CONTEXT_KEYWORDS[mention.kind]:
            return 1
        if word in NEGATIVE_KEYWORDS and mention.kind != "name":
            return -1
    return 0


def cue_after(mention: Mention) -> int:
    if mention.kind == "name":
        return int(not SPEECH_VERBS.isdisjoint(mention.after[:1]))
    return -(not UNITS.isdisjoint(mention.after[:1]))


LABELERS: tuple[Callable[[Mention], int], ...] = (
    strict_format,
    usual_layout,
    check_digits,
    placeholder,
    inside_a_token,
    known_prefix,
    given_name,
    family_name,
    place_or_body,
    cue_before,
    cue_after,
)
