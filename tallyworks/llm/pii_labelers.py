"""PII candidate extraction, and the regex, gazetteer and context labelers that vote on candidates.

Every pattern runs in linear time, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "local_phone",
    "national_id",
    "iban",
    "birth_date",
    "address",
    "masked_email",
    "name",
)
CONTEXT_CHARACTERS = 48

# Small gazetteers of common English, German, French and Spanish names, and of words indicating non-person entities.
GIVEN_NAMES = frozenset("""
    alice ana andreas anna antonio barbara bob carlos carmen catherine charles claire daniel david elizabeth emily emma
    francisco françois hans isabel isabelle james jane javier jean jennifer jessica john josé joseph juan julia karen
    klaus laura linda lucía luis manuel maria marie mary maría michael michel miguel monika nathalie nicolas olivia
    patricia paul peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william
    wolfgang""".split())
FAMILY_NAMES = frozenset("""
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gonzález hoffmann
    jackson johnson jones lee leroy lopez lópez martin martinez martínez meyer miller moore moreau müller petit pérez
    rodriguez rodríguez schmidt schneider schulz smith sánchez taylor thompson wagner weber white williams
    wilson""".split())
NON_PERSON_WORDS = frozenset("""
    airport avenue bank city college commons company corporation county foundation general hospital hotel inc institute
    island lake license ltd museum national new north park public river road school software south states station
    street the this united university version""".split())
TITLES = frozenset(
    "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra".split()
)

# Context keywords that precede each kind of PII, and keywords that precede non-PII numbers.
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
CUES = {
    "email": "contact correo courriel email mail write",
    "ip": "address client host ip login",
    "card": "amex card carte credit debit karte mastercard payment tarjeta visa",
    "phone": _PHONE_CUES,
    "local_phone": _PHONE_CUES,
    "national_id": "security social ssn taxpayer",
    "iban": "account bank compte cuenta iban konto transfer",
    "birth_date": "birth birthday born dob geboren nacida nacido né née",
    "address": "address deliver lives living resides ship",
    "masked_email": "contact email mail reach write",
    "name": "author contact customer dear name named patient regards signed sincerely",
}
NON_PII_NUMBER_CUES = frozenset(
    "build invoice isbn order part ref release serial sku tracking version".split()
)

_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL = string.ascii_letters + string.digits + "._%+-"
_NAME_PART = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}+"
_NAME = re.compile(rf"({_NAME_PART})(?=( (?!\1\b){_NAME_PART})\b)")
_MASKED_AT = re.compile(
    r"[\[(](?:at|AT)[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?| dot )[\w-]{1,63})++"
)
_FIRST_DIGIT = r"[0-9](?<![\w.+-][0-9])"
_NUMBERS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
    "local_phone": re.compile(
        rf"(?:\([0-9]{{3}}\) ?|{_FIRST_DIGIT}[0-9]{{2}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}(?![\w-])"
    ),
    "national_id": re.compile(_FIRST_DIGIT + r"[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "birth_date": re.compile(
        _FIRST_DIGIT
        + r"(?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?([./])[0-3]?[0-9]\1(?:19|20)[0-9]{2})(?![\w-])"
    ),
    "address": re.compile(
        _FIRST_DIGIT
        + rf"[0-9]{{0,4}}(?: {_NAME_PART}){{1,3}} (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard)\b"
    ),
}
# A cluster of digits. Clusters are far enough apart that no numeric pattern can span the gap, except via punctuation.
_DIGIT_REGION = re.compile(r"[0-9](?:(?:[\x20().-]*+|[^0-9]{1,256}+)[0-9])*+")
_DIGIT_REGION_MARGINS = 3, 128
_WORD = re.compile(r"[^\W\d_]+")


class Candidate(NamedTuple):
    """A candidate PII span, with its lowercased words and surrounding context."""

    kind: str
    start: int
    end: int
    value: str
    before: list[str]
    after: list[str]

    @property
    def digits(self) -> str:
        """The value with all non-digit characters removed."""
        return re.sub(r"[^0-9]", "", self.value)

    @property
    def words(self) -> list[str]:
        """The value, lowercased and split on whitespace."""
        return self.value.lower().split()


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning outwards from each @. A left-to-right search is quadratic on long letter runs."""
    previous_end = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        at_index = domain.start()
        search_start = max(previous_end, text.rfind("@", previous_end, at_index) + 1)
        start = search_start + len(text[search_start:at_index].rstrip(_EMAIL_LOCAL))
        if start < at_index:
            yield start, (previous_end := domain.end())


def _find_masked_emails(text: str) -> Iterator[tuple[int, int]]:
    for domain in _MASKED_AT.finditer(text) if "(" in text or "[" in text else ():
        search_start = max(domain.start() - 65, 0)
        prefix = text[search_start : domain.start()].removesuffix(" ")
        if (local_part_offset := len(prefix.rstrip(_EMAIL_LOCAL))) < len(prefix):
            yield search_start + local_part_offset, domain.end()


def _find_candidate_spans(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", *span) for span in _find_emails(text))
    yield from (("masked_email", *span) for span in _find_masked_emails(text))
    yield from (
        ("name", name_match.start(), name_match.end(2))
        for name_match in _NAME.finditer(text)
    )
    for region in _DIGIT_REGION.finditer(text):
        search_bounds = (
            max(region.start() - _DIGIT_REGION_MARGINS[0], 0),
            region.end() + _DIGIT_REGION_MARGINS[1],
        )
        for kind, pattern in _NUMBERS.items():
            matches = pattern.finditer(text, *search_bounds)
            yield from (
                (kind, *match.span())
                for match in matches
                if kind != "card" or len(match[0]) >= 13
            )


def candidates(text: str) -> Iterator[Candidate]:
    """Yield every span that matches a PII pattern, whether or not its value is valid."""
    for kind, start, end in _find_candidate_spans(text):
        words_before = _WORD.findall(
            text[max(start - CONTEXT_CHARACTERS, 0) : start].lower()
        )
        words_after = _WORD.findall(text[end : end + CONTEXT_CHARACTERS].lower())
        yield Candidate(
            kind, start, end, text[start:end], words_before[-4:], words_after[:1]
        )


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum used by payment card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def validity(found: Candidate) -> int:
    """Return 1 if the value passes its kind's checksum or range checks, -1 if not, or 0 for kinds with no rule."""
    match found.kind:
        case "email" | "masked_email" | "address":
            is_valid = True
        case "ip":
            is_valid = all(
                int(octet.lstrip("0")[:4] or 0) <= 255
                for octet in found.value.split(".")
            )
        case "card":
            is_valid = 14 <= len(digits := found.digits) <= 19 and passes_luhn(digits)
        case "phone":
            is_valid = 10 <= len(found.digits) <= 15
        case "local_phone":
            is_valid = found.digits[0] > "1" and found.digits[3] > "1"
        case "national_id":
            is_valid = not re.search(r"^(?:000|666|9)|-00-|0000$", found.value)
        case "iban":
            is_valid = _is_valid_iban(found.value)
        case _:
            return 0
    return 1 if is_valid else -1


def _vote_placeholder_digits(found: Candidate) -> int:
    return -(
        len(digits := found.digits) >= 9
        and (len(set(digits)) <= 2 or digits in "01234567890")
    )


def _vote_digit_grouping(found: Candidate) -> int:
    return int(
        bool(
            re.fullmatch(
                r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|\([0-9]{3}\).*",
                found.value,
            )
        )
    )


def _vote_card_issuer(found: Candidate) -> int:
    if found.kind != "card":
        return 0
    return 1 if re.match(r"4|5[1-5]|2[2-7]|3[47]|6011|65", found.digits) else -1


def _vote_given_name(found: Candidate) -> int:
    return int(found.kind == "name" and found.words[0] in GIVEN_NAMES)


def _vote_family_name(found: Candidate) -> int:
    return int(found.kind == "name" and found.words[-1] in FAMILY_NAMES)


def _vote_non_person(found: Candidate) -> int:
    if found.kind != "name":
        return 0
    starts_with_cue = found.words[0] in CUES["name"].split()
    return -(starts_with_cue or not NON_PERSON_WORDS.isdisjoint(found.words))


def _vote_title(found: Candidate) -> int:
    return int(
        found.kind == "name"
        and not TITLES.isdisjoint([*found.before[-1:], found.words[0]])
    )


def _vote_context_cue(found: Candidate) -> int:
    return int(any(word in CUES[found.kind].split() for word in found.before))


def _vote_non_pii_number(found: Candidate) -> int:
    return -(
        found.kind in _NUMBERS and not NON_PII_NUMBER_CUES.isdisjoint(found.before[-2:])
    )


def _vote_missing_cue(found: Candidate) -> int:
    """Vote against dates and capitalised word pairs that lack supporting evidence, since most are not PII."""
    supporting_votes = (
        labeler(found)
        for labeler in (
            _vote_context_cue,
            _vote_title,
            _vote_given_name,
            _vote_family_name,
        )
    )
    return -(found.kind in ("name", "birth_date") and not any(supporting_votes))


@dataclass(frozen=True)
class Labeler:
    """A labeling function that votes 1 (PII), -1 (not PII) or 0 (abstain). ``trust`` is its prior accuracy."""

    name: str
    vote: Callable[[Candidate], int]
    trust: float


LABELERS = (
    Labeler("regex_validity", validity, 0.95),
    Labeler("regex_filler", _vote_placeholder_digits, 0.95),
    Labeler("regex_grouping", _vote_digit_grouping, 0.8),
    Labeler("gazetteer_card_issuer", _vote_card_issuer, 0.7),
    Labeler("gazetteer_given_name", _vote_given_name, 0.9),
    Labeler("gazetteer_family_name", _vote_family_name, 0.85),
    Labeler("gazetteer_not_a_person", _vote_non_person, 0.95),
    Labeler("context_title", _vote_title, 0.95),
    Labeler("context_cue", _vote_context_cue, 0.9),
    Labeler("context_other_number", _vote_non_pii_number, 0.95),
    Labeler("context_unannounced", _vote_missing_cue, 0.85),
)


def extend_labelers(given_names: set[str], family_names: set[str]) -> list[Labeler]:
    """Return a copy of ``LABELERS`` whose gazetteers also include the supplied lowercase names."""

    def vote_given_name(found: Candidate) -> int:
        return _vote_given_name(found) or int(
            found.kind == "name" and found.words[0] in given_names
        )

    def vote_family_name(found: Candidate) -> int:
        return _vote_family_name(found) or int(
            found.kind == "name" and found.words[-1] in family_names
        )

    def vote_missing_cue(found: Candidate) -> int:
        return (
            0
            if vote_given_name(found) or vote_family_name(found)
            else _vote_missing_cue(found)
        )

    overrides = {
        _vote_given_name: vote_given_name,
        _vote_family_name: vote_family_name,
        _vote_missing_cue: vote_missing_cue,
    }
    return [
        replace(labeler, vote=overrides.get(labeler.vote, labeler.vote))
        for labeler in LABELERS
    ]
