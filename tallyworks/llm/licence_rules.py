"""Licence scanner rules: sentence patterns from common notices, and the sentence sequences that identify each licence.

The patterns match normalised sentences: lower case, American spelling, ``v3`` and ``version 3`` as ``3``, and a single
space in place of any punctuation. Licences use their SPDX identifiers where a notice is specific enough.
"""

from dataclasses import dataclass

# Prefilter: every notice sentence contains one of these terms, so other sentences are skipped as ordinary prose.
# A space in a term matches any run of whitespace and punctuation.
LEGAL_TERMS = (
    "licen",
    "copyright",
    "©",
    "right",
    "permission",
    "redistribut",
    "warrant",
    "as is",
    "liable",
    "free software",
    "public domain",
    "advertising",
    "proprietary",
    "creative commons",
    "gpl",
    "cc0",
    "cc by",
    "apache",
    "under",
    "end of terms",
    "these terms",
    "bsd",
)

_GRANT_PATTERN = r"(?:licensed|released|distributed|published|available|provided|covered|governed|subject|modify it)"
_GRANTED_UNDER_PATTERN = rf"(?:{_GRANT_PATTERN} (?:\w+ ){{0,2}}?(?:under|by|to) (?:\w+ ){{0,12}}?|license identifier (?:\w+ ){{0,8}}?|license )"
_DEDICATION_PATTERN = (
    r"(?:released|placed|dedicated|(?:work|file|code|software|text) is)"
)
_GPL_PATTERN = r"(?:gnu )?(?<!lesser |library |affero )(?:general public license|gpl)"
_LGPL_PATTERN = r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_VERSION_PREFIX_PATTERN = r"(?: [a-z]+){0,12}? "
_CC_BY_PATTERN = r"(?:cc by|creative commons attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv[a-z]*)"

# Sentence id for a licence grant that names no known licence.
UNKNOWN_GRANT = "UnknownGrant"
_GENERIC_LICENCE_PATTERN = r"(?<!\bthe |\bthis |\bthat )license"
ANY_GRANT_PATTERN = rf"licensed under|{_GRANT_PATTERN} (?:\w+ ){{0,2}}?(?:under|by|to) (?:\w+ ){{0,8}}?{_GENERIC_LICENCE_PATTERN}"

# Titles of full licence texts. Sentence ids with a colon are reserved for titles, which no rule can match across.
_TITLES = {
    "AGPL-3.0": "gnu affero general public license 3 19 november 2007",
    "GPL-3.0": "gnu general public license 3 29 june 2007",
    "GPL-2.0": "gnu general public license 2 june 1991",
    "GPL-1.0": "gnu general public license 1 february 1989",
    "LGPL-3.0": "gnu lesser general public license 3 29 june 2007",
    "LGPL-2.1": "gnu lesser general public license 2 1 february 1999",
    "LGPL-2.0": "gnu library general public license 2 june 1991",
    "GFDL-1.3": "gnu free documentation license 1 3 3 november 2008",
    "GFDL-1.2": "gnu free documentation license 1 2 november 2002",
    "MPL-2.0": "^mozilla public license 2 0",
    "MPL-1.1": "^mozilla public license 1 1",
    "Apache-2.0": "apache license 2 0 january 2004",
    "Artistic-1.0": "^the artistic license(?! 2)",
    "CC0-1.0": "^cc0 1 0 universal",
}
# Additional licences detected by name only, mapped to (category, name pattern).
_NAMED_LICENCES = {
    "BUSL-1.1": ("proprietary", "business source license|busl"),
    "Elastic-2.0": ("proprietary", "elastic license"),
    "SSPL-1.0": ("copyleft", "server side public license|sspl"),
    "GFDL": ("copyleft", "free documentation license|gfdl"),
    "EUPL-1.2": ("copyleft", "(?:european union public license|eupl) 1 2"),
    "MPL-1.1": ("weak_copyleft", "(?:mozilla public license|mpl) 1 1"),
    "EPL-1.0": ("weak_copyleft", "(?:eclipse public license|epl) 1"),
    "CDDL-1.0": (
        "weak_copyleft",
        "(?:common development and distribution license|cddl) 1 0",
    ),
    "Artistic-2.0": ("weak_copyleft", "artistic license 2"),
    "Apache": ("permissive", "apache(?: software)? license(?! 2)"),
    "BSD": (
        "permissive",
        "(?<!clause |new |modified |revised |simplified )bsd(?! [23] clause)",
    ),
    "BSL-1.0": ("permissive", "boost software license"),
    "0BSD": ("permissive", "0bsd|zero clause bsd"),
    "Zlib": ("permissive", "zlib(?: libpng)? license"),
    "PSF-2.0": ("permissive", "(?:python software foundation|psf) license"),
}

SENTENCE_PATTERNS = {
    **{f"Title:{licence}": title for licence, title in _TITLES.items()},
    # Distinctive sentences in the bodies of the full licence texts.
    "Verbatim": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "EndOfTerms": r"end of terms and conditions",
    "HowToApply": r"how to apply (?:these terms to your new|the apache license)",
    "GnuDisclaimer": r"to sign a copyright disclaimer for the",
    "LgplProxy": r"a proxy can decide whether future versions of the gnu lesser",
    "GfdlRevisions": r"may publish new revised versions of the gnu free documentation license",
    "GfdlExamples": r"we recommend releasing these examples in parallel under your choice",
    "MplGrant": r"each contributor hereby grants you a world wide royalty free non exclusive license",
    "Mpl1Choice": r"a recipient may use your version of this file under either the mpl",
    "Mpl2Secondary": r"this source code form is incompatible with secondary licenses",
    "ApacheGrant": r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge",
    "ApacheLimits": r"specific language governing permissions and limitations under the license",
    "ArtisticIntent": r"the intent of this document is to state the conditions under which a package may be copied",
    "Cc0NoParty": r"creative commons is not a party to this document",
    # One-sentence grants that name a licence.
    **{
        f"Names{licence}": f"{_GRANTED_UNDER_PATTERN}(?:{name})"
        for licence, (_, name) in _NAMED_LICENCES.items()
    },
    "NamesMit": _GRANTED_UNDER_PATTERN + "(?:mit|expat)",
    "NamesApache2": _GRANTED_UNDER_PATTERN + "apache(?: software)?(?: license)? 2",
    "NamesAgpl3": _GRANTED_UNDER_PATTERN
    + "(?:gnu )?(?:affero general public license|agpl)",
    "NamesLgpl3": _GRANTED_UNDER_PATTERN
    + _LGPL_PATTERN
    + _VERSION_PREFIX_PATTERN
    + "3",
    "NamesLgpl21": _GRANTED_UNDER_PATTERN
    + _LGPL_PATTERN
    + _VERSION_PREFIX_PATTERN
    + "2 1",
    "NamesLgpl": _GRANTED_UNDER_PATTERN
    + _LGPL_PATTERN
    + f"(?!{_VERSION_PREFIX_PATTERN}(?:3|2 1))",
    "NamesGpl3": _GRANTED_UNDER_PATTERN + _GPL_PATTERN + _VERSION_PREFIX_PATTERN + "3",
    "NamesGpl2": _GRANTED_UNDER_PATTERN + _GPL_PATTERN + _VERSION_PREFIX_PATTERN + "2",
    "NamesGpl": _GRANTED_UNDER_PATTERN
    + _GPL_PATTERN
    + f"(?!{_VERSION_PREFIX_PATTERN}[23])",
    "NamesMpl2": _GRANTED_UNDER_PATTERN + "(?:mozilla public license|mpl) 2",
    "NamesEpl2": _GRANTED_UNDER_PATTERN + "(?:eclipse public license|epl) 2",
    "NamesBsd3": _GRANTED_UNDER_PATTERN
    + "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "NamesBsd2": _GRANTED_UNDER_PATTERN
    + "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "NamesIsc": _GRANTED_UNDER_PATTERN + "isc",
    "NamesUnlicense": _GRANTED_UNDER_PATTERN + "unlicense",
    "NamesCc0": _GRANTED_UNDER_PATTERN + "(?:cc0|creative commons zero)",
    "NamesCcByNcNd": _CC_BY_PATTERN + _NC + _ND,
    "NamesCcByNcSa": _CC_BY_PATTERN + _NC + _SA,
    "NamesCcByNc": _CC_BY_PATTERN + _NC + f"(?!{_SA}|{_ND})",
    "NamesCcByNd": _CC_BY_PATTERN + _ND,
    "NamesCcBySa": _CC_BY_PATTERN + _SA,
    "NamesCcBy": _GRANTED_UNDER_PATTERN + _CC_BY_PATTERN + f"(?!{_NC}|{_SA}|{_ND})",
    # Version qualifiers within a grant sentence.
    "Version4": r"(?:by|nc|sa|nd|attribution|(?:non)?commercial|(?:share)?alike|(?:no)?deriv[a-z]*) 4 0",
    "OrLater": r"any later version|[0-9] or later",
    # The Boost, MIT and ISC licences.
    "BoostGrant": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitKeepNotice": r"copyright notice and this permission notice (?:\w+ ){0,5}?shall be included",
    "IscGrant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    # The BSD licences.
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain",
    "BsdBinary": r"redistributions in binary form must reproduce",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    # Public domain dedications, reservations of rights, and boilerplate common to many licences.
    "Unencumbered": r"this is free and unencumbered software",
    "PublicDomain": _DEDICATION_PATTERN + " (?:in|into|to) the public domain",
    "Proprietary": r"proprietary and confidential|confidential and proprietary",
    "RightsReserved": r"all rights reserved",
    "Copyright": r"copyright (?:copyright |c )?[0-9]{4}|copyright c",
    "FreeSoftware": r"is free software",
    "NoWarranty": r"provided (?:\w+ ){0,8}?as is|without any warranty|without warranties or conditions",
}

# Licence categories from least to most restrictive. Unknown terms may be more restrictive than any open licence.
LICENCE_CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


@dataclass(frozen=True)
class Rule:
    """A rule that detects a licence when its ``sentences`` occur in sequence. A trailing ``?`` makes one optional.

    ``...`` is a wildcard for any sentences except titles. A ``fallback`` rule applies only if no earlier rule matched.
    """

    licence: str
    terms: str
    sentences: str
    fallback: bool = False


def _build_gnu_rules(
    licence: str, category: str, sentence_id: str
) -> tuple[Rule, Rule]:
    return Rule(f"{licence}-or-later", category, f"{sentence_id} OrLater"), Rule(
        licence, category, sentence_id
    )


def _build_full_text_rules(
    licence: str, category: str, body: str, appendix: str = ""
) -> list[Rule]:
    """Build rules that match a full licence text from its title onward, with or without the appendix.

    A match consumes any mentions of other licences within the text, so they are not reported.
    """
    endings = [appendix, ""] if appendix else [""]
    return [
        Rule(licence, category, f"Title:{licence} ... {body} {ending}")
        for ending in endings
    ]


def _build_creative_commons_rules(
    licence: str, category: str, sentence_id: str
) -> tuple[Rule, Rule]:
    return Rule(f"{licence}-4.0", category, f"{sentence_id} Version4"), Rule(
        licence, category, sentence_id
    )


_GNU_TEXT = "Verbatim ... EndOfTerms", "HowToApply ... GnuDisclaimer"
UNKNOWN_RULE = Rule("unknown", "unknown", UNKNOWN_GRANT)

# A rule consumes the sentences it matches, so longer rules must precede the shorter ones they contain.
RULES = (
    *_build_full_text_rules("AGPL-3.0", "copyleft", *_GNU_TEXT),
    *_build_full_text_rules("GPL-3.0", "copyleft", *_GNU_TEXT),
    *_build_full_text_rules("GPL-2.0", "copyleft", *_GNU_TEXT),
    *_build_full_text_rules("GPL-1.0", "copyleft", *_GNU_TEXT),
    *_build_full_text_rules("LGPL-3.0", "weak_copyleft", "Verbatim ... LgplProxy"),
    *_build_full_text_rules("LGPL-2.1", "weak_copyleft", *_GNU_TEXT),
    *_build_full_text_rules("LGPL-2.0", "weak_copyleft", *_GNU_TEXT),
    *_build_full_text_rules(
        "GFDL-1.3", "copyleft", "Verbatim ... GfdlRevisions", "... GfdlExamples"
    ),
    *_build_full_text_rules(
        "GFDL-1.2", "copyleft", "Verbatim ... GfdlRevisions", "... GfdlExamples"
    ),
    *_build_full_text_rules(
        "MPL-2.0", "weak_copyleft", "MplGrant", "... Mpl2Secondary"
    ),
    *_build_full_text_rules("MPL-1.1", "weak_copyleft", "MplGrant", "... Mpl1Choice"),
    *_build_full_text_rules(
        "Apache-2.0",
        "permissive",
        "ApacheGrant ... EndOfTerms",
        "HowToApply ... ApacheLimits",
    ),
    *_build_full_text_rules(
        "Artistic-1.0", "weak_copyleft", "ArtisticIntent ... NoWarranty"
    ),
    *_build_full_text_rules("CC0-1.0", "public_domain", "Cc0NoParty"),
    *_build_gnu_rules("AGPL-3.0", "copyleft", "NamesAgpl3"),
    *_build_gnu_rules("GPL-3.0", "copyleft", "NamesGpl3"),
    *_build_gnu_rules("GPL-2.0", "copyleft", "NamesGpl2"),
    Rule("GPL", "copyleft", "NamesGpl"),
    *_build_gnu_rules("LGPL-3.0", "weak_copyleft", "NamesLgpl3"),
    *_build_gnu_rules("LGPL-2.1", "weak_copyleft", "NamesLgpl21"),
    Rule("LGPL", "weak_copyleft", "NamesLgpl"),
    Rule("MPL-2.0", "weak_copyleft", "NamesMpl2"),
    Rule("EPL-2.0", "weak_copyleft", "NamesEpl2"),
    *_build_creative_commons_rules("CC-BY-NC-ND", "non_commercial", "NamesCcByNcNd"),
    *_build_creative_commons_rules("CC-BY-NC-SA", "non_commercial", "NamesCcByNcSa"),
    *_build_creative_commons_rules("CC-BY-NC", "non_commercial", "NamesCcByNc"),
    *_build_creative_commons_rules("CC-BY-ND", "no_derivatives", "NamesCcByNd"),
    *_build_creative_commons_rules("CC-BY-SA", "copyleft", "NamesCcBySa"),
    *_build_creative_commons_rules("CC-BY", "permissive", "NamesCcBy"),
    Rule("Apache-2.0", "permissive", "NamesApache2"),
    Rule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement?",
    ),
    Rule("BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement"),
    Rule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary"),
    Rule("BSD-3-Clause", "permissive", "NamesBsd3"),
    Rule("BSD-2-Clause", "permissive", "NamesBsd2"),
    Rule("MIT", "permissive", "MitGrant MitKeepNotice"),
    Rule("MIT-0", "permissive", "MitGrant NoWarranty"),
    Rule("MIT", "permissive", "NamesMit"),
    Rule("ISC", "permissive", "IscGrant"),
    Rule("ISC", "permissive", "NamesIsc"),
    Rule("Unlicense", "public_domain", "Unencumbered PublicDomain"),
    Rule("Unlicense", "public_domain", "NamesUnlicense"),
    Rule("CC0-1.0", "public_domain", "NamesCc0"),
    Rule("Public-Domain", "public_domain", "PublicDomain"),
    Rule("Proprietary", "proprietary", "Proprietary"),
    Rule("BSL-1.0", "permissive", "BoostGrant"),
    *[
        Rule(licence, category, f"Names{licence}")
        for licence, (category, _) in _NAMED_LICENCES.items()
    ],
    UNKNOWN_RULE,
    # Fallback only, because open licences often begin with "All rights reserved" too.
    Rule("All-Rights-Reserved", "proprietary", "RightsReserved", fallback=True),
)
