"""Patterns for known license sentences, and the ordered rules that map them to licenses.

Patterns expect normalised sentences: lowercased, with "licence" spelled "license" and punctuation
replaced by single spaces, except for dots in version numbers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

# Words that introduce an additional license. Only valid after a notice in the same sentence.
CONJUNCTIONS = ("or", "and")

# Matches the grant phrase or URL prefix that precedes the license name in a notice.
_GRANT_PATTERN = (
    r"(?:(?:licensed|released|distributed|available|published|provided|covered|governed|modify (?:it|this document))"
    r"(?: to you)? under|(?:covered|governed) by|subject to|spdx license identifier"
    rf"|(?:opensource|spdx|gnu) org licenses?(?: old licenses)?|(?:{'|'.join(CONJUNCTIONS)})(?: under)?)"
    r"(?: the terms(?: and conditions)? of)?(?: either(?: of)?| both)?(?: the| an?)?"
)
_GNU_GRANT_PATTERN = rf"{_GRANT_PATTERN}(?: gnu)?"

# Matches the version and date that follow the name in the title of a full license text.
_TITLE_LOOKAHEAD = (
    r"(?= license version [\d.]+ (?:\d+ )?(?:january|february|june|november) \d{4})"
)
_VERSION_PREFIX_PATTERN = (
    r"(?:(?<=gpl)|(?<=version )|(?<=license )|(?<=apache )|(?<=pl )|\bv ?)v?"
)


@dataclass(frozen=True)
class LicenseRule:
    """A rule that matches a license when its ``sentences`` occur in sequence. A ``?`` suffix marks one as optional."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Licenses detected by name in a notice, as (name, category, name pattern, versions).
_NAMED_LICENSES = (
    ("0BSD", "permissive", r"0bsd|zero clause bsd|bsd zero clause", ()),
    ("AFL", "permissive", r"academic free|afl(?= \d)", ("2.1", "3.0")),
    (
        "Artistic",
        "permissive",
        r"artistic(?= \d| license (?:version |v)?\d)",
        ("1.0", "2.0"),
    ),
    ("BSL", "permissive", r"boost software|bsl(?= 1\.0)", ("1.0",)),
    ("BUSL", "restricted", r"business source|busl", ("1.1",)),
    ("CDDL", "copyleft", r"common development and distribution|cddl", ("1.0", "1.1")),
    ("Elastic", "restricted", r"elastic(?= license| 2\.0)", ("2.0",)),
    ("EPL", "copyleft", r"eclipse public|epl(?= v?\d| license)", ("1.0", "2.0")),
    ("EUPL", "copyleft", r"european union public(?= license)|eupl", ("1.1", "1.2")),
    (
        "ODbL",
        "copyleft",
        r"(?:open data commons )?open database(?= license)|odbl",
        ("1.0",),
    ),
    ("OFL", "copyleft", r"(?:sil )?(?:open font|ofl)", ("1.0", "1.1")),
    (
        "OGL-UK",
        "permissive",
        r"open government(?= license)|ogl uk",
        ("1.0", "2.0", "3.0"),
    ),
    (
        "PSF",
        "permissive",
        r"python software foundation(?= license)|psf(?= license| 2\.0)",
        ("2.0",),
    ),
    ("SSPL", "restricted", r"server side public|sspl", ("1.0",)),
    ("WTFPL", "permissive", r"wtfpl", ()),
    ("Zlib", "permissive", r"zlib", ()),
)

# Sentences or distinctive fragments that count as standalone evidence of a license.
SENTENCE_PATTERNS = {
    "all-rights-reserved": (
        r"all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    ),
    "public-domain": r"(?:is|are|been|hereby) (?:placed |released |dedicated )?(?:in|into|to) the public domain",
    "unlicense-grant": r"this is free and unencumbered software released into the public domain",
    "unlicense-notice": rf"{_GRANT_PATTERN} unlicense",
    "cc0-notice": rf"{_GRANT_PATTERN} (?:cc0|creative commons (?:zero|cc0))|creativecommons org publicdomain zero",
    "cc-by-notice": rf"{_GRANT_PATTERN} (?:cc by|creative commons (?:cc by|by|attribution))|creativecommons org licenses by",
    "mit-notice": rf"{_GRANT_PATTERN} (?:mit|expat)",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-condition": r"the above copyright notice and this permission notice shall be included in all copies",
    "isc-notice": rf"{_GRANT_PATTERN} isc",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "bsd-2-notice": rf"{_GRANT_PATTERN} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd-3-notice": rf"{_GRANT_PATTERN} (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software without",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "zlib-altered": r"altered source versions must be plainly marked as such",
    "boost-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "apache-notice": rf"{_GRANT_PATTERN} apache(?! software foundation)|apache{_TITLE_LOOKAHEAD}|apache org licenses(?= license \d)",
    "mpl-notice": rf"{_GRANT_PATTERN} (?:mozilla public|mpl)",
    "agpl-notice": rf"{_GNU_GRANT_PATTERN} (?:affero general public|agpl)|gnu affero general public{_TITLE_LOOKAHEAD}",
    "lgpl-notice": (
        rf"{_GNU_GRANT_PATTERN} (?:(?:lesser|library) general public|lgpl)|gnu (?:lesser|library) general public{_TITLE_LOOKAHEAD}"
    ),
    "gpl-notice": rf"{_GNU_GRANT_PATTERN} (?:general public|gpl)|gnu general public{_TITLE_LOOKAHEAD}",
    "gfdl-notice": rf"{_GNU_GRANT_PATTERN} (?:free documentation(?= license)|gfdl)|gnu free documentation{_TITLE_LOOKAHEAD}",
    **{
        f"{name.lower()}-notice": rf"{_GRANT_PATTERN} (?:{name_pattern})"
        for name, _, name_pattern, _ in _NAMED_LICENSES
    },
    "bsd-notice": rf"{_GRANT_PATTERN} bsd",
    "no-warranty": r"software is provided (?:by .{1,80} )?as is|distributed in the hope that it will be useful",
}

# Qualifiers are only valid after a notice in the same sentence.
QUALIFIER_PATTERNS = {
    "non-commercial": r"\b(?:nc|non ?commercial)\b",
    "no-derivatives": r"\b(?:nd|no ?deriv(?:s|atives?))\b",
    "share-alike": r"\b(?:sa|share ?alike)\b",
    **{
        f"v{version}": rf"(?<![\d.]){re.escape(version)}\b"
        for version in ("1.1", "1.2", "1.3", "2.1", "2.5")
    },
    **{
        f"v{major}.0": rf"(?<![\d.]){major}\.0\b|{_VERSION_PREFIX_PATTERN}{major}\b(?!\.)"
        for major in (1, 2, 3, 4)
    },
    "or-later": r"\bor(?: at your option)?(?: any)? later\b",
}

# Prefilter: every known sentence contains one of these keywords, so text without any can skip normalisation.
KEYWORD_PATTERN = (
    r"\b(?:reserved|vorbehalten|droits|reservados|domain|software|public|permission|redistributions?|advertising"
    r"|distributed|(?:un)?licen[cs]e[ds]?|cc0?|(?:creative)?commons|mit|expat|isc|0?bsd|apache|mozilla|mpl|[al]?gpl"
    r"|gfdl|afl|artistic|bu?sl|cddl|elastic|eu?pl|odbl|ofl|ogl|psf|sspl|wtfpl|zlib)(?:v?\d|\b)"
)

# Creative Commons variants, as (conditions besides attribution, name suffix, category).
_CREATIVE_COMMONS_VARIANTS = (
    (("non-commercial", "no-derivatives"), "-NC-ND", "restricted"),
    (("non-commercial", "share-alike"), "-NC-SA", "restricted"),
    (("non-commercial",), "-NC", "restricted"),
    (("no-derivatives",), "-ND", "restricted"),
    (("share-alike",), "-SA", "copyleft"),
    ((), "", "permissive"),
)
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _versions(
    name: str, category: str, sentences: tuple[str, ...], *versions: str
) -> list[LicenseRule]:
    """Build one rule per license version, followed by a fallback for unversioned notices."""
    versioned_rules = [
        LicenseRule(f"{name}-{version}", category, (*sentences, f"v{version}"))
        for version in versions
    ]
    return [*versioned_rules, LicenseRule(name, category, sentences)]


def _build_gnu_rules(name: str, *versions: str) -> list[LicenseRule]:
    notice_id = f"{name.lower()}-notice"
    versioned_rules = [
        LicenseRule(
            f"{name}-{version}-{suffix}",
            "copyleft",
            (notice_id, f"v{version}", *qualifiers),
        )
        for version in versions
        for suffix, qualifiers in (("or-later", ("or-later",)), ("only", ()))
    ]
    return [*versioned_rules, LicenseRule(name, "copyleft", (notice_id,))]


# The first matching rule wins at each position, so specific rules must precede general ones. Names follow SPDX.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement", "no-warranty?"),
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "no-warranty?"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", ("bsd-3-notice",)),
    LicenseRule("BSD-2-Clause", "permissive", ("bsd-2-notice",)),
    LicenseRule("BSD", "permissive", ("bsd-notice",)),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-condition", "no-warranty?")),
    LicenseRule("MIT-0", "permissive", ("mit-grant", "no-warranty")),
    LicenseRule("MIT", "permissive", ("mit-notice",)),
    LicenseRule("ISC", "permissive", ("isc-grant", "no-warranty?")),
    LicenseRule("ISC", "permissive", ("isc-notice",)),
    LicenseRule("Zlib", "permissive", ("zlib-origin", "zlib-altered")),
    LicenseRule("BSL-1.0", "permissive", ("boost-grant", "no-warranty?")),
    *_versions("Apache", "permissive", ("apache-notice",), "2.0"),
    *_versions("MPL", "copyleft", ("mpl-notice",), "1.1", "2.0"),
    *(
        rule
        for name, category, _, versions in _NAMED_LICENSES
        for rule in _versions(name, category, (f"{name.lower()}-notice",), *versions)
    ),
    *_build_gnu_rules("GFDL", "1.1", "1.2", "1.3"),
    *_build_gnu_rules("AGPL", "3.0"),
    *_build_gnu_rules("LGPL", "2.0", "2.1", "3.0"),
    *_build_gnu_rules("GPL", "1.0", "2.0", "3.0"),
    *(
        rule
        for conditions, suffix, category in _CREATIVE_COMMONS_VARIANTS
        for rule in _versions(
            f"CC-BY{suffix}",
            category,
            ("cc-by-notice", *conditions),
            *_CREATIVE_COMMONS_VERSIONS,
        )
    ),
    LicenseRule("CC0-1.0", "public-domain", ("cc0-notice", "v1.0?")),
    LicenseRule("Unlicense", "public-domain", ("unlicense-grant",)),
    LicenseRule("Unlicense", "public-domain", ("unlicense-notice",)),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", ("public-domain",)),
    LicenseRule(
        "LicenseRef-All-Rights-Reserved", "proprietary", ("all-rights-reserved",)
    ),
)
