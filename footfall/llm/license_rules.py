"""Licence sentence patterns, and the rules that map sentence sequences to licences.

Sentence patterns are matched against normalised sentences: lower case, single spaces, no
punctuation except decimal points, "license" for "licence", and "v2" for "version 2.0".
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, PROPRIETARY = CATEGORIES

# Prefilter: every sentence below contains one of these, so text without any can be skipped.
LICENSE_KEYWORDS = (
    "licen",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "software",
    "domain",
    "commons",
    "advertising",
    "gpl",
    "under",
)

_GRANT_VERB_PATTERN = (
    "licensed|released|distributed|available|published|provided|offered|shared"
)
# A negated sentence is not a grant, regardless of which licence it names.
NEGATION_PATTERN = (
    rf"\b(?:not|never|no longer|\w+n t) (?:\w+ )?(?:{_GRANT_VERB_PATTERN}) under"
)


class LicenseRule(NamedTuple):
    """A licence and the consecutive sentences that identify it. ``name?`` marks an optional one."""

    license: str
    category: str
    sentences: str


def _build_grant_pattern(name: str) -> str:
    """Build a regex that matches a grant of the licence ``name``, but not a mere mention."""
    under_clause = rf"(?:{_GRANT_VERB_PATTERN}|modify it)(?: \w+){{0,4}} under"
    prefix = f"{under_clause}|subject to|governed by|license identifier|^license"
    return rf"(?:{prefix})(?: [\w.]+){{0,16}}? (?:{name})(?![\w.])"


def _build_gnu_pattern(variant: str, acronym: str, version: str) -> str:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    name = f"(?:gnu {variant}general public license|{acronym})(?: {acronym})?"
    return _build_grant_pattern(f"{name}{publisher} ?{version}")


def _build_creative_commons_pattern(*terms: str) -> str:
    long_forms = {"nc": "non ?commercial", "nd": r"no ?deriv\w*", "sa": "share ?alike"}
    required_terms = "".join(f" (?:{term}|{long_forms[term]})" for term in terms)
    any_term = "|".join((*long_forms, *long_forms.values()))
    return _build_grant_pattern(
        rf"(?:cc by|creative commons attribution){required_terms}(?! (?:{any_term})\b)"
    )


# Licences granted by name in a single sentence, keyed by SPDX identifier where one exists.
_NAMED_LICENSES = {
    "AGPL-3.0": (COPYLEFT, _build_gnu_pattern("affero ", "agpl", "v?3")),
    "LGPL-3.0": (WEAK_COPYLEFT, _build_gnu_pattern("lesser ", "lgpl", "v?3")),
    "LGPL-2.1": (WEAK_COPYLEFT, _build_gnu_pattern("lesser ", "lgpl", r"v?2\.1")),
    "GPL-3.0": (COPYLEFT, _build_gnu_pattern("", "gpl", "v?3")),
    "GPL-2.0": (COPYLEFT, _build_gnu_pattern("", "gpl", "v?2")),
    "GPL": (
        COPYLEFT,
        _build_grant_pattern(r"(?:gnu general public license|gpl)(?!.* v?[123]\b)"),
    ),
    "Apache-2.0": (
        PERMISSIVE,
        _build_grant_pattern("apache (?:software )?(?:license )?v?2"),
    ),
    "MPL-2.0": (
        WEAK_COPYLEFT,
        _build_grant_pattern("(?:mozilla public license|mpl) v?2"),
    ),
    "EPL-2.0": (
        WEAK_COPYLEFT,
        _build_grant_pattern("(?:eclipse public license|epl) v?2"),
    ),
    "MIT": (PERMISSIVE, _build_grant_pattern("mit(?= license| or | and |$)")),
    "ISC": (PERMISSIVE, _build_grant_pattern("isc")),
    "BSD-3-Clause": (
        PERMISSIVE,
        _build_grant_pattern("bsd 3 clause|3 clause bsd|new bsd"),
    ),
    "BSD-2-Clause": (
        PERMISSIVE,
        _build_grant_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    ),
    "BSL-1.0": (PERMISSIVE, _build_grant_pattern("boost software license|bsl v?1")),
    "Unlicense": (PUBLIC_DOMAIN, _build_grant_pattern("unlicense")),
    "CC0-1.0": (PUBLIC_DOMAIN, _build_grant_pattern("cc0|creative commons zero")),
    "CC-BY-NC-ND": (RESTRICTED, _build_creative_commons_pattern("nc", "nd")),
    "CC-BY-NC-SA": (RESTRICTED, _build_creative_commons_pattern("nc", "sa")),
    "CC-BY-NC": (RESTRICTED, _build_creative_commons_pattern("nc")),
    "CC-BY-ND": (RESTRICTED, _build_creative_commons_pattern("nd")),
    "CC-BY-SA": (COPYLEFT, _build_creative_commons_pattern("sa")),
    "CC-BY": (PERMISSIVE, _build_creative_commons_pattern()),
}

# Maps each sentence id to its regex. The wording comes from the public licence texts.
SENTENCE_PATTERNS = {
    **{f"under:{name}": pattern for name, (_, pattern) in _NAMED_LICENSES.items()},
    "or-later": r"\bv?[23](?:\.1)? (?:of the license )?or (?:at your option )?(?:any )?later\b",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "this permission notice (?:.* )?shall be included in all copies",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc-notice": "this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features",
    "bsd-endorsement": "used to endorse or promote products derived from this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "unencumbered": "free and unencumbered software released into the public domain",
    "dedication": "(?:dedicated|placed|(?<!software )released) (?:in|to|into) the public domain",
    "as-is": "software is provided (?:by .* )?as is",
    "no-warranty": "but without any warranty",
    "rights-reserved": "all rights reserved",
}

_BSD_BASE_SENTENCES = "rights-reserved? bsd-grant bsd-source bsd-binary"

# Rules consume the sentences they match, so a longer rule must precede any rule it contains.
# "All rights reserved" just before a grant is part of its copyright line, not a restriction.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        f"{_BSD_BASE_SENTENCES} bsd-advertising bsd-endorsement? as-is?",
    ),
    LicenseRule(
        "BSD-3-Clause", PERMISSIVE, f"{_BSD_BASE_SENTENCES} bsd-endorsement as-is?"
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, f"{_BSD_BASE_SENTENCES} as-is?"),
    LicenseRule("MIT", PERMISSIVE, "rights-reserved? mit-grant mit-notice as-is?"),
    LicenseRule("MIT-0", PERMISSIVE, "rights-reserved? mit-grant as-is"),
    LicenseRule("ISC", PERMISSIVE, "rights-reserved? isc-grant isc-notice as-is?"),
    LicenseRule("0BSD", PERMISSIVE, "rights-reserved? isc-grant as-is"),
    LicenseRule("Zlib", PERMISSIVE, "zlib-grant zlib-origin"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "unencumbered"),
    *(
        LicenseRule(
            f"{name}-or-later",
            category,
            f"rights-reserved? under:{name} or-later no-warranty?",
        )
        for name, (category, _) in _NAMED_LICENSES.items()
        if "GPL-" in name
    ),
    *(
        LicenseRule(name, category, f"rights-reserved? under:{name} no-warranty?")
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("public-domain", PUBLIC_DOMAIN, "dedication"),
    LicenseRule("all-rights-reserved", PROPRIETARY, "rights-reserved"),
)
