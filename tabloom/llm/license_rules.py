"""Sentence patterns and matching rules for licence detection.

Patterns are Java regular expressions applied to normalised sentences, which contain only lower-case
letters, digits and single spaces, and spell "license" with an s. Licences use SPDX identifiers.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and the ordered sentence ids that identify it. ``?`` marks an optional sentence."""

    license: str
    category: str
    sentences: str


# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")

# Prefilter: every known sentence contains a keyword, so texts and sentences with none are skipped.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permi",
    "redistribut",
    "warrant",
    "domain",
)
LICENSE_KEYWORDS += ("advertising", "under", "dedicat")

_GRANT = (
    r"(?:(?<!not |never |no longer |n t )(?:licensed|released|distributed|published|available"
    r"|provided|modify it|licenses this file to you) under(?: the terms of)?(?: either(?: of)?)?"
    r"|spdx license identifier)(?:(?: \w+){1,7} (?:or|and))?(?: the| an?)?"
)
_CC = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv\w*)"
_SA = r" (?:sa|share ?alike)"
_GPL = r"(?:gnu )?(?:general public license|gpl)"
_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
# MIT and ISC are also institutions, so match them only in an SPDX tag, at the end of a sentence,
# or before "license", "or" or "and".
_NAME_END = r"(?:(?<=identifier \w{3}|or \w{3})|(?= license| or | and | ?$))"

# Licences that a single sentence can grant by name, as (identifier, category, name pattern).
_NAMED_LICENSES = (
    ("AGPL-3.0", "copyleft", r"(?:gnu )?(?:affero general public license|agpl(?:v3)?)"),
    (
        "LGPL-3.0",
        "copyleft",
        rf"(?:gnu )?(?:lesser general public license|lgpl){_VERSION}3",
    ),
    (
        "LGPL-2.1",
        "copyleft",
        rf"(?:gnu )?(?:lesser general public license|lgpl){_VERSION}2 1",
    ),
    ("GPL-3.0", "copyleft", rf"{_GPL}{_VERSION}3"),
    ("GPL-2.0", "copyleft", rf"{_GPL}{_VERSION}2"),
    ("GPL-1.0-or-later", "copyleft", rf"{_GPL}(?!{_VERSION}[23]\b)"),
    ("MPL-2.0", "copyleft", rf"(?:mozilla public license|mpl){_VERSION}2"),
    ("EPL-2.0", "copyleft", rf"(?:eclipse public license|epl){_VERSION}2"),
    ("CC-BY-NC-ND", "restricted", _CC + _NC + _ND),
    ("CC-BY-NC-SA", "restricted", _CC + _NC + _SA),
    ("CC-BY-NC", "restricted", rf"{_CC}{_NC}(?!{_ND}\b|{_SA}\b)"),
    ("CC-BY-ND", "restricted", _CC + _ND),
    ("CC-BY-SA", "copyleft", _CC + _SA),
    ("CC-BY", "permissive", rf"{_CC}(?!{_NC}\b|{_ND}\b|{_SA}\b)"),
    ("Apache-2.0", "permissive", rf"apache(?: software)?(?: license)?{_VERSION}2"),
    ("MIT", "permissive", rf"(?:mit|expat){_NAME_END}"),
    ("ISC", "permissive", rf"isc{_NAME_END}"),
    ("BSD-3-Clause", "permissive", r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("CC0-1.0", "public_domain", r"(?:cc0|creative commons zero)"),
    ("Unlicense", "public_domain", r"unlicense"),
)

SENTENCE_PATTERNS = {
    "copyright": r"copyright(?: c| copyright)? (?:19|20)\d\d",
    "rights-reserved": r"all rights reserved",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any"
    r" purpose with or without fee is hereby granted",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification"
    r" are permitted",
    "bsd-source": r"redistributions of source code must retain the(?: above)? copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the(?: above)? copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software without"
    r"(?: specific)? prior written permission",
    "mpl-notice": r"is subject to the terms of the mozilla public license v(?:ersion)? 2",
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "unlicense-grant": r"is free and unencumbered software released into the public domain",
    "dedication": r"(?<!not )(?:dedicated to|placed in|released into) the public domain",
    "no-copying": r"may (?:not )?be (?:reproduced|copied|redistributed)(?: \w+){0,30} without"
    r"(?: \w+){0,4} permission",
    "as-is": r"is provided(?: \w+){0,8} as is(?: \w+){0,6} warrant(?:y|ies)",
    **{
        f"grants-{license_id}": f"{_GRANT} {pattern}"
        for license_id, _, pattern in _NAMED_LICENSES
    },
}

# Rules consume sentences in order, so a longer rule must precede any shorter rule it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement as-is?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-endorsement as-is?",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary as-is?"),
    LicenseRule("MIT", "permissive", "mit-grant mit-notice as-is?"),
    LicenseRule("MIT-0", "permissive", "mit-grant as-is"),
    LicenseRule("ISC", "permissive", "isc-grant as-is?"),
    LicenseRule("MPL-2.0", "copyleft", "mpl-notice"),
    LicenseRule("Apache-2.0", "permissive", "grants-Apache-2.0 apache-compliance"),
    LicenseRule("Unlicense", "public_domain", "unlicense-grant dedication?"),
    *(
        LicenseRule(license_id, category, f"grants-{license_id}")
        for license_id, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "dedication"),
    LicenseRule("LicenseRef-Proprietary", "proprietary", "no-copying"),
    LicenseRule("LicenseRef-Proprietary", "proprietary", "rights-reserved"),
)

# Optional prefix for every rule, so "all rights reserved" before a grant is not marked proprietary.
PREAMBLE = "rights-reserved? copyright?"
