"""Regex patterns for labelling licence sentences, and rules that map label sequences to licences.

Sentence patterns expect normalised text: lower-case words and numbers delimited by single spaces, with "licence"
spelt "license".
"""

# A sentence that matches no pattern is still considered licence-related if it contains one of these stems.
KEYWORDS = (
    "licen[cs]|copyright|©|\\(c\\)|rights|permission|redistribut|warrant|liable|public\\W+domain|"
    "creative\\W*commons|cc[ -]?(?:by|0)|gpl|endorse|acknowledg|misrepresent"
)

# GNU licence families, mapped to (pattern for the words between "gnu" and "license", version numbers).
_GNU_LICENCES = {
    "AGPL": ("affero general public", ["3.0"]),
    "LGPL": ("(?:lesser|library) general public", ["2.0", "2.1", "3.0"]),
    "GPL": ("general public", ["1.0", "2.0", "3.0"]),
    "GFDL": ("free documentation", ["1.2", "1.3"]),
}
_OR_LATER = "(?: of the license)? or (?:at your option )?(?:any )?later"
# Creative Commons conditions in canonical order, and the licence versions.
_CC_CONDITIONS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv\\w*(?: works)?)",
}
_CC_VARIANTS = [("NC", "SA"), ("NC", "ND"), ("NC",), ("SA",), ("ND",), ()]
_CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]


def _version(version: str) -> str:
    major, minor = version.split(".")
    return f"(?:version |v ?)?{major}" + (
        "(?: 0)?(?! [1-9] )" if minor == "0" else f" {minor}"
    )


def _build_gnu_patterns() -> dict[str, str]:
    patterns = {}
    for family, (title_pattern, versions) in _GNU_LICENCES.items():
        name_pattern = f"(?:gnu )?(?:{title_pattern} license(?: {family.lower()})?|{family.lower()}(?: license)?)"
        for version in versions:
            versioned_pattern = f"{name_pattern}(?: as published by the free software foundation)?(?: either)? ?{_version(version)}"
            patterns[f"{family}-{version}-or-later"] = versioned_pattern + _OR_LATER
            patterns[f"{family}-{version}-only"] = versioned_pattern
        patterns[family] = name_pattern
    return patterns


def _build_creative_commons_patterns() -> dict[str, str]:
    patterns = {}
    for variant in _CC_VARIANTS:
        family = "-".join(["CC", "BY", *variant])
        name_pattern = " ".join(
            [
                "(?:cc|creative commons) (?:by|attribution)",
                *(_CC_CONDITIONS[term] for term in variant),
            ]
        )
        patterns |= {
            f"{family}-{version}": f"{name_pattern}(?: license)? {_version(version)}"
            for version in _CC_VERSIONS
        }
        patterns[family] = name_pattern
    return patterns


# Licence name patterns, keyed by SPDX identifier, or by family if no version is stated. The first match wins.
LICENCE_NAME_PATTERNS = {
    **_build_gnu_patterns(),
    **_build_creative_commons_patterns(),
    "CC0-1.0": "(?:creative commons )?(?:cc0|cc zero)|creative commons zero",
    "Apache-2.0": f"apache(?: software)?(?: license)? ?{_version('2.0')}",
    "Apache": "apache(?: software)? license",
    "MPL-2.0": f"(?:mozilla public license|mpl) ?{_version('2.0')}",
    "MPL-1.1": f"(?:mozilla public license|mpl) ?{_version('1.1')}",
    "EPL-2.0": f"(?:eclipse public license|epl) ?{_version('2.0')}",
    "EPL-1.0": f"(?:eclipse public license|epl) ?{_version('1.0')}",
    "BSD-3-Clause": "bsd 3 clause|(?:3 clause|three clause|new|modified) bsd",
    "BSD-2-Clause": "bsd 2 clause|(?:2 clause|two clause|simplified) bsd",
    "BSD": "bsd",
    "BSL-1.0": "boost software license|bsl 1 0",
    "PSF-2.0": "python software foundation license|psf",
    "0BSD": "0bsd|zero clause bsd",
    "MIT": "mit|expat",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
}

# Matches the grant phrase before a licence name (e.g. "licensed under"), unless it is negated.
GRANT_PATTERN = (
    "(?<! not)(?<! never)(?<! no longer)(?<!n t) "
    "(?:(?:(?:re)?licensed|released|distributed|published|available|provided|offered|shared|covered|modify \\w+) under|"
    "governed by|subject to|spdx license identifier|(?<=^ )license)"
    "(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?)? "
)
# Matches the conjunction between two licence names in a multi-licence sentence.
ALTERNATIVE_PATTERN = " (?:or|and)(?: under)?(?: the| an?)? "

# Licences whose full text starts with their name and version.
_TITLED_LICENCES = [
    name
    for name in LICENCE_NAME_PATTERNS
    if name.endswith("-only") or name.startswith(("Apache-", "MPL-", "EPL-"))
]

# Allows up to 50 words between two key phrases in a clause.
_WORD_GAP_PATTERN = "(?:\\S++ ){0,50}?"

# Maps each sentence label to the key phrase that identifies it in licence texts and notices.
SENTENCE_PATTERNS = {
    **{
        f"title:{name}": f"(?<=^ )(?:{LICENCE_NAME_PATTERNS[name]})"
        for name in _TITLED_LICENCES
    },
    "copyright": "copyright (?:c )?(?:\\w+ ){0,4}(?:19|20)\\d\\d|(?<=^ )c (?:19|20)\\d\\d",
    "all_rights_reserved": "all rights reserved",
    "no_copying": (
        f"(?>(?:not |no part {_WORD_GAP_PATTERN})be (?:reproduced|copied|redistributed) )(?>{_WORD_GAP_PATTERN}without ){_WORD_GAP_PATTERN}permission"
    ),
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice (?:\\w+ ){0,4}shall be included in all copies",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "isc_notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost_notice": "the copyright notices in the software and this entire statement",
    "psf_parties": "this license agreement is between the python software foundation",
    "psf_grant": "psf hereby grants licensee a nonexclusive royalty free world wide license",
    "apache_copyright_grant": "no charge royalty free irrevocable copyright license",
    "apache_patent_grant": "no charge royalty free irrevocable except as stated in this section patent license",
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "mpl_grant": "hereby grants you a world wide royalty free non exclusive license",
    "epl_terms": "the accompanying program is provided under the terms of this eclipse public license",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "public_domain": "(?<!unencumbered software )(?:dedicated|released|placed) (?:to|into|in) the public domain",
    "no_warranty": "provided (?:\\w+ ){0,8}as is|without (?:any )?warrant(?:y|ies)",
    "no_liability": f"in no event (?:shall|will) {_WORD_GAP_PATTERN}liable",
}

# Prefilter that tests all patterns in one search. Built from the patterns themselves, so it has no false negatives.
ANY_KNOWN = f" (?:{'|'.join(SENTENCE_PATTERNS.values())}) |(?= ){GRANT_PATTERN}"

# Matches "all rights reserved" and any further copyright holders after it, which the rules treat as a single label.
# Unbounded quantifiers are possessive: otherwise Java recurses per repetition and a long notice overflows the stack.
RIGHTS_RESERVED_PATTERN = (
    "all_rights_reserved(?: copyright| all_rights_reserved| unknown)*+"
)

# Rules match licences as sequences of sentence labels. Earlier rules consume their labels first, so longer rules must
# precede the shorter ones they contain. An "all rights reserved" directly before a grant is part of that grant.
_OPTIONAL_RIGHTS_RESERVED = "(?:all_rights_reserved )?"
# Full licence texts have other clauses between the known ones, and may end with a sample notice that is not a grant.
_CLAUSES = "(?: (?:other|unknown|copyright|no_warranty|no_liability|mpl_grant))*+"
_SAMPLE_NOTICE = f"(?:{_CLAUSES} under:\\1\\S*)?"
RULES = [
    (
        "$1",
        f"title:(Apache\\S+){_CLAUSES} apache_copyright_grant{_CLAUSES} apache_patent_grant{_SAMPLE_NOTICE}",
    ),
    ("$1-only", f"title:(\\S+)-only{_CLAUSES} gnu_verbatim{_SAMPLE_NOTICE}"),
    (
        "$1",
        f"title:(MPL\\S+)(?: other| unknown)*+ mpl_grant{_SAMPLE_NOTICE}(?:{_CLAUSES} all_rights_reserved)?",
    ),
    ("$1", "title:(EPL\\S+) epl_terms"),
    (
        "PSF-2.0",
        f"psf_parties{_CLAUSES} psf_grant(?: copyright| all_rights_reserved)*+",
    ),
    ("BSL-1.0", "boost_grant boost_notice"),
    (
        "BSD-4-Clause",
        f"{_OPTIONAL_RIGHTS_RESERVED}bsd_grant bsd_source bsd_binary bsd_advertising (?:other )?bsd_endorsement",
    ),
    (
        "BSD-3-Clause",
        f"{_OPTIONAL_RIGHTS_RESERVED}bsd_grant bsd_source bsd_binary bsd_endorsement",
    ),
    ("BSD-2-Clause", f"{_OPTIONAL_RIGHTS_RESERVED}bsd_grant bsd_source bsd_binary"),
    ("MIT", f"{_OPTIONAL_RIGHTS_RESERVED}mit_grant mit_notice"),
    ("MIT-0", f"{_OPTIONAL_RIGHTS_RESERVED}mit_grant no_warranty"),
    ("0BSD", f"{_OPTIONAL_RIGHTS_RESERVED}isc_grant no_warranty"),
    ("ISC", f"{_OPTIONAL_RIGHTS_RESERVED}isc_grant"),
    ("Zlib", "zlib_grant zlib_origin"),
    ("Unlicense", "unlicense_grant"),
    ("$1", f"(?:copyright {_OPTIONAL_RIGHTS_RESERVED})?under:(\\S+)"),
    ("Public-Domain", "public_domain"),
    ("All-Rights-Reserved", "all_rights_reserved|no_copying"),
]

# Licence categories and their identifier prefixes, ordered from most to least restrictive.
CATEGORIES = {
    "proprietary": "All-Rights-Reserved",
    "non_commercial": "CC-BY-NC",
    "no_derivatives": "CC-BY-ND",
    "copyleft": "A?GPL|LGPL|GFDL|MPL|EPL|CC-BY-SA",
    "permissive": "MIT|0?BSD|BSL|ISC|PSF|Zlib|Apache|CC-BY",
    "public_domain": "CC0|Unlicense|Public-Domain",
}
