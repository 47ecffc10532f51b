"""Detection rules for licenses and rights statements.

Patterns are case-insensitive regular expressions over normalized text: words separated by single spaces, without
punctuation, so "Apache-2.0" becomes ``apache 2 0``. Each pattern marks one whole word as its keyword, optionally with
alternatives, as in ``<gpl|gplv3>``. The keyword is a prefilter: the pattern only runs on texts that contain it. A plus
sign meaning "or later" stays part of its word, so "GPL-2.0+" becomes ``gpl 2 0plus``.
"""

import re
from dataclasses import dataclass
from enum import IntEnum


class Priority(IntEnum):
    """The strength of a rule's evidence. A detection suppresses those of equal or lower priority within its span."""

    HINT = 0
    FAMILY = 1
    NAME = 2
    WORDING = 3
    DECLARATION = 4


CONFIDENCE = dict(zip(Priority, (0.3, 0.6, 0.85, 0.95, 1.0)))

_KEYWORD = re.compile(r"(?:^|(?<= )|(?<= \)\?))<([a-z0-9|]+)>(?= |\(\?: |\(\?<=|$)")


@dataclass(frozen=True)
class Rule:
    """A detection rule. A rule without a label reports nothing and only suppresses detections within its span."""

    label: str | None
    priority: Priority
    pattern: str

    def __post_init__(self) -> None:
        if len(_KEYWORD.findall(self.pattern)) != 1:
            raise ValueError(
                f"Exactly one whole word must be marked as the keyword in: {self.pattern}"
            )

    @property
    def keywords(self) -> list[str]:
        """The prefilter keywords. Every match contains at least one of them."""
        return _KEYWORD.search(self.pattern)[1].split("|")

    @property
    def regex(self) -> str:
        """The regex to run on normalized text, where every word is preceded by a space."""
        return "(?i) (?:" + _KEYWORD.sub(r"(?:\1)", self.pattern) + ")(?= )"


def _version_pattern(major: int, minor: int = 0) -> str:
    return f"(?:version |ver |v ?)?{major}" + (
        f" {minor}" if minor else "(?: 0|(?! [1-9] ))"
    )


# Require a nearby licensing term, since an abbreviation plus a number could also be a league score or a web server.
_LICENSING = "(?:licen[cs]|lizenz|spdx|(?:released|distributed|available|published) under|terms of)"
_IN_LICENSING_CONTEXT = (
    f"(?:(?<= {_LICENSING}.{{1,60}})|(?=(?: \\S+){{0,3}} {_LICENSING}))"
)
_OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_FSF = "as published by the free software foundation (?:either )?"
_GNU = {
    "gpl": "(?:gnu )?<general> public license",
    "lgpl": "(?:gnu )?<lesser|library> general public license",
    "agpl": "(?:gnu )?<affero> general public license",
    "gfdl": "(?:gnu )?free <documentation> license",
}
_GNU_VERSIONS = {
    "gpl": ["1", "2", "3"],
    "lgpl": ["2", "2.1", "3"],
    "agpl": ["1", "3"],
    "gfdl": ["1.1", "1.2", "1.3"],
}

# Licenses cited by name or abbreviation, followed by one of the listed versions.
_VERSIONED = [
    ("afl", "<academic> free license", ["1.1", "1.2", "2", "2.1", "3"]),
    ("apache", "<apache> (?:software )?license", ["1", "1.1", "2"]),
    ("apsl", "<apple> public source license", ["1", "1.1", "1.2", "2"]),
    ("artistic", "(?:perl )?<artistic> license", ["1", "2"]),
    ("cddl", "common development and <distribution> license", ["1", "1.1"]),
    (
        "cecill",
        "<cecill> (?:free software )?license(?: agreement)?",
        ["1.1", "2", "2.1"],
    ),
    ("cpl", "<common> public license", ["1"]),
    ("ecl", "<educational> community license", ["1", "2"]),
    ("epl", "<eclipse> public license", ["1", "2"]),
    ("eupl", "<european> union public license", ["1", "1.1", "1.2"]),
    ("lppl", "<latex> project public license", ["1.2", "1.3"]),
    ("mpl", "<mozilla> public license", ["1", "1.1", "2"]),
    ("odbl", "open <database> license", ["1"]),
    ("ofl", "(?:sil )?open <font> license", ["1", "1.1"]),
    ("ogl", "open <government> license", ["1", "2", "3"]),
    ("osl", "open <software> license", ["1", "2", "2.1", "3"]),
]

_CREATIVE_COMMONS = {
    "by": "",
    "by-sa": " share ?alike",
    "by-nd": " no ?deriv(?:s|atives|ative works)",
    "by-nc": " non ?commercial",
    "by-nc-sa": " non ?commercial share ?alike",
    "by-nc-nd": " non ?commercial no ?deriv(?:s|atives|ative works)",
}

# Phrases from license texts and their standard notices.
_LICENSE_TEXTS = [
    (
        "mit",
        "permission is <hereby> granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "this permission notice shall be included in all copies or <substantial> portions of the software",
    ),
    (
        "apache-2",
        "you may not use this file except in <compliance> with the license you may obtain a copy",
    ),
    (
        "apache-2",
        "licensed to the <apache> software foundation asf under one or more contributor license agreements",
    ),
    ("apache-2", "terms and conditions for use <reproduction> and distribution"),
    (
        "bsd",
        "<redistribution> and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-2-clause",
        "<redistribution> and use in source(?: \\S+){30,90}? distribution this software is",
    ),
    (
        "bsd-3-clause",
        "<redistribution> and use in source and binary forms(?: \\S+){30,110}? to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "<redistribution> and use in source(?: \\S+){30,90}? advertising(?: \\S+){9,70}? products",
    ),
    (
        "bsd-3-clause",
        "be used to <endorse> or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "all <advertising> materials mentioning features or use of this software must display",
    ),
    (
        "isc",
        "for any purpose with or without fee is <hereby> granted provided that the above copyright notice",
    ),
    (
        "0bsd",
        "for any purpose with or without fee is <hereby> granted the software is provided",
    ),
    ("zlib", "the origin of this software must not be <misrepresented>"),
    ("zlib", "altered source versions must be <plainly> marked as such"),
    (
        "bsl-1",
        "to any person or organization obtaining a copy of the software and <accompanying> documentation",
    ),
    (
        "unlicense",
        "this is free and <unencumbered> software released into the public domain",
    ),
    ("cc0", "has <waived> all copyright and related or neighbou?ring rights"),
    ("cc0", "has dedicated the work to the public domain by <waiving> all"),
    ("mpl-2", "if a copy of the <mpl> was not distributed with this file"),
    (
        "gpl",
        "the licenses for most software (?:and other practical works )?are designed to take away your <freedom>",
    ),
    (
        "gpl-3",
        "the gnu general public license is a free <copyleft> license for software",
    ),
    (
        "agpl-3",
        "designed to ensure <cooperation> with the community in the case of network server software",
    ),
    (
        "gfdl",
        "with no <invariant> sections no front cover texts and no back cover texts",
    ),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is <hereby> granted",
    ),
    (
        "hpnd",
        "not be used in advertising or <publicity> pertaining to distribution of the software",
    ),
    ("json", "the software shall be used for good not <evil>"),
    ("beerware", "you can buy me a <beer> in return"),
    (
        "fsfap",
        "are permitted in any medium without <royalty> provided the copyright notice",
    ),
    ("artistic", "under the same terms as <perl>(?: 5)? itself"),
    ("ofl", "this <font> software is licensed under the sil"),
    (
        "proprietary",
        "<unauthorized|unauthorised> (?:copying|reproduction|distribution)(?: \\S+){0,9}? prohibited",
    ),
    (
        "proprietary",
        "no part of this (?:book|publication|work|document|website) may be <reproduced>",
    ),
    ("proprietary", "may not be published broadcast <rewritten> or redistributed"),
    (
        "public-domain",
        "work of the (?:united states|u s|us) (?:federal )?<government>(?: \\S+){0,9}? public domain",
    ),
]

_NAMES = [
    ("mit", "(?:the )?<mit>(?: x11| expat)? license"),
    ("mit", "<expat|x11> license"),
    ("mit", "license[sd]? (?:under )?<mit>"),
    ("mit", "<mit> licensed"),
    ("mit-0", "<mit> (?:no attribution|0 license)"),
    ("apache-2", "<apache> org licenses license 2 0"),
    ("apache-2", "<apache2|apachev2|asl2> licensed?"),
    ("bsd-2-clause", "<bsd> (?:2|two) clause(?: license)?"),
    ("bsd-2-clause", "(?:2 clause|two clause|simplified) <bsd>(?: license)?"),
    ("bsd-2-clause", "<freebsd> license"),
    ("bsd-3-clause", "<bsd> (?:3|three) clause(?: license)?"),
    ("bsd-3-clause", "(?:3 clause|three clause|new|modified|revised) <bsd> license"),
    ("bsd-4-clause", "<bsd> (?:4|four) clause(?: license)?"),
    ("bsd-4-clause", "(?:4 clause|four clause|original) <bsd> license"),
    ("0bsd", "<0bsd>"),
    ("0bsd", "zero clause <bsd>(?: license)?"),
    ("isc", "<isc> licensed?"),
    ("zlib", "<zlib>(?: libpng)? license"),
    ("bsl-1", "<boost> software license"),
    ("busl", "<business> source license"),
    ("sspl", "<server> side public license"),
    ("elastic", "<elastic> license"),
    ("commons-clause", "<commons> clause (?:license|restriction)"),
    (
        "polyform",
        "<polyform> (?:noncommercial|shield|strict|small business|perimeter|free trial)",
    ),
    ("psf", "<python> software foundation license"),
    ("psf", "<psf> license"),
    ("php", "<php> license"),
    ("ruby", "<ruby>(?: s)? license"),
    ("openssl", "<openssl> license"),
    ("postgresql", "<postgresql> license"),
    ("ncsa", "<ncsa> open source license"),
    ("ms-pl", "<microsoft> public license"),
    ("ms-rl", "<microsoft> reciprocal license"),
    ("upl", "universal <permissive> license"),
    ("mulan", "<mulan> (?:permissive software license|psl)"),
    ("blueoak", "blue <oak> model license"),
    ("zpl", "<zope> public license"),
    ("w3c", "<w3c> (?:software|document)(?: and document)?(?: notice and)? license"),
    ("unicode", "<unicode>(?: inc)? license"),
    ("vim", "<vim> license"),
    ("wtfpl", "<wtfpl>"),
    ("beerware", "<beerware>"),
    ("beerware", "<beer> ware license"),
    ("unlicense", "the <unlicense>"),
    ("unlicense", "<unlicense> org"),
    ("cc0", "<cc0>"),
    ("cc0", "creative <commons> (?:zero|cc0)"),
    ("cc0", "<creativecommons> org publicdomain zero"),
    ("public-domain", "<creativecommons> org publicdomain mark"),
    (
        "public-domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public <domain>",
    ),
    ("pddl", "public domain <dedication> and license"),
    ("odc-by", "open data <commons> attribution license"),
    ("cdla", "<community> data license agreement"),
    ("etalab", "license <ouverte>"),
    ("dl-de", "<datenlizenz> deutschland"),
    ("fal", "free <art> license"),
    ("openrail", "<openrail>"),
    ("openrail", "open <rail>(?: m)? license"),
    ("mit", "<mit> lizenz (?:veröffentlicht|lizenziert)"),
    ("mit", "(?:bajo la licencia|sob a licença|con licenza) <mit>"),
    ("gpl", "license <publique> générale(?: gnu)?"),
    ("gpl", "<licencia> pública general(?: de gnu)?"),
]

_FAMILIES = [
    ("bsd", "<bsd>(?: style| like)? licensed?"),
    ("cc", "creative <commons>"),
    ("cc", "<creativecommons> org"),
    ("proprietary", "<proprietary> (?:and confidential|license)"),
    ("proprietary", "confidential and <proprietary>"),
    ("proprietary", "end user license <agreement>"),
    (
        "non-commercial",
        "for (?:personal (?:and )?)?non <commercial> (?:use|purposes) only",
    ),
    ("non-commercial", "not for <commercial> use"),
    ("non-commercial", "for (?:academic|research|educational) (?:use|purposes) <only>"),
    (
        "no-training",
        "(?:may|must) not be used (?:for|to) <train|training> (?:of )?(?:ai|artificial|machine|language)",
    ),
    ("no-training", "text and data <mining>(?: \\S+){0,6}? (?:reserved|prohibited)"),
]

_HINTS = [
    ("all-rights-reserved", "all rights <reserved>"),
    ("all-rights-reserved", "alle rechte <vorbehalten>"),
    ("all-rights-reserved", "tous <droits> réservés"),
    ("all-rights-reserved", "todos (?:los derechos|os direitos) <reservados>"),
    ("all-rights-reserved", "tutti i diritti <riservati>"),
    ("all-rights-reserved", "alle rechten <voorbehouden>"),
    ("cc", "some rights <reserved>"),
    ("copyright", "<copyright> (?:c |© ?)?(?:19|20)\\d\\d"),
    ("public-domain", "is in the public <domain>"),
    ("public-domain", "<gemeinfrei>"),
]

# Negations and compatibility statements don't grant a license. Match through the end of the license name and version.
_ANY_LICENSE = "(?: \\S+){0,6}? (?:license|[al]?gpl(?:v\\d)?|mit|bsd|cc)(?: (?:license|by|nc|nd|sa|version|v?\\d))*"
_NEGATION = "(?:not|never|no longer|cannot|(?:is|are|was|were|has|have|ca|wo)n[ ’]t)"
_DISCLAIMERS = [
    f"{_NEGATION} (?:(?:be|been) )?<licensed|released|distributed> under{_ANY_LICENSE}",
    f"<compatible|incompatible> with(?= (?:the )?(?:gnu|[al]?gpl|mit|bsd|apache|mozilla)){_ANY_LICENSE}",
    "is not in the public <domain>",
]


def _gnu_names() -> list[tuple[str, str]]:
    entries = []
    for family, versions in _GNU_VERSIONS.items():
        for version in versions:
            major, _, minor = version.partition(".")
            version_regex = _version_pattern(int(major), int(minor or 0))
            patterns = [
                f"{_GNU[family]} (?:{family} |{_FSF})?{version_regex}(?: of the license)?",
                f"version {version_regex} of the {_GNU[family]}",
                f"(?:gnu )?<{family}> {version_regex}",
                f"(?:gnu )?<{family}v{major}|{family}{major}>"
                + (f" {minor}" if minor else ""),
            ]
            entries += [
                (f"{family}-{version}-or-later", f"{pattern} {_OR_LATER}")
                for pattern in patterns
            ]
            entries += [(f"{family}-{version}", pattern) for pattern in patterns]
            short_names = f"{family}v{major}|{family}{major}"
            plus_patterns = [
                f"<{family}> v?{major} {minor or 0}plus",
                f"<{short_names}> {minor or 0}plus",
            ]
            if not minor:
                plus_patterns += [
                    f"<{family}> v?{major}plus",
                    f"<{short_names}|{short_names.replace('|', 'plus|')}plus>(?<=plus)",
                ]
            entries += [
                (f"{family}-{version}-or-later", f"(?:gnu )?{pattern}")
                for pattern in plus_patterns
            ]
    return entries


def _versioned_names() -> list[tuple[str, str]]:
    return [
        (
            f"{family}-{version}",
            f"{pattern} {_version_pattern(*map(int, version.split('.')))}{context}",
        )
        for family, name, versions in _VERSIONED
        for version in versions
        for pattern, context in (
            (f"{name}(?: {family})?", ""),
            (f"<{family}>", _IN_LICENSING_CONTEXT),
        )
    ]


def _creative_commons_names() -> list[tuple[str, str]]:
    return [
        (f"cc-{variant}", pattern)
        for variant, name_suffix in _CREATIVE_COMMONS.items()
        for pattern in (
            f"(?:creative commons )?<cc> {variant.replace('-', ' ')}",
            f"creative <commons> attribution{name_suffix}",
            f"<creativecommons> org licenses {variant.replace('-', ' ')}",
        )
    ]


def _spdx_tags() -> list[tuple[str, str]]:
    """Build patterns that detect each identifier in an SPDX expression separately: the first and any after OR or AND."""
    plain_labels = "mit mit-0 isc zlib 0bsd unlicense bsd-2-clause bsd-3-clause bsd-4-clause postgresql ms-pl ms-rl".split()
    versioned_labels = (
        "apache-2 mpl-2 epl-1 epl-2 bsl-1 gpl-2 gpl-3 lgpl-2.1 lgpl-3 agpl-3".split()
    )
    tags = [(label, label.replace("-", " ")) for label in plain_labels]
    for label in versioned_labels:
        normalized_id = re.sub("[-.]", " ", label if "." in label else f"{label}.0")
        tags += [
            (label, normalized_id),
            *[(f"{label}-or-later", f"{normalized_id}(?: or later|plus)")]
            * ("gpl" in label),
        ]
    return [
        (
            label,
            f"{tag}(?<= <spdx> license identifier (?:.{{1,120}} (?:or|and) )?{tag})",
        )
        for label, tag in tags
    ]


def _allow_british_spelling(pattern: str) -> str:
    """Extend the pattern to accept "licence" wherever it has "license"."""
    prefix, keywords, suffix = _KEYWORD.split(pattern)
    keyword_variants = dict.fromkeys(
        [*keywords.split("|"), *keywords.replace("license", "licence").split("|")]
    )
    return f"<{'|'.join(keyword_variants)}>".join(
        part.replace("license", "licen[cs]e") for part in (prefix, suffix)
    )


def default_rules() -> list[Rule]:
    """Return all built-in rules in order. If two rules of equal priority match the same span, the first takes precedence."""
    families = [*_GNU.items(), *((family, name) for family, name, _ in _VERSIONED)]
    families += [(family, f"(?:gnu )?<{family}>") for family in _GNU]
    patterns_by_priority = {
        Priority.DECLARATION: [
            *((None, pattern) for pattern in _DISCLAIMERS),
            *_spdx_tags(),
        ],
        Priority.WORDING: _LICENSE_TEXTS,
        Priority.NAME: [
            *_gnu_names(),
            *_versioned_names(),
            *_creative_commons_names(),
            *_NAMES,
        ],
        Priority.FAMILY: [*families, *_FAMILIES],
        Priority.HINT: _HINTS,
    }
    return [
        Rule(label, priority, _allow_british_spelling(pattern))
        for priority, entries in patterns_by_priority.items()
        for label, pattern in entries
    ]
