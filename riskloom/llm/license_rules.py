"""Detection rules for licences and rights statements.

Patterns are matched against normalized text (lowercase words joined by single spaces) and must match whole words.
For example, "Apache License, Version 2.0" becomes ``apache license version 2 0``. Each rule has a prefilter keyword
that must appear as a word in every match; the pattern is skipped for texts without it.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. On overlap, the higher ``priority`` (up to 100) wins; base rule matches are always kept."""

    label: str
    keyword: str
    pattern: str
    priority: int
    is_base: bool = False


LICENSE = "licen[sc]e"
# Matches up to four arbitrary words.
WORD_GAP_PATTERN = "(?: [^ ]+){0,4}?"


def _version_pattern(version: str) -> str:
    """Build a regex for the version suffix of a licence name, such as ``2 0``, ``v2`` or ``version 2 0``."""
    major, _, minor = version.partition(".")
    minor_pattern = (
        "(?: 0|(?! [0-9] ))" if minor == "0" else f" {minor.replace('.', ' ')}"
    )
    return f" (?:version |ver |v ?)?{major}{minor_pattern}"


BASE_PHRASES = [
    ("cc-by", "cc", "cc by"),
    ("gpl", "license", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
]

# Phrases from licence texts and their standard headers.
LICENSE_TEXT_RULES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "distribute",
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    ),
    (
        "hpnd",
        "hereby",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "gpl",
        "redistribute",
        "is free software you can redistribute it and or modify it",
    ),
    (
        "agpl-3.0",
        "remotely",
        "all users interacting with it remotely through a computer network",
    ),
    ("gfdl", "invariant", "with (?:no|the) invariant sections"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2.0-no-copyleft-exception",
        "incompatible",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "epl",
        "accompanying",
        "this program and the accompanying materials are made available under",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("unicode", "unicode", "obtaining a copy of the unicode data files"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "perl",
        "perl",
        "under the same terms as (?:the )?perl (?:5 programming language system )?itself",
    ),
    ("ruby", "ruby", "under the same terms as ruby(?: itself)?"),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium",
    ),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "elastic-2.0",
        "hosted",
        "may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    ("ogl-uk", "sector", "contains public sector information licensed under"),
]

# Versioned licences as (label, keyword, name pattern, versions). Each also gets a rule for the unversioned name.
VERSIONED_LICENSES = [
    ("apache", "apache", f"apache (?:software )?{LICENSE}", ["1.0", "1.1", "2.0"]),
    ("mpl", "mozilla", f"mozilla public {LICENSE}(?: mpl)?", ["1.0", "1.1", "2.0"]),
    ("epl", "eclipse", f"eclipse public {LICENSE}(?: epl)?", ["1.0", "2.0"]),
    (
        "cddl",
        "distribution",
        f"common development and distribution {LICENSE}(?: cddl)?",
        ["1.0", "1.1"],
    ),
    (
        "eupl",
        "union",
        f"european union public {LICENSE}(?: eupl)?",
        ["1.0", "1.1", "1.2"],
    ),
    ("artistic", "artistic", f"artistic {LICENSE}", ["1.0", "2.0"]),
    ("afl", "academic", f"academic free {LICENSE}", ["2.0", "2.1", "3.0"]),
    ("osl", "software", f"open software {LICENSE}", ["2.0", "2.1", "3.0"]),
    ("ecl", "educational", f"educational community {LICENSE}", ["1.0", "2.0"]),
    ("lppl", "latex", f"latex project public {LICENSE}", ["1.2", "1.3", "1.3c"]),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}", ["1.0", "1.1"]),
    ("apsl", "apple", f"apple public source {LICENSE}", ["1.2", "2.0"]),
    ("zpl", "zope", f"zope public {LICENSE}", ["2.0", "2.1"]),
    ("php", "php", f"php {LICENSE}", ["3.0", "3.01"]),
    ("ogl-uk", "government", f"open government {LICENSE}", ["1.0", "2.0", "3.0"]),
    ("npl", "netscape", f"netscape public {LICENSE}", ["1.0", "1.1"]),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}", ["1.1", "1.5"]),
    ("efl", "eiffel", f"eiffel forum {LICENSE}", ["1.0", "2.0"]),
    (
        "mulanpsl",
        "mulan",
        f"mulan (?:permissive software {LICENSE}|psl)",
        ["1.0", "2.0"],
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {LICENSE} agreement) permissive",
        ["1.0", "2.0"],
    ),
]

# An abbreviation counts as a licence if it directly follows one of these prefixes or "license" appears shortly after it.
LICENSE_PREFIXES = [f"{LICENSE} ", f"{LICENSE}s ", "identifier ", "mit or "] + [
    f"{verb} under {article}"
    for verb in (f"{LICENSE}d", "released", "distributed", "available")
    for article in ("", "the ")
]
LICENSE_CONTEXT_PATTERN = f"(?:{'|'.join(f'(?<={prefix})' for prefix in LICENSE_PREFIXES)}|(?=(?:[^ ]+ ){{1,6}}{LICENSE}))"

# Ambiguous abbreviations that require both LICENSE_CONTEXT_PATTERN and a version suffix.
ABBREVIATED_LICENSES = [
    ("apache", ["1.1", "2.0"]),
    ("mpl", ["1.1", "2.0"]),
    ("epl", ["1.0", "2.0"]),
    ("cddl", ["1.0", "1.1"]),
    ("eupl", ["1.1", "1.2"]),
    ("afl", ["3.0"]),
    ("osl", ["3.0"]),
    ("ofl", ["1.1"]),
    ("lppl", ["1.3c"]),
    ("bsl", ["1.0"]),
    ("busl", ["1.1"]),
    ("cecill", ["2.0", "2.1"]),
]

# GNU licences as (label, keyword, name pattern, versions). Each version may be followed by "or later".
GNU = [
    ("agpl", "affero", f"(?:gnu )?affero general public {LICENSE}", ["1.0", "3.0"]),
    ("lgpl", "lesser", f"(?:gnu )?lesser general public {LICENSE}", ["2.1", "3.0"]),
    ("lgpl", "library", f"(?:gnu )?library general public {LICENSE}", ["2.0"]),
    ("gpl", "general", f"(?:gnu )?general public {LICENSE}", ["1.0", "2.0", "3.0"]),
    (
        "gfdl",
        "documentation",
        f"(?:gnu )?free documentation {LICENSE}",
        ["1.1", "1.2", "1.3"],
    ),
]
PUBLISHED_BY = "(?: as published by the free software foundation)?(?: either)?"
OR_LATER = f"(?: of the {LICENSE})? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"

# The Creative Commons conditions, abbreviated and in full.
NON_COMMERCIAL = "non ?commercial"
SHARE_ALIKE = "share ?alike"
NO_DERIVATIVES = "no ?deriv(?:s|atives|ative works)"
CREATIVE_COMMONS = [
    ("by nc nd", f"attribution {NON_COMMERCIAL} {NO_DERIVATIVES}"),
    ("by nc sa", f"attribution {NON_COMMERCIAL} {SHARE_ALIKE}"),
    ("by nc", f"attribution {NON_COMMERCIAL}"),
    ("by nd", f"attribution {NO_DERIVATIVES}"),
    ("by sa", f"attribution {SHARE_ALIKE}"),
    ("by", "attribution"),
]
CREATIVE_COMMONS_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]

NAME_RULES = [
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("mit", "mit", f"mit (?:style )?{LICENSE}d?"),
    (
        "mit",
        "mit",
        f"(?:{LICENSE}(?: identifier)?|(?:licen[sc]ed|released|distributed) under(?: the)?) mit",
    ),
    ("mit", "expat", f"expat {LICENSE}"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}|{LICENSE}(?: identifier)? isc"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {LICENSE})?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: {LICENSE})?",
    ),
    ("bsd", "bsd", f"bsd (?:style )?{LICENSE}d?"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("libpng", "libpng", f"libpng {LICENSE}"),
    ("unlicense", "unlicense", "the unlicense|unlicense org|identifier unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("cc-pdm-1.0", "mark", "public domain mark"),
    ("odbl-1.0", "database", f"open database {LICENSE}"),
    ("odbl-1.0", "odbl", "odbl"),
    ("odc-by-1.0", "commons", f"open data commons attribution {LICENSE}"),
    ("odc-by-1.0", "odc", "odc by"),
    ("pddl-1.0", "dedication", f"public domain dedication and {LICENSE}"),
    (
        "cdla-sharing-1.0",
        "sharing",
        f"(?:cdla|community data {LICENSE} agreement) sharing",
    ),
    ("etalab-2.0", "ouverte", "licence ouverte"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland"),
    ("nlod", "norwegian", f"norwegian {LICENSE} for open government data"),
    ("ogl-canada", "canada", f"open government {LICENSE} canada"),
    ("fal", "art", f"free art {LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {LICENSE}"),
    ("ogl-gaming", "game", f"open game {LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("oldap", "openldap", f"openldap public {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("cpl-1.0", "common", f"common public {LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    ("spl-1.0", "sun", f"sun public {LICENSE}"),
    ("qpl-1.0", "q", f"q public {LICENSE}"),
    ("lpl", "lucent", f"lucent public {LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("edl-1.0", "eclipse", f"eclipse distribution {LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang public {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: notice and| and document)? {LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("icu", "icu", f"icu {LICENSE}"),
    ("curl", "curl", f"curl {LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {LICENSE}"),
    ("ufl-1.0", "ubuntu", f"ubuntu font {LICENSE}"),
    ("ipa", "ipa", f"ipa font {LICENSE}"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("parity", "parity", f"parity public {LICENSE}"),
    ("prosperity", "prosperity", f"prosperity public {LICENSE}"),
    ("sspl-1.0", "server", f"server side public {LICENSE}"),
    ("busl-1.1", "business", f"business source {LICENSE}"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE}"),
    ("fsl", "functional", f"functional source {LICENSE}"),
    ("confluent", "confluent", f"confluent community {LICENSE}"),
    ("rsal", "redis", f"redis source available {LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform-noncommercial", "polyform", f"polyform {NON_COMMERCIAL}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("openrail", "openrail", "openrail(?: m)?"),
    ("openrail", "responsible", f"responsible ai {LICENSE}"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
]

URL_RULES = [
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl 2 0"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark"),
]

# Statements that reserve or waive rights without naming a licence.
STATEMENT_RULES = [
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    ("reserved", "derechos", "todos los derechos reservados"),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    (
        "no-reproduction",
        "reproduced",
        f"no part of this{WORD_GAP_PATTERN} may be reproduced",
    ),
    (
        "no-reproduction",
        "prohibited",
        f"unauthori[sz]ed (?:copying|reproduction){WORD_GAP_PATTERN} is (?:strictly )?prohibited",
    ),
    (
        "no-reproduction",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-text-mining",
        "mining",
        f"text and data mining{WORD_GAP_PATTERN} (?:prohibited|reserved|not permitted)",
    ),
    ("no-model-training", "used", "(?:may|must) not be used (?:to train|for training)"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{NON_COMMERCIAL} (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "public-domain",
        "domain",
        "(?:released into|dedicated to|placed in|placed into|is in) the public domain",
    ),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    (
        "us-government-work",
        "government",
        "work of the (?:u s|united states) (?:federal )?government",
    ),
]

# Mentions that are weak signals on their own.
MENTION_RULES = [
    ("copyright", "copyright", "copyright (?:c |© )?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("cc", "commons", "creative commons"),
    ("gpl", "gpl", f"gnu gpl|gpl {LICENSE}d?"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("dual", "dual", f"dual {LICENSE}d"),
    (
        "used-with-permission",
        "permission",
        "(?:reprinted|reproduced|used) (?:with|by) permission",
    ),
]


def _build_versioned_rules() -> list[tuple[str, str, str]]:
    rules = []
    for label, keyword, name, versions in GNU:
        for version in versions:
            major, _, minor = version.partition(".")
            compact_pattern = f"{label}v{major}" + (
                "(?: 0|(?! [0-9] ))" if minor == "0" else f" {minor}"
            )
            variants = [
                (keyword, name + PUBLISHED_BY + _version_pattern(version)),
                (label, label + _version_pattern(version)),
            ]
            for variant_keyword, pattern in [
                *variants,
                (f"{label}v{major}", compact_pattern),
            ]:
                rules.append(
                    (f"{label}-{version}-or-later", variant_keyword, pattern + OR_LATER)
                )
                rules.append((f"{label}-{version}", variant_keyword, pattern))
    for short_name, full_name in CREATIVE_COMMONS:
        for version in CREATIVE_COMMONS_VERSIONS:
            label, normalized_version = (
                f"cc-{short_name.replace(' ', '-')}-{version}",
                version.replace(".", " "),
            )
            rules.append((label, "cc", f"cc {short_name} {normalized_version}"))
            rules.append(
                (
                    label,
                    "attribution",
                    f"(?:creative commons )?{full_name} (?:{LICENSE} )?{normalized_version}",
                )
            )
            rules.append(
                (
                    label,
                    "creativecommons",
                    f"creativecommons org licenses {short_name} {normalized_version}",
                )
            )
    abbreviated = [
        (name, name, LICENSE_CONTEXT_PATTERN + name, versions)
        for name, versions in ABBREVIATED_LICENSES
    ]
    for label, keyword, name, versions in [*VERSIONED_LICENSES, *abbreviated]:
        rules += [
            (f"{label}-{version}", keyword, name + _version_pattern(version))
            for version in versions
        ]
    return rules


def _build_unversioned_rules() -> list[tuple[str, str, str]]:
    rules = [
        (label, keyword, name)
        for label, keyword, name, _ in [*GNU, *VERSIONED_LICENSES]
    ]
    for short_name, full_name in CREATIVE_COMMONS:
        label = f"cc-{short_name.replace(' ', '-')}"
        rules += [
            (label, "cc", f"cc {short_name}"),
            (label, "commons", f"creative commons {full_name}"),
        ]
    return rules


RULES = (
    *(Rule(*rule, 100) for rule in URL_RULES),
    *(Rule(*rule, 90) for rule in _build_versioned_rules()),
    *(Rule(*rule, 80) for rule in LICENSE_TEXT_RULES),
    *(Rule(*rule, 70) for rule in [*NAME_RULES, *_build_unversioned_rules()]),
    *(Rule(*rule, 60, is_base=True) for rule in BASE_PHRASES),
    *(Rule(*rule, 50) for rule in STATEMENT_RULES),
    *(Rule(*rule, 20) for rule in MENTION_RULES),
)
