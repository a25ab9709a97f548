"""Detection rules for licences and other rights statements.

Patterns match whole words in normalised text: lower-cased, with each run of punctuation or whitespace
replaced by one space. For example, `GPL-2.0+` becomes `gpl 2 0`, and line breaks and comment markers
are ignored. Every match of a pattern must contain one of its rule's keywords. Labels follow the SPDX
identifiers in lower case, omitting the version if the text does not specify one.
"""

from enum import IntEnum
from typing import NamedTuple


class Evidence(IntEnum):
    """Confidence, in percent, that a matched licence applies. Also used as the rule's priority."""

    MENTION = 40
    NAME = 60
    VERSION = 75
    LINK = 85
    WORDING = 95
    DENIAL = 97
    TAG = 100


class Rule(NamedTuple):
    """A licence detection rule. A rule without a label only suppresses matches contained in its own."""

    label: str | None
    keywords: str
    pattern: str
    priority: int


def _rules(priority: Evidence, *specs: tuple[str | None, str, str]) -> tuple[Rule, ...]:
    return tuple(Rule(*spec, int(priority)) for spec in specs)


def _gap_pattern(max_words: int) -> str:
    return f"(?: [^ ]+){{0,{max_words}}}?"


def _version_pattern(number: str) -> str:
    return f"(?:version |ver |v ?)?{number}"


LICENSE = "licen[sc]e"
GPL = f"(?:gnu )?(?<!lesser )(?<!library )(?<!affero )general public {LICENSE}"
ANY_GPL = f"(?:{GPL}|(?:gnu )?gpl)"
LGPL = f"(?:gnu )?(?:lesser|library) general public {LICENSE}"
AGPL = f"(?:gnu )?affero general public {LICENSE}"
GFDL = f"(?:gnu )?free documentation {LICENSE}"
BY_FSF = "as published by the free software foundation"
OR_LATER = f"(?: of the {LICENSE})? or(?: at your option)?(?: any)? (?:later|newer|higher)(?: version)?"
CC = "creative commons attribution"
CC_LINK = "creativecommons org licenses"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"
OSI_LINK = "opensource org licenses?"
SPDX = "spdx license identifier"
BSD_GRANT = "redistribution and use in source and binary forms"

# Basic name patterns for the four most common licences.
CORE_RULES = _rules(
    Evidence.NAME,
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
)

_TAG_RULES = _rules(
    Evidence.TAG,
    ("0bsd", "spdx", f"{SPDX} 0bsd"),
    ("agpl-3.0", "spdx", f"{SPDX} agpl 3 0(?: only| or later)?"),
    ("apache-2.0", "spdx", f"{SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{SPDX} bsl 1 0"),
    ("busl-1.1", "spdx", f"{SPDX} busl 1 1"),
    ("cc-by", "spdx", f"{SPDX} cc by [1-4] [05]"),
    ("cc-by-sa", "spdx", f"{SPDX} cc by sa [1-4] [05]"),
    ("cc0-1.0", "spdx", f"{SPDX} cc0 1 0"),
    ("epl-2.0", "spdx", f"{SPDX} epl 2 0"),
    ("gpl-2.0", "spdx", f"{SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{SPDX} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{SPDX} gpl 3 0 or later"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{SPDX} lgpl 3 0(?: only| or later)?"),
    ("mit", "spdx", f"{SPDX} mit"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("mpl-2.0", "spdx", f"{SPDX} mpl 2 0"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("zlib", "spdx", f"{SPDX} zlib"),
)

_ANY_COMMON = f"(?:{LGPL}|{AGPL}|{GPL}|(?:gnu )?[al]?gpl(?:v[23])?|(?:apache|mit|bsd)(?: {LICENSE})?)"
_ANY_VERSION = f"(?: {_version_pattern('[1-3](?: [01])?')})?"
_DENIAL_RULES = _rules(
    Evidence.DENIAL,
    (
        None,
        "licensed licenced",
        f"(?:not|never|no longer) licen[sc]ed under (?:the )?{_ANY_COMMON}{_ANY_VERSION}",
    ),
    (
        None,
        "released",
        f"(?:not|never|no longer) released under (?:the )?{_ANY_COMMON}{_ANY_VERSION}",
    ),
    (None, "covered", f"not covered by (?:the )?{_ANY_COMMON}{_ANY_VERSION}"),
    (
        None,
        "compatible incompatible",
        f"(?:in)?compatible with (?:the )?{_ANY_COMMON}{_ANY_VERSION}",
    ),
    (None, "compatible incompatible", "[al]?gpl (?:in)?compatible"),
    (
        None,
        "domain",
        "(?:not|never|no longer) (?:(?:placed|released) )?in(?:to)? the public domain",
    ),
    (None, "cc", "cc by (?:e ?mail|fax|post|default|mistake|accident)"),
)

_WORDING_RULES = _rules(
    Evidence.WORDING,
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
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "ofl-1.1",
        "hereby",
        "hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "0bsd",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "isc",
        "hereby",
        f"distribute this software for any purpose{_gap_pattern(5)} hereby granted provided that the above",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    ("bsd", "redistribution", BSD_GRANT),
    (
        "bsd-2-clause",
        "redistribution",
        f"{BSD_GRANT}{_gap_pattern(50)} redistributions in binary form must reproduce",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"{BSD_GRANT}{_gap_pattern(130)} to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        f"{BSD_GRANT}{_gap_pattern(90)} all advertising materials{_gap_pattern(70)} promote products",
    ),
    ("apache-2.0", "apache", f"licensed under the apache {LICENSE} version 2 0"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    ("gpl-2.0-or-later", "foundation", f"{GPL} {BY_FSF} either version 2{OR_LATER}"),
    ("gpl-3.0-or-later", "foundation", f"{GPL} {BY_FSF} either version 3{OR_LATER}"),
    ("lgpl-2.0-or-later", "foundation", f"{LGPL} {BY_FSF} either version 2{OR_LATER}"),
    (
        "lgpl-2.1-or-later",
        "foundation",
        f"{LGPL} {BY_FSF} either version 2 1{OR_LATER}",
    ),
    ("lgpl-3.0-or-later", "foundation", f"{LGPL} {BY_FSF} either version 3{OR_LATER}"),
    ("agpl-3.0-or-later", "affero", f"{AGPL} {BY_FSF} either version 3{OR_LATER}"),
    (
        "gpl-3.0",
        "copyleft",
        f"{GPL} is a free copyleft {LICENSE} for software and other kinds of works",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "classpath-exception-2.0",
        "statically",
        "linking this library statically or dynamically with other modules",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla public {LICENSE} v 2 0",
    ),
    (
        "mpl-1.1",
        "mozilla",
        f"contents of this file are subject to the mozilla public {LICENSE} version 1 1",
    ),
    (
        "epl-1.0",
        "eclipse",
        f"made available under the terms of the eclipse public {LICENSE} v ?1 0",
    ),
    (
        "epl-2.0",
        "eclipse",
        f"made available under the terms of the eclipse public {LICENSE} (?:v ?)?2 0",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "artistic-1.0-perl",
        "perl",
        "same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself",
    ),
    ("ruby", "ruby", "under the same (?:terms|license) as ruby(?: itself)?"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy",
    ),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "government",
        "work of the (?:u s|us|united states) government and is not subject to copyright",
    ),
    (
        "proprietary",
        "reproduced",
        f"no part of this{_gap_pattern(3)} may be reproduced",
    ),
    (
        "proprietary",
        "prohibited",
        f"unauthori[sz]ed (?:copying|reproduction|distribution){_gap_pattern(12)} prohibited",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "consent permission",
        f"not be (?:copied|reproduced){_gap_pattern(12)} written (?:consent|permission)",
    ),
    (
        "no-machine-learning",
        "mining",
        "(?:rights|reserved) (?:including those )?for text and data mining",
    ),
    (
        "no-machine-learning",
        "train training",
        "not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only",
    ),
    (
        "research-only",
        "research academic",
        "for (?:academic research|academic|research) (?:use|purposes) only",
    ),
)

_LINK_RULES = _rules(
    Evidence.LINK,
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource", f"{OSI_LINK} apache 2 0"),
    ("mit", "opensource", f"{OSI_LINK} mit(?: license)?"),
    ("mit", "org", "mit license org"),
    ("isc", "opensource", f"{OSI_LINK} isc"),
    ("bsd-2-clause", "opensource", f"{OSI_LINK} bsd (?:2 clause|license)"),
    ("bsd-3-clause", "opensource", f"{OSI_LINK} bsd 3 clause"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl-1.1", "sil openfontlicense", "(?:scripts sil org ofl|openfontlicense org)"),
    ("php-3.01", "php", "php net license 3 01"),
    ("lppl", "lppl", "latex project org lppl"),
    ("cc-by", "creativecommons", f"{CC_LINK} by"),
    ("cc-by-sa", "creativecommons", f"{CC_LINK} by sa"),
    ("cc-by-nd", "creativecommons", f"{CC_LINK} by nd"),
    ("cc-by-nc", "creativecommons", f"{CC_LINK} by nc"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_LINK} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{CC_LINK} by (?:nc nd|nd nc)"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
)

_VERSION_RULES = _rules(
    Evidence.VERSION,
    (
        "apache-1.0",
        "apache",
        f"apache (?:software )?{LICENSE} {_version_pattern('1 0')}",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{LICENSE} {_version_pattern('1 1')}",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{LICENSE} {_version_pattern('2(?: 0)?')}",
    ),
    ("apache-2.0", "apache", f"apache {_version_pattern('2(?: 0)?')} {LICENSE}d?"),
    ("gpl-1.0", "general", f"{GPL} {_version_pattern('1(?: 0)?')}"),
    ("gpl-2.0", "general", f"{GPL}(?: {BY_FSF})? {_version_pattern('2(?: 0)?')}"),
    ("gpl-3.0", "general", f"{GPL}(?: {BY_FSF})? {_version_pattern('3(?: 0)?')}"),
    ("gpl-2.0", "general", f"version 2 of the {GPL}"),
    ("gpl-3.0", "general", f"version 3 of the {GPL}"),
    (
        "gpl-2.0",
        "gpl gplv2 gpl2",
        f"(?:gnu )?(?:gplv?2|gpl {_version_pattern('2')})(?: 0)?",
    ),
    (
        "gpl-3.0",
        "gpl gplv3 gpl3",
        f"(?:gnu )?(?:gplv?3|gpl {_version_pattern('3')})(?: 0)?",
    ),
    (
        "gpl-2.0-or-later",
        "general gpl gplv2",
        f"(?:(?:gnu )?gplv2|{ANY_GPL} {_version_pattern('2(?: 0)?')}){OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "general gpl gplv3",
        f"(?:(?:gnu )?gplv3|{ANY_GPL} {_version_pattern('3(?: 0)?')}){OR_LATER}",
    ),
    ("lgpl-2.0", "general lgpl", f"(?:{LGPL}|lgpl) {_version_pattern('2(?: 0)?')}"),
    (
        "lgpl-2.1",
        "general lgpl lgplv2",
        f"(?:lgplv2 1|(?:{LGPL}|lgpl) {_version_pattern('2 1')})",
    ),
    (
        "lgpl-3.0",
        "general lgpl lgplv3",
        f"(?:lgplv3|(?:{LGPL}|lgpl) {_version_pattern('3(?: 0)?')})",
    ),
    (
        "lgpl-2.1-or-later",
        "general lgpl",
        f"(?:{LGPL}|lgpl) {_version_pattern('2 1')}{OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "general lgpl",
        f"(?:{LGPL}|lgpl) {_version_pattern('3(?: 0)?')}{OR_LATER}",
    ),
    (
        "agpl-3.0",
        "affero agpl agplv3",
        f"(?:agplv3|(?:{AGPL}|agpl) {_version_pattern('3(?: 0)?')})",
    ),
    (
        "agpl-3.0-or-later",
        "affero agpl",
        f"(?:{AGPL}|agpl) {_version_pattern('3(?: 0)?')}{OR_LATER}",
    ),
    ("gfdl-1.2", "documentation gfdl", f"(?:{GFDL}|gfdl) {_version_pattern('1 2')}"),
    ("gfdl-1.3", "documentation gfdl", f"(?:{GFDL}|gfdl) {_version_pattern('1 3')}"),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE}|mpl) {_version_pattern('1 1')}",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE}|mpl) {_version_pattern('2(?: 0)?')}",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {LICENSE}|epl) {_version_pattern('1 0')}",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {LICENSE}|epl) {_version_pattern('2 0')}",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {_version_pattern('1 1')}",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {_version_pattern('1 2')}",
    ),
    ("cddl-1.0", "cddl", f"cddl {_version_pattern('1 0')}"),
    ("cddl-1.1", "cddl", f"cddl {_version_pattern('1 1')}"),
    ("artistic-2.0", "artistic", f"artistic {LICENSE} {_version_pattern('2(?: 0)?')}"),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {LICENSE}|afl) {_version_pattern('3 0')}",
    ),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software {LICENSE}|osl) {_version_pattern('3 0')}",
    ),
    (
        "ecl-2.0",
        "educational",
        f"educational community {LICENSE} {_version_pattern('2 0')}",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{LICENSE} )?{_version_pattern('2 1')}"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: {LICENSE})?",
    ),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {LICENSE})?"),
    ("mit-0", "attribution", f"mit no attribution(?: {LICENSE})?"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by (?:nc sa|sa nc)"),
    ("cc-by-nc-nd", "cc", "cc by (?:nc nd|nd nc)"),
    ("cc-by", "commons", CC),
    ("cc-by-sa", "commons", f"{CC} {SA}"),
    ("cc-by-nd", "commons", f"{CC} {ND}"),
    ("cc-by-nc", "commons", f"{CC} {NC}"),
    ("cc-by-nc-sa", "commons", f"{CC} {NC} {SA}"),
    ("cc-by-nc-nd", "commons", f"{CC} {NC} {ND}"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        "(?:creative commons )?namensnennung keine bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nd",
        "modification",
        "(?:creative commons )?attribution pas de modification",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d(?: |’)utilisation commerciale",
    ),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento)"),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:creative commons )?(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:creative commons )?(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc0-1.0",
        "cc0 commons",
        "(?:cc0 1 0(?: universal)?|creative commons (?:zero|cc0))",
    ),
)

_NAME_RULES = _rules(
    Evidence.NAME,
    ("gpl", "general", GPL),
    ("gpl", "gnu", f"gnu (?:gpl|public {LICENSE})"),
    (
        "gpl",
        "gnu",
        "(?:licence publique générale|licencia pública general(?: de)?) gnu",
    ),
    ("lgpl", "lesser library", LGPL),
    ("agpl", "affero", f"(?:{AGPL}|affero gpl)"),
    ("gfdl", "documentation", GFDL),
    ("apache", "apache", f"apache (?:software {LICENSE}|licence|licensed|lizenz)"),
    ("mit", "licence licensed style", f"mit (?:licence|licensed|style {LICENSE})"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("x11", "x11", f"(?:mit )?x11 {LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("isc", "isc", f"isc {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {LICENSE}"),
    ("cpl-1.0", "common", f"common public {LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    ("cddl", "development", f"common development and distribution {LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    ("eupl", "european", f"european union public {LICENSE}"),
    ("cecill", "cecill", f"cecill(?: [bc])?(?: {LICENSE})?"),
    ("artistic", "artistic", f"(?:perl|clarified) artistic {LICENSE}"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("ncsa", "ncsa", f"(?:illinois )?ncsa open source {LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("oldap", "openldap", f"openldap public {LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {LICENSE})"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}"),
    ("odbl-1.0", "database", f"open database {LICENSE}"),
    ("odc-by-1.0", "commons", f"open data commons attribution {LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication and {LICENSE}"),
    ("cdla", "community", f"community data {LICENSE} agreement"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "art", f"(?:free art {LICENSE}|licence art libre)"),
    ("opl", "publication", f"open publication {LICENSE}"),
    ("sspl-1.0", "server", f"server side public {LICENSE}"),
    ("busl-1.1", "business", f"business source {LICENSE}"),
    ("elastic", "elastic", f"elastic {LICENSE}"),
    ("polyform", "polyform", f"polyform{_gap_pattern(2)} {LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("openrail", "openrail rail", f"open ?rail (?:m|{LICENSE})"),
    ("commons-clause", "clause", f"commons clause {LICENSE} condition"),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "proprietary",
        "proprietary",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|É|e)serv(?:é|É|e)s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

_MENTION_RULES = _rules(
    Evidence.MENTION,
    ("gpl", "gpl", f"gpl(?: {LICENSE}d?)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "gfdl fdl", "(?:gfdl|gnu fdl)"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("odbl-1.0", "odbl", "odbl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("cc0-1.0", "cc0", "cc0"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "in the public domain"),
    ("copyright-notice", "copyright", "copyright(?: c| ©)? (?:19|20)[0-9][0-9]"),
)

# Among matches of equal priority and length, the earlier rule wins.
RULES = (
    *_TAG_RULES,
    *_DENIAL_RULES,
    *_WORDING_RULES,
    *_LINK_RULES,
    *_VERSION_RULES,
    *CORE_RULES,
    *_NAME_RULES,
    *_MENTION_RULES,
)
