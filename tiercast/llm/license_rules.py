"""Signature rules for license detection.

Each pattern is a regular expression matched against the text's lowercased words joined by single spaces, so
``GPL-2.0+`` becomes ``gpl 2 0``. Patterns match whole words only. The rule's keyword is a prefilter: the pattern is
skipped if the keyword is absent, so every match must contain it.
"""

from enum import IntEnum
from typing import NamedTuple


class Evidence(IntEnum):
    """The type of evidence a rule matches. When detections overlap, the higher value takes precedence."""

    HINT = 1
    NAME = 2
    VARIANT = 3
    LINK = 4
    QUOTE = 5
    DENIAL = 6


class Rule(NamedTuple):
    """A license detection rule. A rule without a label only suppresses overlapping detections."""

    label: str | None
    evidence: Evidence
    keyword: str
    pattern: str


HINT, NAME, VARIANT, LINK, QUOTE, DENIAL = Evidence

_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v |v)?"
_GPL = f"(?:gnu )?general public {_LICENSE}"
_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
_CC = "creative commons"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_OSI = "opensource org licenses?"
_REDISTRIBUTION = "redistribution and use in source and binary forms"
_GAP = r"(?:\S+ ){0,12}?"

# Exact names of the most common licenses. Reports count these even when a more specific rule overlaps them.
PLAIN_NAMES = (
    Rule("gpl", NAME, "gnu", "gnu general public license"),
    Rule("apache", NAME, "apache", "apache license"),
    Rule("cc-by", NAME, "cc", "cc by"),
    Rule("mit", NAME, "license", "mit license"),
)

# Maps each label to its (evidence, keyword, pattern) rules. QUOTE patterns come from the public license texts.
_SIGNATURES = {
    # GNU
    "gpl": (
        (NAME, "general", _GPL),
        (NAME, "gpl", "(?:gnu )?gpl"),
        (NAME, "gnu", f"gnu public {_LICENSE}"),
        (NAME, "publique", "licence publique générale gnu"),
        (NAME, "licencia", "licencia pública general (?:de )?gnu"),
        (NAME, "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ),
    "gpl-1.0": (
        (VARIANT, "general", f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}1"),
        (VARIANT, "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}1"),
    ),
    "gpl-2.0": (
        (VARIANT, "general", f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}2"),
        (VARIANT, "general", f"version 2 of the {_GPL}"),
        (VARIANT, "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2"),
        (VARIANT, "gplv2", "gplv2"),
        (VARIANT, "gpl2", "gpl2"),
        (LINK, "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ),
    "gpl-2.0-or-later": (
        (VARIANT, "general", f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}2 (?:0 )?{_OR_LATER}"),
        (VARIANT, "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2 (?:0 )?{_OR_LATER}"),
        (VARIANT, "gplv2", f"gplv2 {_OR_LATER}"),
    ),
    "gpl-3.0": (
        (VARIANT, "general", f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}3"),
        (VARIANT, "general", f"version 3 of the {_GPL}"),
        (VARIANT, "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3"),
        (VARIANT, "gplv3", "gplv3"),
        (VARIANT, "gpl3", "gpl3"),
        (LINK, "gnu", "gnu org licenses gpl 3 0"),
        (
            QUOTE,
            "copyleft",
            "gnu general public license is a free copyleft license for software",
        ),
    ),
    "gpl-3.0-or-later": (
        (VARIANT, "general", f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}3 (?:0 )?{_OR_LATER}"),
        (VARIANT, "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3 (?:0 )?{_OR_LATER}"),
        (VARIANT, "gplv3", f"gplv3 {_OR_LATER}"),
    ),
    "lgpl": (
        (NAME, "lesser", f"(?:gnu )?lesser (?:gnu )?(?:general )?public {_LICENSE}"),
        (NAME, "library", f"(?:gnu )?library general public {_LICENSE}"),
        (NAME, "lgpl", "(?:gnu )?lgpl"),
        (NAME, "lesser", "(?:gnu )?lesser gpl"),
    ),
    "lgpl-2.0": (
        (
            VARIANT,
            "library",
            f"(?:gnu )?library general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}2(?: 0)?(?: {_OR_LATER})?",
        ),
        (VARIANT, "lgpl", f"lgpl {_VERSION_PREFIX}2 0"),
    ),
    "lgpl-2.1": (
        (
            VARIANT,
            "lesser",
            f"(?:gnu )?lesser general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}2(?: 1)?(?: {_OR_LATER})?",
        ),
        (VARIANT, "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
        (VARIANT, "lgplv2", "lgplv2(?: 1)?"),
        (LINK, "lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ),
    "lgpl-3.0": (
        (
            VARIANT,
            "lesser",
            f"(?:gnu )?lesser general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?(?: {_OR_LATER})?",
        ),
        (VARIANT, "lgpl", f"lgpl {_VERSION_PREFIX}3"),
        (VARIANT, "lgplv3", "lgplv3"),
        (LINK, "lgpl", "gnu org licenses lgpl 3 0"),
    ),
    "agpl": (
        (NAME, "affero", f"(?:gnu )?affero (?:general )?public {_LICENSE}"),
        (NAME, "affero", "(?:gnu )?affero gpl"),
        (NAME, "agpl", "(?:gnu )?agpl"),
    ),
    "agpl-3.0": (
        (
            VARIANT,
            "affero",
            f"(?:gnu )?affero general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?(?: {_OR_LATER})?",
        ),
        (VARIANT, "agpl", f"agpl {_VERSION_PREFIX}3"),
        (VARIANT, "agplv3", "agplv3"),
        (LINK, "agpl", "gnu org licenses agpl"),
        (
            QUOTE,
            "cooperation",
            "ensure cooperation with the community in the case of network server software",
        ),
    ),
    "gfdl": (
        (NAME, "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
        (NAME, "gfdl", "gfdl"),
        (NAME, "fdl", "gnu fdl"),
        (NAME, "lizenz", "gnu lizenz für freie dokumentation"),
        (LINK, "fdl", "gnu org (?:licenses|copyleft) fdl"),
        (
            QUOTE,
            "invariant",
            "with no invariant sections (?:with )?no front cover texts",
        ),
    ),
    "classpath-exception": (
        (NAME, "classpath", "classpath exception"),
        (
            QUOTE,
            "independent",
            "permission to link this library with independent modules to produce an executable",
        ),
    ),
    "gcc-exception": ((NAME, "gcc", "gcc runtime library exception"),),
    "llvm-exception": ((NAME, "llvm", "llvm exceptions?"),),
    # Permissive software licenses
    "apache": (
        (NAME, "apache", "apache licence"),
        (NAME, "apache", f"apache (?:software|public|open source) {_LICENSE}"),
        (NAME, "apache", "apache licensed"),
        (NAME, "apache", "(?:licence|licencia) apache"),
        (NAME, "lizenz", "apache lizenz"),
    ),
    "apache-1.1": (
        (VARIANT, "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
        (LINK, "apache", "apache org licenses license 1 1"),
    ),
    "apache-2.0": (
        (
            VARIANT,
            "apache",
            f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
        ),
        (VARIANT, "apache", f"apache {_VERSION_PREFIX}2 (?:0 )?licen[cs]ed?"),
        (
            VARIANT,
            "apache",
            f"(?:under|{_LICENSE}|identifier) (?:the )?apache {_VERSION_PREFIX}2(?: 0)?",
        ),
        (VARIANT, "asl", f"asl {_VERSION_PREFIX}2 0"),
        (LINK, "apache", "apache org licenses license 2 0"),
        (
            QUOTE,
            "asf",
            "licensed to the apache software foundation asf under one or more contributor license",
        ),
    ),
    "mit": (
        (NAME, "licence", "mit licence"),
        (NAME, "licensed", "mit licensed"),
        (NAME, "style", f"mit style {_LICENSE}"),
        (NAME, "expat", f"expat {_LICENSE}"),
        (
            NAME,
            "under",
            "(?:licensed|released|distributed|available) under (?:the terms of )?(?:the )?mit",
        ),
        (NAME, "licencia", "licencia mit"),
        (LINK, "spdx", "spdx license identifier mit"),
        (LINK, "opensource", f"{_OSI} mit"),
        (
            QUOTE,
            "hereby",
            "is hereby granted free of charge to any person obtaining a copy of this software",
        ),
        (
            QUOTE,
            "substantial",
            "shall be included in all copies or substantial portions of the software",
        ),
    ),
    "mit-0": (
        (VARIANT, "attribution", "mit no attribution"),
        (LINK, "spdx", "spdx license identifier mit 0"),
    ),
    "x11": (
        (NAME, "x11", f"x11 {_LICENSE}"),
        (
            QUOTE,
            "consortium",
            "the name of the x consortium shall not be used in advertising",
        ),
    ),
    "bsd": (
        (NAME, "bsd", "bsd (?:style |like |type )?licen[cs]ed?"),
        (NAME, "bsd", "(?:licence|licencia) bsd"),
        (NAME, "berkeley", f"berkeley software distribution {_LICENSE}"),
        (
            QUOTE,
            "redistribution",
            f"{_REDISTRIBUTION} with or without modification are permitted",
        ),
    ),
    "0bsd": (
        (VARIANT, "0bsd", "0bsd"),
        (VARIANT, "bsd", "(?:bsd zero clause|zero clause bsd)"),
    ),
    "bsd-2-clause": (
        (VARIANT, "bsd", "bsd (?:2|two) clause"),
        (VARIANT, "bsd", "(?:2|two) clause bsd"),
        (VARIANT, "simplified", f"simplified bsd {_LICENSE}"),
        (VARIANT, "freebsd", f"freebsd {_LICENSE}"),
    ),
    "bsd-3-clause": (
        (VARIANT, "bsd", "bsd (?:3|three) clause"),
        (VARIANT, "bsd", "(?:3|three) clause bsd"),
        (VARIANT, "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
        (
            QUOTE,
            "endorse",
            f"neither the name of {_GAP}nor the names of (?:its )?contributors may be used to endorse",
        ),
    ),
    "bsd-4-clause": (
        (VARIANT, "bsd", "bsd (?:4|four) clause"),
        (VARIANT, "bsd", f"(?:original|old) bsd {_LICENSE}"),
        (
            QUOTE,
            "advertising",
            "all advertising materials mentioning features or use of this software must display",
        ),
    ),
    "bsd-3-clause-clear": (
        (VARIANT, "bsd", f"(?:clear bsd {_LICENSE}|bsd 3 clause clear)"),
        (
            QUOTE,
            "patent",
            "no express or implied licenses to any party s patent rights are granted by this license",
        ),
    ),
    "isc": (
        (NAME, "isc", "isc licen[cs]ed?"),
        (LINK, "isc", f"(?:{_OSI}|spdx license identifier) isc"),
        (
            QUOTE,
            "fee",
            "distribute this software for any purpose with or without fee is hereby granted provided",
        ),
    ),
    "zlib": (
        (NAME, "zlib", f"zlib (?:libpng )?{_LICENSE}"),
        (LINK, "zlib", f"(?:{_OSI}|spdx license identifier) zlib"),
        (
            QUOTE,
            "misrepresented",
            "the origin of this software must not be misrepresented",
        ),
        (QUOTE, "plainly", "altered source versions must be plainly marked as such"),
    ),
    "bsl-1.0": (
        (NAME, "boost", f"boost software {_LICENSE}"),
        (VARIANT, "bsl", "bsl 1 0"),
        (LINK, "boost", "boost org license 1 0"),
        (
            QUOTE,
            "hereby",
            "permission is hereby granted free of charge to any person or organization obtaining",
        ),
    ),
    "python": (
        (NAME, "python", f"python software foundation {_LICENSE}"),
        (NAME, "psf", f"psf {_LICENSE}"),
    ),
    "php": (
        (NAME, "php", f"php {_LICENSE}"),
        (LINK, "php", "php net license"),
    ),
    "ruby": ((NAME, "ruby", f"(?:ruby s {_LICENSE}|same terms as ruby)"),),
    "artistic": (
        (NAME, "artistic", f"(?:perl|the|clarified) artistic {_LICENSE}"),
        (NAME, "perl", "under the same terms as (?:the )?perl"),
    ),
    "artistic-2.0": (
        (VARIANT, "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
        (LINK, "perlfoundation", "perlfoundation org artistic license 2 0"),
    ),
    "postgresql": ((NAME, "postgresql", f"postgresql {_LICENSE}"),),
    "openssl": (
        (NAME, "openssl", f"openssl {_LICENSE}"),
        (QUOTE, "openssl", "includes software developed by the openssl project"),
    ),
    "openldap": ((NAME, "openldap", f"openldap public {_LICENSE}"),),
    "ncsa": ((NAME, "ncsa", f"ncsa (?:open source )?{_LICENSE}"),),
    "afl": (
        (NAME, "academic", f"academic free {_LICENSE}"),
        (VARIANT, "afl", f"afl {_VERSION_PREFIX}[123] [012]"),
    ),
    "ecl": ((NAME, "educational", f"educational community {_LICENSE}"),),
    "upl": (
        (NAME, "permissive", f"universal permissive {_LICENSE}"),
        (VARIANT, "upl", "upl 1 0"),
    ),
    "zpl": ((NAME, "zope", f"zope public {_LICENSE}"),),
    "w3c": (
        (
            NAME,
            "w3c",
            f"w3c (?:software|document) (?:notice and |and document )?{_LICENSE}",
        ),
    ),
    "unicode": ((NAME, "unicode", f"unicode (?:inc )?{_LICENSE}"),),
    "blueoak": ((NAME, "oak", f"blue oak model {_LICENSE}"),),
    "mulan": ((NAME, "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),),
    "ms-pl": (
        (NAME, "microsoft", f"microsoft public {_LICENSE}"),
        (LINK, "opensource", f"{_OSI} ms pl"),
    ),
    "wtfpl": (
        (NAME, "wtfpl", "wtfpl"),
        (NAME, "want", rf"do what the \S+ you want to public {_LICENSE}"),
    ),
    "beerware": (
        (NAME, "beerware", "beerware"),
        (QUOTE, "beer", "you think this stuff is worth it you can buy me a beer"),
    ),
    # Other copyleft licenses
    "mpl": (
        (NAME, "mozilla", f"mozilla public {_LICENSE}"),
        (NAME, "mpl", "(?:mpl licen[cs]ed?|mozilla org mpl)"),
    ),
    "mpl-1.1": (
        (VARIANT, "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
        (VARIANT, "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ),
    "mpl-2.0": (
        (VARIANT, "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
        (VARIANT, "mpl", f"mpl {_VERSION_PREFIX}2(?: 0)?"),
        (QUOTE, "mpl", "if a copy of the mpl was not distributed with this file"),
    ),
    "epl": ((NAME, "eclipse", f"eclipse public {_LICENSE}"),),
    "epl-1.0": (
        (VARIANT, "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
        (VARIANT, "epl", f"epl {_VERSION_PREFIX}1 0"),
        (LINK, "epl", "eclipse org legal epl v10"),
    ),
    "epl-2.0": (
        (VARIANT, "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
        (VARIANT, "epl", f"epl {_VERSION_PREFIX}2 0"),
        (LINK, "epl", "eclipse org legal epl (?:2 0|v20)"),
    ),
    "edl": ((NAME, "eclipse", f"eclipse distribution {_LICENSE}"),),
    "cddl": (
        (NAME, "development", f"common development and distribution {_LICENSE}"),
        (NAME, "cddl", "cddl"),
    ),
    "cpl": ((NAME, "common", f"common public {_LICENSE}"),),
    "cpal": ((NAME, "attribution", f"common public attribution {_LICENSE}"),),
    "ipl": ((NAME, "ibm", f"ibm public {_LICENSE}"),),
    "npl": ((NAME, "netscape", f"netscape public {_LICENSE}"),),
    "apsl": ((NAME, "apple", f"apple public source {_LICENSE}"),),
    "ms-rl": ((NAME, "reciprocal", f"microsoft reciprocal {_LICENSE}"),),
    "osl": (
        (NAME, "software", f"open software {_LICENSE}"),
        (VARIANT, "osl", f"osl {_VERSION_PREFIX}[123] [01]"),
    ),
    "eupl": (
        (NAME, "european", f"european union public {_LICENSE}"),
        (NAME, "eupl", "eupl"),
        (NAME, "publique", "licence publique de l union européenne"),
    ),
    "cecill": (
        (NAME, "cecill", "cecill(?: [bc])?"),
        (QUOTE, "cecill", "governed by the cecill (?:[bc] )?license under french law"),
    ),
    "lppl": (
        (NAME, "latex", f"latex project public {_LICENSE}"),
        (NAME, "lppl", "lppl"),
    ),
    "sleepycat": ((NAME, "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),),
    # Source-available and use-restricted licenses
    "sspl": (
        (NAME, "server", f"server side public {_LICENSE}"),
        (NAME, "sspl", "sspl"),
    ),
    "busl": (
        (NAME, "business", f"business source {_LICENSE}"),
        (VARIANT, "busl", "busl 1 1"),
    ),
    "elastic": (
        (NAME, "elastic", f"elastic {_LICENSE}"),
        (VARIANT, "elv2", "elv2"),
    ),
    "commons-clause": ((NAME, "commons", "commons clause"),),
    "polyform": (
        (
            NAME,
            "polyform",
            "polyform (?:noncommercial|strict|shield|perimeter|small business|free trial)",
        ),
    ),
    "hippocratic": ((NAME, "hippocratic", f"hippocratic {_LICENSE}"),),
    "json": ((QUOTE, "evil", "the software shall be used for good not evil"),),
    "openrail": (
        (NAME, "openrail", "openrail(?: m)?"),
        (NAME, "responsible", f"responsible ai {_LICENSE}"),
    ),
    # Creative Commons
    "cc": (
        (HINT, "commons", _CC),
        (HINT, "reserved", "some rights reserved"),
    ),
    "cc-by": (
        (NAME, "attribution", f"{_CC} attribution"),
        (NAME, "namensnennung", f"{_CC} (?:lizenz )?namensnennung"),
        (NAME, "commons", f"{_CC} (?:reconocimiento|atribución|paternité)"),
        (VARIANT, "cc", "cc by [1-4] [05]"),
        (
            VARIANT,
            "attribution",
            "attribution [1-4] [05] (?:international|unported|generic)",
        ),
        (LINK, "creativecommons", "creativecommons org licenses by"),
    ),
    "cc-by-sa": (
        (VARIANT, "cc", "cc by sa"),
        (VARIANT, "attribution", f"(?:{_CC} )?attribution {_SA}"),
        (
            VARIANT,
            "namensnennung",
            "namensnennung weitergabe unter gleichen bedingungen",
        ),
        (VARIANT, "partage", "attribution partage dans les mêmes conditions"),
        (VARIANT, "compartirigual", "(?:reconocimiento|atribución) compartirigual"),
        (LINK, "creativecommons", "creativecommons org licenses by sa"),
    ),
    "cc-by-nd": (
        (VARIANT, "cc", "cc by nd"),
        (VARIANT, "attribution", f"(?:{_CC} )?attribution {_ND}"),
        (VARIANT, "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
        (LINK, "creativecommons", "creativecommons org licenses by nd"),
    ),
    "cc-by-nc": (
        (VARIANT, "cc", "cc by nc"),
        (VARIANT, "attribution", f"(?:{_CC} )?attribution {_NC}"),
        (VARIANT, "namensnennung", "namensnennung nicht ?kommerziell"),
        (VARIANT, "commerciale", "attribution pas d utilisation commerciale"),
        (VARIANT, "nocomercial", "(?:reconocimiento|atribución) nocomercial"),
        (LINK, "creativecommons", "creativecommons org licenses by nc"),
    ),
    "cc-by-nc-sa": (
        (VARIANT, "cc", "cc by nc sa"),
        (VARIANT, "attribution", f"(?:{_CC} )?attribution {_NC} {_SA}"),
        (
            VARIANT,
            "namensnennung",
            "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
        ),
        (LINK, "creativecommons", "creativecommons org licenses by nc sa"),
    ),
    "cc-by-nc-nd": (
        (VARIANT, "cc", "cc by nc nd"),
        (VARIANT, "attribution", f"(?:{_CC} )?attribution {_NC} {_ND}"),
        (
            VARIANT,
            "namensnennung",
            "namensnennung nicht ?kommerziell keine bearbeitung(?:en)?",
        ),
        (LINK, "creativecommons", "creativecommons org licenses by nc nd"),
    ),
    # Public domain dedications, and licenses for data, fonts and government works
    "cc0": (
        (NAME, "cc0", "cc0"),
        (NAME, "zero", f"(?:{_CC}|cc) zero"),
        (LINK, "publicdomain", "creativecommons org publicdomain zero"),
        (QUOTE, "waived", "waived all copyright and related or neighbou?ring rights"),
    ),
    "unlicense": (
        (NAME, "unlicense", "(?:the|identifier) unlicense"),
        (LINK, "unlicense", "unlicense org"),
        (
            QUOTE,
            "unencumbered",
            "free and unencumbered software released into the public domain",
        ),
    ),
    "public-domain": (
        (HINT, "domain", "in the public domain"),
        (HINT, "gemeinfrei", "gemeinfrei"),
        (HINT, "domaine", "dans le domaine public"),
        (HINT, "dominio", "(?:de|en el) dominio público"),
        (
            NAME,
            "domain",
            "(?:dedicated|released|placed|donated) (?:in|into|to) the public domain",
        ),
        (LINK, "publicdomain", "creativecommons org publicdomain mark"),
        (QUOTE, "disclaims", "the author disclaims copyright to this source code"),
    ),
    "odbl": (
        (NAME, "database", f"open database {_LICENSE}"),
        (NAME, "odbl", "odbl"),
    ),
    "odc-by": (
        (NAME, "commons", f"open data commons attribution {_LICENSE}"),
        (NAME, "odc", "odc by"),
    ),
    "pddl": ((NAME, "dedication", f"public domain dedication and {_LICENSE}"),),
    "cdla": (
        (NAME, "community", f"community data {_LICENSE} agreement"),
        (VARIANT, "cdla", "cdla (?:permissive|sharing)"),
    ),
    "ogl": (
        (NAME, "government", f"open government {_LICENSE}"),
        (
            LINK,
            "nationalarchives",
            "nationalarchives gov uk doc open government licence",
        ),
    ),
    "etalab": ((NAME, "ouverte", "licence ouverte"),),
    "dl-de": ((NAME, "datenlizenz", "datenlizenz deutschland"),),
    "ofl": (
        (NAME, "font", f"(?:sil )?open font {_LICENSE}"),
        (VARIANT, "ofl", f"ofl {_VERSION_PREFIX}1 1"),
        (LINK, "ofl", "scripts sil org ofl"),
    ),
    "free-art": (
        (NAME, "art", f"free art {_LICENSE}"),
        (NAME, "libre", "licence art libre"),
    ),
    # Reserved rights
    "all-rights-reserved": (
        (NAME, "reserved", "all rights (?:are )?reserved"),
        (NAME, "vorbehalten", "alle rechte vorbehalten"),
        (NAME, "droits", "tous droits réservés"),
        (
            NAME,
            "reservados",
            "(?:todos los derechos reservados|reservados todos los derechos)",
        ),
        (NAME, "reservados", "todos os direitos reservados"),
        (NAME, "riservati", "tutti i diritti (?:sono )?riservati"),
        (NAME, "voorbehouden", "alle rechten voorbehouden"),
    ),
    "proprietary": (
        (
            NAME,
            "proprietary",
            "(?:proprietary and confidential|confidential and proprietary)",
        ),
        (NAME, "agreement", f"end user {_LICENSE} agreement"),
        (NAME, "sold", "is licensed not sold"),
        (
            NAME,
            "prohibited",
            f"unauthori[sz]ed (?:copying|reproduction|distribution|use) {_GAP}prohibited",
        ),
        (NAME, "reproduced", rf"no part of this {_GAP}may be reproduced"),
        (
            NAME,
            "rewritten",
            "may not be published broadcast rewritten or redistributed",
        ),
        (
            HINT,
            "written",
            "without (?:the )?(?:prior|express) written (?:permission|consent)",
        ),
    ),
    "non-commercial": (
        (HINT, "only", f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only"),
        (
            HINT,
            "research",
            "for (?:academic |educational and )?research (?:use|purposes) only",
        ),
        (
            HINT,
            "commercial",
            "commercial use is (?:strictly )?(?:prohibited|forbidden|not permitted|not allowed)",
        ),
    ),
    "no-mining": (
        (
            NAME,
            "mining",
            f"text and data mining {_GAP}(?:reserved|prohibited|not permitted)",
        ),
        (
            NAME,
            "used",
            "may not be used (?:to train|for training) (?:ai|artificial intelligence|machine learning)",
        ),
    ),
    "copyright": (
        (HINT, "copyright", "copyright (?:c |© )?(?:19|20)[0-9]{2}"),
        (HINT, "protected", "protected by (?:international )?copyright"),
        (HINT, "urheberrechtlich", "urheberrechtlich geschützt"),
    ),
    # Suppress false positives: phrases that mention a license without granting it
    None: (
        (
            DENIAL,
            "not",
            rf"not (?:licensed|released|distributed|available) under (?:\S+ ){{1,6}}?{_LICENSE}",
        ),
        (
            DENIAL,
            "not",
            "not (?:licensed |released )?(?:under|covered by) the (?:gnu )?[al]?gpl",
        ),
        (DENIAL, "not", "not (?:yet )?in the public domain"),
        (
            DENIAL,
            "compatible",
            "(?:[al]?gpl compatible|compatible with the (?:gnu )?[al]?gpl)",
        ),
        (
            DENIAL,
            "incompatible",
            "(?:[al]?gpl incompatible|incompatible with the (?:gnu )?[al]?gpl)",
        ),
        (DENIAL, "cc", "cc by (?:e ?mail|mistake|default)"),
    ),
}

RULES = PLAIN_NAMES + tuple(
    Rule(label, *signature)
    for label, signatures in _SIGNATURES.items()
    for signature in signatures
)
