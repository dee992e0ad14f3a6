"""Signature rules for the licence scanner, in order of precedence.

Each pattern is a regular expression applied to the text's lower-cased words joined by single
spaces, and matches whole words only. For example, "Apache-2.0" becomes ``apache 2 0`` and a URL
becomes ``gnu org licenses``. A rule's keyword must appear in every match of its pattern.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple


class Evidence(IntEnum):
    """The type of licence statement a rule matches. Higher values take priority."""

    HINT = 1
    NAME = 2
    VERSION = 3
    NOTICE = 4
    TERMS = 5
    TAG = 6


class Rule(NamedTuple):
    """A licence signature. Detections from a pinned rule are never suppressed by overlaps."""

    label: str
    keyword: str
    pattern: str
    evidence: Evidence
    pinned: bool = False


LICENSE = "licen[sc]e"
VERSION = "(?:version |ver |v ?)?"
LICENSED_UNDER = (
    "(?:licen[sc]ed|released|distributed|published|available|provided|offered) under"
    " (?:the terms of )?(?:the |an? )?"
)
OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
GPL = f"general public {LICENSE}"
FSF = "as published by the free software foundation (?:either )?version"
SPDX = "spdx license identifier"
CC = "creative commons attribution"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"
CC_VERSION = "(?: [1-4] [05])?"
YEAR = "(?:19|20)[0-9]{2}"

# SPDX identifiers and licence URLs.
TAGS = [
    ("mit", "spdx", f"{SPDX} mit"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("apache-1.1", "spdx", f"{SPDX} apache 1 1"),
    ("apache-2.0", "spdx", f"{SPDX} apache 2 0"),
    ("gpl-2.0", "spdx", f"{SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{SPDX} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{SPDX} gpl 3 0 or later"),
    ("lgpl-2.1", "spdx", f"{SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{SPDX} lgpl 3 0(?: only| or later)?"),
    ("agpl-3.0", "spdx", f"{SPDX} agpl 3 0(?: only| or later)?"),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause"),
    ("0bsd", "spdx", f"{SPDX} 0bsd"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("mpl-2.0", "spdx", f"{SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{SPDX} epl 2 0"),
    ("bsl-1.0", "spdx", f"{SPDX} bsl 1 0"),
    ("zlib", "spdx", f"{SPDX} zlib"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("cc0", "spdx", f"{SPDX} cc0 1 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl", "lgpl", "gnu org licenses (?:old licenses )?lgpl"),
    ("agpl-3.0", "agpl", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mpl", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "epl", "eclipse org legal epl v10"),
    ("epl-2.0", "epl", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl", "ofl", "scripts sil org ofl"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("cc-by", "creativecommons", f"creativecommons org licenses by{CC_VERSION}"),
    ("cc-by-sa", "creativecommons", f"creativecommons org licenses by sa{CC_VERSION}"),
    ("cc-by-nd", "creativecommons", f"creativecommons org licenses by nd{CC_VERSION}"),
    ("cc-by-nc", "creativecommons", f"creativecommons org licenses by nc{CC_VERSION}"),
    (
        "cc-by-nc-sa",
        "creativecommons",
        f"creativecommons org licenses by nc sa{CC_VERSION}",
    ),
    (
        "cc-by-nc-nd",
        "creativecommons",
        f"creativecommons org licenses by nc nd{CC_VERSION}",
    ),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
]

# Phrases from the body of a licence.
TERMS = [
    (
        "mit",
        "obtaining",
        "hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        "portions",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "with or without fee is hereby granted the software is provided",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived",
    ),
    (
        "bsd-4-clause",
        "mentioning",
        "all advertising materials mentioning features or use of this",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "obtaining",
        "any person or organization obtaining a copy of the software and",
    ),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("gpl-2.0", "gnu", f"gnu {GPL} {FSF} 2"),
    ("gpl-2.0-or-later", "gnu", f"gnu {GPL} {FSF} 2 (?:of the license )?{OR_LATER}"),
    ("gpl-3.0", "gnu", f"gnu {GPL} {FSF} 3"),
    ("gpl-3.0-or-later", "gnu", f"gnu {GPL} {FSF} 3 (?:of the license )?{OR_LATER}"),
    ("lgpl-2.1", "lesser", f"gnu lesser {GPL} {FSF} 2 1"),
    ("lgpl-3.0", "lesser", f"gnu lesser {GPL} {FSF} 3"),
    ("agpl-3.0", "affero", f"gnu affero {GPL} {FSF} 3"),
    ("gpl", "gnu", f"you should have received a copy of the gnu {GPL}"),
    (
        "agpl-3.0",
        "remotely",
        "all users interacting with it remotely through a computer network",
    ),
    ("gfdl", "invariant", "with (?:no|the) invariant sections"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2.0",
        "incompatible",
        "this source code form is incompatible with secondary licenses",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("artistic", "perl", "under the same terms as (?:the )?perl(?: 5)? itself"),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    ("proprietary", "reproduced", "no part of this (?:[^ ]+ ){1,3}may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this (?:file|software|work)",
    ),
]

# Notices that grant or restrict use of a work.
NOTICES = [
    ("mit", "mit", f"{LICENSED_UNDER}mit(?: {LICENSE})?"),
    ("apache", "apache", f"{LICENSED_UNDER}apache(?: software)?(?: {LICENSE})?"),
    (
        "apache-2.0",
        "apache",
        f"{LICENSED_UNDER}apache (?:software )?(?:{LICENSE} )?{VERSION}2(?: 0)?",
    ),
    ("gpl", "gnu", f"{LICENSED_UNDER}gnu (?:{GPL}|gpl)"),
    ("gpl-2.0", "gnu", f"{LICENSED_UNDER}gnu (?:{GPL}|gpl) {VERSION}2(?: 0)?"),
    (
        "gpl-2.0-or-later",
        "gnu",
        f"{LICENSED_UNDER}gnu (?:{GPL}|gpl) {VERSION}2(?: 0)? {OR_LATER}",
    ),
    ("gpl-3.0", "gnu", f"{LICENSED_UNDER}gnu (?:{GPL}|gpl) {VERSION}3(?: 0)?"),
    (
        "gpl-3.0-or-later",
        "gnu",
        f"{LICENSED_UNDER}gnu (?:{GPL}|gpl) {VERSION}3(?: 0)? {OR_LATER}",
    ),
    ("isc", "isc", f"{LICENSED_UNDER}isc(?: {LICENSE})?"),
    ("zlib", "zlib", f"{LICENSED_UNDER}zlib(?: libpng)?(?: {LICENSE})?"),
    ("unlicense", "unlicense", f"{LICENSED_UNDER}unlicense"),
    ("bsd", "bsd", f"governed by a bsd style {LICENSE}"),
    ("mit", "mit", f"governed by an? mit style {LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|text|image|code) is in the public domain",
    ),
    (
        "us-government",
        "government",
        "is a work of the (?:u s|us|united states) government",
    ),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        "(?:reproduction|redistribution) is (?:strictly )?prohibited",
    ),
    (
        "non-commercial",
        "commercial",
        "for (?:personal (?:and )?)?non commercial (?:use|purposes)",
    ),
    (
        "non-commercial",
        "commercial",
        "not (?:for|be used for) commercial (?:use|purposes)",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-ai-training",
        "train",
        "not be used to train (?:any )?(?:ai|artificial|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "including (?:those |rights )?for text and data mining",
    ),
]

# Licence names with a version or variant.
VERSIONS = [
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {VERSION}2(?: 0)? {LICENSE}d?"),
    ("gpl-1.0", "gnu", f"gnu {GPL} {VERSION}1(?: 0)?"),
    ("gpl-2.0", "gnu", f"gnu {GPL} {VERSION}2(?: 0)?"),
    ("gpl-3.0", "gnu", f"gnu {GPL} {VERSION}3(?: 0)?"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu {GPL}"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu {GPL}"),
    ("gpl-2.0", "gpl", f"gpl {VERSION}2(?: 0)?"),
    ("gpl-3.0", "gpl", f"gpl {VERSION}3(?: 0)?"),
    ("gpl-2.0-or-later", "gpl", f"gpl {VERSION}2(?: 0)? {OR_LATER}"),
    ("gpl-3.0-or-later", "gpl", f"gpl {VERSION}3(?: 0)? {OR_LATER}"),
    ("gpl-2.0", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-3.0", "gplv3", "(?:gnu )?gplv3"),
    ("gpl-2.0-or-later", "gplv2", f"(?:gnu )?gplv2 {OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"(?:gnu )?gplv3 {OR_LATER}"),
    ("lgpl-2.0", "gnu", f"gnu library {GPL} {VERSION}2(?: 0)?"),
    ("lgpl-2.1", "lesser", f"lesser {GPL} {VERSION}2 1"),
    ("lgpl-3.0", "lesser", f"lesser {GPL} {VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lgpl", f"lgpl {VERSION}2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "(?:gnu )?lgplv3"),
    ("agpl-3.0", "affero", f"affero {GPL} {VERSION}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"agpl {VERSION}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "(?:gnu )?agplv3"),
    ("gfdl-1.2", "gnu", f"gnu free documentation {LICENSE} {VERSION}1 2"),
    ("gfdl-1.3", "gnu", f"gnu free documentation {LICENSE} {VERSION}1 3"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE} {VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {LICENSE} {VERSION}2(?: 0)?"),
    ("mpl-1.1", "mpl", f"mpl {VERSION}1 1"),
    ("mpl-2.0", "mpl", f"mpl {VERSION}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {LICENSE} {VERSION}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public {LICENSE} {VERSION}2(?: 0)?"),
    ("eupl-1.1", "eupl", f"eupl {VERSION}1 1"),
    ("eupl-1.2", "eupl", f"eupl {VERSION}1 2"),
    ("cddl-1.0", "cddl", f"cddl {VERSION}1 0"),
    ("cddl-1.1", "cddl", f"cddl {VERSION}1 1"),
    ("artistic-2.0", "artistic", f"artistic {LICENSE} {VERSION}2 0"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause|(?:4|four) clause bsd"),
    ("bsd-2-clause", "bsd", f"simplified bsd(?: {LICENSE})?"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    ("mit-0", "attribution", "mit no attribution"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cc-by", "commons", f"{CC}{CC_VERSION}"),
    ("cc-by-sa", "commons", f"{CC} {SA}{CC_VERSION}"),
    ("cc-by-nd", "commons", f"{CC} {ND}{CC_VERSION}"),
    ("cc-by-nc", "commons", f"{CC} {NC}{CC_VERSION}"),
    ("cc-by-nc-sa", "commons", f"{CC} {NC} {SA}{CC_VERSION}"),
    ("cc-by-nc-nd", "commons", f"{CC} {NC} {ND}{CC_VERSION}"),
    ("cc-by", "cc", f"cc by{CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{CC_VERSION}"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{CC_VERSION}"),
    ("cc0", "cc0", "cc0 1 0(?: universal)?(?: public domain dedication)?"),
    ("cc0", "commons", "creative commons (?:zero|cc0)"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    ("cc-by-nc", "namensnennung", "creative commons namensnennung nicht ?kommerziell"),
    (
        "cc-by-sa",
        "namensnennung",
        "creative commons namensnennung weitergabe unter gleichen",
    ),
    ("cc-by-nc", "commons", f"{CC} pas d[ ’]utilisation commerciale"),
    ("cc-by-sa", "commons", f"{CC} partage dans les mêmes conditions"),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento)"),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|community data license agreement) permissive",
    ),
    ("cdla-sharing", "sharing", "(?:cdla|community data license agreement) sharing"),
    ("polyform-noncommercial", "polyform", f"polyform {NC}"),
]

# These three names are always reported, regardless of overlapping detections.
PINNED_NAMES = [
    ("mit", "license", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "license", "general public license"),
]

# Licence names without a version.
NAMES = [
    ("mit", "licence", "mit licence"),
    ("mit", "licensed", "mit licensed"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("apache", "apache", f"apache (?:software {LICENSE}|licence)"),
    ("gpl", "licence", "general public licence"),
    ("gpl", "publique", "licence publique générale gnu"),
    ("gpl", "licencia", "licencia pública general (?:de )?gnu"),
    ("lgpl", "lesser", f"lesser (?:{GPL}|gpl)"),
    ("lgpl", "gnu", f"gnu library {GPL}"),
    ("agpl", "affero", f"affero (?:{GPL}|gpl)"),
    ("gfdl", "gnu", f"gnu free documentation {LICENSE}"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {LICENSE}"),
    ("cpl", "license", "common public license"),
    ("cpal", "attribution", f"common public attribution {LICENSE}"),
    ("ipl", "ibm", f"ibm public {LICENSE}"),
    ("cddl", "license", "common development and distribution license"),
    ("eupl", "european", f"european union public {LICENSE}"),
    ("cecill", "cecill", f"cecill (?:free software )?{LICENSE}|licence cecill"),
    ("artistic", "artistic", f"(?:perl|clarified) artistic {LICENSE}"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("osl", "license", "open software license"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("psf", "python", f"python software foundation {LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("openldap", "openldap", f"openldap public {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}"),
    ("upl", "permissive", f"universal permissive {LICENSE}"),
    ("mulan-psl", "mulan", f"mulan (?:permissive software {LICENSE}|psl)"),
    ("blueoak", "oak", f"blue oak model {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("beerware", "beer", f"beer ware {LICENSE}"),
    ("sspl", "license", "server side public license"),
    ("busl", "license", "business source license"),
    ("elastic", "elastic", f"elastic {LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?"),
    ("odbl", "database", f"open database {LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {LICENSE}"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{LICENSE}"),
    ("ogl", "licence", "open government licence"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("opl", "publication", f"open publication {LICENSE}"),
    ("fal", "license", "free art license"),
    ("fal", "licence", "licence art libre"),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
]

# Abbreviations and ambiguous phrases that may not refer to the document's own licence.
HINTS = [
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("eupl", "eupl", "eupl"),
    ("cddl", "cddl", "cddl"),
    ("odbl", "odbl", "odbl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0", "cc0", "cc0"),
    ("unlicense", "unlicense", "the unlicense"),
    ("creative-commons", "commons", f"creative commons {LICENSE}"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "copyright", "no known copyright(?: restrictions)?"),
    ("copyright", "copyright", f"copyright (?:c |© ?)?{YEAR}"),
    ("copyright", "©", f"© {YEAR}"),
]

RULES = (
    *(Rule(*rule, Evidence.TAG) for rule in TAGS),
    *(Rule(*rule, Evidence.TERMS) for rule in TERMS),
    *(Rule(*rule, Evidence.NOTICE) for rule in NOTICES),
    *(Rule(*rule, Evidence.VERSION) for rule in VERSIONS),
    *(Rule(*rule, Evidence.NAME, pinned=True) for rule in PINNED_NAMES),
    *(Rule(*rule, Evidence.NAME) for rule in NAMES),
    *(Rule(*rule, Evidence.HINT) for rule in HINTS),
)
