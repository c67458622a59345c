"""Signature rules for detecting licences and other terms of use.

A pattern is a regular expression over lower-case words with punctuation removed. A space matches
a word separator, ``_`` matches any single word, and the pattern must match whole words.
A rule is applied only to texts that contain one of its keywords.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A licence detection rule. When two matches overlap, the higher priority wins.

    A rule without a label produces no detections and only suppresses overlapping matches. Matches
    of a base rule are reported even when they are suppressed.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float
    is_base: bool = False


LICENSE = "licen[cs]e"
GRANT_PHRASE = "(?:licen[cs]ed|released|distributed|published|available|provided) under"
GRANT_PREFIX = f"{GRANT_PHRASE}(?: the terms of)?(?: the| an?)?"
OR_LATER = (
    "(?: of the licen[cs]e)? or(?: at your option)?(?: any)? (?:later|newer|higher)"
)
FSF_ATTRIBUTION = "(?: as published by the free software foundation)?(?: either)?"

GPL = f"(?:(?:gnu )?general public {LICENSE}(?: gpl)?|(?:gnu )?gpl){FSF_ATTRIBUTION}"
LGPL = f"(?:(?:gnu )?(?:lesser|library) general public {LICENSE}|(?:gnu )?lgpl){FSF_ATTRIBUTION}"
AGPL = f"(?:(?:gnu )?affero (?:general public {LICENSE}|gpl)|(?:gnu )?agpl){FSF_ATTRIBUTION}"
GFDL = f"(?:(?:gnu )?free documentation {LICENSE}|gfdl|gnu fdl)"
CC_BY = "(?:cc by|creative commons (?:attribution|by))"
NC = "(?:nc|non ?commercial)"
ND = "(?:nd|no ?deriv(?:s|atives|ative works))"
SA = "(?:sa|share ?alike)"

# Separator between a licence name and its version. May be empty, as in "GPL3".
VERSION_PREFIX = "(?: version | v | ?v?)"


def _version_pattern(number: str) -> str:
    """Build a pattern for a version suffix: ``version 2.0``, ``v2``, ``-2.0`` or just ``2``."""
    digits = number.removesuffix(".0").replace(".", " ")
    return VERSION_PREFIX + digits + ("(?: 0)?" if number.endswith(".0") else "")


V1, V2, V3, V4 = (_version_pattern(f"{major}.0") for major in range(1, 5))
V1_1, V1_2, V1_3, V2_1, V2_5 = map(
    _version_pattern, ("1.1", "1.2", "1.3", "2.1", "2.5")
)

# Each entry below is a (label, keywords, pattern) tuple.

# The four broad licence families, each matched by its simplest phrase.
FAMILY_PATTERNS = [
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
]

# Negated licence statements and false positives that resemble licence names.
NEGATION_PATTERNS = [
    (
        None,
        "gpl general",
        f"(?:not|no longer|never) {GRANT_PREFIX} {GPL}(?:{V2}|{V3})?",
    ),
    (
        None,
        "general lgpl",
        f"(?:not|no longer|never) {GRANT_PREFIX} {LGPL}(?:{V2_1}|{V3})?",
    ),
    (None, "agpl affero", f"(?:not|no longer|never) {GRANT_PREFIX} {AGPL}(?:{V3})?"),
    (None, "under", f"(?:not|no longer|never) {GRANT_PREFIX} mit(?: {LICENSE})?"),
    (
        None,
        "apache",
        f"(?:not|no longer|never) {GRANT_PREFIX} apache(?: {LICENSE})?(?:{V2})?",
    ),
    (None, "bsd", f"(?:not|no longer|never) {GRANT_PREFIX} bsd(?: {LICENSE})?"),
    (
        None,
        "creative",
        f"(?:not|no longer|never) {GRANT_PREFIX} creative commons(?: {LICENSE})?",
    ),
    (None, "domain", "(?:not|no longer|never)(?: yet)? in the public domain"),
    (None, "gpl general", f"(?:in)?compatible with the {GPL}(?:{V2}|{V3})?"),
    (None, "gpl", "gpl (?:in)?compatib(?:le|ility)"),
    (None, "cc", "cc by (?:e ?mail|default|mistake|accident)"),
]

# Phrases from the full licence text.
LICENSE_TEXT_PATTERNS = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "included in all copies or substantial portions of the software",
    ),
    ("x11", "consortium", "name of the x consortium shall not be used in advertising"),
    (
        "isc",
        "hereby",
        "with or without fee is hereby granted provided that the above copyright",
    ),
    (
        "0bsd",
        "hereby",
        "with or without fee is hereby granted the software is provided as is",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of(?: _){1,20} be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of",
    ),
    (
        "apache-2.0",
        "compliance",
        f"may not use this file except in compliance with the {LICENSE}",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "gpl-3.0",
        "copyleft",
        f"is a free copyleft {LICENSE} for software and other kinds of works",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "cooperation with the community in the case of network server",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "eclipse",
        "accompanying program is provided under the terms of this eclipse",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "ofl-1.1",
        "font",
        "this font software is licensed under the sil open font license",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    ("fsfap", "royalty", "modification are permitted in any medium without royalty"),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("artistic-1.0", "perl", "under the same terms as perl(?: 5)? itself"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php-3.01", "php", "this product includes php software freely available from"),
    ("python-2.0", "psf", "psf hereby grants licensee a nonexclusive royalty free"),
    ("unicode", "unicode", "obtaining a copy of the unicode data files"),
    (
        "hpnd",
        "supporting",
        "notice and this permission notice appear in supporting documentation",
    ),
    ("ms-pl", "governs", f"this {LICENSE} governs use of the accompanying software"),
    (
        "ogl-uk",
        "sector",
        "contains public sector information licensed under the open government",
    ),
]

# Licence URLs.
URL_PATTERNS = [
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("agpl", "gnu", "gnu org licenses agpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:v20|2 0)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl", "ofl", "scripts sil org ofl"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
]

# Licence names that identify a specific version or variant.
VERSION_PATTERNS = [
    ("gpl-1.0", "general gpl", f"{GPL}{V1}"),
    ("gpl-2.0", "general gpl", f"{GPL}{V2}"),
    ("gpl-2.0", "general gpl", f"version 2 of the {GPL}"),
    ("gpl-2.0-or-later", "general gpl", f"{GPL}{V2}{OR_LATER}"),
    ("gpl-3.0", "general gpl", f"{GPL}{V3}"),
    ("gpl-3.0", "general gpl", f"version 3 of the {GPL}"),
    ("gpl-3.0-or-later", "general gpl", f"{GPL}{V3}{OR_LATER}"),
    (
        "gpl-2.0-with-classpath",
        "classpath",
        f"{GPL}{V2}(?: only)? with(?: the)? classpath",
    ),
    ("lgpl-2.0", "general lgpl", f"{LGPL}{V2}"),
    ("lgpl-2.1", "general lgpl", f"{LGPL}{V2_1}"),
    ("lgpl-2.1-or-later", "general lgpl", f"{LGPL}{V2_1}{OR_LATER}"),
    ("lgpl-3.0", "general lgpl", f"{LGPL}{V3}"),
    ("lgpl-3.0-or-later", "general lgpl", f"{LGPL}{V3}{OR_LATER}"),
    ("agpl-1.0", "affero agpl", f"{AGPL}{V1}"),
    ("agpl-3.0", "affero agpl", f"{AGPL}{V3}"),
    ("agpl-3.0-or-later", "affero agpl", f"{AGPL}{V3}{OR_LATER}"),
    ("gfdl-1.1", "documentation gfdl fdl", f"{GFDL}{V1_1}"),
    ("gfdl-1.2", "documentation gfdl fdl", f"{GFDL}{V1_2}"),
    ("gfdl-1.3", "documentation gfdl fdl", f"{GFDL}{V1_3}"),
    ("apache-1.0", "apache", f"apache (?:software )?{LICENSE}{V1}|apache 1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE}{V1_1}|apache 1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{LICENSE}{V2}"),
    ("apache-2.0", "apache", f"apache{V2} {LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{GRANT_PREFIX}|{LICENSE}(?: identifier)?) apache{V2}",
    ),
    ("mit-0", "attribution", "mit no attribution"),
    ("mit-0", "license licence", f"mit 0 {LICENSE}|{LICENSE}(?: identifier)? mit 0"),
    ("0bsd", "0bsd bsd", "0bsd|zero clause bsd|bsd zero clause"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE}"),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd"),
    ("mpl-1.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl){V1}"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl){V1_1}"),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl){V2}"),
    ("epl-1.0", "eclipse epl", f"eclipse public {LICENSE}{V1}|epl 1 0"),
    ("epl-2.0", "eclipse epl", f"eclipse public {LICENSE}{V2}|epl 2 0"),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:development and distribution {LICENSE}|cddl){V1}",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:development and distribution {LICENSE}|cddl){V1_1}",
    ),
    ("cpl-1.0", "common cpl", f"common public {LICENSE}{V1}|cpl 1 0"),
    ("eupl-1.1", "european eupl", f"(?:european union public {LICENSE}|eupl){V1_1}"),
    ("eupl-1.2", "european eupl", f"(?:european union public {LICENSE}|eupl){V1_2}"),
    ("artistic-1.0", "artistic", f"artistic {LICENSE}{V1}|artistic 1 0"),
    ("artistic-2.0", "artistic", f"artistic {LICENSE}{V2}|artistic 2 0"),
    ("afl-2.1", "academic afl", f"academic free {LICENSE}{V2_1}|afl 2 1"),
    ("afl-3.0", "academic afl", f"academic free {LICENSE}{V3}|afl 3 0"),
    ("osl-2.1", "software osl", f"open software {LICENSE}{V2_1}|osl 2 1"),
    ("osl-3.0", "software osl", f"open software {LICENSE}{V3}|osl 3 0"),
    ("ecl-2.0", "educational ecl", f"educational community {LICENSE}{V2}|ecl 2 0"),
    ("bsl-1.0", "boost bsl", f"boost software {LICENSE}(?:{V1})?|bsl 1 0"),
    ("busl-1.1", "business busl", f"business source {LICENSE}(?:{V1_1})?|busl 1 1"),
    ("sspl-1.0", "server sspl", f"(?:server side public {LICENSE}|sspl)(?:{V1})?"),
    ("elastic-2.0", "elastic elv2", f"elastic {LICENSE}{V2}|elv2"),
    ("upl-1.0", "permissive upl", f"universal permissive {LICENSE}(?:{V1})?|upl 1 0"),
    ("ofl-1.1", "font ofl", f"(?:(?:sil )?open font {LICENSE}|ofl){V1_1}"),
    ("lppl-1.3", "latex lppl", f"(?:latex project public {LICENSE}|lppl){V1_3}[abc]?"),
    ("php-3.01", "php", f"php {LICENSE}{_version_pattern('3.01')}"),
    (
        "python-2.0",
        "python psf",
        f"(?:python software foundation|psf) {LICENSE}(?:{V2})?",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope public {LICENSE}|zpl){V2_1}"),
    ("apsl-2.0", "apple apsl", f"(?:apple public source {LICENSE}|apsl){V2}"),
    ("cecill-2.1", "cecill", f"cecill(?: {LICENSE})?{V2_1}"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"mulan(?: permissive software {LICENSE}| ?psl){V2}",
    ),
    ("blueoak-1.0.0", "oak blueoak", f"blue oak model {LICENSE}|blueoak 1 0 0"),
    ("cc-by-2.0", "cc creative", f"{CC_BY}{V2}"),
    ("cc-by-2.5", "cc creative", f"{CC_BY}{V2_5}"),
    ("cc-by-3.0", "cc creative", f"{CC_BY}{V3}"),
    ("cc-by-4.0", "cc creative", f"{CC_BY}{V4}"),
    ("cc-by-sa-2.0", "cc creative", f"{CC_BY} {SA}{V2}"),
    ("cc-by-sa-2.5", "cc creative", f"{CC_BY} {SA}{V2_5}"),
    ("cc-by-sa-3.0", "cc creative", f"{CC_BY} {SA}{V3}"),
    ("cc-by-sa-4.0", "cc creative", f"{CC_BY} {SA}{V4}"),
    ("cc-by-nd-3.0", "cc creative", f"{CC_BY} {ND}{V3}"),
    ("cc-by-nd-4.0", "cc creative", f"{CC_BY} {ND}{V4}"),
    ("cc-by-nc-3.0", "cc creative", f"{CC_BY} {NC}{V3}"),
    ("cc-by-nc-4.0", "cc creative", f"{CC_BY} {NC}{V4}"),
    ("cc-by-nc-sa-3.0", "cc creative", f"{CC_BY} {NC} {SA}{V3}"),
    ("cc-by-nc-sa-4.0", "cc creative", f"{CC_BY} {NC} {SA}{V4}"),
    ("cc-by-nc-nd-3.0", "cc creative", f"{CC_BY} {NC} {ND}{V3}"),
    ("cc-by-nc-nd-4.0", "cc creative", f"{CC_BY} {NC} {ND}{V4}"),
    ("cc0-1.0", "cc0 zero", f"(?:cc0|cc zero|creative commons zero)(?:{V1})?"),
    ("odbl-1.0", "database odbl", f"(?:open database {LICENSE}|odbl)(?:{V1})?"),
    ("odc-by-1.0", "commons odc", "open data commons attribution|odc by"),
    ("pddl-1.0", "dedication pddl", f"public domain dedication and {LICENSE}|pddl 1 0"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {LICENSE} agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", f"(?:community data {LICENSE} agreement|cdla) sharing"),
    ("ogl-uk-2.0", "government ogl", f"(?:open government {LICENSE}|ogl(?: uk)?){V2}"),
    ("ogl-uk-3.0", "government ogl", f"(?:open government {LICENSE}|ogl(?: uk)?){V3}"),
    ("etalab-2.0", "ouverte etalab", f"(?:licence ouverte|etalab){V2}"),
    ("dl-de-by-2.0", "datenlizenz", f"datenlizenz deutschland namensnennung(?:{V2})?"),
]

# Licence names without a version.
NAME_PATTERNS = [
    (
        "gpl",
        "general gpl",
        f"(?:gnu )?general public {LICENSE}|gnu gpl|gpl {LICENSE}d?",
    ),
    ("gpl", "gpl", f"{GRANT_PREFIX} gpl"),
    ("gpl", "générale", "licence publique générale gnu"),
    ("gpl", "pública", "licencia pública general (?:de )?gnu"),
    ("lgpl", "general lgpl", LGPL),
    ("agpl", "affero agpl", AGPL),
    ("gfdl", "documentation gfdl fdl", GFDL),
    ("apache", "apache", f"apache (?:software )?{LICENSE}d?"),
    ("apache", "apache", "apache lizenz|licen(?:ce|cia) apache"),
    ("mit", "under", f"{GRANT_PREFIX} mit(?: {LICENSE})?"),
    ("mit", "license licence licensed licenced", f"mit {LICENSE}d?"),
    ("mit", "spdx", "spdx license identifier mit"),
    ("mit", "expat", f"expat {LICENSE}"),
    (
        "mit",
        "lizenz licence licencia",
        "der mit lizenz|(?:sous licence|bajo (?:la )?licencia) mit",
    ),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}d?|{LICENSE}(?: identifier)? isc"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("edl-1.0", "eclipse", f"eclipse distribution {LICENSE}"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {LICENSE}|cddl",
    ),
    ("eupl", "european eupl", f"european union public {LICENSE}|eupl"),
    ("artistic", "artistic", f"(?:{GRANT_PREFIX}|perl) artistic {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}|{LICENSE}(?: identifier)? zlib"),
    ("libpng", "libpng", f"libpng {LICENSE}"),
    ("curl", "curl", f"curl {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document )?|document )(?:notice and )?{LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware ware", f"beer ?ware {LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}"),
    ("lppl", "latex lppl", f"latex project public {LICENSE}|lppl"),
    ("cecill", "cecill", f"cecill {LICENSE}|licence cecill"),
    ("free-art", "art", f"free art {LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {LICENSE}"),
    ("ogl-uk", "government", f"open government {LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("commons-clause", "clause", "commons clause"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("openrail", "openrail rail", "(?:creativeml |bigscience )?open ?rail m"),
    ("creative-commons", "creative", f"creative commons (?:{LICENSE}d?|lizenz)"),
    ("creative-commons", "creative", "licen(?:ce|cia) creative commons"),
    (
        "cc-by",
        "creative",
        "creative commons (?:attribution|namensnennung|atribución|paternité)",
    ),
    ("cc-by-sa", "cc creative", f"{CC_BY} {SA}"),
    (
        "cc-by-sa",
        "weitergabe",
        "(?:creative commons )?namensnennung weitergabe unter gleichen",
    ),
    ("cc-by-nd", "cc creative", f"{CC_BY} {ND}"),
    ("cc-by-nc", "cc creative", f"{CC_BY} {NC}"),
    ("cc-by-nc-sa", "cc creative", f"{CC_BY} {NC} {SA}"),
    ("cc-by-nc-nd", "cc creative", f"{CC_BY} {NC} {ND}"),
]

# Statements that reserve or waive rights without naming a licence.
STATEMENT_PATTERNS = [
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    ("no-redistribution", "reproduced", "no part of this(?: _){1,3} may be reproduced"),
    ("no-redistribution", "redistributed", "may not be(?: _){0,6} redistributed"),
    (
        "no-redistribution",
        "prohibited",
        "unauthori[sz]ed (?:copying|use)(?: _){0,10} prohibited",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        "for non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not (?:be used )?for commercial (?:use|purposes)",
    ),
    (
        "research-only",
        "research academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
    (
        "no-ai-training",
        "train training",
        "not be used (?:to train|for training)(?: _){0,3} models",
    ),
    (
        "no-ai-training",
        "mining",
        "rights (?:for|of|to) text and data mining(?: _){0,8} reserved",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", "this(?: _){1,2} is in the public domain"),
    ("public-domain", "domain", "public domain mark"),
    ("public-domain", "restrictions", "no known copyright restrictions"),
]


def _keyword_variants(keywords: str, pattern: str) -> tuple[str, ...]:
    """Return the keywords plus variants suffixed with the pattern's major versions."""
    major_versions = sorted(
        set(re.findall(re.escape(VERSION_PREFIX) + r"(\d)", pattern))
    )
    suffixes = ["", *major_versions, *(f"v{major}" for major in major_versions)]
    return tuple(
        keyword + suffix for keyword in keywords.split() for suffix in suffixes
    )


def _build_rules(
    entries: list[tuple], priority: int, confidence: float, **flags: bool
) -> list[Rule]:
    return [
        Rule(
            label,
            _keyword_variants(keywords, pattern),
            pattern,
            priority,
            confidence,
            **flags,
        )
        for label, keywords, pattern in entries
    ]


RULES = (
    *_build_rules(NEGATION_PATTERNS, 70, 0.0),
    *_build_rules(LICENSE_TEXT_PATTERNS, 60, 0.99),
    *_build_rules(VERSION_PATTERNS, 50, 0.95),
    *_build_rules(URL_PATTERNS, 40, 0.9),
    *_build_rules(NAME_PATTERNS, 30, 0.8),
    *_build_rules(STATEMENT_PATTERNS, 20, 0.7),
    *_build_rules(FAMILY_PATTERNS, 10, 0.5, is_base=True),
)
