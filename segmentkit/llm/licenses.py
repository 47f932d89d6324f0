"""Finding license notices in texts with ordered signature rules.

Texts are compared word by word: a word is a run of letters and digits, A-Z in
lower case. Only texts that hold one of a few keywords are looked at closely,
and there only the rules whose own keyword occurs. A rule with a higher
priority suppresses what it contains: a notice "licensed under the MIT
License" is one detection, not also a mention of the MIT license. Everything is
column expressions; no row leaves its partition.
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that are reported wherever their words stand one after another.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# License label, a word that all of its names hold, and a pattern of its names in lower-case words.
NAMES = [
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "zero", "zero clause bsd license"),
    ("afl-3.0", "academic", "academic free license(?: version)? (?:v ?)?3 0"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license(?: version)?(?: v?3(?: 0)?)?"),
    ("apache-1.1", "apache", "apache (?:software )?license(?: version)? 1 1"),
    ("apache-2.0", "apache", "apache (?:software )?license(?: version)?(?: v?2(?: 0)?)?"),
    ("artistic-1.0", "artistic", "artistic license(?: version)? 1 0"),
    ("artistic-2.0", "artistic", "artistic license(?: version)?(?: 2 0)?"),
    ("bsd", "bsd", "bsd(?: style)? license"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd) license"),
    ("bsd-2-clause", "freebsd", "freebsd license"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) license"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd) license"),
    ("bsl-1.0", "boost", "boost software license(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business", "business source license(?: version)?(?: 1 1)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc", "cc by(?: \\d 0)?"),
    ("cc-by-nc", "cc", "cc by nc(?: \\d(?: 0)?)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: \\d(?: 0)?)?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: \\d(?: 0)?)?"),
    ("cc-by-nd", "cc", "cc by nd(?: \\d(?: 0)?)?"),
    ("cc-by-sa", "cc", "cc by sa(?: \\d(?: 0)?)?"),
    ("cc-by", "creative", "creative commons attribution(?: \\d 0)?(?: international| unported| generic)?(?: license)?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?: \\d 0)?(?: international| unported)?(?: license)?"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(?:ative|ative works|s)?(?: \\d 0)?(?: international| unported)?(?: license)?"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike(?: \\d 0)?(?: international| unported)?(?: license)?"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative|ative works|s)?(?: \\d 0)?(?: international| unported)?(?: license)?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike(?: \\d 0)?(?: international| unported)?(?: license)?"),
    ("cddl-1.0", "common", "common development and distribution license(?: version)?(?: 1 0)?"),
    ("cddl-1.1", "common", "common development and distribution license(?: version)? 1 1"),
    ("cecill-2.1", "cecill", "cecill(?: free software)? license(?: agreement)?(?: v?2 1)?"),
    ("cpl-1.0", "common", "common public license(?: version)?(?: 1 0)?"),
    ("ecl-2.0", "educational", "educational community license(?: version)?(?: 2 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version)?(?: v?1 0)?"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version)? v?2(?: 0)?"),
    ("eupl-1.2", "union", "european union public licen[cs]e(?: version)?(?: 1 2)?"),
    ("gfdl-1.3", "documentation", "(?:gnu )?free documentation license(?: version)?(?: 1 \\d)?"),
    ("gpl", "general", "(?:gnu )?general public license"),
    ("gpl-2.0", "general", "(?:gnu )?general public license(?: version)? v?2(?: 0)?"),
    ("gpl-3.0", "general", "(?:gnu )?general public license(?: version)? v?3(?: 0)?"),
    ("isc", "isc", "isc license"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license"),
    ("lgpl", "library", "(?:gnu )?library general public license"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license(?: version)? v?2 1"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public license(?: version)? v?3(?: 0)?"),
    ("lppl-1.3c", "latex", "latex project public license(?: version)?(?: 1 3c?)?"),
    ("mit", "mit", "mit license"),
    ("mit", "expat", "expat license"),
    ("mit-0", "mit", "mit no attribution(?: license)?"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version)? 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version)?(?: v?2(?: 0)?)?"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("ncsa", "illinois", "university of illinois(?: ncsa)? open source license"),
    ("odbl-1.0", "database", "open database license(?: v?1 0)?"),
    ("odc-by-1.0", "data", "open data commons attribution license(?: v?1 0)?"),
    ("ofl-1.1", "font", "(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("openssl", "openssl", "openssl license"),
    ("osl-3.0", "open", "open software license(?: version)?(?: v?3 0)?"),
    ("php-3.01", "php", "php license(?: version)?(?: 3 01)?"),
    ("postgresql", "postgresql", "postgresql license"),
    ("psf-2.0", "python", "python(?: software foundation)? license(?: version)?(?: 2)?"),
    ("public-domain", "domain", "public domain"),
    ("qpl-1.0", "q", "q public license(?: version)?(?: 1 0)?"),
    ("ruby", "ruby", "ruby license"),
    ("sspl-1.0", "server", "server side public license(?: version)?(?: v?1)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("upl-1.0", "universal", "universal permissive license(?: v?1 0)?"),
    ("vim", "vim", "vim license"),
    ("w3c", "w3c", "w3c(?: software)?(?: notice and)? license"),
    ("wtfpl", "what", "do what the fuck you want to public license"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("zpl-2.1", "zope", "zope public license(?: version)?(?: 2 1)?"),
]
# SPDX identifiers and other short forms, by license label.
SHORT_FORMS = {
    "0bsd": "0BSD", "afl-3.0": "AFL-3.0, AFLv3", "agpl-3.0": "AGPL-3.0, AGPL-3.0-only, AGPL-3.0-or-later, AGPLv3, AGPL v3, AGPL",
    "apache-1.1": "Apache-1.1", "apache-2.0": "Apache-2.0, Apache 2, Apache v2, ASL 2.0, Apache", "artistic-1.0": "Artistic-1.0, Artistic-1.0-Perl",
    "artistic-2.0": "Artistic-2.0", "bsd": "BSD", "bsd-2-clause": "BSD-2-Clause, BSD-2-Clause-Patent, 2-clause BSD, simplified BSD",
    "bsd-3-clause": "BSD-3-Clause, BSD-3-Clause-Clear, 3-clause BSD, new BSD, modified BSD", "bsd-4-clause": "BSD-4-Clause, 4-clause BSD",
    "bsl-1.0": "BSL-1.0", "busl-1.1": "BUSL-1.1", "cc0-1.0": "CC0-1.0, CC0",
    "cc-by": "CC-BY-1.0, CC-BY-2.0, CC-BY-2.5, CC-BY-3.0, CC-BY-4.0", "cc-by-nc": "CC-BY-NC-2.0, CC-BY-NC-2.5, CC-BY-NC-3.0, CC-BY-NC-4.0",
    "cc-by-nc-nd": "CC-BY-NC-ND-2.0, CC-BY-NC-ND-2.5, CC-BY-NC-ND-3.0, CC-BY-NC-ND-4.0",
    "cc-by-nc-sa": "CC-BY-NC-SA-2.0, CC-BY-NC-SA-2.5, CC-BY-NC-SA-3.0, CC-BY-NC-SA-4.0",
    "cc-by-nd": "CC-BY-ND-2.0, CC-BY-ND-2.5, CC-BY-ND-3.0, CC-BY-ND-4.0", "cc-by-sa": "CC-BY-SA-2.0, CC-BY-SA-2.5, CC-BY-SA-3.0, CC-BY-SA-4.0",
    "cddl-1.0": "CDDL-1.0, CDDL", "cddl-1.1": "CDDL-1.1", "cecill-2.1": "CECILL-2.1, CeCILL", "cpl-1.0": "CPL-1.0", "ecl-2.0": "ECL-2.0",
    "epl-1.0": "EPL-1.0", "epl-2.0": "EPL-2.0, EPLv2", "eupl-1.2": "EUPL-1.2, EUPL",
    "gfdl-1.3": "GFDL-1.3, GFDL-1.3-only, GFDL-1.3-or-later, GFDL", "gpl": "GPL, GNU GPL",
    "gpl-2.0": "GPL-2.0, GPL-2.0-only, GPL-2.0-or-later, GPLv2, GPL v2, GPL 2, GPL version 2",
    "gpl-3.0": "GPL-3.0, GPL-3.0-only, GPL-3.0-or-later, GPLv3, GPL v3, GPL 3, GPL version 3", "isc": "ISC", "lgpl": "LGPL, GNU LGPL",
    "lgpl-2.1": "LGPL-2.1, LGPL-2.1-only, LGPL-2.1-or-later, LGPLv2.1, LGPL v2.1", "lgpl-3.0": "LGPL-3.0, LGPL-3.0-only, LGPL-3.0-or-later, LGPLv3, LGPL v3",
    "lppl-1.3c": "LPPL-1.3c, LPPL", "mit": "MIT, MIT/X11, Expat", "mit-0": "MIT-0", "mpl-1.1": "MPL-1.1", "mpl-2.0": "MPL-2.0, MPLv2, MPL 2, MPL",
    "ms-pl": "MS-PL", "ms-rl": "MS-RL", "ncsa": "NCSA", "odbl-1.0": "ODbL-1.0, ODbL", "odc-by-1.0": "ODC-By-1.0", "ofl-1.1": "OFL-1.1, SIL OFL",
    "openssl": "OpenSSL", "osl-3.0": "OSL-3.0", "php-3.01": "PHP-3.01", "postgresql": "PostgreSQL", "psf-2.0": "PSF-2.0, Python-2.0",
    "qpl-1.0": "QPL-1.0", "ruby": "Ruby", "sspl-1.0": "SSPL-1.0, SSPL", "unlicense": "Unlicense", "upl-1.0": "UPL-1.0", "vim": "Vim", "w3c": "W3C",
    "wtfpl": "WTFPL", "zlib": "Zlib", "zpl-2.1": "ZPL-2.1",
}
# Wordings that are no license's name: label, keyword, pattern.
WORDINGS = [
    ("agpl-3.0", "affero", "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("apache-2.0", "contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "binary", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("bsl-1.0", "obtaining", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("cc0-1.0", "waived", "has waived all copyright and related or neighboring rights"),
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)\\d\\d"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gfdl-1.3", "documentation", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gpl", "copies", "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed"),
    ("lgpl", "lesser", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("isc", "hereby", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "substantial", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("ofl-1.1", "font", "this font software is licensed under the sil open font license version 1 1"),
    ("proprietary", "permission", "(?:may not be|no part of this \\w+ may be) (?:reproduced|copied|distributed)[a-z ]{0,80}? without (?:the )?(?:prior )?(?:written )?permission"),
    ("reserved", "reserved", "all rights reserved"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
]
# How a name is used, strongest first: each makes a rule of every name.
USES = [
    (3, r"(?:licen[cs]ed|released|distributed|available|published|provided) (?:to you )?(?:under|with|by) (?:the )?(?:terms of )?(?:the )?(?:{})"),
    (1, r"(?:{})"),
]
# How a short form is used: in an SPDX tag, alone or later in its expression, and beside the word license or after "under".
TAGGED = r"spdx license identifier {0}|(?<= spdx license identifier [a-z0-9 ]{{1,80}} (?:or|and) ){0}"
SHORTLY = r"under (?:the )?(?:terms of (?:the )?)?{0}(?: licen[cs]e)?|{0} licen[cs]ed?|licen[cs]e(?: is)? {0}"
# Short forms that also name programs, which much else runs under.
PROGRAMS = frozenset("apache openssl php postgresql python ruby vim w3c zlib".split())

LETTERS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _short_starts() -> list[str]:
    """How short forms start, as patterns: the first word, or all of them if that is an ordinary one."""
    forms = [re.findall("[a-z0-9]+", f.lower()) for forms in SHORT_FORMS.values() for f in forms.split(", ")]
    return sorted({f"{GAPS}+".join(w if w[0] in ("2", "3", "4", "new", "modified", "simplified") else w[:1]) for w in forms})


KEYWORDS = (rf"(?i)licen[cs]|copyright|reserved|cc0|0bsd|cc{GAPS}+by|public{GAPS}+domain|creative{GAPS}+commons|"
            rf"permission|redistribut|unencumbered|mit{GAPS}+no|attribution|misrepresented|advertising{GAPS}+materials|"
            rf"(?:released|distributed|available|published|provided){GAPS}+under|mozilla{GAPS}+public|"
            rf"under{GAPS}+(?:the{GAPS}+)?(?:terms{GAPS}+of{GAPS}+(?:the{GAPS}+)?)?(?:{'|'.join(_short_starts())})")


def signature_rules() -> list[tuple[str, str, int, str]]:
    """All rules as (label, keyword, priority, pattern), in order of priority."""
    rules = [(label, keyword, 4, pattern) for label, keyword, pattern in WORDINGS]
    rules += [(label, keyword, priority, use.format(names)) for priority, use in USES for label, keyword, names in NAMES]
    for label, forms in SHORT_FORMS.items():
        for form in forms.split(", "):
            words = re.findall("[a-z0-9]+", form.lower())
            use = SHORTLY if words[0] not in PROGRAMS else SHORTLY.replace("under", "(?:licen[cs]ed|released|distributed|published) under", 1)
            rules += [(label, "spdx", 2, TAGGED.format(" ".join(words))), (label, words[0], 1, use.format(" ".join(words)))]
    return sorted(rules, key=lambda r: -r[2])


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _detections(words: Column) -> Column:
    """Places (start, end, priority, label) where rules fit ``words`` (space-separated, a space at both ends)."""
    by_keyword = groupby(sorted(signature_rules(), key=lambda r: r[1]), key=lambda r: r[1])
    rules = F.array(*(F.struct(F.lit(f" {keyword} ").alias("keyword"), F.array(*(
        F.struct(F.lit(a).alias("label"), F.lit(p).alias("priority"), F.lit(f"(?<= )(?:{r})(?= )").alias("pattern")) for a, _, p, r in group)).alias("rules"))
        for keyword, group in by_keyword))

    def places(rule: Column) -> Column:
        found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
        between = F.split(words, rule["pattern"], -1)
        none = F.array().cast("array<struct<start:int,end:int,priority:int,label:string>>")

        def add(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["gap"])
            end = start + F.length(pair["match"])
            place = F.struct(start.alias("start"), end.alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label"))
            return F.struct(end.alias("at"), F.concat(state["places"], F.array(place)).alias("places"))

        pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("places")), add, lambda s: s["places"])

    near = F.flatten(F.transform(F.filter(rules, lambda r: F.contains(words, r["keyword"])), lambda r: r["rules"]))
    return F.flatten(F.transform(near, places))


def _unsuppressed(places: Column) -> Column:
    """Places that lie in no place of a higher priority, nor in a longer one of the same."""
    def hidden(p: Column) -> Column:
        return F.exists(places, lambda o: (o["start"] <= p["start"]) & (o["end"] >= p["end"]) & (
            (o["priority"] > p["priority"]) | (o["priority"] == p["priority"]) & (o["end"] - o["start"] > p["end"] - p["start"])))

    return F.filter(places, lambda p: ~hidden(p))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text).

    n_words; n_base, first_word and last_word: how often a base phrase occurs,
    and the smallest and largest word number where one starts; base_labels and
    labels: what was found, sorted and comma-joined; score: the share of the
    text's words that detections cover. Null and empty texts have no words, no
    labels and score 0. Other columns are ignored; repeated rows are scanned
    each; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.array_join(F.regexp_extract_all(text, F.lit(f"{LETTERS}+"), F.lit(0)), " "), upper, upper.lower())
    found = documents.select(
        "doc_id", F.regexp_count(text, F.lit(f"{LETTERS}+")).cast("long").alias("n_words"),
        F.when(text.rlike(KEYWORDS), F.concat(F.lit(" "), lowered, F.lit(" "))).alias("words"))
    phrase = f"(?<= )(?:{'|'.join(BASE)})(?= )"
    found = found.withColumns({
        "base": F.when(F.col("words").isNotNull(), F.regexp_extract_all("words", F.lit(phrase), F.lit(0))),
        "places": F.when(F.col("words").isNotNull(), _detections(F.col("words")))})
    found = found.withColumn("places", _unsuppressed(F.col("places")))
    gaps = F.split("words", phrase, -1)
    any_base = F.size("base") > 0
    base_labels = F.transform("base", lambda b: F.element_at(F.create_map(*(F.lit(x) for pair in BASE.items() for x in pair)), b))
    none = F.array().cast("array<string>")
    base_labels = F.coalesce(base_labels, none)
    labels = F.concat(base_labels, F.coalesce(F.transform("places", lambda p: p["label"]), none))
    covered = F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + _spaces(F.substring(F.col("words"), p["start"] + 1, p["end"] - p["start"])) + 1)
    last = F.col("n_words") - (_spaces(F.element_at(gaps, -1)) - 1) - (_spaces(F.element_at("base", -1)) + 1)
    return found.select(
        "doc_id", "n_words", F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.when(any_base, _spaces(F.element_at(gaps, 1)) - 1).alias("first_word"), F.when(any_base, last).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.coalesce(F.least(F.lit(1.0), covered / F.col("n_words")), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_root: str) -> DataFrame:
    """License notices found in every document."""
    return scan_licenses(spark.read.parquet(f"{tables_root}/documents.parquet"))
