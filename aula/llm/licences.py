"""Licences under which documents place themselves, recognised sentence by sentence.

A text is cut into normalised sentences. Each is mapped to the identifiers of known licence
sentences, or of the licences that a notice names ("released under ..."), and the sequence of
identifiers is matched with ordered rules. Case, white space, line breaks and the copyright
holder's name make no difference.

Only DataFrame operations, and no shuffle: everything happens within a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licence texts, normalised, by identifier. ``.+?`` stands for a name.
SENTENCES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd_advert": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd_names": "(?:neither the names? of .+? nor the names of (?:its|their|other|the) contributors|the names? of .+?) may (?:not )?be used to endorse or promote products derived from this software without specific prior written permission",
    "apache_terms": "you may not use this file except in compliance with the license",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "public_domain": "this is free and unencumbered software released into the public domain",
}

#: Licences by the sentences that must follow each other, in the order they are tried. What
#: one rule matches is used up, so a longer text comes before one that it contains.
RULES = [
    ("BSD-4-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_advert", "bsd_names"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("MIT", ["mit_grant", "mit_notice"]),
    ("ISC", ["isc_grant"]),
    ("Apache-2.0", ["Apache-2.0", "apache_terms"]),
    ("Zlib", ["zlib_grant"]),
    ("BSL-1.0", ["boost_grant"]),
    ("Unlicense", ["public_domain"]),
]


def _gnu(name: str, short: str, versions: dict[str, str]) -> list[tuple[str, str]]:
    """Patterns of one GNU licence, with and without the choice of a later version."""
    named = rf"\b(?:{name} general public licen[sc]e|{short})(?: (?!gnu\\b|or\\b|and\\b)[a-z]+)* ?v?"
    later = r"(?: of the licen[sc]e)?(?: or| at your option| any| \(at your option\))* (?:later|newer)\b"
    return [
        (f"{short.upper()}-{version}-{end}", f"{named}{digits}(?{sign}{later})")
        for version, digits in versions.items()
        for end, sign in (("or-later", "="), ("only", "!"))
    ]


#: Licences by what names them in a notice, normalised. A notice can name several.
NAMES = [
    ("MIT", r"\b(?:mit|expat)\b(?: x11)?(?= licen[sc]e| or | and |$)"),
    ("Apache-2.0", r"\bapache(?: software)?(?: licen[sc]e)?(?: version)? v?2(?: 0)?+\b"),
    ("BSD-2-Clause", r"\b(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd licen[sc]e)\b"),
    ("BSD-3-Clause", r"\b(?:bsd 3 clause|(?:3|three) clause bsd|new bsd|modified bsd)\b"),
    ("ISC", r"\bisc(?: licen[sc]e\b|$)"),
    *_gnu("affero", "agpl", {"3.0": r"3(?: 0)?+\b"}),
    *_gnu("(?:lesser|library)", "lgpl", {"2.0": r"2(?: 0)?+\b(?! 1)", "2.1": r"2 1\b", "3.0": r"3(?: 0)?+\b"}),
    *_gnu("gnu", "gpl", {"2.0": r"2(?: 0)?+\b", "3.0": r"3(?: 0)?+\b"}),
    ("MPL-2.0", r"\b(?:mozilla public licen[sc]e|mpl)(?: version)? ?v?(?: ?2)(?: 0)?+\b"),
    ("CC0-1.0", r"\b(?:cc0|creative commons zero)\b"),
    ("Unlicense", r"\bunlicense\b"),
    *(
        (f"CC-{short.upper().replace(' ', '-')}-4.0", rf"\b(?:cc {short}|creative commons {name})(?: international)?(?: licen[sc]e)?(?: version)? v?4 0\b")
        for short, name in (
            ("by", "attribution"),
            ("by sa", "attribution share ?alike"),
            ("by nc", "attribution non ?commercial"),
            ("by nd", "attribution no ?deriv(?:ative)?s"),
            ("by nc sa", "attribution non ?commercial share ?alike"),
            ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"),
        )
    ),
]
_PLACED = r"(?:licen[sc]ed|released|distributed|redistribute|modify|published|provided|available|covered|shared|dedicated)"
#: What comes before the names in a notice.
_LEAD = rf"\b(?:{_PLACED}\b.*?\bunder|subject to the|spdx licen[sc]e identifier)\b"
# A notice that denies: "not released under", "no longer available under".
_DENIED = rf"\b(?:not|never|cannot|t|nor|no longer|neither)\b(?! only)(?: (?!under\b)[a-z0-9]+){{0,4}}? (?:{_PLACED}|under)\b"
# What is left of a notice, its names taken out, if it has a licence that none of them fits.
_OTHER = r"\b(?:under|and|or|of)(?: (?:the|a|an|either|of|terms|our|its|any|version)\b)*+(?: (?!under\b|and\b|or\b|see\b|licen[sc]e)[a-z0-9]+){1,8} licen[sc]es?\b|\b(?:[al]?gpl|apache|bsd|mozilla|mpl|creative commons|cc by)\b"

#: A text without any of these words holds no sentence of interest.
HINTS = r"(?i)licen[sc]|redistribut|\bpermission\s+(?:is|to)\b|public\s+domain"
NAME_HINTS = r"(?i)\b(?:mit|expat|apache|[al]?gpl|bsd|isc|mpl|cc0|cc|creative|unlicense|gnu|mozilla)(?:\b|v?\d)"
# Marks of a comment or list at the start of a line.
_MARKS = r"(?m)^[ \t]*(?://+|/\*+|\*+/?|#+|;+|--+|%+|<!--)[ \t]*"
# Sentences end at a mark before white space, but not after the short forms in names and
# versions, nor within "; either version".
_BREAK = r"(?i)(?<=[.!?])(?<!\b(?:inc|ltd|co|corp|llc|v|vs|no|dr|mr|st)\.)\s+(?!nor\b)|(?<=;)\s+(?!either\b)"
_OF_INTEREST = r"licen[sc]|\bunder\b|redistribut|permission|public domain|advertising|endorse|substantial"


def sentences(text: Column) -> Column:
    """Normalised sentences: small letters and digits, other characters as single spaces."""
    parts = F.split(F.regexp_replace(text, _MARKS, ""), _BREAK)
    return F.transform(parts, lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))


def identify(sentence: Column) -> Column:
    """Identifiers in a sentence, in order: known licence sentences, and licences that a notice names.

    "unknown" stands for terms that no name fits; a mere mention has none.
    """
    place = lambda text, pattern, name: F.struct(F.regexp_instr(text, F.lit(pattern)).alias("at"), F.lit(name).alias("name"))
    in_order = lambda found: F.transform(F.sort_array(F.filter(F.array(*found), lambda x: x["at"] > 0)), lambda x: x["name"])
    none = F.array().cast("array<string>")
    known = in_order([place(sentence, rf"\b(?:{text})\b", name) for name, text in SENTENCES.items()])
    notice = F.regexp_extract(sentence, f"({_LEAD}.*)", 1)
    names = in_order([place(notice, pattern, name) for name, pattern in NAMES])
    rest = F.regexp_replace(notice, "|".join(f"(?:{pattern})" for _, pattern in NAMES), "|")
    speaks = notice.rlike(rf"^licen[sc]ed\b|identifier|licen[sc]e")
    other = F.when(F.size(names) > 0, rest.rlike(_OTHER)).otherwise(speaks)
    named = F.concat(names, F.when(other, F.array(F.lit("unknown"))).otherwise(none))
    return F.when(F.size(known) > 0, known).when((notice == "") | sentence.rlike(_DENIED), none).otherwise(named)


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences of every row of ``docs`` (doc_id, text).

    Returns doc_id, licences (distinct, in order of first appearance), unknown (whether the
    text grants use under terms that fit no licence listed, or only part of one) and
    sentence_ids (identifiers in text order). Texts without a licence, empty and null texts
    get empty arrays and false. Repeated rows stay repeated.
    """
    text = F.col("text")
    hinted = text.rlike(HINTS) | (text.rlike(r"(?i)\bunder\b") & text.rlike(NAME_HINTS))
    said = F.when(hinted, F.filter(sentences(text), lambda s: s.rlike(_OF_INTEREST)))
    rules = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(ids).alias("ids"), F.lit("|" * len(ids)).alias("used"))
        for name, ids in [(n, "," + ",,".join(i) + ",") for n, i in [*RULES, *((n, [n]) for n, _ in NAMES)]]
    ])
    start = F.struct(
        F.concat(F.lit(","), F.array_join("sentence_ids", ",,"), F.lit(",")).alias("rest"), F.array().cast("array<struct<at:int,name:string>>").alias("found")
    )
    matched = F.aggregate(
        rules,
        start,
        lambda state, rule: F.when(
            F.contains(state["rest"], rule["ids"]),
            F.struct(
                F.replace(state["rest"], rule["ids"], rule["used"]).alias("rest"),
                F.array_append(state["found"], F.struct(F.instr(state["rest"], rule["ids"]).alias("at"), rule["name"].alias("name"))).alias("found"),
            ),
        ).otherwise(state),
    )
    return (
        docs.select("doc_id", F.coalesce(said, F.array().cast("array<string>")).alias("said"))
        .select("doc_id", F.flatten(F.transform("said", identify)).alias("sentence_ids"))
        .select("doc_id", matched.alias("matched"), "sentence_ids")
        .select(
            "doc_id",
            F.array_distinct(F.transform(F.sort_array("matched.found"), lambda x: x["name"])).alias("licences"),
            F.col("matched.rest").rlike("[a-z]").alias("unknown"),
            "sentence_ids",
        )
    )
