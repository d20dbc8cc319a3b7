"""License statements in texts: ordered signature rules, all evaluated by Spark SQL functions."""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.columns import let


class Rule(NamedTuple):
    """One signature. ``pattern`` is matched against words parted by single spaces, in any ASCII case.

    It runs only on texts that hold ``keyword``. Of two rules that match the
    same words, the one with the smaller ``priority`` stands. A ``phrase`` rule
    is never suppressed, and every place where it stands is counted.
    """

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float
    phrase: bool = False


# Phrases whose every occurrence counts: label, words.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

# License families: label, keyword, name as a pattern over words, versions ('' for none).
FAMILIES = (
    ("apache", "apache", "apache(?: software)?", ("1.0", "1.1", "2.0")),
    ("mit", "mit", "(?:mit|expat)", ("",)),
    ("mit-0", "mit", "mit (?:0|no attribution)", ("",)),
    ("x11", "x11", "x11", ("",)),
    ("isc", "isc", "isc", ("",)),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)", ("",)),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)", ("",)),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)", ("",)),
    ("0bsd", "bsd", "(?:0bsd|zero clause bsd|bsd zero clause)", ("",)),
    ("bsd", "bsd", "bsd", ("",)),
    ("agpl", "affero", "(?:gnu )?affero general public", ("1.0", "3.0")),
    ("lgpl", "lesser", "(?:gnu )?lesser general public", ("2.1", "3.0")),
    ("lgpl", "library", "(?:gnu )?library general public", ("2.0",)),
    ("gpl", "general public", "(?:gnu )?general public", ("1.0", "2.0", "3.0")),
    ("gfdl", "documentation", "(?:gnu )?free documentation", ("1.1", "1.2", "1.3")),
    ("mpl", "mozilla", "mozilla public", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", "eclipse public", ("1.0", "2.0")),
    ("cpl", "common public", "common public", ("1.0",)),
    ("cddl", "common development", "common development and distribution", ("1.0", "1.1")),
    ("eupl", "european union", "european union public", ("1.0", "1.1", "1.2")),
    ("osl", "open software", "open software", ("1.0", "2.0", "2.1", "3.0")),
    ("afl", "academic free", "academic free", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("artistic", "artistic", "artistic", ("1.0", "2.0")),
    ("bsl", "boost", "boost software", ("1.0",)),
    ("busl", "business source", "business source", ("1.1",)),
    ("psf", "python", "python software foundation", ("2.0",)),
    ("php", "php", "php", ("3.0", "3.01")),
    ("ruby", "ruby", "ruby", ("",)),
    ("zlib", "zlib", "zlib", ("",)),
    ("libpng", "libpng", "libpng", ("2.0",)),
    ("openssl", "openssl", "openssl", ("",)),
    ("postgresql", "postgresql", "postgresql", ("",)),
    ("unlicense", "unlicense", "unlicense", ("",)),
    ("wtfpl", "what the", "do what the fuck you want to public", ("2.0",)),
    ("ms-pl", "microsoft", "microsoft public", ("",)),
    ("ms-rl", "microsoft", "microsoft reciprocal", ("",)),
    ("ofl", "open font", "(?:sil )?open font", ("1.0", "1.1")),
    ("odbl", "open database", "open (?:data commons open )?database", ("1.0",)),
    ("ecl", "educational", "educational community", ("1.0", "2.0")),
    ("upl", "universal permissive", "universal permissive", ("1.0",)),
    ("cecill", "cecill", "cecill", ("1.0", "1.1", "2.0", "2.1")),
    ("mulan", "mulan", "mulan permissive software", ("1.0", "2.0")),
)

# SPDX identifiers that differ from the family's label.
SPDX_NAMES = {"psf": "(?:psf|python)", "mulan": "mulanpsl"}

# Families whose label is also a usual short name. A clear one stands alone, if it
# has a version; the others mean other things too and count only beside a grant or 'license'.
CLEAR = ("gpl", "lgpl", "agpl", "gfdl", "mpl", "cddl", "eupl", "odbl", "wtfpl", "cecill", "bsd-2-clause", "bsd-3-clause", "bsd-4-clause", "0bsd")
UNCLEAR = ("apache", "mit", "mit-0", "isc", "bsd", "epl", "cpl", "osl", "afl", "bsl", "busl", "ofl", "ecl", "upl")

# Sentences of the licenses' own texts: label, keyword, pattern.
_FREELY = "permission is hereby granted free of charge"
_ANY_USE = "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"
TEXTS = (
    ("mit", "permission is hereby granted", f"{_FREELY}(?: to any person obtaining a copy(?: of this software)?)?"),
    ("bsl-1.0", "permission is hereby granted", f"{_FREELY} to any person or organization obtaining a copy of the software"),
    ("ofl", "permission is hereby granted", f"{_FREELY} to any person obtaining a copy of the font software"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms"),
    ("bsd-3-clause", "endorse or promote", "neither the names? of (?:[^ ]+ ){1,20}may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software"),
    ("0bsd", "permission to use", _ANY_USE),
    ("isc", "permission to use", f"{_ANY_USE} provided that the above copyright notice"),
    ("postgresql", "permission to use", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "held liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("apache-2.0", "each contributor hereby", "subject to the terms and conditions of this licen[cs]e each contributor hereby grants to you"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("mit", "substantial portions", "the above copyright notice and this permission notice (?:[^ ]+ ){0,8}shall be included in all copies or substantial portions of the software"),
    ("mit", "provided as is", "the software is provided as is without warranty of any kind express or implied"),
    ("isc", "disclaims all warranties", "the software is provided as is and the author disclaims all warranties with regard to this software"),
    ("bsd", "source code must retain", "redistributions? of source code must retain the above copyright notice"),
    ("bsd", "binary form must reproduce", "redistributions? in binary form must reproduce the above copyright notice"),
    ("bsd", "this software is provided by", "this software is provided by the (?:[^ ]+ ){1,8}as is and any express or implied warranties"),
    ("apache-2.0", "unless required by applicable law", "unless required by applicable law or agreed to in writing software distributed under the licen[cs]e is distributed on an as is basis"),
    ("gpl", "is free software", "this (?:program|file|software) is free software you can redistribute it and or modify it"),
    ("lgpl", "is free software", "this library is free software you can redistribute it and or modify it"),
    ("mpl-2.0", "source code form is subject", "this source code form is subject to the terms of the mozilla public licen[cs]e v ?2 0"),
    ("zlib", "plainly marked", "altered source versions must be plainly marked as such"),
    ("zlib", "removed or altered", "this notice may not be removed or altered from any source distribution"),
    ("cc0-1.0", "neighboring rights", "waived all copyright and related or neighboring rights"),
    ("unlicense", "anyone is free to copy", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "you just do what", "you just do what the fuck you want to"),
    ("artistic-1.0", "intent of this document", "the intent of this document is to state the conditions under which a package may be copied"),
    ("psf-2.0", "python software foundation", "this licen[cs]e agreement is between the python software foundation"),
    ("openssl", "openssl project", "this product includes software developed by the openssl project"),
    ("php", "includes php", "this product includes php software freely available from"),
    ("json", "good not evil", "the software shall be used for good not evil"),
    ("beerware", "buy me a beer", "you think this stuff is worth it you can buy me a beer"),
)

# Addresses of license texts: label, keyword, pattern.
ADDRESSES = (
    ("apache-1.1", "apache org", "apache org licen[cs]es licen[cs]e 1 1"),
    ("apache-2.0", "apache org", "apache org licen[cs]es(?: licen[cs]e 2 0)?(?: txt| html)?"),
    ("gpl-2.0", "gnu org", "gnu org licen[cs]es (?:old licen[cs]es )?gpl 2 0"),
    ("gpl-3.0", "gnu org", "gnu org licen[cs]es gpl 3 0"),
    ("gpl", "gnu org", "gnu org (?:licen[cs]es|copyleft) gpl"),
    ("lgpl-2.1", "gnu org", "gnu org licen[cs]es (?:old licen[cs]es )?lgpl 2 1"),
    ("lgpl-3.0", "gnu org", "gnu org licen[cs]es lgpl 3 0"),
    ("lgpl", "gnu org", "gnu org (?:licen[cs]es|copyleft) (?:lgpl|lesser)"),
    ("agpl-3.0", "gnu org", "gnu org licen[cs]es agpl(?: 3 0)?"),
    ("gfdl-1.3", "gnu org", "gnu org licen[cs]es fdl 1 3"),
    ("gfdl", "gnu org", "gnu org (?:licen[cs]es|copyleft) fdl"),
    ("mit", "opensource org", "opensource org licen[cs]es? mit(?: licen[cs]e)?"),
    ("bsd-2-clause", "opensource org", "opensource org licen[cs]es? bsd 2 clause"),
    ("bsd-3-clause", "opensource org", "opensource org licen[cs]es? bsd 3 clause"),
    ("bsd", "opensource org", "opensource org licen[cs]es? bsd licen[cs]e"),
    ("isc", "opensource org", "opensource org licen[cs]es? isc"),
    ("apache-2.0", "opensource org", "opensource org licen[cs]es? apache 2 0"),
    ("artistic-2.0", "opensource org", "opensource org licen[cs]es? artistic(?: licen[cs]e)? 2 0"),
    ("mpl-1.1", "mozilla org", "mozilla org mpl (?:mpl )?1 1"),
    ("mpl-2.0", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse org", "eclipse org (?:legal|org documents) epl v ?1 ?0"),
    ("epl-2.0", "eclipse org", "eclipse org (?:legal|org documents) epl (?:v ?)?2 ?0"),
    ("bsl-1.0", "boost org", "boost org licen[cs]e 1 0"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("wtfpl", "wtfpl net", "wtfpl net"),
    ("ofl-1.1", "sil org", "(?:scripts )?sil org ofl"),
    ("cc0-1.0", "creativecommons org", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons org", "creativecommons org publicdomain mark 1 0"),
)

# Creative Commons conditions: label, their letters and their words as patterns.
CREATIVE_COMMONS = (
    ("by", "by", "attribution"),
    ("by-sa", "by sa", "attribution share ?alike"),
    ("by-nd", "by nd", "attribution no ?deriv(?:ative)?s?"),
    ("by-nc", "by nc", "attribution non ?commercial"),
    ("by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?"),
)
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Statements without a family: label, keyword, pattern, confidence.
STATEMENTS = (
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?", 0.9),
    ("public-domain", "public domain", "(?:released|dedicated|placed) (?:in|into|to) the public domain", 0.9),
    ("public-domain", "public domain", "public domain", 0.5),
    ("proprietary", "proprietary", "(?:proprietary and confidential|proprietary licen[cs]e)", 0.8),
    ("source-available", "source available", "source available licen[cs]e", 0.7),
    ("unknown", "licen", "licen[cs]ed under(?: the)?(?: terms of)?", 0.3),
    ("unknown", "licen", "licen[cs]e agreement", 0.3),
    ("unknown", "licen", "see (?:the )?(?:file )?(?:licen[cs]e|copying) (?:file )?for (?:more )?(?:details|information)", 0.4),
)

# A text without any of these holds no rule's words.
STEMS = (
    "licen", " reserved ", " cc ", " cc0 ", "public domain", "proprietary",
    "released under", "distributed under", "published under", "available under", "provided under",
    *dict.fromkeys(" " + label.split("-")[0] for label in CLEAR), *dict.fromkeys(keyword for _, keyword, _ in TEXTS + ADDRESSES),
    "creative commons",
)

_GRANT = "(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?"
# What is said to be under a license in short statements: 'this code is GPL'.
_THING = "(?:code|software|program|library|project|package|repository|source|file|script|module|plugin|tool) is"
# How file headers name the version of a GNU license.
_PUBLISHED = "(?: as published by the free software foundation(?: either)?)?"


def _version(v: str) -> str:
    """A version over words: 2.0 is '2', 'v2' or '2 0', perhaps after 'version' or joined to the name."""
    major, minor = v.split(".")
    return f"(?: version| v)? ?v?{major} {minor}" if minor != "0" else f"(?: version| v)? ?v?{major}(?: 0)?"


def default_rules() -> list[Rule]:
    """The signatures in order: phrases, each family with its versions, grants first, then license texts and statements."""
    rules = [Rule(label, words.split()[0] if label != "gpl" else "general public", words, 0, 0.9, True) for label, words in PHRASES]
    for label, keyword, name, versions in FAMILIES:
        spdx = f"spdx licen[cs]e identifier {SPDX_NAMES.get(label, label.replace('-', ' '))}"
        published = _PUBLISHED if name.endswith("general public") else ""
        short, first = f"(?:gnu )?{label.replace('-', ' ')}", " " + label.split("-")[0]
        for v in versions:
            full = f"{label}-{v}" if v else label
            exact = _version(v) if v else ""
            rules += [
                Rule(full, keyword, f"{_GRANT}{name} licen[cs]e{published}{exact}", 10, 1.0),
                Rule(full, keyword, f"{name} licen[cs]e{published}{exact}", 20, 0.9),
                Rule(full, "spdx", f"{spdx}{exact}(?: only| or later)?", 5, 1.0),
            ]
            if label in CLEAR:
                rules.append(Rule(full, first, f"(?:{_GRANT})?{short}{exact}(?: only| or later)?(?: licen[cs]e[ds]?)?", 25, 0.8))
            elif label in UNCLEAR:
                rules.append(Rule(full, first, f"(?:{_GRANT}{short}{exact}|{short}{exact} licen[cs]e[ds]?)", 25, 0.8))
            if label in CLEAR + UNCLEAR:
                rules.append(Rule(full, first, f"{_THING} (?:under (?:the )?)?{short}{exact}(?: licen[cs]ed?)?", 26, 0.7))
        if label in CLEAR + UNCLEAR:
            rules += [Rule(label, first, f"{short} (?:style|type|like) licen[cs]e", 34, 0.7)]
            if versions != ("",):
                rules += [Rule(label, first, f"(?:{_GRANT}{short}|{_THING} (?:under (?:the )?)?{short}|{short} licen[cs]e[ds]?)", 35, 0.7)]
        if versions != ("",):
            rules += [Rule(label, keyword, f"(?:{_GRANT})?{name} licen[cs]e", 30, 0.8), Rule(label, "spdx", spdx, 30, 0.9)]
    for label, letters, words in CREATIVE_COMMONS:
        for v in CREATIVE_COMMONS_VERSIONS:
            rules += [
                Rule(f"cc-{label}-{v}", " cc ", f"(?:{_GRANT})?(?:a )?cc {letters}{_version(v)}(?: international| unported)?(?: licen[cs]e)?", 10, 1.0),
                Rule(f"cc-{label}-{v}", "creative commons", f"(?:{_GRANT})?(?:a )?creative commons {words}{_version(v)}(?: international| unported)?(?: licen[cs]e)?", 10, 1.0),
                Rule(f"cc-{label}-{v}", "creativecommons org", f"creativecommons org licen[cs]es {letters} {v.replace('.', ' ')}", 8, 1.0),
            ]
        rules += [
            Rule(f"cc-{label}", " cc ", f"(?:{_GRANT})?(?:a )?cc {letters}", 30, 0.8),
            Rule(f"cc-{label}", "creative commons", f"(?:{_GRANT})?(?:a )?creative commons {words} licen[cs]e", 30, 0.8),
        ]
    rules += [Rule(label, keyword, pattern, 8, 0.9) for label, keyword, pattern in TEXTS + ADDRESSES]
    return rules + [Rule(label, keyword, pattern, 90, confidence) for label, keyword, pattern, confidence in STATEMENTS]


_DETECTION = "array<struct<start:int,to_end:int,priority:int,label:string,confidence:double,phrase:boolean>>"


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None, stems: tuple[str, ...] = STEMS) -> DataFrame:
    """License statements in each text of ``docs`` (doc_id, text; other columns are ignored).

    Words are runs of ASCII letters, digits and non-ASCII characters; ASCII
    case doesn't matter. A text is looked at only if it holds one of ``stems``,
    and a rule only if the text holds its keyword. Where one detection's words
    lie within another's, only the wider stands; where both cover the same
    words, the smaller priority. Phrase rules always stand.

    Returns one row per input row: doc_id; n_words; phrases, the places of
    phrase rules as (start, label); detections, what stands of the other rules
    as (start, end, label, confidence), where words count from 0 and end is
    past the last. Both are empty for NULL and empty texts. Repeated rows
    give repeated results.
    """
    rules = default_rules() if rules is None else rules
    table = F.from_json(F.lit(json.dumps([r._asdict() for r in rules])), "array<struct<label:string,keyword:string,pattern:string,priority:int,confidence:double,phrase:boolean>>")
    words = docs.select(
        "doc_id",
        F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")), F.lit(" ")).alias("words"),
    )
    found = words.select(
        "doc_id",
        F.when(F.length("words") > 2, F.length("words") - F.length(F.replace("words", F.lit(" "))) - 1).otherwise(0).cast("long").alias("n_words"),
        F.when(_holds_any(F.lower("words"), stems), _detections(F.col("words"), table)).alias("found"),
    )
    found = found.withColumn("found", F.coalesce("found", F.array().cast(_DETECTION)))
    stands = F.expr(
        f"""aggregate(
            array_sort(filter(found, d -> not d.phrase)),
            named_struct('reach', -1, 'kept', cast(array() as {_DETECTION})),
            (s, d) -> if(-d.to_end <= s.reach, s, named_struct('reach', -d.to_end, 'kept', concat(s.kept, array(d)))),
            s -> s.kept)"""
    )
    return found.select(
        "doc_id",
        "n_words",
        F.expr("transform(filter(found, d -> d.phrase), d -> struct(d.start as start, d.label as label))").alias("phrases"),
        F.transform(
            stands,
            lambda d: F.struct(d["start"].alias("start"), (-d["to_end"]).alias("end"), d["label"].alias("label"), d["confidence"].alias("confidence")),
        ).alias("detections"),
    )


def _holds_any(text, parts):
    """Whether ``text``, computed once, holds any of ``parts``."""
    return let(text, lambda t: F.exists(F.array(*[F.lit(p) for p in parts]), lambda p: F.contains(t, p)))


def _detections(words, table):
    """Every place of every rule whose keyword the text holds.

    A mark is put before each match; the words that carry one tell the starts.
    ``to_end`` is the negated end, so that wider matches sort first.
    """
    mark = "\x01"

    def places(r):
        pattern = F.concat(F.lit("(?i)(?<= )"), r["pattern"], F.lit("(?= )"))
        marked = F.split(F.ltrim(F.regexp_replace(words, pattern, F.lit(mark + "$0"))), " ")
        starts = F.array_compact(F.transform(marked, lambda w, i: F.when(w.startswith(mark), i)))
        widths = F.transform(F.regexp_extract_all(words, pattern, F.lit(0)), lambda m: F.size(F.split(m, " ")))
        return F.zip_with(
            starts,
            widths,
            lambda s, w: F.struct(
                s.alias("start"), (-(s + w)).alias("to_end"), r["priority"].alias("priority"), r["label"].alias("label"),
                r["confidence"].alias("confidence"), r["phrase"].alias("phrase"),
            ),
        )

    def applied(low):
        return F.flatten(F.transform(F.filter(table, lambda r: F.contains(low, r["keyword"])), places))

    return let(F.lower(words), applied).cast(_DETECTION)
