"""License statements in documents, by ordered signature rules.

Every rule is a regular expression over the document's words with a keyword
that must occur for it to run. Rules have a priority by the kind of statement.
A detection that lies within another of the same or higher priority is
dropped, so "Apache License, Version 2.0" does not also count as an unnamed
version. Base phrases are always kept.

Everything is built from Spark's own functions; documents without any sign of
a license only have their words counted.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# Phrases that always count, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# (label, keyword, name as a pattern over lower-case words); numbers of a version are separate words.
NAMES = [
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd|bsd zero clause)(?: license)?"),
    ("afl-3.0", "academic free", r"academic free license(?: version| v)?(?: ?3(?: 0)?)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: version| v)?(?: ?3(?: 0)?)?"),
    ("apache-1.1", "apache", r"apache(?: software)? license(?: version| v)? ?1 1"),
    ("apache-2.0", "apache", r"apache(?: software)? license(?: version| v)? ?2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic license(?: version)? 1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic license(?: version)? 2(?: 0)?"),
    ("beerware", "beer", r"beer ?ware license"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd license|bsd 2 clause(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd license|bsd 3 clause(?: license)?"),
    ("bsd-4-clause", "bsd", r"(?:original|old|4 clause|four clause) bsd license|bsd 4 clause(?: license)?"),
    ("bsl-1.0", "boost", r"boost software license(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business source", r"business source license(?: version)?(?: 1 1)?"),
    ("cc-by-1.0", "cc by", r"cc by 1 0"),
    ("cc-by-2.0", "cc by", r"cc by 2 0"),
    ("cc-by-3.0", "cc by", r"cc by 3 0"),
    ("cc-by-4.0", "cc by", r"cc by 4 0"),
    ("cc-by-nc-3.0", "cc by nc", r"cc by nc 3 0"),
    ("cc-by-nc-4.0", "cc by nc", r"cc by nc 4 0"),
    ("cc-by-nc-nd-3.0", "cc by nc nd", r"cc by nc nd 3 0"),
    ("cc-by-nc-nd-4.0", "cc by nc nd", r"cc by nc nd 4 0"),
    ("cc-by-nc-sa-3.0", "cc by nc sa", r"cc by nc sa 3 0"),
    ("cc-by-nc-sa-4.0", "cc by nc sa", r"cc by nc sa 4 0"),
    ("cc-by-nd-4.0", "cc by nd", r"cc by nd 4 0"),
    ("cc-by-sa-3.0", "cc by sa", r"cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc by sa", r"cc by sa 4 0"),
    ("cc-by", "creative commons", r"creative commons attribution(?: 4 0)?(?: international)?(?: public)? license"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: 4 0)?(?: international)? license"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: 4 0)?(?: international)? license"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv\w*(?: 4 0)?(?: international)? license"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cddl-1.0", "common development", r"common development and distribution license(?: version)?(?: 1 [01])?"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)? license(?: agreement)?(?: version)?(?: 2 1)?"),
    ("cpl-1.0", "common public", r"common public license(?: version)?(?: 1 0)?"),
    ("ecl-2.0", "educational community", r"educational community license(?: version)?(?: 2 0)?"),
    ("elastic-2.0", "elastic", r"elastic license(?: version)?(?: 2 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: version| v)?(?: ?1 2)?"),
    ("gfdl-1.3", "free documentation", r"(?:gnu )?free documentation license(?: version| v)?(?: ?1 [123])?"),
    ("gpl-1.0", "general public", r"(?:gnu )?general public license(?: version| v)? ?1(?: 0)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public license(?: version| v)? ?3(?: 0)?"),
    ("isc", "isc", r"isc license"),
    ("lgpl-2.1", "general public", r"(?:gnu )?lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-3.0", "general public", r"(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.0", "general public", r"(?:gnu )?library general public license(?: version| v)?(?: ?2(?: 0)?)?"),
    ("lppl-1.3c", "latex", r"latex project public license(?: version)?(?: 1 3c?)?"),
    ("mit", "mit", r"(?:the )?mit(?: expat)? license"),
    ("mit-0", "mit", r"mit (?:no attribution|0) license"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("mulan-2.0", "mulan", r"mulan (?:psl|permissive software license)(?: v2| version 2)?"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("odbl-1.0", "open database", r"open database license(?: version| v)?(?: ?1 0)?"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution license(?: version| v)?(?: ?1 0)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: version| v)?(?: ?1 1)?"),
    ("openssl", "openssl", r"openssl license"),
    ("osl-3.0", "open software", r"open software license(?: version| v)?(?: ?3 0)?"),
    ("pddl-1.0", "public domain", r"public domain dedication and license(?: version| v)?(?: ?1 0)?"),
    ("php-3.01", "php", r"php license(?: version| v)?(?: ?3 01)?"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("python-2.0", "python", r"python(?: software foundation)? license(?: version| v)?(?: ?2)?"),
    ("ruby", "ruby", r"ruby license"),
    ("sspl-1.0", "server side", r"server side public license(?: version| v)?(?: ?1)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("upl-1.0", "universal permissive", r"universal permissive license(?: version| v)?(?: ?1 0)?"),
    ("vim", "vim", r"vim license"),
    ("w3c", "w3c", r"w3c software(?: notice and)? license"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("wtfpl", "what the fuck", r"do what the fuck you want to public license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("zpl-2.1", "zope", r"zope public license(?: version| v)?(?: ?2 1)?"),
]

# A version's number follows, with or without "version" or "v" and a space.
_V = r"(?: ?(?:version|v))? ?"
_FSF = r"(?: as published by the free software foundation)?(?: either)?"

# Short names, versions before the word license, and names without a version. They come
# first, as they tell versions apart that the names above take together.
NAMES[:0] = [
    ("afl-2.0", "academic free", rf"academic free license{_V}2 0"),
    ("afl-2.1", "academic free", rf"academic free license{_V}2 1"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("agpl-3.0", "agpl", rf"(?:gnu )?agpl{_V}3(?: 0)?"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public license{_FSF}{_V}3(?: 0)?"),
    ("agpl-3.0", "affero", r"version 3(?: 0)? of the (?:gnu )?affero general public license"),
    ("agpl-3.0", "affero", r"affero gpl(?: ?v?3)?"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e"),
    ("apache-1.0", "apache", rf"apache(?: software)? license{_V}1 0"),
    ("apache-1.1", "apache", rf"apache{_V}1 1 license"),
    ("apache-2.0", "apache", rf"apache{_V}2(?: 0)? licen[cs]ed?"),
    ("apache-2.0", "apache", r"version 2(?: 0)? of the apache(?: software)? license"),
    ("apache-2.0", "asl", r"asl ?v?2 0"),
    ("artistic", "artistic", r"(?:perl )?artistic license"),
    ("artistic-2.0", "artistic", rf"artistic{_V}2 0 license"),
    ("bsd", "bsd", r"bsd (?:style )?licen[cs]ed?"),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd|freebsd license|bsd 2 license"),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd|bsd 3 license|bsd new license"),
    ("bsd-4-clause", "bsd", r"(?:4|four) clause bsd|bsd 4 license"),
    ("bsl-1.0", "boost", r"boost license(?: 1 0)?"),
    ("busl-1.1", "busl", r"busl 1 1"),
    ("cc-by", "cc by", r"cc by(?: license)?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: license)?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: license)?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: license)?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: license)?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: license)?"),
    ("cc-by-sa-2.0", "cc by sa", r"cc by sa 2 0"),
    ("cc-by-sa-2.5", "cc by sa", r"cc by sa 2 5"),
    ("cc-by-2.5", "cc by", r"cc by 2 5"),
    ("cc-by-3.0", "creative commons", r"creative commons attribution 3 0(?: \w+)? license"),
    ("cc-by-4.0", "creative commons", r"creative commons attribution 4 0(?: international)?(?: public)? license"),
    ("cc-by-nc-4.0", "creative commons", r"creative commons attribution non ?commercial 4 0(?: international)?(?: public)? license"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv\w*(?: \d \d)?(?: \w+)? license"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: \d \d)?(?: \w+)? license"),
    ("cc-by-sa-3.0", "creative commons", r"creative commons attribution share ?alike 3 0(?: \w+)? license"),
    ("cc-by-sa-4.0", "creative commons", r"creative commons attribution share ?alike 4 0(?: international)?(?: public)? license"),
    ("cc", "creative commons", r"creative commons licen[cs]e"),
    ("cc0-1.0", "creative commons", r"creative commons (?:zero|0)(?: 1 0)?(?: universal)?"),
    ("cddl", "cddl", r"cddl"),
    ("cddl-1.0", "cddl", rf"cddl{_V}1 0"),
    ("cddl-1.1", "cddl", rf"cddl{_V}1 1"),
    ("epl", "eclipse", r"eclipse public license"),
    ("epl-1.0", "epl", r"epl ?v1(?: 0)?|epl 1 0 license"),
    ("epl-2.0", "epl", r"epl ?v2(?: 0)?|epl 2 0 license"),
    ("eupl-1.1", "european union", rf"european union public licen[cs]e{_V}1 1"),
    ("eupl-1.2", "eupl", rf"eupl(?:{_V}1 2)?"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl"),
    ("gfdl", "gnu fdl", r"gnu fdl"),
    ("gfdl-1.2", "free documentation", rf"(?:gnu )?free documentation license{_V}1 2"),
    ("gpl", "gpl", r"(?:gnu )?gpl(?: license)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e"),
    ("gpl-2.0", "gpl", rf"(?:gnu )?gpl{_V}2(?: 0)?(?: license)?"),
    ("gpl-3.0", "gpl", rf"(?:gnu )?gpl{_V}3(?: 0)?(?: license)?"),
    ("gpl-2.0", "general public", rf"(?:gnu )?general public license{_FSF}{_V}2(?: 0)?"),
    ("gpl-3.0", "general public", rf"(?:gnu )?general public license{_FSF}{_V}3(?: 0)?"),
    ("gpl-2.0", "general public", r"version 2(?: 0)? of the (?:gnu )?general public license"),
    ("gpl-3.0", "general public", r"version 3(?: 0)? of the (?:gnu )?general public license"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: license)?"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl-2.0", "lgpl", rf"(?:gnu )?lgpl{_V}2(?: 0)?"),
    ("lgpl-2.1", "lgpl", rf"(?:gnu )?lgpl{_V}2 1"),
    ("lgpl-3.0", "lgpl", rf"(?:gnu )?lgpl{_V}3(?: 0)?"),
    ("lgpl-2.1", "lesser general", rf"(?:gnu )?lesser general public license{_FSF}{_V}2 1"),
    ("lgpl-3.0", "lesser general", rf"(?:gnu )?lesser general public license{_FSF}{_V}3(?: 0)?"),
    ("mit", "mit", r"mit (?:x11 |style )?licen[cs]ed?"),
    ("mit", "expat", r"expat license"),
    ("mit", "x11", r"x11 license"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("mpl-1.0", "mozilla", rf"mozilla public license{_V}1 0"),
    ("mpl-1.1", "mpl", r"mpl ?v?1 1"),
    ("mpl-2.0", "mpl", r"mpl ?v?2 0|mplv?2"),
    ("ms-pl", "ms pl", r"ms pl"),
    ("ofl-1.1", "ofl", r"(?:sil )?ofl(?: ?v?1 1| license)"),
    ("osl-2.1", "open software", rf"open software license{_V}2 1"),
    ("php-3.0", "php", rf"php license{_V}3 0"),
    ("psf-2.0", "psf", r"psf license(?: agreement)?"),
    ("sspl-1.0", "sspl", r"sspl(?: ?v?1)?"),
    ("zpl-2.0", "zope", rf"zope public license{_V}2 0"),
]

# Names too short to count unless a document says that it is licensed under them.
STATED = [
    ("apache", "apache", r"apache"), ("apache-2.0", "apache", rf"apache{_V}2(?: 0)?"), ("artistic-2.0", "artistic", r"artistic 2 0"),
    ("bsd", "bsd", r"bsd"), ("epl", "epl", r"epl"), ("epl-1.0", "epl", rf"epl{_V}1 0"), ("epl-2.0", "epl", rf"epl{_V}2 0"),
    ("isc", "isc", r"isc"), ("mit", "mit", r"mit"), ("mpl", "mpl", r"mpl"), ("mpl-2.0", "mpl", rf"mpl{_V}2"), ("zlib", "zlib", r"zlib"),
]

# (label, keyword, opening words of the license's own text)
TEXTS = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification"),
    ("isc", "for any purpose", r"permission to use copy modify and or distribute this software for any purpose"),
    ("apache-2.0", "in compliance", r"you may not use this file except in compliance with the license"),
    ("zlib", "express or implied", r"this software is provided as is without any express or implied warranty"),
    ("gpl", "redistribute it", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("unlicense", "public domain", r"this is free and unencumbered software released into the public domain"),
]

# Stands before a license identifier in place of a space.
IDENTIFIER = "\x01"

# Kinds of statement: (pattern around the name, priority, how surely it licenses the document).
KINDS = [
    (f"{IDENTIFIER}{{tag}}", 3, 1.0),
    (r"(?:licensed|released|distributed|available|published|provided|shared) under (?:the terms of )?(?:the |a )?(?:{name})",
     3, 0.95),
    (r"(?:{name})", 2, 0.7),
]
# Every rule's text holds one of these, so other documents are not searched.
SIGNS = (r"licen[cs]|spdx|gpl|(?<![a-z0-9])(?:[em]plv?\W?v?[12]|eupl|gfdl|gnu\W+fdl|cddl|busl|sspl|ofl|asl|ms\W+pl)(?![a-uw-z])|"
         r"(?:released|distributed|available|published|provided|shared)\W+under|creative\W+commons|"
         r"cc[^a-z0-9]+(?:by|0)|cc0|wtfpl|bsd|mulan|public\W+domain|redistribut|hereby\W+granted|any\W+purpose|any\W+express")
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE = "array<struct<keyword:string,pattern:string,label:string,priority:int,score:double,base:boolean>>"


def _tags() -> dict[str, str]:
    """The words that each label's identifier falls into."""
    return {label: label.replace("-", " ").replace(".", " ") for label, _, _ in NAMES}


def _mark_identifiers(words: Column) -> Column:
    """Put the mark for the space before each license identifier, so that offsets stay.

    Identifiers follow "SPDX-License-Identifier:" or a manifest's "license:", and
    then "or" or "and" in the same expression, such as "MIT OR GPL-2.0-only WITH
    Classpath-exception-2.0".
    """
    known = "|".join(sorted(_tags().values(), key=len, reverse=True))
    suffix = r"(?: only| or later)?(?: with [a-z]+(?: [a-z]+)? exception(?: \d+)*)?"
    # \G is the end of the identifier before.
    pattern = rf"((?<= )(?:spdx license identifier|license)|\G(?!^) (?:or|and)) ((?:{known}){suffix})(?= )"
    # A pattern that begins with a long literal is searched fast, and most documents have no identifier.
    has_one = words.rlike(f" license (?:identifier )?(?:{known}) ")
    return F.when(has_one, F.regexp_replace(words, pattern, f"$1{IDENTIFIER}$2")).otherwise(words)


def signature_rules() -> list[dict]:
    """All rules in order; of equal detections the earlier rule's stays."""
    def rule(keyword: str, pattern: str, label: str, priority: int, score: float, base: bool = False) -> dict:
        start = "" if pattern.startswith(IDENTIFIER) else f"(?<=[ {IDENTIFIER}])"
        return {"keyword": keyword, "pattern": f"{start}(?:{pattern})(?=[ {IDENTIFIER}])", "label": label, "priority": priority,
                "score": score, "base": base}

    rules = []
    for kind, priority, score in KINDS:
        if "{tag}" in kind:
            rules += [rule(kind.format(tag=tag), kind.format(tag=tag), label, priority, score) for label, tag in _tags().items()]
        else:
            rules += [rule(keyword, kind.format(name=name), label, priority, score)
                      for label, keyword, name in [*NAMES, *(STATED if "under" in kind else [])]]
    rules += [rule(keyword, text, label, 3, 1.0) for label, keyword, text in TEXTS]
    return rules + [rule(phrase, phrase, label, 1, 0.5, True) for phrase, label in BASE_PHRASES.items()]


def _places(words: Column, rule: Column) -> Column:
    """``array<struct<at, end, rule fields>>``: all matches of a rule, as character offsets."""
    gaps, hits = F.split(words, rule["pattern"], -1), F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    place = "struct<at:int,end:int,label:string,priority:int,score:double,base:boolean>"
    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{place}>").alias("found"))

    def step(state: Column, x: Column) -> Column:
        at = state["end"] + F.length(x["gap"])
        end = at + F.length(x["hit"])
        found = F.struct(at.alias("at"), end.alias("end"), rule["label"].alias("label"), rule["priority"].alias("priority"),
                         rule["score"].alias("score"), rule["base"].alias("base")).cast(place)
        return F.struct(end.alias("end"), F.array_append(state["found"], found).alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return F.aggregate(pairs, start, step, lambda state: state["found"])


def _outermost(found: Column) -> Column:
    """Drop detections that lie within another of the same or higher priority.

    In order of start, longest first, whatever encloses a detection comes
    before it. ``reach`` is the furthest end so far for each priority or more.
    """
    def before(a: Column, b: Column) -> Column:
        keys = [(a["at"], b["at"]), (b["end"], a["end"]), (b["priority"], a["priority"])]
        order = F.lit(0)
        for x, y in reversed(keys):
            order = F.when(x < y, -1).when(x > y, 1).otherwise(order)
        return order

    start = F.struct(F.array(*[F.lit(0)] * 3).alias("reach"), F.filter(found, lambda x: F.lit(False)).alias("kept"))

    def step(state: Column, x: Column) -> Column:
        inside = F.get(state["reach"], x["priority"] - 1) >= x["end"]
        reach = F.transform(state["reach"], lambda end, i: F.when(i < x["priority"], F.greatest(end, x["end"])).otherwise(end))
        kept = F.when(inside & ~x["base"], state["kept"]).otherwise(F.array_append(state["kept"], x))
        return F.struct(reach.alias("reach"), kept.alias("kept"))

    return F.aggregate(F.array_sort(found, before), start, step, lambda state: state["kept"])


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(doc, n_words, words, found)``: each row with its license statements.

    ``doc`` holds the row's own columns, so none of them can clash. ``words``
    is the searched text, lower-case words between single spaces, or null if
    the document shows no sign of a license; ``found`` holds character offsets
    in it. A null text has no words.
    """
    rules = F.from_json(F.lit(json.dumps(signature_rules())), _RULE)
    text = F.coalesce(F.col(f"doc.{text_col}"), F.lit(""))
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.when(F.lower(text).rlike(SIGNS), F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), NOT_WORD, " "))
    # Cutting at everything else leaves an empty piece before or after the words if the text begins or ends so.
    between = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    empty = [F.substring(text, at, 1).rlike(between).cast("int") for at in (1, -1)]
    n_words = F.when(text == "", 0).otherwise(F.size(F.split(text, between + "+", -1)) - empty[0] - empty[1]).cast("long")

    def detect(words: Column) -> Column:
        ready = F.filter(rules, lambda r: F.contains(words, r["keyword"]))
        return _outermost(F.flatten(F.transform(ready, lambda r: _places(words, r))))

    # One-element arrays bind the words, so they are made once for all rules.
    def scanned(words: Column) -> Column:
        return F.struct(words.alias("words"), F.get(F.transform(F.array(_mark_identifiers(words)), detect), 0).alias("found"))

    scan = F.get(F.transform(F.array(words), lambda w: F.when(w.isNotNull(), scanned(w))), 0)
    return (docs.select(F.struct(*docs.columns).alias("doc"))
            .select("doc", n_words.alias("n_words"), scan.alias("scan"))
            .select("doc", "n_words", "scan.words", "scan.found"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the places of the base phrases."""
    out = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = F.coalesce("found", F.array().cast(out.schema["found"].dataType))
    base = F.filter(found, lambda x: x["base"])

    def word_at(at: Column) -> Column:
        ahead = F.substring(F.col("words"), F.lit(1), at)
        return (F.length(ahead) - F.length(F.replace(ahead, F.lit(" "), F.lit(""))) - 1).cast("long")

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    return (out.select("doc.doc_id", "n_words", "words", found.alias("found"), base.alias("base"))
            .select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                    word_at(F.array_min(F.transform("base", lambda x: x["at"]))).alias("first_word"),
                    word_at(F.array_max(F.transform("base", lambda x: x["at"]))).alias("last_word"),
                    labels(F.col("base")).alias("base_labels"), labels(F.col("found")).alias("labels"),
                    F.coalesce(F.array_max(F.transform("found", lambda x: x["score"])), F.lit(0.0)).alias("score")))
