"""License mentions in documents, by ordered signature rules.

A few hundred rules name licenses in the forms that texts use: SPDX identifiers, grants ("licensed under ..."),
sentences of the licenses' own texts, and plain mentions. A rule's pattern only runs where its keyword occurs. Where
detections overlap, one that lies inside another of the same or a higher priority goes, so that "gnu lesser general
public license" isn't a general public license too. All of it is Spark SQL expressions, windows and grouped counts.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeflow.llm.ordered import KEY, with_own
from tapeflow.session import materialize

#: What separates words: all of ASCII but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always count, wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, keyword and names of a license. Patterns run over words in lower case with one space between them.
NAMES = [
    ("mit", "mit lic", r"mit licen[cs]e"),
    ("mit", "expat lic", r"expat licen[cs]e"),
    ("mit", "x11 lic", r"x11 licen[cs]e"),
    ("apache-1", "apache", r"apache(?: software)? licen[cs]e(?: version| v)? ?1(?: [01])?"),
    ("apache-2", "apache", r"apache(?: software| public)? licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("apache-2", "apache", r"apache 2 0(?: licen[cs]e)?"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e"),
    ("bsd-2", "bsd", r"(?:2 clause(?: simplified)?|two clause|simplified|freebsd) bsd(?: style)?(?: licen[cs]e)?"),
    ("bsd-2", "bsd", r"bsd 2 clause(?: simplified)?(?: licen[cs]e)?"),
    ("bsd-3", "bsd", r"(?:3 clause|three clause|new|modified|revised) bsd(?: style)?(?: licen[cs]e)?"),
    ("bsd-3", "bsd", r"bsd 3 clause(?: licen[cs]e)?"),
    ("bsd-4", "bsd", r"(?:4 clause|four clause|original) bsd(?: licen[cs]e)?"),
    ("bsd-4", "bsd", r"bsd 4 clause(?: licen[cs]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("gpl-1", "general public", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("gpl-2", "general public", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl(?: version)? ?v?2(?: 0)?"),
    ("gpl-3", "general public", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl(?: version)? ?v?3(?: 0)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e"),
    ("gpl", "gpl", r"gnu gpl|gpl licen[cs]ed?"),
    ("lgpl-2", "general public", r"(?:gnu )?(?:library|lesser) general public licen[cs]e(?: version| v)? ?2(?: [01])?"),
    ("lgpl-2", "lgpl", r"(?:gnu )?lgpl(?: version)? ?v?2(?: [01])?"),
    ("lgpl-3", "general public", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl(?: version)? ?v?3(?: 0)?"),
    ("lgpl", "general public", r"(?:gnu )?(?:library|lesser) general public licen[cs]e"),
    ("lgpl", "lgpl", r"gnu lgpl|lgpl licen[cs]ed?"),
    ("agpl-3", "general public", r"(?:gnu )?affero general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl(?: version)? ?v?3(?: 0)?"),
    ("agpl", "general public", r"(?:gnu )?affero general public licen[cs]e"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e(?: version)?(?: 1 [123])?"),
    ("mpl-1", "mozilla public", r"mozilla public licen[cs]e(?: version| v)? ?1(?: [01])?"),
    ("mpl-2", "mozilla public", r"mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("mpl-2", "mpl 2", r"mpl 2(?: 0)?"),
    ("mpl", "mozilla public", r"mozilla public licen[cs]e"),
    ("epl-1", "eclipse public", r"eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("epl-2", "eclipse public", r"eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("epl", "eclipse public", r"eclipse public licen[cs]e"),
    ("eupl", "european union public", r"european union public licen[cs]e(?: version| v)?(?: 1 [012])?"),
    ("eupl", "eupl", r"eupl(?: v)?(?: 1 [012])?"),
    ("cddl", "common development", r"common development and distribution licen[cs]e(?: version)?(?: 1 [01])?"),
    ("cddl", "cddl", r"cddl(?: 1 [01])?"),
    ("cpl", "common public", r"common public licen[cs]e(?: version)?(?: 1 0)?"),
    ("isc", "isc lic", r"isc licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("boost", "boost software", r"boost software licen[cs]e(?: version)?(?: 1 0)?"),
    ("artistic", "artistic lic", r"(?:perl )?artistic licen[cs]e(?: version)?(?: [12] 0)?"),
    ("unlicense", "unlicen", r"(?:the )?unlicen[cs]e"),
    ("wtfpl", "wtfpl", r"wtfpl(?: version)?(?: 2)?"),
    ("psf", "python", r"python(?: software foundation)? licen[cs]e(?: version)?(?: 2)?"),
    ("postgresql", "postgresql lic", r"postgresql licen[cs]e"),
    ("php", "php lic", r"php licen[cs]e(?: version)?(?: 3(?: 01?)?)?"),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e(?: version)?(?: 1 1)?"),
    ("odbl", "open database", r"open database licen[cs]e(?: v1 0)?"),
    ("odbl", "odbl", r"odbl(?: 1 0)?"),
    ("odc-by", "open data commons", r"open data commons attribution licen[cs]e"),
    ("ogl", "open government", r"open government licen[cs]e(?: version| v)?(?: ?[123](?: 0)?)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "creative commons", r"creative commons zero(?: 1 0)?"),
    *(
        (f"cc-by{label}", start, rf"{start}{terms}(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?")
        for start in ("cc by", "creative commons by", "creative commons attribution")
        for label, terms in {
            "": "",
            "-sa": " (?:sa|share ?alike)",
            "-nd": " (?:nd|no ?deriv(?:ative)?s?)",
            "-nc": " (?:nc|non ?commercial)",
            "-nc-sa": " (?:nc|non ?commercial) (?:sa|share ?alike)",
            "-nc-nd": " (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s?)",
        }.items()
    ),
    ("public-domain", "public domain", r"public domain"),
    ("proprietary", "proprietary", r"proprietary(?: software)? licen[cs]e"),
]

#: How names are used: priority, certainty and pattern around the name.
FORMS = [
    (3, 1.0, r"spdx licen[cs]e identifier {name}"),
    (3, 0.95, r"(?:dual )?(?:licen[cs]ed|released|distributed|redistributed|published|available|provided|offered|covered|shared) under(?: the)?(?: terms(?: and conditions)? of| conditions of)?(?: the| an?)? {name}"),
    (3, 0.9, r"(?:under|subject to|accept|to) the terms(?: and conditions)? of(?: the| an?)? {name}"),
    (2, 0.85, r"licen[cs]e (?:is |type )?(?:the )?{name}"),
    (1, 0.6, r"{name}"),
]

#: Sentences of license texts and other notices: label, priority, certainty, keyword, pattern.
SENTENCES = [
    ("mit", 3, 1.0, "identifier", r"spdx licen[cs]e identifier mit"),
    ("isc", 3, 1.0, "identifier", r"spdx licen[cs]e identifier isc"),
    ("zlib", 3, 1.0, "identifier", r"spdx licen[cs]e identifier zlib"),
    ("boost", 3, 1.0, "identifier", r"spdx licen[cs]e identifier bsl 1 0"),
    ("mit", 3, 0.95, "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", 3, 0.95, "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", 3, 0.9, "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3", 3, 0.95, "endorse or promote", r"neither the name of .{1,100}? may be used to endorse or promote products derived from this software"),
    ("bsd-4", 3, 0.95, "advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledg?ement"),
    ("gpl", 3, 0.9, "free software", r"this program is free software you can redistribute it and or modify it"),
    ("lgpl", 3, 0.9, "free software", r"this library is free software you can redistribute it and or modify it"),
    ("zlib", 3, 0.95, "provided as is", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("apache-2", 3, 0.95, "compliance with the license", r"you may not use this file except in compliance with the licen[cs]e"),
    ("mpl-2", 3, 0.95, "source code form", r"this source code form is subject to the terms of the mozilla public licen[cs]e"),
    ("unlicense", 3, 0.95, "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("boost", 3, 0.95, "hereby granted", r"permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy of the software"),
    ("gfdl", 3, 0.95, "invariant sections", r"with no invariant sections no front cover texts and no back cover texts"),
    ("public-domain", 3, 0.9, "public domain", r"(?:dedicated|released|placed) (?:in|to|into) the public domain"),
    ("proprietary", 1, 0.4, "all rights reserved", r"all rights reserved"),
    ("proprietary", 2, 0.8, "permission", r"(?:may not|must not|no part of this .{1,40}? may) be (?:reproduced|copied|distributed) .{0,60}?without (?:the )?(?:prior |express |written )+permission"),
    ("proprietary", 2, 0.8, "confidential", r"confidential and proprietary"),
]

def rules() -> list[dict]:
    """All rules in order: the phrases, then the license sentences, then every name in every form."""
    found = [(label, 0, 1.0, phrase, phrase) for phrase, label in PHRASES.items()]
    found += SENTENCES
    for priority, certainty, form in FORMS:
        for label, keyword, name in NAMES:
            found.append((label, priority, certainty, keyword, form.replace("{name}", f"(?:{name})")))
    columns = ("label", "priority", "certainty", "keyword", "pattern")
    return [dict(zip(columns, (*rule[:4], f"(?<![^ ])(?:{rule[4]})(?![^ ])"), strict=True)) for rule in found]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def match_rules(docs: DataFrame) -> DataFrame:
    """`_key`, `n_words`, and for each rule that matches, the words in and between its matches (`hits`)."""
    by_keyword = {}
    for rule in rules():
        by_keyword.setdefault(rule["keyword"], []).append(rule)
    as_table = "array<struct<keyword: string, rules: array<struct<label: string, priority: int, certainty: double, pattern: string>>>>"
    table = F.from_json(F.lit(json.dumps([{"keyword": k, "rules": group} for k, group in by_keyword.items()])), as_table)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), BETWEEN_WORDS, " "))
    hinted = reduce(or_, (F.col("low").contains(keyword) for keyword in by_keyword))
    low = F.col("low")
    possible = F.flatten(F.transform(F.filter(table, lambda group: low.contains(group["keyword"])), lambda group: group["rules"]))
    matching = F.filter(possible, lambda rule: F.regexp_like(low, rule["pattern"]))
    hits = F.transform(
        matching,
        lambda rule: F.struct(
            rule["label"].alias("label"), rule["priority"].alias("priority"), rule["certainty"].alias("certainty"),
            F.transform(F.split(low, rule["pattern"], -1), _spaces).alias("between"),
            F.transform(F.regexp_extract_all(low, rule["pattern"], F.lit(0)), _spaces).alias("inside"),
        ),
    )
    # Beyond ASCII, no letter of the phrases has another upper case, so `lower` finds just what lower-casing A to Z would.
    return (
        docs.select(KEY, F.lower(words).alias("low"))
        .select(KEY, F.when(low == "", 0).otherwise(_spaces(low) + 1).cast("long").alias("n_words"), F.when(hinted, low).alias("low"))
        .select(KEY, "n_words", F.when(low.isNotNull(), hits).alias("hits"))
    )


def detections(matched: DataFrame) -> DataFrame:
    """Every match as `_key`, `label`, `priority`, `certainty`, and its words from `start` to `end`, without those inside better ones."""
    rule = matched.select(KEY, F.posexplode("hits").alias("rule", "hit")).select(KEY, "rule", "hit.*")
    pieces = rule.select(KEY, "rule", "label", "priority", "certainty", F.posexplode(F.arrays_zip("between", "inside")).alias("at", "piece"))
    so_far = Window.partitionBy(KEY, "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    inside = F.coalesce("piece.inside", F.lit(0))
    start = F.sum(F.col("piece.between") + inside).over(so_far) - inside
    found = (
        pieces.withColumn("start", start).filter("piece.inside is not null")
        .select(KEY, "rule", "label", "priority", "certainty", "start", (F.col("start") + inside + 1).alias("end"))
    )
    # Outer matches come first, so whatever covers a match stands before it.
    before = Window.partitionBy(KEY).orderBy("start", F.desc("end"), F.desc("priority"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    levels = sorted({priority for priority, *_ in FORMS})
    covers = [(F.col("priority") <= level) & (F.max(F.when(F.col("priority") >= level, F.col("end"))).over(before) >= F.col("end")) for level in levels]
    hidden = F.coalesce(F.greatest(*(F.coalesce(c, F.lit(False)) for c in covers)), F.lit(False))
    return found.withColumn("hidden", hidden & (F.col("priority") > 0)).filter("not hidden").drop("hidden", "rule")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """`docs` without `text`, plus the licenses it names.

    `n_words` counts words, runs of ASCII letters, digits and all beyond ASCII. `n_base` counts the places of the fixed
    `PHRASES`, `first_word` and `last_word` are the first and last word where one starts (from 0; null without any), and
    `base_labels` their licenses. `labels` adds what the other rules detect; both are arrays without repetition, in
    order. `score` is the certainty of the surest detection, 0 without any.

    Every row is kept. Null and empty texts have no words and no labels. Rows with the same id, or none, are scanned
    each on their own. Existing columns of the seven names are replaced.
    """
    new = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    docs = with_own(docs, "text", *new)
    matched = materialize(match_rules(docs))
    base = F.col("priority") == 0
    summary = detections(matched).groupBy(KEY).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.sort_array(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"), F.sort_array(F.collect_set("label")).alias("labels"),
        F.max("certainty").alias("score"),
    )
    none = F.array().cast("array<string>")
    columns = {
        "n_words": F.col("n_words"), "n_base": F.coalesce("n_base", F.lit(0)).cast("long"), "first_word": F.col("first_word").cast("long"),
        "last_word": F.col("last_word").cast("long"), "base_labels": F.coalesce("base_labels", none), "labels": F.coalesce("labels", none),
        "score": F.coalesce("score", F.lit(0.0)),
    }
    found = matched.select(KEY, "n_words").join(summary, KEY, "left").select(KEY, *(column.alias(name) for name, column in columns.items()))
    return docs.select(KEY, "own").join(found, KEY).select("own.*", *new)
