"""Finding license texts by ordered signature rules.

A rule is a regular expression over normalised words (lower-case letters and
digits, one space between words), with a label, a keyword without which it
can't match, and a place in the order. Each detection is an interval of words.
One that lies within a wider one is suppressed, and so is one that an earlier rule
finds at the very same words: "lesser general public license" doesn't count as
a "general public license" as well. Detections that only overlap both stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.llm.tables import read

# Characters that separate words, before and after lower-casing A-Z.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, keyword and name pattern of license families, most specific first.
FAMILIES = (
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl", "library", "(?:gnu )?library general public licen[cs]e"),
    ("gpl", "gnu", "gnu (?:general public licen[cs]e|gpl)"),
    ("gpl", "general", "general public licen[cs]e"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[cs]e"),
    ("apache", "apache", "apache (?:software )?licen[cs]e"),
    ("mit", "mit", "(?:the )?mit licen[cs]e"),
    ("mit", "expat", "expat licen[cs]e"),
    ("bsd-4-clause", "clause", "(?:4|four) clause bsd(?: licen[cs]e)?"),
    ("bsd-3-clause", "clause", "(?:3|three) clause bsd(?: licen[cs]e)?"),
    ("bsd-2-clause", "clause", "(?:2|two) clause bsd(?: licen[cs]e)?"),
    ("bsd", "bsd", "(?:new |modified |simplified )?bsd(?: style)? licen[cs]e"),
    ("isc", "isc", "isc licen[cs]e"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("edl", "eclipse", "eclipse distribution licen[cs]e"),
    ("cddl", "distribution", "common development and distribution licen[cs]e"),
    ("cpl", "common", "common public licen[cs]e"),
    ("eupl", "european", "european union public licen[cs]e"),
    ("artistic", "artistic", "(?:clarified )?artistic licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("bsl", "boost", "boost software licen[cs]e"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("psf", "python", "python software foundation licen[cs]e"),
    ("php", "php", "php licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("ofl", "font", "(?:sil )?open font licen[cs]e"),
    ("odbl", "database", "open database licen[cs]e"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e"),
    ("osl", "open", "open software licen[cs]e"),
    ("afl", "academic", "academic free licen[cs]e"),
    ("ecl", "educational", "educational community licen[cs]e"),
    ("upl", "universal", "universal permissive licen[cs]e"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? licen[cs]e"),
    ("cc-by-nc-sa", "commons", "creative commons (?:by nc sa|attribution non ?commercial share ?alike)(?: licen[cs]e)?"),
    ("cc-by-nc-nd", "commons", "creative commons (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s)(?: licen[cs]e)?"),
    ("cc-by-nc", "commons", "creative commons (?:by nc|attribution non ?commercial)(?: licen[cs]e)?"),
    ("cc-by-sa", "commons", "creative commons (?:by sa|attribution share ?alike)(?: licen[cs]e)?"),
    ("cc-by-nd", "commons", "creative commons (?:by nd|attribution no ?deriv(?:ative)?s)(?: licen[cs]e)?"),
    ("cc0", "cc0", "(?:creative commons )?cc0"),
    ("cc-by", "commons", "creative commons (?:by|attribution)(?: licen[cs]e)?"),
    ("cc", "commons", "creative commons licen[cs]e"),
)

# Label, keyword and pattern of short names, with their versions.
SHORT_NAMES = (
    ("agpl", "agpl", "(?:gnu )?agpl(?: ?v?[0-9])?(?: [0-9])?(?: licen[cs]e)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: ?v?[0-9])?(?: [0-9])?(?: licen[cs]e)?"),
    ("gpl", "gpl", "(?:gnu )?gpl(?: ?v?[0-9])?(?: [0-9])?(?: licen[cs]e)?"),
    ("apache", "apache", "apache v?2(?: 0)?(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause(?: licen[cs]e)?"),
    ("mpl", " mpl ", "mpl(?: v?[0-9](?: [0-9])?)?(?: licen[cs]e)?"),
    ("epl", " epl ", "epl v?[0-9](?: [0-9])?(?: licen[cs]e)?"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa(?: [0-9] [0-9])?"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd(?: [0-9] [0-9])?"),
    ("cc-by-nc", "cc by", "cc by nc(?: [0-9] [0-9])?"),
    ("cc-by-sa", "cc by", "cc by sa(?: [0-9] [0-9])?"),
    ("cc-by-nd", "cc by", "cc by nd(?: [0-9] [0-9])?"),
    ("cc-by", "cc by", "cc by(?: [0-9] [0-9])?"),
)

# How a family's name occurs; {} stands for it. The longest forms come first.
FORMS = (
    "(?:is |are )?(?:re)?licensed under (?:the )?(?:terms of (?:the )?)?{}(?: version [0-9]+(?: [0-9]+){0,3}| v?[0-9]+(?: [0-9]+){0,3})?(?: or (?:any |at your option any )?later(?: version)?)?",
    "(?:distributed|released|available|published) under (?:the )?(?:terms of (?:the )?)?{}(?: version [0-9]+(?: [0-9]+){0,3}| v?[0-9]+(?: [0-9]+){0,3})?",
    "{} (?:version |v)?[0-9]+(?: [0-9]+){0,3}(?: or (?:any )?later(?: version)?| only)?",
    "{}",
)

# Label, keyword and pattern of sentences that the licenses themselves hold.
SENTENCES = (
    ("mit", "charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "fee", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e"),
    ("zlib", "implied", "this software is provided as is without any express or implied warranty"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
)

# Machine-readable tags: "SPDX-License-Identifier: " and the start of an identifier.
TAGS = ("agpl", "lgpl", "gpl", "apache", "mit", "bsd", "isc", "mpl", "epl", "cddl", "eupl", "artistic", "zlib", "bsl", "unlicense", "psf", "ofl", "odbl", "cc0", "cc by", "upl", "ncsa")


def rules() -> list[tuple[str, str, str]]:
    """(label, keyword, pattern) of every rule in the order they run."""
    tags = [(t.replace(" ", "-"), "spdx", f"spdx licen[cs]e identifier {t}(?: [0-9]+){0,3}") for t in TAGS]
    named = [(label, keyword, form.replace("{}", name)) for form in FORMS for label, keyword, name in FAMILIES]
    return [*tags, *SENTENCES, *named, *SHORT_NAMES]


GATE = sorted({keyword for _, keyword, _ in rules()} | {"license"})


def normalised(text: Column) -> Column:
    """Words with one space before, between and after them."""
    parts = F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), SEPARATORS, " ")
    return parts


def n_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


FOUND = "array<struct<start:int,back:int,rule:int,label:string>>"


def detections(norm: Column) -> Column:
    """All places where rules match, as structs of the first word, the negated end (exclusive), the rule's number and its label."""
    table = F.array(*(F.struct(F.lit(a).alias("label"), F.lit(k).alias("keyword"), F.lit(f"(?<= ){p}(?= )").alias("pattern"), F.lit(i).alias("rule")) for i, (a, k, p) in enumerate(rules())))

    def places(rule: Column) -> Column:
        """Matches get marks around them, which then tell the words they begin and end with."""
        marked = F.split(F.regexp_replace(norm, rule["pattern"], F.lit("\x01$0\x02")), " ")

        def at(has: Callable[[Column], Column]) -> Column:
            return F.filter(F.transform(marked, lambda w, i: F.when(has(w), i)), lambda i: i.isNotNull())

        starts, ends = at(lambda w: F.startswith(w, F.lit("\x01"))), at(lambda w: F.endswith(w, F.lit("\x02")))
        return F.zip_with(starts, ends, lambda a, b: F.struct((a - 1).alias("start"), (-b).alias("back"), rule["rule"].alias("rule"), rule["label"].alias("label"))).cast(FOUND)

    def apply(found: Column, rule: Column) -> Column:
        has = F.contains(norm, rule["keyword"]) & F.regexp_like(norm, rule["pattern"])
        return F.when(has, F.concat(found, places(rule))).otherwise(found)

    return F.aggregate(table, F.array().cast(FOUND), apply)


def _before(values: Column) -> Column:
    """For each value the greatest one before it, or 0, in as many steps as the array's length has binary digits."""

    def shifted(x: Column, by: Column) -> Column:
        return F.concat(F.array_repeat(F.lit(0), F.least(by, F.size(x)).cast("int")), F.slice(x, 1, F.greatest(F.size(x) - by, F.lit(0)).cast("int")))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))
    return F.aggregate(steps, shifted(values, F.lit(1)), lambda x, k: F.zip_with(x, shifted(x, F.pow(F.lit(2), k).cast("int")), lambda a, b: F.greatest(a, b)))


def resolved(found: Column) -> Column:
    """The detections that lie in no other one, in order, as structs of start, end (exclusive), label and `new`, the words that none before covers."""

    def alone(ordered: Column) -> Column:
        ends = F.transform(ordered, lambda d: -d["back"])
        paired = F.zip_with(ordered, _before(ends), lambda d, before: F.struct(d["start"].alias("start"), (-d["back"]).alias("end"), d["label"].alias("label"), (-d["back"] - F.greatest(d["start"], before)).alias("new"), (before < -d["back"]).alias("stays")))
        kept = F.filter(paired, lambda d: d["stays"])
        return F.transform(kept, lambda d: F.struct(d["start"].alias("start"), d["end"].alias("end"), d["label"].alias("label"), d["new"].alias("new")))

    # A wider detection comes before those within it, an earlier rule's before equal ones.
    return F.transform(F.array(F.array_sort(found)), alone)[0]


def scanned(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The columns `keep` of every document and what the rules find in its text.

    n_base, first_word, last_word and base_labels tell of the base phrases
    alone; `detections` are intervals of words with labels, and `score` is the share of words that
    lie in them. NULL and empty texts have none; long ones are scanned whole. Nothing is shuffled.
    """
    any_base = "|".join(BASE_PHRASES)
    rows = docs.select(*keep, normalised(F.col(text)).alias("norm"))
    rows = rows.withColumn("n_words", (n_spaces(F.col("norm")) - 1).cast("long"))
    lowered = F.translate("norm", UPPER, LOWER)
    # Keywords are looked for without regard to case before a text is lower-cased.
    maybe = F.regexp_like("norm", F.lit("(?i)" + "|".join(GATE)))
    rows = rows.withColumn("norm", F.when(maybe, lowered))
    rows = rows.withColumns({
        "n_base": F.coalesce(F.regexp_count("norm", F.lit(f"(?<= )(?:{any_base})(?= )")), F.lit(0)).cast("long"),
        "found": F.when(F.col("norm").isNotNull(), detections(F.col("norm"))),
    })
    none = F.array().cast("array<struct<start:int,end:int,label:string,new:int>>")
    rows = rows.withColumn("found", F.when(F.size("found") > 0, resolved(F.col("found"))).otherwise(none))
    has = F.col("n_base") > 0
    before = {"first_word": f"(?s)^(.*?) (?:{any_base}) ", "last_word": f"(?s)^(.*) (?:{any_base}) "}
    base = F.array(*(F.when(F.contains("norm", F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in BASE_PHRASES.items()))
    base = F.when(has, F.array_sort(F.array_compact(base))).otherwise(F.array().cast("array<string>"))
    labels = F.array_sort(F.array_union(base, F.transform("found", lambda d: d["label"])))
    inside = F.aggregate("found", F.lit(0), lambda n, d: n + d["new"])
    return rows.select(
        *keep,
        "n_words",
        "n_base",
        *(F.when(has, n_spaces(F.regexp_extract("norm", pattern, 1))).cast("long").alias(name) for name, pattern in before.items()),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.size("found") > 0, inside / F.col("n_words")).otherwise(0.0).cast("double").alias("score"),
        F.transform("found", lambda d: d.dropFields("new")).alias("detections"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document."""
    return scanned(read(spark, folder, "documents"), "text", ["doc_id"])
