"""License notices in documents.

Method: ordered signature rules. Each rule is a regular expression over the
lower-case words of a text, and is only tried on texts that hold one of its keywords.
Of the detections, one that lies within a longer one of no worse rank is
suppressed, and so is one on the same words as a better one. All steps are DataFrame
expressions.

The rules are made from two tables. One has sentences by which the text of a
license is known without its name. The other has names of licenses, which are
sought in a few forms: an identifier line, a notice that something is under a
license, and a title. More specific forms rank before others.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import as_variable, running, whole_text

# Words are runs of digits, ASCII letters and all characters outside ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Plain phrases that are always reported, wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# The parts of Creative Commons names, written out or short.
CC_BY = "(?:creative commons attribution|cc by)"
NC = "(?:non ?commercial|nc)"
ND = "(?:no ?derivatives|no ?derivs|nd)"
SA = "(?:share ?alike|sa)"
NC_WORDS, ND_WORDS, SA_WORDS = "noncommercial|commercial|nc", "noderivatives|derivatives|noderivs|derivs|nd", "sharealike|alike|sa"

# License, its keywords, its name as a pattern over words, and its versions. Every way to write the
# name holds a keyword.
LICENSES = (
    ("apache", "apache", "apache(?: software)?", "1 0|1 1|2 0"),
    ("mit", "mit", "mit", ""),
    ("mit-0", "mit", "mit(?: no attribution| 0)", ""),
    ("x11", "x11", "x11", ""),
    ("isc", "isc", "isc", ""),
    ("bsd-2-clause", "bsd|freebsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)", ""),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)", ""),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)", ""),
    ("0bsd", "bsd|0bsd", "(?:zero clause bsd|bsd zero clause|0bsd)", ""),
    ("gpl", "general", "(?:gnu )?general public", "1 0|2 0|3 0|1|2|3"),
    ("lgpl", "general", "(?:gnu )?(?:lesser|library) general public", "2 0|2 1|3 0|2|3"),
    ("agpl", "affero", "(?:gnu )?affero general public", "1 0|3 0|3"),
    ("gpl", "gpl", "(?:gnu )?gpl", "1 0|2 0|3 0|1|2|3"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", "2 0|2 1|3 0|2|3"),
    ("agpl", "agpl", "(?:gnu )?agpl", "1 0|3 0|3"),
    ("gfdl", "documentation", "(?:gnu )?free documentation", "1 1|1 2|1 3"),
    ("mpl", "mozilla", "mozilla public", "1 0|1 1|2 0"),
    ("epl", "eclipse", "eclipse public", "1 0|2 0"),
    ("edl", "eclipse", "eclipse distribution", "1 0"),
    ("cpl", "common", "common public", "1 0"),
    ("cddl", "cddl|development", "(?:common development and distribution|cddl)", "1 0|1 1"),
    ("eupl", "eupl|european", "(?:european union public|eupl)", "1 0|1 1|1 2"),
    ("osl", "open", "open software", "1 0|2 0|2 1|3 0"),
    ("afl", "academic", "academic free", "1 1|1 2|2 0|2 1|3 0"),
    ("artistic", "artistic", "artistic", "1 0|2 0"),
    ("bsl", "boost", "boost software", "1 0"),
    ("busl", "business", "business source", "1 0|1 1"),
    ("sspl", "server", "server side public", "1"),
    ("elastic", "elastic", "elastic", "1 0|2 0"),
    ("unlicense", "unlicense", "(?:the )?unlicense", ""),
    ("wtfpl", "wtfpl", "wtfpl", "1|2"),
    ("zlib", "zlib", "zlib", ""),
    ("libpng", "libpng", "libpng", "2 0"),
    ("openssl", "openssl", "openssl", ""),
    ("python", "python", "python(?: software foundation)?", "2 0"),
    ("php", "php", "php", "3 0|3 01"),
    ("ruby", "ruby", "ruby", ""),
    ("perl", "perl", "perl", "5"),
    ("postgresql", "postgresql", "postgresql", ""),
    ("ofl", "font", "(?:sil )?open font", "1 0|1 1"),
    ("odbl", "database", "open(?: data commons)? database", "1 0"),
    ("odc-by", "attribution", "open data commons attribution", "1 0"),
    ("pddl", "dedication", "(?:open data commons )?public domain dedication(?: and)?", "1 0"),
    ("cc0", "cc0", "cc0", "1 0"),
    ("cc-by", "attribution|cc", CC_BY, "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-sa", SA_WORDS, f"{CC_BY} {SA}", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nd", ND_WORDS, f"{CC_BY} {ND}", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc", NC_WORDS, f"{CC_BY} {NC}", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-sa", NC_WORDS, f"{CC_BY} {NC} {SA}", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-nd", NC_WORDS, f"{CC_BY} {NC} {ND}", "1 0|2 0|2 5|3 0|4 0"),
    ("ms-pl", "microsoft", "microsoft public", ""),
    ("ms-rl", "microsoft", "microsoft reciprocal", ""),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?", ""),
    ("upl", "universal", "universal permissive", "1 0"),
    ("vim", "vim", "vim", ""),
    ("w3c", "w3c", "w3c(?: software)?", ""),
    ("qpl", "q", "q public", "1 0"),
    ("ipl", "ibm", "ibm public", "1 0"),
    ("apsl", "apple", "apple public source", "1 0|1 1|1 2|2 0"),
    ("llama", "llama", "llama(?: [0-9]+(?: [0-9]+)?)? community", ""),
    ("openrail", "rail|openrail", "(?:creativeml )?open ?rail(?: m)?", ""),
)

# Openings that several licenses share.
GRANT = "permission is hereby granted free of charge"
MIT_GRANT = f"{GRANT} to any person obtaining a copy of this software and associated documentation files"
BSD_GRANT = "redistribution and use in source and binary forms"
ISC_GRANT = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"

# License, a keyword, a sentence of its text as a pattern over words, and whether the sentence is its
# own. Others are those of the most common license that has them, and yield to more exact ones. Some
# sentences count only if a text that follows has other words, or lacks some.
TEXTS = (
    ("mit", "hereby", GRANT, False),
    ("mit", "hereby", MIT_GRANT, False),
    ("mit-0", "hereby", MIT_GRANT, True, "is furnished to do so the software is provided"),
    ("x11", "hereby", MIT_GRANT, True, "except as contained in this notice the name"),
    ("ncsa", "hereby", f"{MIT_GRANT} the [^ ]+ to deal with the software", True),
    ("bsl-1.0", "hereby", f"{GRANT} to any person or organization obtaining a copy of the software", True),
    ("ofl", "hereby", f"{GRANT} to any person obtaining a copy of the font software", True),
    ("bsd", "redistribution", BSD_GRANT, False),
    ("bsd-2-clause", "redistribution", BSD_GRANT, True, "provided with the distribution this software is provided"),
    ("bsd-3-clause", "redistribution", BSD_GRANT, True, "endorse or promote products", "all advertising materials|the end user documentation"),
    ("bsd-4-clause", "redistribution", BSD_GRANT, True, "all advertising materials"),
    ("apache-1.1", "redistribution", BSD_GRANT, True, "the end user documentation included with the redistribution"),
    ("0bsd", "hereby", ISC_GRANT, True),
    ("isc", "hereby", f"{ISC_GRANT} provided that", True),
    ("hpnd", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted", True),
    ("postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted", True),
    ("zlib", "anyone", "permission is granted to anyone to use this software for any purpose", True),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", True),
    ("wtfpl", "fuck", "you just do what the fuck you want to", True),
    ("cc0-1.0", "hereby", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives", True),
    ("apache-2.0", "hereby", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable", True),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0", True),
    ("artistic-1.0", "package", "the intent of this document is to state the conditions under which a package may be copied", True),
    ("artistic-2.0", "package", "this license establishes the terms under which a given free software package may be copied", True),
    *(
        (f"{label}-{number.replace(' ', '.')}", "gnu", f"under the terms of the gnu {name} public license as published by the free software foundation either version {number} of the license", True)
        for label, name, numbers in (("gpl", "general", "1|2|3"), ("lgpl", "(?:lesser|library) general", "2|2 1|3"), ("agpl", "affero general", "3"))
        for number in numbers.split("|")
    ),
)

# Words of identifiers and of the expressions that join them, as in "MIT OR Apache-2.0".
EXPRESSION = "|".join(sorted({word for label, *_ in LICENSES for word in label.split("-")} | {"[0-9]+", "or", "and", "with", "only", "later"}))

# Form, its pattern around a license's name, its score, and the keyword that replaces those of the name, which can
# then be its identifier too. The first that fits a place ranks highest.
FORMS = (
    ("spdx license identifier {name}(?: license)?{version}", 1.0, "spdx"),
    (f"spdx license identifier (?:(?:{EXPRESSION}) ){{{{1,20}}}}?{{name}}{{version}}", 1.0, "spdx"),
    ("(?:licensed|released|distributed|available) under (?:the )?(?:terms of (?:the )?)?{name}(?: licen[cs]e)?{version}", 0.95, None),
    (f"licensed under (?:the )?(?:(?:{EXPRESSION}) ){{{{1,20}}}}?{{name}}{{version}}", 0.95, None),
    ("{name} licen[cs]e{version}", 0.8, None),
    ("{name}{version}(?: international| unported| generic)? licen[cs]e", 0.8, None),
)
VERSION = "(?: version)? v?{number}"

# What a text must hold for any rule to fit.
GATE = f" (?:licen[cs]ed?|spdx|under|{'|'.join(sorted({keyword for _, keyword, *_ in TEXTS}))}) "

# Patterns that fit any text, and none.
ANY, NONE = "", "(?!)"


def rules() -> list[dict]:
    """Every rule. Rules rank by their form, and of one form those that name a version rank before those that don't. Sentences of license texts rank with the first form."""
    rule = lambda rank, label, keywords, pattern, score, later=ANY, never=NONE: {
        "rank": rank, "label": label, "keywords": keywords, "pattern": f"(?<= ){pattern}(?= )", "score": score, "later": later, "never": never
    }
    found = [rule(int(not own), label, [keyword], pattern, 0.95 if own else 0.8, *follows) for label, keyword, pattern, own, *follows in TEXTS]
    for place, (form, score, keyword) in enumerate(FORMS):
        for with_version in (True, False):
            for label, keywords, name, versions in LICENSES:
                numbers = versions.split("|") if with_version and versions else [] if with_version else [""]
                if keyword:
                    keywords, name = keyword, f"(?:{name}|{label.replace('-', ' ')})"
                for number in numbers:
                    pattern = form.format(name=name, version=VERSION.format(number=number) if number else "")
                    own = f"{label}-{number.replace(' ', '.')}" if number else label
                    found.append(rule(2 * place + (not number), own, keywords.split("|"), pattern, score))
    return found


def count_words(spaced: Column) -> Column:
    return F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))


def places(text: Column, pattern: Column, later: Column | None = None, never: Column | None = None) -> Column:
    """Where a pattern matches a text of words with single spaces around them: ``start`` and ``end`` in words, the end exclusive.

    The text from a match to the next must fit ``later`` and not ``never``, if given.
    """
    cut = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    match_words = lambda piece: count_words(F.coalesce(piece["match"], F.lit("")))

    def place(found: Column) -> Column:
        # The space before a match ends the text before it, and the one after it begins the next.
        words = F.transform(found, lambda piece: count_words(piece["before"]) + match_words(piece))
        ends = running(words, F.lit(0), "int", lambda total, n: total + n)
        spans = F.zip_with(found, ends, lambda piece, end: F.struct((end - match_words(piece) - 1).alias("start"), end.alias("end"), piece["match"].alias("match")))
        if later is None:
            return F.filter(spans, lambda span: span["match"].isNotNull())
        after = lambda i: F.get(found, i + 1)["before"]
        return F.filter(spans, lambda span, i: span["match"].isNotNull() & F.rlike(after(i), later) & ~F.rlike(after(i), never))

    return as_variable(cut, place)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License notices of every document.

    Returns ``doc_id``, ``n_words``, ``phrases`` (places of `PHRASES`, with
    ``start``, ``end`` and ``label``) and ``detections`` (of the rules, with
    ``rank`` and ``score`` too), both ordered by start. A null or empty text has
    no words and nothing is found. Repeated rows and null ids are kept; other
    columns of ``docs`` are not used.
    """
    all_rules = rules()
    table = F.from_json(F.lit(json.dumps(all_rules)), "array<struct<rank:int,label:string,keywords:array<string>,pattern:string,score:double,later:string,never:string>>")
    keywords = F.array(*map(F.lit, sorted({word for rule in all_rules for word in rule["keywords"]})))
    # Only letters outside ASCII that no phrase or rule holds are lowered beyond A-Z, so words stay as many.
    rows = docs.select("doc_id", F.regexp_replace(F.concat(F.lit(" "), F.lower(whole_text()), F.lit(" ")), BETWEEN_WORDS, " ").alias("spaced"))
    text = F.col("spaced")
    with_label = lambda spans, **more: F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), *(v.alias(k) for k, v in more.items())))
    no_phrase = F.array().cast("array<struct<start:int,end:int,label:string>>")
    phrases = [
        F.when(F.contains(text, F.lit(f" {phrase} ")), with_label(places(text, F.lit(f"(?<= ){phrase}(?= )")), label=F.lit(label))).otherwise(no_phrase)
        for phrase, label in PHRASES.items()
    ]
    rows = rows.select(
        "doc_id",
        "spaced",
        (count_words(text) - 1).cast("long").alias("n_words"),
        F.array_sort(F.concat(*phrases)).alias("phrases"),
        F.when(text.rlike(GATE), F.array_intersect(F.split(text, " "), keywords)).otherwise(F.array().cast("array<string>")).alias("keywords"),
    )
    tried = F.filter(table, lambda rule: F.arrays_overlap("keywords", rule["keywords"]))
    found = F.transform(tried, lambda rule: with_label(places(text, rule["pattern"], rule["later"], rule["never"]), rank=rule["rank"], label=rule["label"], score=rule["score"]))
    no_detection = F.array().cast("array<struct<start:int,end:int,rank:int,label:string,score:double>>")
    rows = rows.withColumn("all", F.when(F.size("keywords") > 0, F.array_distinct(F.array_sort(F.flatten(found)))).otherwise(no_detection))
    # What contains a detection starts at most a rule's reach away, so it is among the nearest in this order.
    around = lambda i: F.slice("all", F.greatest(i - 99, F.lit(1)), F.lit(200))
    longer = lambda x, y: y["end"] - y["start"] > x["end"] - x["start"]
    covers = lambda x, y: (y["start"] <= x["start"]) & (y["end"] >= x["end"]) & ((y["rank"] < x["rank"]) | longer(x, y) & (y["rank"] == x["rank"]))
    own = F.filter("all", lambda x, i: ~F.exists(around(i), lambda y: covers(x, y)))
    return rows.select("doc_id", "n_words", "phrases", own.alias("detections"))
