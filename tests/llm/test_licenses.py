"""License notices against a plain search of phrases."""

from __future__ import annotations

import random
import re
from itertools import product

from starmart.llm import licenses


def plain(text: str) -> tuple[int, list]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase, label in licenses.PHRASES.items():
        own = phrase.split()
        found += [(i, i + len(own), label) for i in range(len(words)) if words[i : i + len(own)] == own]
    return len(words), sorted(found)


def test_phrases_in_random_texts(spark, docs):
    chance = random.Random(2)
    parts = ["cc", "by", "CC-BY", "General", "public", "license", "all rights", "reserved", "é", "K", "İ", ", ", "\n", "ccby", "under the MIT"]
    texts = [" ".join(chance.choices(parts, k=chance.randint(0, 25))) for _ in range(3000)]
    texts += [r.text for r in docs.collect()]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.scan_licenses(frame).collect():
        assert (row.n_words, [tuple(p) for p in row.phrases]) == plain(texts[row.doc_id]), texts[row.doc_id][:200]


def test_rules_and_suppression(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0.": [(0, 8, "apache-2.0")],
        "Released under the MIT License.": [(0, 5, "mit")],
        "SPDX-License-Identifier: GPL-3.0": [(0, 6, "gpl-3.0")],
        "the GNU Lesser General Public License v2.1 applies": [(1, 8, "lgpl-2.1")],
        "Licensed under CC BY-NC 4.0.": [(0, 7, "cc-by-nc-4.0")],
        "we apache the license": [],
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row, expected in zip(licenses.scan_licenses(frame).orderBy("doc_id").collect(), texts.values()):
        assert [(d.start, d.end, d.label) for d in row.detections] == expected


def spellings(parsed) -> list[str]:
    """Texts that match a parsed pattern: one for every alternative, with and without its optional parts."""
    parts = []
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                parts.append([chr(value)])
            case "IN":
                parts.append([chr(x if str(what) == "LITERAL" else x[0]) for what, x in value])
            case "SUBPATTERN":
                parts.append(spellings(value[-1]))
            case "BRANCH":
                parts.append([text for branch in value[1] for text in spellings(branch)])
            case "MAX_REPEAT":
                parts.append(([] if value[0] else [""]) + spellings(value[2]))
    return ["".join(own) for own in product(*parts)]


def test_every_spelling_of_a_name_is_found(spark):
    notices = [(f"Licensed under {text}.", label) for label, _, name, _ in licenses.LICENSES for text in spellings(re._parser.parse(name))]
    assert ("Licensed under cc by nc.", "cc-by-nc") in notices
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(notices)], "doc_id long, text string")
    found = {r.doc_id: {d.label for d in r.detections} for r in licenses.scan_licenses(frame).collect()}
    assert [notice for i, notice in enumerate(notices) if notice[1] not in found[i]] == []


def test_license_texts_without_a_title(spark):
    mit = 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'
    conditions = "Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form must reproduce it in the materials provided with the distribution."
    bsd = f"Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. {conditions}"
    endorse = "Neither the name of the holder nor the names of its contributors may be used to endorse or promote products derived from this software."
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        "Permission is hereby granted, free of charge": "mit",
        mit: "mit",
        f"{mit}, and to permit persons to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED": "mit-0",
        "Redistribution and use in source and binary forms": "bsd",
        f"{bsd} THIS SOFTWARE IS PROVIDED": "bsd-2-clause",
        f"{bsd} 3. {endorse} THIS SOFTWARE IS PROVIDED": "bsd-3-clause",
        f"{bsd} 3. All advertising materials mentioning features must say so. 4. {endorse}": "bsd-4-clause",
        f"{isc}.": "0bsd",
        f"{isc}, provided that the above copyright notice appears": "isc",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications": "zlib",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": "gpl-3",
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[d.label for d in r.detections] for r in licenses.scan_licenses(frame).orderBy("doc_id").collect()]
    assert found == [[label] for label in texts.values()]


def test_every_license_text_passes_the_gate(spark):
    plain_text = lambda pattern: pattern.replace("[^ ]+", "software")
    sentences = [" ".join([text, *follows[:1]]) for _, _, pattern, _, *follows in licenses.TEXTS for text in spellings(re._parser.parse(plain_text(pattern)))]
    frame = spark.createDataFrame(list(enumerate(sentences)), "doc_id long, text string")
    assert licenses.scan_licenses(frame).where("size(detections) = 0").count() == 0


def test_there_are_hundreds_of_rules(no_docs):
    assert len(licenses.rules()) > 300
    assert not licenses.scan_licenses(no_docs).count()


def labels_of(spark, texts: list[str]) -> list[set[str]]:
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = {r.doc_id: {d.label for d in r.detections} for r in licenses.scan_licenses(frame).collect()}
    return [found[i] for i in range(len(texts))]


def test_every_identifier(spark):
    labels = {f"{label}-{number.replace(' ', '.')}" if number else label for label, _, _, numbers in licenses.LICENSES for number in numbers.split("|")}
    found = labels_of(spark, [f"SPDX-License-Identifier: {label.upper()}" for label in sorted(labels)])
    assert [label for label, own in zip(sorted(labels), found) if label not in own] == []


def test_expressions_and_long_notices(spark):
    filler = "these words stand between the parts of a notice " * 60
    texts = {
        "SPDX-License-Identifier: MIT OR Apache-2.0": {"mit", "apache-2.0"},
        "// SPDX-License-Identifier: MIT/Apache-2.0": {"mit", "apache-2.0"},
        "SPDX-License-Identifier: GPL-2.0-only AND BSD-3-Clause": {"gpl-2.0", "bsd-3-clause"},
        "Creative Commons Attribution-NonCommercial 4.0 International License": {"cc-by-nc-4.0"},
        f"{licenses.BSD_GRANT} {filler} endorse or promote products": {"bsd-3-clause"},
        f"{licenses.BSD_GRANT} {filler} all advertising materials {filler} endorse or promote products": {"bsd-4-clause"},
        f"{licenses.MIT_GRANT} {filler} except as contained in this notice the name of": {"x11"},
    }
    for text, own, expected in zip(texts, labels_of(spark, list(texts)), texts.values()):
        assert own >= expected, (text[:80], own)
