"""Licence scan: canonical digests of texts, joined to the digests of known licences.

A text's canonical form has no letter case, punctuation, copyright lines or doubled blanks, and one of
several equivalent spellings. Texts are looked up whole; single lines and paragraphs are looked up too, as
notices that name a licence stand among other text. Only built-in functions run, and texts are not shuffled.

Defined results: a null or empty text has no licence; a text of copyright lines alone has none
either, unless it reserves all rights;
rows that share a doc_id get the notices of all of them; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Short licences; the longer ones are files in licence_texts, named by licence.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND
THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
GNU_HEADER = """{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by
the Free Software Foundation; either version {2} of the License, or (at your option) any later version."""
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *(
        (f"{short}-{version}", GNU_HEADER.format(subject, name, number))
        for short, name, versions in (("GPL", "General Public License", ("2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")))
        for version in versions
        for number in {version, version.removesuffix(".0")}
        for subject in ("This program", "This library")
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("All-Rights-Reserved", "All rights reserved."),
)
TITLES = {"MIT": ("MIT License", "The MIT License (MIT)", "The MIT License"), "ISC": ("ISC License",), "BSD-2-Clause": ("BSD 2-Clause License",), "BSD-3-Clause": ("BSD 3-Clause License",)}

# Spellings that count as the same, after punctuation and case are gone.
SPELLINGS = (("licenc", "licens"), ("sub license", "sublicense"), ("non commercial", "noncommercial"), ("merchantibility", "merchantability"), ("copyright owner", "copyright holder"), ("https", "http"))


# Up to so many known wordings (about 5 MB of digests) are sent to all tasks, so that texts need no shuffle.
BROADCAST_WORDINGS = 50_000


def _whole_texts() -> Iterator[tuple[str, str]]:
    """(licence, text) of entire licences: with and without a title, and the terms with and without what follows them."""
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files(__package__).joinpath("licence_texts").iterdir() if file.name.endswith(".txt")}
    for licence, text in {"MIT": MIT, "ISC": ISC, **texts}.items():
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        for wording in {text, terms, terms + end}:
            yield from ((licence, f"{title}\n{wording}") for title in ("", *TITLES.get(licence, ())))


def screen_of(wordings: Iterable[str]) -> str:
    """A pattern of few words, of which every wording holds one: texts and lines without any are no licence."""
    left, chosen = [text.lower() for text in wordings], []
    while left:
        words = {word for text in left for word in re.findall(r"[^\W\d_]{7,}", text)}
        if not words:
            return ""
        chosen.append(max(words, key=lambda word: (sum(word in text for text in left), len(word), word)))
        left = [text for text in left if chosen[-1] not in text]
    for other, usual in SPELLINGS:
        chosen = [word.replace(usual, f"(?:{usual}|{other})") for word in chosen]
    return "(?i)" + "|".join(chosen)


# A line that states a copyright, with what it says of rights at its end. The time to match grows with the line's length only.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\r\n]*(?:copyright|\(c\)|©)\s*(?:\(c\)|©|\d)(?:.*(all rights reserved)|.*+)[^\p{L}\r\n]*$"

KNOWN = (*NOTICES, *_whole_texts())
SCREEN = screen_of(text for _, text in KNOWN)


def canonical_digest(text: Column) -> Column:
    """The digest of a text's canonical form, null if nothing is left of it.

    That all rights are reserved counts only if the text says nothing else, as many licences follow such a line."""
    lines = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " $1 ")
    plain = F.trim(F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " "))
    for other, usual in SPELLINGS:
        plain = F.regexp_replace(plain, other, usual)
    rest = F.trim(F.regexp_replace(plain, r"\ball rights reserved\b ?", ""))
    return F.when(plain != "", F.sha2(F.when(rest != "", rest).otherwise("all rights reserved"), 256))


def scan(documents: DataFrame, known: DataFrame, screen: str = SCREEN) -> DataFrame:
    """doc_id with `licence`, that of the entire text, and `notices`, those named by single lines or by
    paragraphs other than the licence itself, for every document.

    `known` (licence, text) holds one row for each wording of a licence, which must match `screen`."""
    digests = known.select("licence", canonical_digest(F.col("text")).alias("digest")).where("digest is not null").groupBy("digest").agg(F.min("licence").alias("licence"))
    if known.count() <= BROADCAST_WORDINGS:
        digests = F.broadcast(digests)
    whole = documents.select("doc_id", F.when(F.col("text").rlike(screen), canonical_digest(F.col("text"))).alias("digest")).join(digests, "digest", "left").select("doc_id", "licence")
    found = lambda parts: F.filter(parts, lambda part: part.rlike(screen))
    lines = F.transform(found(F.split("text", "\n")), lambda line: F.struct(line.alias("part"), F.lit(False).alias("long")))
    paragraphs = F.filter(found(F.split("text", r"\n[^\p{L}\p{N}\n]*\n")), lambda part: F.trim(part).contains("\n"))
    parts = documents.select("doc_id", F.explode(F.concat(lines, F.transform(paragraphs, lambda part: F.struct(part.alias("part"), F.lit(True).alias("long"))))).alias("_"))
    named = parts.select("doc_id", "_.long", canonical_digest(F.col("_.part")).alias("digest")).join(digests, "digest").groupBy("doc_id")
    notices = named.agg(*(F.collect_set(F.when(long, F.col("licence"))).alias(name) for name, long in (("_lines", ~F.col("long")), ("_paragraphs", F.col("long")))))
    both = F.sort_array(F.array_union("_lines", F.array_remove("_paragraphs", F.coalesce("licence", F.lit("")))))
    return whole.join(notices, "doc_id", "left").select("doc_id", "licence", F.coalesce(both, F.array().cast("array<string>")).alias("notices"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences of all documents."""
    return scan(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.createDataFrame(list(KNOWN), "licence string, text string"))
