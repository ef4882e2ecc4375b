"""Licences of files: from a notice in the file, or from the nearest licence file above it.

Each line of a file is compared with known notices by the cosine of sparse TF-IDF
vectors. Weights come from the notices: a word that few of them have says most, and a word that
none has counts like the rarest. A file without a notice inherits the licence that a
licence file states in its folder or in the nearest folder above.

Most lines are ruled out before any vector is made. ``marking_words`` picks words without
which no line can reach the needed cosine with any notice, so no match is lost.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.workers import whole_text

LEAST_COSINE = 0.7

#: Notices by which files and licence files name their licence.
NOTICES: dict[str, list[str]] = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Released under the BSD 3-Clause License",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}

LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)([.-][^/]*)?$"


def _words(text: str) -> Counter:
    return Counter(re.findall("[a-z0-9]+", text.lower()))


class NoticeVectors:
    """TF-IDF vectors of the notices."""

    def __init__(self, notices: Mapping[str, list[str]] = NOTICES):
        texts = [(name, _words(t)) for name, ts in sorted(notices.items()) for t in ts]
        seen = Counter(w for _, words in texts for w in words)
        self.idf = {w: math.log((1 + len(texts)) / (1 + n)) + 1 for w, n in seen.items()}
        self.unseen = math.log(1 + len(texts)) + 1
        self.vectors = []
        for name, words in texts:
            v = {w: n * self.idf[w] for w, n in words.items()}
            norm = math.sqrt(sum(x * x for x in v.values()))
            self.vectors.append((name, {w: x / norm for w, x in v.items()}))

    def marking_words(self, least: float) -> list[str]:
        """Words of which a line needs one to reach a cosine of ``least`` with any notice."""
        marks: set[str] = set()
        for _, v in self.vectors:
            rest = {w: x for w, x in v.items() if w not in marks}
            while rest and math.sqrt(sum(x * x for x in rest.values())) >= least:
                best = max(rest, key=lambda w: (self.idf[w] * len(w), w))
                marks.add(best)
                del rest[best]
        return sorted(marks)


def _lookup(numbers: Mapping[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for pair in sorted(numbers.items()) for x in pair])


def _total(values: str, number: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + number(v))


def _first_places(words: str) -> Column:
    """(word, place) where each distinct word of a sorted array begins."""
    placed = F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("place")))
    return F.filter(placed, lambda p: (p["place"] == 0) | (p["word"] != F.get(words, p["place"] - 1)))


def stated_licences(files: DataFrame, key: str, text: str = "text", notices: Mapping[str, list[str]] = NOTICES,
                    least: float = LEAST_COSINE) -> DataFrame:
    """(key, licence, cosine) of the files with a notice; the closest one counts, then the first by name.

    A line's vector is an array in its own row, so only lines that match a notice are shuffled.
    """
    known = NoticeVectors(notices)
    marked = rf"(?i)(?<![a-z0-9])({'|'.join(known.marking_words(least))})(?![a-z0-9])"
    idf = _lookup(known.idf)
    lines = files.select(F.col(key).alias("key"), whole_text(text).alias("text")).where(F.col("text").rlike(marked)).select(
        "key", F.explode(F.split("text", r"[\r\n]+")).alias("line")).where(F.col("line").rlike(marked))
    words = lines.select("key", F.array_sort(F.regexp_extract_all(F.lower("line"), F.lit("([a-z0-9]+)"))).alias("words"))
    starts = words.select("key", F.size("words").alias("size"), _first_places("words").alias("firsts"))
    values = starts.select("key", F.transform("firsts", lambda f, i: F.struct(
        f["word"].alias("word"),
        ((F.coalesce(F.get("firsts", i + 1)["place"], F.col("size")) - f["place"])
         * F.coalesce(idf[f["word"]], F.lit(known.unseen))).alias("value"))).alias("values"))
    vectors = values.select(
        "key", F.sqrt(_total("values", lambda v: v["value"] * v["value"])).alias("norm"),
        F.filter("values", lambda v: idf[v["word"]].isNotNull()).alias("shared"))
    cosines = vectors.select("key", F.explode(F.array(*[
        F.struct(F.round(_total("shared", lambda v, x=_lookup(x): v["value"] * F.coalesce(x[v["word"]], F.lit(0.0)))
                         / F.col("norm"), 9).alias("cosine"), F.lit(name).alias("licence"))
        for name, x in known.vectors])).alias("near"))
    best = cosines.where(F.col("near.cosine") >= least).groupBy("key").agg(
        F.min(F.struct((-F.col("near.cosine")).alias("far"), "near.licence")).alias("best"))
    return best.select(F.col("key").alias(key), F.col("best.licence").alias("licence"), (-F.col("best.far")).alias("cosine"))


def _folder(path: Column) -> Column:
    """The path without its last part; the top folder is empty."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def file_licences(files: DataFrame, key: str = "file_id", path: str = "path", text: str = "text",
                  notices: Mapping[str, list[str]] = NOTICES, least: float = LEAST_COSINE) -> DataFrame:
    """(key, path, licence, cosine, inherited_from) of every file.

    ``cosine`` belongs to a notice in the file itself, ``inherited_from`` is the folder whose
    licence file decides otherwise; of several licence files in a folder the closest counts, then
    the first by name. Files without either have a NULL licence, as have NULL and empty
    texts without a licence file above. A NULL path inherits nothing. Keys must be unique;
    a file with a NULL key can only inherit.
    """
    own = stated_licences(files, key, text, notices, least)
    named = files.select(F.col(key), F.col(path).alias("path"), _folder(F.col(path)).alias("folder")).join(own, key, "left")
    stating = named.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull()).groupBy("folder").agg(
        F.min(F.struct((-F.col("cosine")).alias("far"), "licence")).alias("best")).select(
        F.col("folder").alias("above"), F.col("best.licence").alias("above_licence"))
    parts = F.split("folder", "/")
    folders = named.where(F.col("licence").isNull() & F.col("folder").isNotNull()).select("folder").distinct()
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above")).distinct()
    nearest = above.join(stating, "above").groupBy("folder").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "above_licence")).alias("near"))
    return named.join(nearest, "folder", "left").select(
        key, "path", F.coalesce("licence", "near.above_licence").alias("licence"), "cosine",
        F.when(F.col("licence").isNull(), F.col("near.above")).alias("inherited_from"))
