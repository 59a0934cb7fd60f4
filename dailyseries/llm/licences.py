"""Licences of files: sparse TF-IDF cosine to licence texts and notices, then inheritance along directories.

Two things of a file are compared, each different one once, as vectors of words weighted by how few of the templates
hold them: the whole text and the comment at its start with full licence texts and file headers, and single
sentences with short notices. Text that does not speak of licensing at all, in words that every template has one of, states
no licence and is not compared. A full text decides before a sentence, because licences quote each other and share sentences; an SPDX tag
decides before both. A file without a licence of its own takes that of the licence file in its nearest ancestor
directory. Only DataFrame functions are used.

Rules for odd input: a null or empty text has no notice; a null path has no directory and inherits
nothing; equal scores go to the first template by name; repeated rows each keep their row; a directory with
several licence files takes the best match, then the first path; very long texts are read as a whole.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.licence_texts import licence_texts
from dailyseries.sources.shared import keep_table

# Usual notices, by SPDX licence identifier.
TEMPLATES = {
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Released under the BSD 2-Clause Simplified License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause New or Revised License.",
    "CC-BY-4.0": "Licensed under the Creative Commons Attribution 4.0 International License, CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License, CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License, CC BY-SA 4.0.",
    "CC0-1.0": "Dedicated to the public domain under the Creative Commons CC0 1.0 Universal licence.",
    "GPL-2.0": "Licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0.",
    "Proprietary": "Copyright. All rights reserved.",
}
MARKERS = r"(?i)licen[cs]e|copyright|rights reserved|public domain|permission to use"
TAG = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+)"
TAG_ENDING = r"(-only|-or-later|\+)$"
SENTENCE_ENDS = r"\n|(?<=[.!?;])[ \t\r]+"
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
# The comment lines and blocks that a file begins with.
OPENING = r"^(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:#|//|--|;|%)[^\n]*+))++"
LEAST_COSINE = 0.5
# Any two English texts share their most frequent words, so whole texts must be closer.
LEAST_WHOLE = 0.8


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _directory(path: Column) -> Column:
    """The part before the last slash; empty for a file at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


class Templates:
    """Word vectors of some templates, each of length 1, and how rare each word is among them.

    ``least`` is the cosine that a match needs.
    """

    def __init__(self, spark: SparkSession, templates: list[tuple[str, str]], least: float):
        self.least, self.names = least, [name for name, _ in sorted(templates)]
        known = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(sorted(templates))], "template int, text string")
        counts = [Counter(r["words"]) for r in known.orderBy("template").select(_words(F.col("text")).alias("words")).collect()]
        uses = Counter(word for words in counts for word in words)
        rare = lambda n: math.log((len(counts) + 1) / (n + 1)) + 1
        self.unknown, self.rarity = rare(0), {word: rare(n) for word, n in uses.items()}
        self.vectors = []
        for words in counts:
            weights = {w: n * self.rarity[w] for w, n in words.items()}
            length = math.sqrt(sum(x * x for x in weights.values()))
            self.vectors.append({w: x / length for w, x in weights.items()})

    def match(self, notices: DataFrame) -> DataFrame:
        """The closest template of each different notice (``id``, ``notice``) that is close enough, with its cosine."""
        rows = [(w, r, [v.get(w, 0.0) for v in self.vectors]) for w, r in self.rarity.items()]
        known = notices.sparkSession.createDataFrame(rows, "word string, rarity double, parts array<double>")
        # equal notices meet by id; their words are then counted where they are
        words = notices.groupBy("id").agg(F.first("notice").alias("notice")).select("id", F.explode(_words(F.col("notice"))).alias("word"))
        weight = F.col("count") * F.coalesce("rarity", F.lit(self.unknown))
        weighed = words.groupBy("id", "word").count().join(F.broadcast(known), "word", "left").withColumn("weight", weight)
        dots = [F.coalesce(F.sum(F.col("weight") * F.get("parts", F.lit(n))), F.lit(0.0)) for n in range(len(self.names))]
        scored = weighed.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"), F.array(*dots).alias("dots"))
        names = F.array(*map(F.lit, self.names))
        best = F.array_min(F.zip_with("dots", names, lambda d, name: F.struct((-F.round(d / F.col("length"), 9)).alias("below"), name.alias("licence"))))
        found = scored.select("id", best.alias("best")).where(-F.col("best.below") >= self.least)
        return found.select("id", F.col("best.licence").alias("licence"), (-F.col("best.below")).alias("cosine"))


def scan_licences(files: DataFrame, templates: dict[str, str] | None = None, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Other columns of every file with ``licence``, ``cosine``, ``licence_from`` (path) and ``inherited``.

    ``files`` has ``path`` and ``text``. All four results are null for a file without any licence. ``templates``
    are short notices by licence, ``texts`` pairs of licence and full text or file header.
    """
    templates = TEMPLATES if templates is None else templates
    texts = licence_texts() if texts is None else texts
    results = ("licence", "cosine", "licence_from", "inherited")
    other = [F.col(f"`{c}`") for c in files.columns if c not in ("text", *results)]
    spark = files.sparkSession
    short, full = Templates(spark, list(templates.items()), LEAST_COSINE), Templates(spark, texts, LEAST_WHOLE)
    part = lambda is_short: lambda s: F.struct(F.lit(is_short).alias("short"), F.xxhash64(s).alias("id"), s.alias("notice"))
    speaks = lambda s: s.rlike(MARKERS)
    sentences = F.transform(F.filter(F.split("text", SENTENCE_ENDS), speaks), part(True))
    wholes = F.transform(F.filter(F.array("text", F.regexp_extract("text", OPENING, 0)), speaks), part(False))
    tag = F.regexp_replace(F.regexp_extract("text", TAG, 1), TAG_ENDING, "")
    staged = keep_table(
        files.select(
            F.struct(*other).alias("row"),
            F.coalesce("path", F.lit("")).alias("at"),
            _directory(F.col("path")).alias("directory"),
            F.xxhash64("text").alias("content"),
            F.when(tag != "", tag).alias("tag"),
            F.when(speaks(F.col("text")), F.array_distinct(F.concat(wholes, sentences))).alias("notices"),
        )
    )
    place = ("at", "content", "directory")
    said = staged.select(*place, F.explode("notices").alias("part")).select(*place, "part.*")
    matched = [t.match(said.where(F.col("short") == s)).withColumn("short", F.lit(s)) for t, s in ((short, True), (full, False))]
    tagged = staged.where("tag IS NOT NULL").select(*place, F.lit(False).alias("short"), F.lit(1.0).alias("cosine"), F.col("tag").alias("licence"))
    found = said.drop("notice").join(keep_table(matched[0].unionByName(matched[1])), ["short", "id"]).drop("id").unionByName(tagged)
    own = keep_table(found.groupBy(*place).agg(F.min(F.struct("short", (-F.col("cosine")).alias("below"), "licence")).alias("own")))

    # The licence file of each directory, then for each directory with files its nearest ancestor that has one.
    name = F.regexp_extract("at", r"([^/]*)$", 1)
    heads = own.where(name.rlike(LICENCE_FILES)).groupBy("directory").agg(F.min(F.struct("own.short", "own.below", "own.licence", "at")).alias("head"))
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        staged.where("directory IS NOT NULL")
        .select("directory")
        .distinct()
        .select("directory", F.posexplode(F.array_distinct(ancestors)).alias("depth", "ancestor"))
        .join(heads.withColumnRenamed("directory", "ancestor"), "ancestor")
        .groupBy("directory")
        .agg(F.max_by("head", "depth").alias("head"))
    )
    joined = staged.join(own.drop("directory"), ["at", "content"], "left").join(nearest, "directory", "left")
    has_own = F.col("own").isNotNull()
    return joined.select(
        "row.*",
        F.coalesce("own.licence", "head.licence").alias("licence"),
        F.coalesce(-F.col("own.below"), -F.col("head.below")).alias("cosine"),
        F.when(has_own, F.col("row.path")).otherwise(F.col("head.at")).alias("licence_from"),
        F.when(has_own, F.lit(False)).when(F.col("head").isNotNull(), F.lit(True)).alias("inherited"),
    )
