"""Find the licence of every file: texts and notices by TF-IDF similarity to templates, the rest by directory.

Whole licence files and the comments that files begin with are compared with whole licence texts and standard headers
(the folder `licence_texts`), single lines with short notices. A file that neither names a licence inherits from the
nearest directory that has a licence file.
"""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.config import checkpointed

MIN_SIMILARITY = 0.7
MIN_TEXT_SIMILARITY = 0.75

# usual short notices by SPDX identifier
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright, CC0 1.0 Universal",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)\b"
COMMENT_LINE = r"^\s*(#|//|--|;|%|$)"


def terms(text: Column) -> Column:
    """Lower-case terms: runs of letters and digits, with the dots and hyphens inside them."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?![\p{L}\p{N}])", " ")), " +")


def licence_texts() -> dict[str, str]:
    """Whole texts by SPDX identifier, and standard headers by identifier and '.header'."""
    folder = resources.files(__package__).joinpath("licence_texts")
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}


def leading_comment(text: Column) -> Column:
    """The comment that a file begins with, after blank lines and an interpreter line; null without one."""
    body = F.regexp_replace(text, r"^(#![^\n]*\n)?\s*", "")
    lines = F.split(body, "\n")
    end = F.array_position(F.transform(lines, lambda line: line.rlike(COMMENT_LINE)), False)
    return F.when(body.startswith("/*"), F.substring_index(body, "*/", 1)).when(
        body.startswith("<!--"), F.substring_index(body, "-->", 1)).when(
        body.startswith('"""'), F.substring_index(F.substr(body, F.lit(4)), '"""', 1)).when(
        body.rlike(r"^(#|//|--|;|%)"),
        F.array_join(F.when(end > 0, F.slice(lines, F.lit(1), (end - 1).cast("int"))).otherwise(lines), "\n"))


def text_scores(passages: DataFrame, texts: Mapping[str, str],
                min_similarity: float = MIN_TEXT_SIMILARITY) -> DataFrame:
    """Cosine similarity of each passage with the most similar licence text or header: key, licence and score.

    `passages` has `key` and `text`; rows of one key have equal texts. A term that a passage has n times weighs
    (1 + ln n) * ln(1 + templates / templates with the term), and one that no template has as much as one that a single
    template has. So the result of a passage doesn't depend on others. Ties go to the first licence in code-point order.
    """
    session = passages.sparkSession
    count = F.count("*").alias("n")
    templates = session.createDataFrame(list(texts.items()), "template string, text string").select(
        "template", F.explode(terms(F.col("text"))).alias("term")).groupBy("template", "term").agg(count)
    weights = templates.groupBy("term").agg(F.log1p(len(texts) / F.count("*")).alias("weight"))
    tf = 1 + F.log("n")
    models = templates.join(weights, "term").select(
        F.substring_index("template", ".header", 1).alias("licence"), "template", "term", "weight",
        (tf * F.col("weight")).alias("y")).transform(checkpointed)
    needed = needed_terms(models.select(F.col("template").alias("licence"), "term", "y"), min_similarity)

    words = passages.select("key", terms(F.col("text")).alias("words")).filter(
        F.exists("words", lambda t: t.isin(needed)))
    copies = words.groupBy("key").agg(F.count("*").alias("copies"))
    vectors = words.select("key", F.explode("words").alias("term")).groupBy("key", "term").agg(count).join(
        copies, "key").withColumn("n", F.col("n") / F.col("copies"))
    weights = models.select("term", "weight").distinct()
    vectors = vectors.join(F.broadcast(weights), "term", "left").select(
        "key", "term", (tf * F.coalesce("weight", F.log1p(F.lit(len(texts))))).alias("x"))
    norms = vectors.groupBy("key").agg(F.sqrt(F.sum(F.col("x") ** 2)).alias("length"))
    lengths = models.groupBy("template").agg(F.sqrt(F.sum(F.col("y") ** 2)).alias("model_length"))
    dots = vectors.join(F.broadcast(models.drop("weight")), "term").groupBy("key", "template", "licence").agg(
        F.sum(F.col("x") * F.col("y")).alias("dot"))
    score = F.round(F.col("dot") / (F.col("length") * F.col("model_length")), 9)
    scores = dots.join(norms, "key").join(F.broadcast(lengths), "template").withColumn("score", score)
    best = scores.filter(F.col("score") >= min_similarity).groupBy("key").agg(
        F.min(F.struct((-F.col("score")).alias("low"), "licence")).alias("best"))
    return best.select("key", "best.licence", (-F.col("best.low")).alias("score"))


def notice_scores(files: DataFrame, notices: Mapping[str, str] = NOTICES,
                  min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Cosine similarity of the best line of each text with the best notice: key, licence and score.

    `files` has `key` and `text`; rows of one key have equal texts. Vectors are sparse: the terms of all notices, each
    weighed by ln(1 + files / files with the term), which stays positive for a term that every file has, times the same
    measure over the notices, so that words of many licences never name one. Texts below `min_similarity` are left out.
    Ties go to the first licence in code-point order.
    """
    session = files.sparkSession
    templates = session.createDataFrame(list(notices.items()), "licence string, notice string").select(
        "licence", F.explode(terms(F.col("notice"))).alias("term")).groupBy("licence", "term").agg(
        F.count("*").alias("n"))
    vocabulary = sorted({r.term for r in templates.select("term").collect()})
    n_files = files.count()
    seen = files.select(F.explode(F.filter(F.array_distinct(terms(F.col("text"))), lambda t: t.isin(vocabulary))).alias(
        "term")).groupBy("term").agg(F.count("*").alias("files"))
    weights = templates.groupBy("term").agg(F.count("*").alias("notices")).join(seen, "term", "left").select(
        "term", (F.log1p(n_files / F.greatest(F.coalesce("files", F.lit(1)), F.lit(1)))
                 * F.log1p(len(notices) / F.col("notices"))).alias("weight")).transform(checkpointed)
    models = templates.join(weights, "term").select(
        "licence", "term", (F.col("n") * F.col("weight")).alias("y")).transform(checkpointed)
    needed = needed_terms(models, min_similarity)

    lines = files.select("key", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    lines = lines.withColumn("words", F.filter(terms(F.col("words")), lambda t: t.isin(vocabulary))).filter(
        F.exists("words", lambda t: t.isin(needed)))
    one = ["key", "line"]
    vectors = lines.select(*one, F.explode("words").alias("term")).groupBy(*one, "term").agg(F.count("*").alias("n"))
    vectors = vectors.join(F.broadcast(weights), "term").select(*one, "term", (F.col("n") * F.col("weight")).alias("x"))
    lengths = models.groupBy("licence").agg(F.sqrt(F.sum(F.col("y") ** 2)).alias("model_length"))
    norms = vectors.groupBy(*one).agg(F.sqrt(F.sum(F.col("x") ** 2)).alias("length"))
    scores = vectors.join(F.broadcast(models), "term").groupBy(*one, "licence").agg(
        F.sum(F.col("x") * F.col("y")).alias("dot")).join(norms, one).join(F.broadcast(lengths), "licence")
    scores = scores.withColumn("score", F.round(F.col("dot") / (F.col("length") * F.col("model_length")), 9))
    best = scores.filter(F.col("score") >= min_similarity).groupBy("key").agg(
        F.min(F.struct((-F.col("score")).alias("low"), "licence")).alias("best"))
    return best.select("key", "best.licence", (-F.col("best.low")).alias("score"))


def needed_terms(models: DataFrame, min_similarity: float) -> list[str]:
    """Terms of which a line must have one to reach `min_similarity` with any template.

    A line's similarity is at most the share of the template's length that lies in the terms they have in common, so
    the lightest terms of a template that stay below that share together can't make a match.
    """
    by_licence: dict[str, list[tuple[float, str]]] = {}
    for r in models.collect():
        by_licence.setdefault(r.licence, []).append((r.y ** 2, r.term))
    needed = set()
    for weighed in by_licence.values():
        light, bound = 0.0, (min_similarity - 1e-6) ** 2 * sum(y for y, _ in weighed)
        for y, term in sorted(weighed):
            light += y
            if light >= bound:
                needed.add(term)
    return sorted(needed)


def file_licences(files: DataFrame, notices: Mapping[str, str] = NOTICES, min_similarity: float = MIN_SIMILARITY,
                  texts: Mapping[str, str] | None = None,
                  min_text_similarity: float = MIN_TEXT_SIMILARITY) -> DataFrame:
    """Per input row: doc_id, path, licence, score, and `origin` ('text', 'notice', 'directory' or null).

    A licence file (LICENSE, COPYING or NOTICE) as a whole, and the comment that any other file begins with, are compared
    with `texts` (by default those of `licence_texts`). Where none of these is similar enough, a file has the licence that a
    line of it states. Files without either inherit from the nearest directory at or above their own that has a licence
    file with a known licence; of several in one directory a text goes before a notice, then the most similar counts.
    Whole texts are searched. Null texts state nothing, and null paths inherit nothing. Each row is judged by its own text,
    also where rows share a doc_id or have none.
    """
    name = F.substring_index("path", "/", -1)
    directory = F.when(F.instr("path", "/") > 0, F.regexp_replace("path", "/[^/]*$", "")).otherwise(
        F.when(F.col("path").isNotNull(), ""))
    is_licence = F.coalesce(name.rlike(LICENCE_FILE), F.lit(False))
    # rows of one text and role share their result, so the text stands for the row
    keyed = files.select("doc_id", "path", "text", directory.alias("directory"), is_licence.alias("is_licence"),
                         F.unhex(F.md5(F.concat(is_licence.cast("string"), "text"))).alias("key"))
    passage = F.when(F.col("is_licence"), F.col("text")).otherwise(leading_comment(F.col("text")))
    passages = keyed.select("key", passage.alias("text")).filter(F.col("text").isNotNull())
    by_text = text_scores(passages, licence_texts() if texts is None else texts, min_text_similarity)
    by_line = notice_scores(keyed.select("key", "text"), notices, min_similarity)
    stated = by_text.select("key", F.struct(F.lit(0).alias("by_line"), (-F.col("score")).alias("low"), "licence").alias(
        "found")).unionByName(by_line.select("key", F.struct(
            F.lit(1).alias("by_line"), (-F.col("score")).alias("low"), "licence").alias("found"))).groupBy("key").agg(
        F.min("found").alias("found"))
    known = keyed.drop("text").join(stated, "key", "left").select(
        "doc_id", "path", "directory", "is_licence", "found", F.col("found.licence").alias("licence")).transform(checkpointed)
    licensed = known.filter(F.col("licence").isNotNull() & F.col("is_licence")).groupBy(
        F.col("directory").alias("above")).agg(F.min("found").alias("best")).select(
        "above", F.col("best.licence").alias("inherited"), (-F.col("best.low")).alias("inherited_score"))

    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    nearest = known.filter(F.col("licence").isNull() & F.col("directory").isNotNull()).select(
        "directory").distinct().select("directory", F.inline(above)).join(licensed, "above").groupBy("directory").agg(
        F.max_by(F.struct("inherited", "inherited_score"), "depth").alias("from")).select("directory", "from.*")
    found = known.join(nearest, "directory", "left")
    own = F.col("licence").isNotNull()
    return found.select(
        "doc_id", "path", F.coalesce("licence", "inherited").alias("licence"),
        F.when(own, -F.col("found.low")).otherwise(F.col("inherited_score")).alias("score"),
        F.when(own, F.when(F.col("found.by_line") == 0, "text").otherwise("notice")).when(F.col("inherited").isNotNull(), "directory").alias("origin"))
