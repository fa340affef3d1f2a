"""Drop boilerplate lines: a fixed-depth template tree finds lines that recur across documents but for a few fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.config import stored

MIN_DOCUMENTS = 10
FULL_WORDS = 10
LEADING_TOKENS = 3
SIMILARITY = 0.8
BROADCAST_ROWS = 200_000
FIELD = "<*>"


def masked(line: Column) -> Column:
    """The line with every token that holds a digit replaced, as numbers, dates and ids vary between copies."""
    line = F.trim(line)
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", FIELD)).otherwise(line)


def leaf_of(line: Column, leading_tokens: int) -> Column:
    """The tree's leaf for a masked line: its number of tokens, then its leading tokens."""
    spaces = F.char_length(line) - F.char_length(F.replace(line, F.lit(" "), F.lit("")))
    return F.xxhash64(spaces, F.substring_index(line, " ", leading_tokens))


def documents_needed(words: Column, min_documents: int, n_documents: int) -> Column:
    """The number of documents from which a line of so many words recurs.

    From FULL_WORDS words on, fewer documents do for longer lines, and two for five times that length. Chance makes
    very short lines recur, so they need a share of all documents: 1% for one word, and a tenth of it for each word more.
    """
    return F.when(words > FULL_WORDS, F.greatest(F.lit(min(2, min_documents)), F.ceil(
        min_documents * FULL_WORDS / words))).otherwise(F.greatest(F.lit(min_documents), F.ceil(
            n_documents * F.pow(F.lit(10.0), -1 - words)))).cast("long")


def line_templates(lines: DataFrame, min_similarity: float = SIMILARITY) -> DataFrame:
    """Map masked lines to the template they belong to, as hashes: line, template. Lines not listed are their own.

    `lines` has distinct lines: leaf, line (hash), text, documents, and `needed`, the number of documents from which a
    template matters. A token that fewer documents have at its place of the leaf is a variable field. A line's other
    tokens are its template, and so are these but one, as a field's value may be frequent too. Of those that keep
    `min_similarity` of the line's tokens, the template with most documents counts.

    A template is known by the exclusive or of its tokens' hashes, so no texts or pairs of lines are compared.
    """
    tokens = lines.select("leaf", "line", "documents", "needed", F.posexplode(F.split("text", " "))).select(
        "line", "documents", "needed", F.xxhash64("leaf", "pos", "col").alias("token")).transform(stored)
    frequent = tokens.groupBy("token").agg(F.sum("documents").alias("all"), F.first("needed").alias("needed")).filter(
        "all >= needed").select("token")
    fixed = tokens.join(_small(frequent), "token").groupBy("line").agg(
        F.collect_list("token").alias("tokens"), F.bit_xor("token").alias("whole"))
    fixed = fixed.join(lines.select("line", "leaf", "documents", "needed", F.size(F.split("text", " ")).alias(
        "words")), "line")
    one_less = F.explode(F.concat(F.array(F.lit(None).cast("long")), "tokens")).alias("left_out")
    found = fixed.select("line", "leaf", "documents", "needed", "words", "whole", F.size("tokens").alias("n"), one_less)
    n = F.col("n") - F.col("left_out").isNotNull().cast("int")
    found = found.withColumn("n", n).filter(F.col("n") >= min_similarity * F.col("words")).select(
        "line", "documents", "needed", "n", F.xxhash64("leaf", "n", F.col("whole").bitwiseXOR(
            F.coalesce("left_out", F.lit(0)))).alias("template")).transform(stored)
    sizes = found.groupBy("template").agg(F.sum("documents").alias("all"), F.first("needed").alias("needed")).filter(
        "all >= needed").select("template", "all")
    return found.join(_small(sizes), "template").groupBy("line").agg(
        F.max(F.struct("all", "n", "template")).alias("best")).select("line", "best.template")


def recurring_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, leading_tokens: int = LEADING_TOKENS,
                    min_similarity: float = SIMILARITY) -> DataFrame:
    """Per document, the hashes of masked lines that it repeats from an earlier one: doc_id, `repeats` and others.

    A template recurs if as many documents have a line of it as `documents_needed` says. `repeats` has the lines of
    those in at least `min_documents` documents, and `passages` those in fewer. `repeated_size` and `shared_size` are
    the characters of the document's lines in templates of at least `min_documents` documents and of 2 or more below
    that. The document with the smallest doc_id keeps its lines, so that no text is lost entirely.

    Lines travel as hashes. Only leaves that hold different lines, and enough of them, need the texts.
    """
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.explode(F.split("text", "\n")).alias("text")).select("doc_id", masked(F.col("text")).alias("text"))
    texts = texts.filter(F.col("text").rlike("[^<*> ]")).withColumn("leaf", leaf_of(F.col("text"), leading_tokens))
    words = F.char_length("text") - F.char_length(F.replace("text", F.lit(" "), F.lit(""))) + 1
    needed = documents_needed(words, min_documents, documents.count())
    line = F.xxhash64("text").alias("line")
    held = texts.select("doc_id", "leaf", line, needed.alias("needed"), F.char_length("text").alias("size")).transform(
        stored)

    leaves = held.groupBy("leaf").agg(
        F.count("*").alias("rows"), F.min("line").alias("low"), F.max("line").alias("high"),
        F.first("needed").alias("needed")).filter("rows > 1").transform(stored)
    held = held.join(_small(leaves.select("leaf")), "leaf", "left_semi")
    mixed = _small(leaves.filter("rows >= needed and low < high").select("leaf"))
    several = texts.join(mixed, "leaf", "left_semi").groupBy("leaf", line).agg(F.first("text").alias("text"))
    counts = held.join(mixed, "leaf", "left_semi").select("line", "needed", "doc_id").distinct().groupBy(
        "line", "needed").agg(F.count("*").alias("documents"))
    templates = _small(line_templates(several.join(counts, "line").transform(stored), min_similarity))

    held = held.join(templates, "line", "left").select(
        "doc_id", "line", "needed", "size", F.coalesce("template", "line").alias("template")).distinct().transform(
        stored)
    # one template may be in most documents: they are counted by (template, document) first
    recurring = held.select("template", "doc_id").distinct().groupBy("template").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("documents")).filter("documents > 1")
    common = F.col("documents") >= min_documents
    recurs = F.col("documents") >= F.col("needed")
    return held.join(_small(recurring), "template").filter("doc_id > first").groupBy("doc_id").agg(
        F.collect_set(F.when(common & recurs, F.col("line"))).alias("repeats"),
        F.collect_set(F.when(~common & recurs, F.col("line"))).alias("passages"),
        F.coalesce(F.sum(F.when(common, F.col("size"))), F.lit(0)).alias("repeated_size"),
        F.coalesce(F.sum(F.when(~common, F.col("size"))), F.lit(0)).alias("shared_size")).filter(
        (F.size("repeats") > 0) | (F.size("passages") > 0))


def _small(table: DataFrame) -> DataFrame:
    """The stored table, to be broadcast if it is small enough; Spark plans a shuffled join otherwise."""
    table = table.transform(stored)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def drop_recurring_lines(documents: DataFrame, **settings) -> DataFrame:
    """The documents without the lines whose template recurs; adds n_lines and n_dropped.

    A document that shares most of its other text with fewer than `min_documents` documents is a copy, not a holder of
    recurring passages: of it only lines in at least that many documents are dropped, so that no fragment is left.
    Blank lines and lines of variable fields alone are never dropped. Null texts stay null and have no lines, rows
    without a doc_id stay as they are, and rows that share a doc_id count as one document. Input columns named n_lines
    or n_dropped are replaced.
    """
    columns = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    found = recurring_lines(documents.select("doc_id", "text"), **settings)
    copy = 2 * F.col("shared_size") > F.char_length("row.text") - F.col("repeated_size")
    lines = F.when(copy, F.col("repeats")).otherwise(F.array_union("repeats", "passages"))
    rows = documents.select("doc_id", F.struct(*columns).alias("row")).join(_small(found), "doc_id", "left").select(
        "row", lines.alias("lines"))
    split = F.split("row.text", "\n")
    kept = F.filter(split, lambda line: ~F.array_contains("lines", F.xxhash64(masked(line))))
    n_lines = F.coalesce(F.size(split), F.lit(0))
    # as a generated row, the result is computed once, whatever callers filter or derive from it
    done = F.when(F.col("lines").isNull(), F.struct(
        F.col("row.text").alias("text"), n_lines.alias("n_lines"), F.lit(0).alias("n_dropped"))).otherwise(F.get(
            F.transform(F.array(kept), lambda k: F.struct(
                F.array_join(k, "\n").alias("text"), n_lines.alias("n_lines"),
                (n_lines - F.size(k)).alias("n_dropped"))), F.lit(0)))
    done = rows.select("row", F.explode(F.array(done)).alias("done"))
    return done.select(*[F.col("done.text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns],
                       "done.n_lines", "done.n_dropped")
