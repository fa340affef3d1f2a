"""Turn conversations into training examples: one per assistant turn, with all earlier turns as its context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEW_LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escaped(text: Column) -> Column:
    """Keep control strings in a text apart from the template's own: one more backslash goes into each `<|`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def chat_examples(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per example: conv_id, `target` (the turn's place, from 1), text, loss_start and loss_length.

    Turns are sorted by `turn` (null first; ties by role and text, so that reruns agree) and rendered as
    `<|im_start|>role`, a new line, the text and `<|im_end|>` with a new line. An example ends with a turn of the
    trained role. Only that turn's text is trained on: it starts after loss_start characters of the example. Turns
    after the last reply belong to one more example without a loss, so every conversation can be read back.

    Null roles and texts count as empty, repeated rows are turns of their own, and other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
    turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    head = lambda t: F.concat(F.lit(START), F.replace(escaped(t.role), F.lit("\n"), F.lit(NEW_LINE)), F.lit("\n"))
    turns = turns.select("conv_id", "turns", F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), escaped(t.text).alias("body"))).alias("parts"))
    trained = lambda i: F.get("turns", i - 1).role == trained_role
    n = F.size("turns")
    targets = F.filter(F.sequence(F.lit(1), n), lambda i: trained(i) | (i == n))
    one = turns.select("conv_id", "turns", "parts", F.explode(targets).alias("target"))
    whole = F.transform(F.slice("parts", F.lit(1), F.col("target") - 1),
                        lambda p: F.concat(p.head, p.body, F.lit(END + "\n")))
    own = F.get("parts", F.col("target") - 1)
    before = F.concat(F.array_join(whole, ""), own["head"])
    one = one.select("conv_id", "target", trained(F.col("target")).alias("trained"), before.alias("before"),
                     own["body"].alias("body"))
    return one.select("conv_id", "target", F.concat("before", "body", F.lit(END + "\n")).alias("text"),
                      F.char_length("before").alias("loss_start"),
                      F.when(F.col("trained"), F.char_length("body")).alias("loss_length"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    parts = F.split(text, r"<\|im_end\|>\n")
    inner = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.substring(
        p, F.lit(len(START) + 1), F.char_length(p)))
    return F.transform(inner, lambda p: F.struct(
        unescaped(F.replace(F.substring_index(p, "\n", 1), F.lit(NEW_LINE), F.lit("\n"))).alias("role"),
        unescaped(F.substring(p, F.instr(p, "\n") + 1, F.char_length(p))).alias("text")))


def read_loss(text: Column, start: Column, length: Column) -> Column:
    """The text that an example trains on; null if it trains on nothing."""
    return unescaped(F.substring(text, start + 1, length))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and summarise each from the examples alone, to prove that nothing was lost.

    Per conv_id: n_turns, turns_sha256 (role, new line, text, new line per turn), loss_chars and loss_sha256 (all
    trained text in order) and formatted_chars (all its examples together).
    """
    loss = F.when(F.col("loss_length").isNotNull(), F.struct(
        "target", read_loss(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("loss")))
    read = chat_examples(conversations).groupBy("conv_id").agg(
        F.max_by("text", "target").alias("longest"), F.array_sort(F.collect_list(loss)).alias("losses"),
        F.sum(F.char_length("text")).alias("formatted_chars"))
    read = read.select("conv_id", read_turns(F.col("longest")).alias("turns"),
                       F.array_join("losses.loss", "").alias("loss"), "formatted_chars")
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
