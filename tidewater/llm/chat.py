"""Chat formatting with Spark expressions: conversations as marked text, and the same text read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of the template.  Texts and roles have a backslash before each bar and backslash, so they hold none of them.
START, ROLE_END, NEXT, END = "<|start", "|>", "<|next|>", "<|end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\|])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def header(role: Column) -> Column:
    """``<|start user|>``; a null role is ``<|start|>``, apart from an empty one."""
    return F.concat(F.lit(START), F.coalesce(F.concat(F.lit(" "), escape(role)), F.lit("")), F.lit(ROLE_END))


def format_chats(turns: DataFrame, conv_id: str = "conv_id", trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss_spans``, the texts of the trained role in it.

    ``turns`` has the conversation's id, ``turn``, ``role`` and ``text``.  Turns
    are sorted by number, a null one first, and equal numbers by role and text;
    repeated rows stay.  Neighbours of one role share a block, with a mark
    between their texts.  A null text is an empty one.  Spans are ``start`` and
    ``length`` in characters.
    """
    chats = turns.groupBy(F.col(f"`{conv_id}`").alias(conv_id)).agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), F.col("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    # Where blocks begin: the first turn and every change of role.
    begins = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | ~F.get("turns", i)["role"]
                      .eqNullSafe(F.get("turns", i - 1)["role"]))
    chats = chats.withColumn("begins", begins)
    blocks = F.transform("begins", lambda at, k: F.struct(
        F.get("turns", at)["role"].alias("role"),
        F.transform(F.slice("turns", at + 1, F.coalesce(F.get("begins", k + 1), F.size("turns")) - at),
                    lambda t: escape(t["text"])).alias("texts")))
    # Marks and texts in order, each with whether it is trained on.
    parts = F.flatten(F.transform("blocks", lambda b: F.concat(
        F.array(part(header(b["role"]))),
        F.flatten(F.transform(b["texts"], lambda t, i: F.when(i > 0, F.array(part(F.lit(NEXT)), part(t, b["role"], trained_role)))
                              .otherwise(F.array(part(t, b["role"], trained_role))))),
        F.array(part(F.lit(END))))))
    spans = F.aggregate("parts", F.struct(F.lit(0).cast("long").alias("at"),
                                          F.array().cast("array<struct<start: bigint, length: bigint>>").alias("spans")),
                        lambda acc, p: F.struct(
                            (acc["at"] + F.char_length(p["text"])).alias("at"),
                            F.when(p["trained"], F.concat(acc["spans"], F.array(F.struct(
                                acc["at"].alias("start"), F.char_length(p["text"]).cast("long").alias("length")))))
                            .otherwise(acc["spans"]).alias("spans")), lambda acc: acc["spans"])
    return (chats.withColumn("blocks", blocks).withColumn("parts", parts)
            .select(conv_id, F.array_join(F.col("parts.text"), "").alias("formatted"), spans.alias("loss_spans")))


def part(text: Column, role: Column | None = None, trained_role: str = "") -> Column:
    trained = F.lit(False) if role is None else F.coalesce(role == trained_role, F.lit(False))
    return F.struct(text.alias("text"), trained.alias("trained"))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    blocks = F.split(formatted, r"<\|end\|>\n")
    role = r"(?s)^<\|start ((?:[^\\|]|\\.)*)\|>"
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda b: F.transform(
        F.split(F.regexp_replace(b, r"(?s)^<\|start(?: (?:[^\\|]|\\.)*)?\|>", ""), r"<\|next\|>"),
        lambda t: F.struct(F.when(F.startswith(b, F.lit(START + " ")), unescape(F.regexp_extract(b, role, 1)))
                           .alias("role"), unescape(t).alias("text")))))


def loss_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text that a model is trained on, in order, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(
        F.col(formatted), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def format_report(turns: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation, read back from its formatted text."""
    chats = format_chats(turns).withColumns({"back": read_turns(), "loss": loss_text()})
    lines = F.transform("back", lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("back").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
