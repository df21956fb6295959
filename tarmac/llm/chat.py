"""Chat conversations as marked text for training, with attachments and a loss mask.

A message is a list of typed parts. Text parts are written out; images, audio
clips and documents become placeholders, in order, and each is recorded with
its reference and the number of tokens it will take. Each turn is framed by
role and end marks. Control strings inside a text get a backslash after their
first character and backslashes are doubled, so no text can end a turn or open
another, and reading the output back gives every text as it was.

All of it is DataFrame expressions on strings and arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
#: First characters of strings that chat models read as control, by what follows them.
#: Near a part's end any such character counts, for the next part may complete the string.
CONTROL = r"(?s)(<)(?=\||/?s>|</?SYS>>|.{0,7}\z)|(\[)(?=/?INST\]|.{0,6}\z)"
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}
PART = "struct<type: string, text: string, ref: string, units: double>"


def escape(text: Column) -> Column:
    """``text`` with nothing in it that reads as a mark."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def text_part(text: Column) -> Column:
    """A message's parts when it holds one text and nothing else."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units"))).cast(f"array<{PART}>")


def _visit(part: Column) -> Column:
    """What a part leaves in the text: itself, or a placeholder for its type."""
    return F.when(part["type"].isin(*UNIT_TOKENS), F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit(""))))


def format_turns(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, n_turns, segments and attachments.

    ``messages`` holds conv_id, turn, role and parts. segments are (text, loss)
    in order; their texts joined are the formatted conversation, and loss marks
    what a model is trained to write, the assistant's texts. attachments are
    (type, ref, tokens), one for each placeholder in order.

    Turns follow their number, NULL first, and then role and text; repeated rows
    are repeated turns. NULL roles, texts and parts count as empty, parts of an
    unknown type as text, and missing units as one. A NULL conv_id is a
    conversation like any other. Other columns are ignored; an empty table gives
    no rows.
    """
    parts = F.coalesce(F.filter("parts", lambda p: p.isNotNull()), F.array().cast(f"array<{PART}>"))
    turns = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts")).select(
        "conv_id", F.struct(
            "turn", "role", F.array_join(F.transform("parts", _visit), "").alias("text"),
            F.transform(F.filter("parts", lambda p: p["type"].isin(*UNIT_TOKENS)), lambda p: F.struct(
                p["type"].alias("type"), p["ref"].alias("ref"),
                F.ceil(F.coalesce(p["units"], F.lit(1.0)) * F.element_at(
                    F.create_map(*[F.lit(x) for pair in UNIT_TOKENS.items() for x in pair]), p["type"])).alias("tokens"),
            )).alias("attachments")).alias("message"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return whole.select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"),
        F.flatten(F.transform("messages", lambda m: F.array(
            segment(F.concat(F.lit("<|"), F.replace(escape(m["role"]), F.lit("|>"), F.lit("|\\>")), F.lit("|>\n")), F.lit(False)),
            segment(m["text"], m["role"] == "assistant"), segment(F.lit(END), F.lit(False))))).alias("segments"),
        F.flatten(F.transform("messages", lambda m: m["attachments"])).alias("attachments"))


def formatted(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped; placeholders stay."""
    turns = F.slice(F.split(text, r"<\|end\|>\n"), 1, F.size(F.split(text, r"<\|end\|>\n")) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.regexp_extract(t, r"(?s)^<\|(.*?)\|>\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"(?s)^<\|.*?\|>\n", "")).alias("text")))


def digests(conversations: DataFrame) -> DataFrame:
    """Fingerprints of formatted conversations, computed from the output alone.

    turns_sha256 covers role, line feed, text and line feed of every turn;
    loss_sha256 and loss_chars cover the texts under the loss mask, unescaped and
    joined; formatted_chars is the length of the whole output.
    """
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    turns = F.array_join(F.transform(read_turns(F.col("text")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = conversations.select("conv_id", "n_turns", "segments", formatted(F.col("segments")).alias("text")).select(
        "conv_id", "n_turns", turns.alias("turns"), loss.alias("loss"), F.length("text").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
