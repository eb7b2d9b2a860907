r"""Format conversations for training so that the text can be parsed back exactly.

A turn is written ``<s>[INST]role[/INST]text</s>``. Each formatted turn, and then each whole
conversation, is parsed again and compared with its source. Where they differ, because a text
holds a control string or looks escaped, a backslash is put after the first character of each
such string (``<\/s>``); those with backslashes get one more, so removing one always restores
the text. The loss mask is a list of spans over the text of the assistant's turns.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, HEAD, END = "<s>[INST]", "[/INST]", "</s>"
_ESCAPABLE = r"([<\[])(\\*)(/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"
SPANS = "array<struct<start:int,length:int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPABLE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: array of (role, text). What isn't a turn comes back as is."""
    pieces = F.split(formatted, END)

    def turn(piece: Column) -> Column:
        body = F.when(F.startswith(piece, F.lit(OPEN)), F.substring(piece, len(OPEN) + 1, 2**31 - 1)).otherwise(piece)
        role = F.substring_index(body, HEAD, 1)
        text = F.substring(body, F.length(role) + len(HEAD) + 1, F.lit(2**31 - 1))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(HEAD), text, F.lit(END))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation from its turns (conv_id, turn, role, text).

    Output: conv_id, formatted, loss_spans (start and length, in characters, of each text of
    role ``learn_from`` within ``formatted``). Null roles and texts count as empty; turns are
    in order of turn, role, text, null first, repeated rows included; a null conv_id is one
    conversation; further columns are ignored.
    """
    source = F.array(F.struct("role", "text"))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    alike = parse(_written(F.col("role"), F.col("text"))) == source
    rows = rows.withColumn("plain", alike)
    talk = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "plain"))).alias("turns")
    )

    def pieces(all_escaped: bool) -> Column:
        def piece(t: Column) -> Column:
            keep = F.lit(False) if all_escaped else t["plain"]
            role, text = (F.when(keep, t[c]).otherwise(escape(t[c])) for c in ("role", "text"))
            return F.struct(role.alias("role"), text.alias("text"), (t["role"] == learn_from).alias("learned"))

        return F.transform("turns", piece)

    def joined(parts: Column | str) -> Column:
        return F.array_join(F.transform(parts, lambda p: _written(p["role"], p["text"])), "")

    wanted = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    first = talk.withColumn("pieces", pieces(False)).withColumn("formatted", joined("pieces"))
    checked = first.withColumn("pieces", F.when(parse(F.col("formatted")) == wanted, F.col("pieces")).otherwise(pieces(True)))

    def span(done: Column, p: Column) -> Column:
        start = done["at"] + len(OPEN) + F.length(p["role"]) + len(HEAD)
        new = F.array(F.struct(start.alias("start"), F.length(p["text"]).alias("length")))
        return F.struct(
            (start + F.length(p["text"]) + len(END)).alias("at"),
            F.when(p["learned"], F.concat(done["spans"], new)).otherwise(done["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    spans = F.aggregate("pieces", nothing, span)["spans"].alias("loss_spans")
    return checked.select("conv_id", joined("pieces").alias("formatted"), spans)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: their turns, and the text under the loss mask.

    Output: conv_id, turns (array of role and text), loss_text, formatted_chars.
    """
    learned = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
    )
    return formatted.select(
        "conv_id",
        parse(F.col("formatted")).alias("turns"),
        F.array_join(learned, "").alias("loss_text"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def conversation_digests(read: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of what ``read_conversations`` returns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
