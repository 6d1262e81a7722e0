"""Chat transcripts as one string, proven to read back as the same turns.

    <turn user>
    text</turn>

A turn is written plainly, parsed again and compared with its source. Only where they
differ, as when the text itself holds a mark, the turn is written again as ``<turn* ...>``
with ``~``, ``<`` and ``>`` as ``~0``, ``~1`` and ``~2``. After that no text holds a
mark's first character, so every transcript has one reading.

NULL roles and texts count as empty. Turns go by number, NULL first, equal numbers by
role and text; repeated rows stay repeated. All turns of a NULL conversation id make one
transcript. A transcript is one string, so its turns meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = r"<turn(\*?) ([^>]*+)>\n([^<]*+)</turn>\n"


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("~"), F.lit("~0")), F.lit("<"), F.lit("~1")), F.lit(">"), F.lit("~2"))


def _plain(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("~2"), F.lit(">")), F.lit("~1"), F.lit("<")), F.lit("~0"), F.lit("~"))


def parse_turns(transcript: Column) -> Column:
    """The turns of a transcript: an array of role and text."""
    marks, roles, texts = (F.regexp_extract_all(transcript, F.lit(TURN), F.lit(k)) for k in (1, 2, 3))
    return F.transform(
        F.arrays_zip(marks.alias("mark"), roles.alias("role"), texts.alias("text")),
        lambda t: F.struct(
            F.when(t["mark"] == "*", _plain(t["role"])).otherwise(t["role"]).alias("role"),
            F.when(t["mark"] == "*", _plain(t["text"])).otherwise(t["text"]).alias("text"),
        ),
    )


def format_turn(role: Column, text: Column) -> Column:
    """One turn, escaped only if it doesn't read back otherwise."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    plain = F.concat(F.lit("<turn "), role, F.lit(">\n"), text, F.lit("</turn>\n"))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    return F.when(parse_turns(plain) == source, plain).otherwise(
        F.concat(F.lit("<turn* "), _escaped(role), F.lit(">\n"), _escaped(text), F.lit("</turn>\n"))
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One transcript per conversation: ``conv_id`` and ``transcript``."""
    turns = conversations.select(
        "conv_id", F.struct("turn", "role", "text", format_turn(F.col("role"), F.col("text")).alias("formatted")).alias("row")
    )
    return turns.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list("row"))["formatted"], "").alias("transcript"))


def loss_text(turns: Column) -> Column:
    """The text that a model learns to write: that of the assistant's turns."""
    return F.array_join(F.filter(turns, lambda t: t["role"] == "assistant")["text"], "")


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from its transcript: turns, and digests of them and
    of the text under the loss mask."""
    read = format_conversations(conversations).withColumn("turns", parse_turns(F.col("transcript")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = loss_text(F.col("turns"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.char_length("transcript").cast("long").alias("formatted_chars"),
    )
