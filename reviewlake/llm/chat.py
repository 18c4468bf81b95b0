"""Format conversations for training: one example per assistant reply.

A turn is written as ``<turn>role``, a line feed, the text and ``</turn>``.
Example *k* is everything up to and including the k-th assistant turn; only
that reply is trainable, the turns before it are context.  Turns after the last
reply (or all turns, when there is none) form a last example without a
trainable part, so the output holds the whole conversation.

Control strings in a role or text are escaped reversibly: each backslash is
doubled, then a backslash goes behind the ``<`` of a turn mark, and a line feed
in a role becomes ``<\\n>``.  Doubled backslashes come in even runs, so the
single one that an escape adds can't be mistaken for part of the text.

Turns sort by turn number (null first), then role, then text; repeated rows
stay.  A null role or text counts as empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"<(/?)turn>", r"<\\$1turn>")


def unescape(text: Column) -> Column:
    marks = F.regexp_replace(text, r"<\\(/?)turn>", r"<$1turn>")
    return F.replace(marks, F.lit("\\\\"), F.lit("\\"))


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n>"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n>"), F.lit("\n")))


def reply_examples(conversations: DataFrame, trainable_role: str = "assistant") -> DataFrame:
    """Expand conversations (conv_id, turn, role, text) into training examples.

    Returns conv_id, example (from 0), is_last, text, and the trainable part as
    loss_start (characters before it) and loss_chars.  Only the turns are
    shuffled; contexts are cut from the conversation's text after that.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    talks = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Written turns with the length of head and body; conversations are short next to a task's memory.
    written = talks.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), escape_role(t.role), F.lit("\n")).alias("head"),
        escape(t.text).alias("body"),
        (t.role == trainable_role).alias("trains"),
    )).alias("turns"))
    measured = written.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "").alias("whole"),
        F.aggregate(
            "turns",
            F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,chars:int,end:int>>").alias("spans")),
            lambda s, t: F.struct(
                (s["at"] + F.length(t["head"]) + F.length(t["body"]) + len(CLOSE)).alias("at"),
                F.when(t["trains"], F.array_append(s["spans"], F.struct(
                    (s["at"] + F.length(t["head"])).alias("start"),
                    F.length(t["body"]).alias("chars"),
                    (s["at"] + F.length(t["head"]) + F.length(t["body"]) + len(CLOSE)).alias("end"),
                ))).otherwise(s["spans"]).alias("spans"),
            ),
        ).alias("state"),
    )
    reached = F.coalesce(F.try_element_at("state.spans", F.lit(-1))["end"], F.lit(0))
    rest = F.array(F.struct(F.col("state.at").alias("start"), F.lit(0).alias("chars"), F.col("state.at").alias("end")))
    spans = F.when(reached < F.col("state.at"), F.concat("state.spans", rest)).otherwise(F.col("state.spans"))
    return (
        measured.select("conv_id", "whole", spans.alias("spans"))
        .select("conv_id", "whole", F.size("spans").alias("n"), F.posexplode("spans").alias("example", "span"))
        .select(
            "conv_id", "example", (F.col("example") == F.col("n") - 1).alias("is_last"),
            F.substring("whole", F.lit(1), F.col("span.end")).alias("text"),
            F.col("span.start").alias("loss_start"), F.col("span.chars").alias("loss_chars"),
        )
    )


def trainable_text(text: Column, start: Column, chars: Column) -> Column:
    """What the loss mask covers, as it was said."""
    return unescape(F.substring(text, start + 1, chars))


def read_turns(text: Column) -> Column:
    """Turns of a formatted text, as an array of (role, text)."""
    raw = F.filter(F.split(text, CLOSE), lambda x: x != "")
    return F.transform(raw, lambda x: F.struct(
        unescape_role(F.substring_index(F.substr(x, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(x, F.locate("\n", x) + 1)).alias("text"),
    ))


def digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its examples.

    n_turns and turns_sha256 come from the last example, which holds every
    turn; loss_chars and loss_sha256 from the trainable parts in order;
    formatted_chars is the length of all examples together.
    """
    loss = trainable_text(F.col("text"), F.col("loss_start"), F.col("loss_chars"))
    # Only a reply each and one whole text go on from here, not every context.
    narrow = examples.select(
        "conv_id", "example", F.length("text").cast("bigint").alias("chars"), loss.alias("loss"),
        F.when(F.col("is_last"), F.col("text")).alias("whole"),
    )
    joined = narrow.groupBy("conv_id").agg(
        F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "").alias("loss"),
        F.collect_list("whole")[0].alias("whole"),
    ).withColumn("turns", read_turns(F.col("whole")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return joined.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
