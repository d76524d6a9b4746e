"""Chat examples from group conversations: each speaker in turn becomes the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import let, read

#: A dialogue of more turn numbers than this is rendered in parts.
TURNS_TOGETHER = 256
SYSTEM = "system"
UNNAMED = "unknown"


def _plain(text: Column) -> Column:
    """Text that cannot be taken for a marker of the format."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _render(turns: Column, speaker: Column) -> Column:
    """(text, masks) of the turns, in order, as ``speaker`` learns them."""
    spans = "array<struct<start:int,end:int>>"

    def step(done: Column, t: Column) -> Column:
        own = t.speaker == speaker
        head = F.when(own, "assistant").when(t.speaker == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), F.regexp_replace(_plain(t.speaker), r"\s", "_")))
        opening = F.concat(F.lit("<|im_start|>"), head, F.lit("\n"))
        body = F.concat(_plain(t.text), F.lit("<|im_end|>"))
        start = F.length(done.text) + F.length(opening)
        learnt = F.struct(start.alias("start"), (start + F.length(body)).alias("end"))
        return F.struct(
            F.concat(done.text, opening, body, F.lit("\n")).alias("text"),
            F.when(own, F.array_append(done.masks, learnt)).otherwise(done.masks).alias("masks"),
        )

    return F.aggregate(turns, F.struct(F.lit("").alias("text"), F.array().cast(spans).alias("masks")), step)


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows`` (conv_id, part, t) with a ``piece`` by the turn's hash, so that about ``TURNS_TOGETHER`` different turns share one."""
    sizes = rows.distinct().groupBy(F.col("conv_id").alias("id"), F.col("part").alias("nth")).count().filter(F.col("count") > TURNS_TOGETHER)
    found = rows.join(sizes, F.col("conv_id").eqNullSafe(F.col("id")) & F.col("part").eqNullSafe(F.col("nth")), "left")
    pieces = F.ceil(F.coalesce("count", F.lit(1)) / TURNS_TOGETHER)
    return found.select("conv_id", "part", "t", F.pmod(F.xxhash64("t"), pieces).cast("int").alias("piece"))


def _told(parts: DataFrame) -> DataFrame:
    """Each of the parts (conv_id, part, piece, turns) for every speaker of its conversation.

    Only names and part numbers meet per conversation; the turns stay where their part is.
    """
    own = F.array_remove(F.array_distinct(F.transform("turns", lambda t: t.speaker)), SYSTEM)
    parts = parts.withColumns({"own": own, "at": F.coalesce("part", F.lit(0)), "piece": F.when(F.col("part").isNull(), -1 - F.col("piece")).otherwise(F.col("piece"))})
    casts = parts.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.array_distinct(F.flatten(F.collect_set("own"))).alias("cast"), F.collect_set(F.struct("at", "piece")).alias("places")
    )
    long = casts.filter(F.size("places") > 1).select("conv_id", "cast", F.inline("places"))
    each = parts.join(long, ["conv_id", "at", "piece"], "left").withColumn("speaker", F.explode(F.coalesce("cast", "own")))
    told = each.select("conv_id", "speaker", "part", let(F.col("speaker"), lambda s: _render(F.col("turns"), s)).alias("r"))
    return told.select("conv_id", "speaker", "part", "r.text", "r.masks")


def perspectives(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, speaker, part, text, masks): each dialogue once per speaker, with that speaker as the assistant.

    The others are named users, and ``system`` turns stay as they are.  ``masks`` are the
    [start, end) code points to learn from: what the speaker says, with its closing marker.
    ``part`` counts stretches of ``TURNS_TOGETHER`` turn numbers, so no dialogue has to fit
    one task; each part comes for every speaker of the whole conversation.  Exact repeats of
    a turn count once.  Turns of one number go by speaker and text, those without a number
    come last (a null part).  A null speaker is ``unknown``, a null text empty.  Turns
    without a conversation id count as one conversation.  Where more than ``TURNS_TOGETHER``
    turns lack an id or a number, they are dealt into dialogues of about that size, and those
    without an id come only for the speakers in their own dialogue.
    """
    rows = turns.select(
        F.col(id_col).alias("conv_id"), F.floor(F.col(turn_col) / TURNS_TOGETHER).alias("part"),
        F.struct(F.col(turn_col).alias("turn"), F.coalesce(speaker_col, F.lit(UNNAMED)).alias("speaker"), F.coalesce(text_col, F.lit("")).alias("text")).alias("t"),
    )
    loose = F.col("conv_id").isNull() | F.col("t.turn").isNull()
    dealt = rows.filter(~loose).withColumn("piece", F.lit(0)).unionByName(_dealt(rows.filter(loose)))
    return _told(dealt.groupBy("conv_id", "part", "piece").agg(F.sort_array(F.collect_set("t")).alias("turns")))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the perspective of each of its speakers."""
    return perspectives(read(spark, folder, "conversations"))
