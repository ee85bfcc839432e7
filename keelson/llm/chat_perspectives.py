"""Training dialogues from each participant's perspective.

Every speaker of a conversation becomes the assistant once, with the others as named
users, so one conversation of three people gives three training dialogues.  A mask marks
the characters the model is to learn: the assistant's own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers in one dialogue; a longer conversation goes on in further parts.
PART_TURNS = 64
#: Messages from which a part is cut further, as when turn numbers start again and again.
PART_MESSAGES = 256


def _render(message: Column) -> Column:
    """The text before a message's own words."""
    name = F.when(message["name"].isNotNull(), F.concat(F.lit(" name="), message["name"])).otherwise("")
    return F.concat(F.lit("<|"), message["role"], name, F.lit("|>\n"))


def _full_turns(placed: DataFrame, part_messages: int) -> DataFrame:
    """``conv_id, part, _turn, _before, _shares`` for the turns of parts with more than
    ``part_messages`` different messages: the piece in which a turn begins, and over how
    many pieces it goes."""
    turns = placed.select("conv_id", "part", "_turn", "_hash").distinct().groupBy("conv_id", "part", "_turn").count()
    # A part has few turn numbers, however many messages.
    earlier = Window.partitionBy("conv_id", "part").orderBy("_turn").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id", "part")
    before = F.coalesce(F.sum("count").over(earlier), F.lit(0))
    return (
        turns.select("*", before.alias("_sum"), F.sum("count").over(whole).alias("_all"))
        .where(F.col("_all") > part_messages)
        .select(
            "conv_id",
            "part",
            "_turn",
            F.floor(F.col("_sum") / part_messages).alias("_before"),
            F.ceil(F.col("count") / part_messages).alias("_shares"),
        )
    )


def rotate_perspectives(
    conversations: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    part_turns: int = PART_TURNS,
    part_messages: int = PART_MESSAGES,
) -> DataFrame:
    """One row per conversation part and participant: ``conv_id, part, piece, perspective,
    n_messages, messages, text, learn``.

    ``messages`` has ``role, name, content`` in order of turn (then speaker and text);
    ``text`` is the dialogue as one string, and ``learn`` lists the stretches ``start,
    stop`` of it (code points, the end exclusive) that the participant in ``perspective``
    says.  The speaker "system" sets the scene for everyone: it keeps its role and has no
    perspective of its own.

    A conversation is cut into parts by turn number, so one of any length is spread over
    many tasks.  Every participant has a row for every part, also where they are silent, and
    each part begins with the system messages from before it.  So a conversation's system
    messages should be few: all of them are held with each of its parts.  A part of
    more than ``part_messages`` messages goes on in further pieces, in order of turn; only
    the messages of a single turn that is itself too full are dealt out by hash.  All other
    parts are the piece 0.  A message delivered several times counts once.  A null speaker
    is called "unknown" and a null text is empty.  A message without a turn number is a part
    of its own with a null ``part``, as nobody knows where it stood or what came before, and so is a message
    without a conversation id, as nobody knows what it belonged to.
    """
    turn = F.col(turn_col)
    speaker = F.coalesce(F.col(speaker_col), F.lit("unknown"))
    content = F.coalesce(F.col(text_col), F.lit(""))
    said = F.struct(turn.alias("turn"), speaker.alias("speaker"), content.alias("content"))
    alone = turn.isNull() | F.col(id_col).isNull()
    placed = conversations.select(
        F.col(id_col).alias("conv_id"),
        F.floor(turn / part_turns).alias("part"),
        turn.alias("_turn"),
        F.xxhash64(speaker, content).alias("_hash"),
        F.when(alone, F.xxhash64(turn, speaker, content)).alias("_alone"),
        said.alias("_message"),
    )
    full = _full_turns(placed.where("_alone is null"), part_messages)
    piece = F.col("_before") + F.pmod("_hash", F.col("_shares"))
    parts = (
        placed.join(full, ["conv_id", "part", "_turn"], "left")
        .groupBy("conv_id", "part", F.coalesce(piece, F.lit(0)).alias("piece"), "_alone")
        .agg(F.array_sort(F.collect_set("_message")).alias("_said"))
    )
    known = placed.where("conv_id is not null")
    speakers = known.select("conv_id", F.col("_message.speaker").alias("_speaker")).where("_speaker <> 'system'")
    scenes = known.where("_message.speaker = 'system'").groupBy("conv_id").agg(F.collect_set("_message").alias("_scene"))
    before = F.filter("_scene", lambda m: m["turn"] <= F.col("_said")[0]["turn"])
    seen = (
        parts.join(scenes, "conv_id", "left")
        .withColumn("_said", F.coalesce(F.array_sort(F.array_union(before, "_said")), "_said"))
        .join(speakers.distinct(), "conv_id", "left")
        # A message without a conversation has only its own speaker.
        .withColumn("perspective", F.coalesce("_speaker", F.col("_said")[0]["speaker"]))
        .where("perspective <> 'system'")
    )

    def as_message(m: Column) -> Column:
        own, system = m["speaker"] == F.col("perspective"), m["speaker"] == "system"
        return F.struct(
            F.when(own, "assistant").when(system, "system").otherwise("user").alias("role"),
            F.when(~own & ~system, m["speaker"]).alias("name"),
            m["content"].alias("content"),
        )

    def add(a: Column, m: Column) -> Column:
        start = a["at"] + F.length(_render(m))
        stop = start + F.length(m["content"])
        stretch = F.struct(start.alias("start"), stop.alias("stop"))
        learn = F.when(m["role"] == "assistant", F.array_append(a["learn"], stretch)).otherwise(a["learn"])
        return F.struct((stop + 1).alias("at"), learn.alias("learn"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("learn"))
    return seen.withColumn("messages", F.transform("_said", as_message)).select(
        "conv_id",
        "part",
        "piece",
        "perspective",
        F.size("messages").alias("n_messages"),
        "messages",
        F.array_join(
            F.transform("messages", lambda m: F.concat(_render(m), m["content"], F.lit("\n"))), ""
        ).alias("text"),
        F.aggregate("messages", none, add, lambda a: a["learn"]).alias("learn"),
    )
