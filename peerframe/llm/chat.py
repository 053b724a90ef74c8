"""Multi-party dialogues as training examples, once from each speaker's point of view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rotate(turns: DataFrame, fixed: tuple[str, ...] = ("system",)) -> DataFrame:
    """Render every dialogue once for each of its speakers, a row for each perspective and turn.

    The speaker whose perspective it is speaks as assistant and is trained on
    (`trained`); the others speak as users under their own names. Roles in
    `fixed` are instructions: they keep their role and have no perspective.
    `rendered` is the turn's text in chat markup; `mask_start` and `mask_end`
    bound the characters of it that count for the loss, equal where none do.
    The rows of a perspective in the order of turn, speaker and text make the
    dialogue, so a dialogue of any length is never held in one task.

    White space and markup signs in a name become "_", and the name's checksum
    is added, so that "a b" and "a_b" stay two speakers.

    Turns without a role are by a speaker named "unknown"; a null text is
    empty; repeated turns stay. A null conv_id is a conversation of its own.
    """
    role = F.coalesce("role", F.lit("unknown"))
    plain = F.regexp_replace(role, r"[<>|\s]+", "_")
    name = F.when(plain == role, role).otherwise(F.concat(plain, F.lit("-"), F.lower(F.hex(F.crc32(role.cast("binary"))))))
    turns = turns.select("conv_id", "turn", name.alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
    speakers = turns.where(~F.col("speaker").isin(*fixed)).select(
        F.col("conv_id").alias("__conv"), F.col("speaker").alias("perspective")
    )
    joined = turns.join(speakers.distinct(), F.col("conv_id").eqNullSafe(F.col("__conv"))).drop("__conv")
    own = F.col("speaker") == F.col("perspective")
    role = F.when(own, "assistant").when(F.col("speaker").isin(*fixed), F.col("speaker")).otherwise(
        F.concat(F.lit("user name="), "speaker")
    )
    # Markup that stands in a text itself is broken up, so that it cannot end the turn.
    text = F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "<| $1 |>")
    head = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))
    start = F.length(head)
    return joined.select(
        "conv_id",
        "perspective",
        "turn",
        "speaker",
        own.alias("trained"),
        F.concat(head, text, F.lit("<|im_end|>\n")).alias("rendered"),
        start.alias("mask_start"),
        F.when(own, start + F.length(text) + F.length(F.lit("<|im_end|>"))).otherwise(start).alias("mask_end"),
    )
