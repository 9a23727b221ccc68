"""Preference data for chat models: one prompt, a chosen and a rejected completion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_HEAD = "<|im_start|>%s\n"
TURN_END = "<|im_end|>\n"


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """(pair_id, part, turn, text, loss_from): rendered turns of every preference pair.

    `chosen` and `rejected` have a row for each turn (pair_id, turn, role, text) of the two
    conversations of a pair. The turns that both begin with, up to the first that differs, are the
    part `prompt` and come once; the rest are the parts `chosen` and `rejected`. Put together in
    the order of `turn`, the texts of a part make its string. A model learns from an assistant's
    turn of a completion, from the character `loss_from` of the turn's text to its end; all else is
    masked (null). No conversation is gathered in one place, however long it is.

    Pairs that lack a conversation, or whose conversations are equal, have no preference and are
    left out, as are rows without pair_id. Repeated rows count once. A turn without a number comes
    last, with a null `turn`; a null role is `user`, a null text is empty. Turns with equal numbers
    are one place in the conversation: they are compared together, and come in the order of role
    and text. Other columns are ignored.
    """

    def turns(side: DataFrame, name: str) -> DataFrame:
        return side.where("pair_id IS NOT NULL").select(
            "pair_id", F.lit(name).alias("part"), F.col("turn").cast("long").alias("turn"),
            F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        ).distinct()

    both = turns(chosen, "chosen").unionByName(turns(rejected, "rejected"))
    place = F.coalesce("turn", F.lit((1 << 63) - 1))
    # A turn differs if its rows of the two sides do. Their hashes are summed, so nothing is gathered.
    sign = F.when(F.col("part") == "chosen", 1).otherwise(-1)
    hashes = [F.sum(sign * F.xxhash64(F.lit(k), "role", "text").cast("decimal(20,0)")) for k in (1, 2)]
    by_turn = both.groupBy("pair_id", place.alias("place")).agg(
        ((F.sum(sign) != 0) | (hashes[0] != 0) | (hashes[1] != 0)).alias("differs"),
        F.min("part").alias("least"), F.max("part").alias("most"),
    )
    parting = by_turn.groupBy("pair_id").agg(
        F.min(F.when(F.col("differs"), F.col("place"))).alias("parting"), F.min("least").alias("least"), F.max("most").alias("most")
    ).where("parting IS NOT NULL AND least <> most").select("pair_id", "parting")
    common = place < F.col("parting")
    head = F.format_string(TURN_HEAD, "role")
    return (
        both.join(parting, "pair_id")
        .where(~common | (F.col("part") == "chosen"))
        .select(
            "pair_id", F.when(common, "prompt").otherwise(F.col("part")).alias("part"), "turn",
            F.concat(head, "text", F.lit(TURN_END)).alias("text"),
            F.when(~common & (F.col("role") == "assistant"), F.length(head)).alias("loss_from"),
        )
    )
