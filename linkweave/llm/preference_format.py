"""Formatting pairs of conversations for preference training.

The chosen and the rejected conversation of a pair usually begin alike. Their longest common run of turns is the
prompt, which is written once; what follows becomes two completions, with a mask of what a model learns from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _turns(side: str) -> Column:
    """The turns of one side; a null turn is one without role and text."""
    whole = F.transform(side, lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
    return F.coalesce(whole, F.array().cast("array<struct<role:string,text:string>>"))


def split_preferences(pairs: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """The common beginning of each pair's conversations, and how either goes on.

    ``pairs`` needs ``pair_id``, and ``chosen`` and ``rejected``: arrays of turns with ``role`` and ``text``. Other columns
    are ignored. Turns are equal when role and text are, null being equal to null. A null conversation is empty. ``learn``
    marks what ``learned_role`` says, unless it is empty. Pairs teach nothing, and are left out, when a completion has no
    such turn; so are pairs with equal sides. Repeated rows each give a row.

    Returns ``pair_id, prompt, chosen_completion, rejected_completion``. The prompt followed by a completion is that side.
    """
    sides = pairs.select("pair_id", _turns("chosen").alias("chosen"), _turns("rejected").alias("rejected"))
    # Beyond the shorter side a turn meets null, which no turn equals.
    parts_at = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(parts_at > 0, parts_at - 1).otherwise(F.size("chosen")).cast("int")
    learn = lambda turn: F.coalesce((turn["role"] == learned_role) & (turn["text"] != ""), F.lit(False))

    def completion(side: str) -> Column:
        rest = F.slice(side, F.col("shared") + 1, F.size(side))
        return F.transform(rest, lambda turn: turn.withField("learn", learn(turn))).alias(f"{side}_completion")

    return (
        sides.withColumn("shared", shared)
        .select("pair_id", F.slice("chosen", 1, F.col("shared")).alias("prompt"), completion("chosen"), completion("rejected"))
        .filter(F.exists("chosen_completion", lambda turn: turn["learn"]) & F.exists("rejected_completion", lambda turn: turn["learn"]))
    )


def render_preferences(split: DataFrame) -> DataFrame:
    """The text that a model reads for each row of ``split_preferences``.

    Every turn is a header line with its role (``unknown`` if null), its text and an end mark. Returns ``pair_id, prompt``
    and, for the completions ``chosen`` and ``rejected``, arrays of ``text`` and ``learn``: headers are never learned.
    """
    header = lambda turn: F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))
    body = lambda turn: F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))
    part = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))

    def completion(side: str) -> Column:
        parts = lambda turn: F.array(part(header(turn), F.lit(False)), part(body(turn), turn["learn"]))
        return F.flatten(F.transform(f"{side}_completion", parts)).alias(side)

    prompt = F.array_join(F.transform("prompt", lambda turn: F.concat(header(turn), body(turn))), "")
    return split.select("pair_id", prompt.alias("prompt"), completion("chosen"), completion("rejected"))
