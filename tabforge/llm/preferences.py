"""Training examples from pairs of a preferred and a rejected conversation.

The turns that both conversations begin with are rendered once, as the prompt.
What follows in each is a completion, with the character ranges that count for
the loss: what the assistant says, up to and with the end mark of its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def _rendered(turns: str) -> str:
    """SQL for the array of rendered turns."""
    return f"transform({turns}, t -> concat('<|', coalesce(t.role, ''), '|>\\n', coalesce(t.text, ''), '{END}'))"


def _loss_ranges(turns: str) -> Column:
    """``begin`` and ``end`` of the assistant's words in the rendered turns, from 0, end exclusive."""
    return F.expr(f"""
        aggregate({turns}, named_struct('at', 0, 'ranges', cast(array() AS array<struct<begin: int, end: int>>)),
            (s, t) -> named_struct(
                'at', s.at + length(concat('<|', coalesce(t.role, ''), '|>\\n', coalesce(t.text, ''), '{END}')),
                'ranges', if(t.role = 'assistant', array_append(s.ranges, named_struct(
                    'begin', s.at + length('<|assistant|>\\n'),
                    'end', s.at + length(concat('<|assistant|>\\n', coalesce(t.text, ''), '{END}')))), s.ranges)),
            s -> s.ranges)""".replace("\n", " "))


def preference_examples(pairs: DataFrame) -> DataFrame:
    """One training example for each pair of conversations.

    ``pairs`` has ``pair_id`` and the arrays ``chosen`` and ``rejected`` of turns
    ``(role, text)``. Returns ``pair_id``, ``shared_turns``, ``prompt``, and for
    each side the completion and its loss ranges (``chosen``, ``chosen_loss``,
    ``rejected``, ``rejected_loss``).

    Turns are shared when role and text are equal; nulls equal nulls and are
    rendered as empty. A null conversation has no turns. Equal conversations give
    empty completions, and conversations that differ at once an empty prompt.
    Repeated pairs give repeated examples.
    """
    turns = "array<struct<role: string, text: string>>"
    both = pairs.select("pair_id", *[F.coalesce(F.col(c), F.array().cast(turns)).cast(turns).alias(c)
                                     for c in ("chosen", "rejected")])
    differ = F.expr("array_position(zip_with(chosen, rejected, (a, b) -> a <=> b), false)")
    cut = both.withColumn("shared_turns", F.when(differ == 0, F.size("chosen")).otherwise(differ - 1).cast("int"))
    rest = cut.withColumns({
        "shared": F.expr("slice(chosen, 1, shared_turns)"),
        "chosen": F.expr("slice(chosen, shared_turns + 1, size(chosen))"),
        "rejected": F.expr("slice(rejected, shared_turns + 1, size(rejected))"),
    })
    text = {name: F.array_join(F.expr(_rendered(name)), "") for name in ("shared", "chosen", "rejected")}
    return rest.select("pair_id", "shared_turns", text["shared"].alias("prompt"),
                       text["chosen"].alias("chosen"), _loss_ranges("chosen").alias("chosen_loss"),
                       text["rejected"].alias("rejected"), _loss_ranges("rejected").alias("rejected_loss"))
