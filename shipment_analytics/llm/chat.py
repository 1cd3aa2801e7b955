"""Format conversations for training, with a loss flag for each piece of text.

A template names the control strings around a turn, the roles whose text is
learned, and which role may follow which. A finite-state machine over the
roles checks the order. All of it is built-in functions on one row per
conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings start with ``<|``, which texts and roles never hold once escaped.

    ``follows`` maps a state (the last role, or empty at the start) to the
    roles that may come next, and ``final`` names the roles that may end a
    conversation.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    final: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


_ROLE_BREAK = "<|n|>"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _valid_order(turns: Column, template: ChatTemplate) -> Column:
    allowed = F.array(*[F.array(F.lit(state), F.lit(role)) for state, roles in template.follows.items() for role in roles])
    start = F.struct(F.lit("").alias("state"), F.lit(True).alias("valid"))
    step = lambda at, turn: F.struct(
        turn["role"].alias("state"), (at["valid"] & F.array_contains(allowed, F.array(at["state"], turn["role"]))).alias("valid")
    )
    return F.aggregate(turns, start, step, lambda at: at["valid"] & at["state"].isin(*template.final))


def format_chats(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``conversations(conv_id, turn, role, text)``.

    ``segments`` holds the pieces of the formatted text in order, each with a
    ``loss`` flag; joined, they are ``formatted``. ``valid`` says whether the
    roles follow the template's order; conversations in another order are
    formatted as they are. Turns are ordered by number, then role and text,
    nulls first. A null role or text is empty, repeated rows are turns of
    their own, rows without ``conv_id`` form one conversation, and other
    columns are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))

    def of_turn(turn: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_ROLE_BREAK))
        return F.array(
            segment(F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)), F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(*template.learned)),
            segment(F.lit(template.turn_end), F.lit(False)),
        )

    return chats.select(
        "conv_id", _valid_order(F.col("turns"), template).alias("valid"), F.flatten(F.transform("turns", of_turn)).alias("segments")
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted conversation holds."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.role_end, 1)
        start = F.length(role) + 1 + len(template.role_end)
        text = F.substring(part, start, F.length(part) + 1 - start - len(template.turn_end))
        return F.struct(unescape(F.replace(role, F.lit(_ROLE_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    quoted = "".join("\\" + c if not c.isalnum() and c != "_" else c for c in template.turn_start)
    parts = F.split(formatted, quoted)
    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def conversation_report(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of the turns and of the learned text of each conversation, read back from the formatted text."""
    chats = format_chats(conversations, template)
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    chats = chats.withColumn("turns", read_turns(F.col("formatted"), template)).withColumn("learned", F.array_join(learned, ""))
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
