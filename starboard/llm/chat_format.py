"""Formatting conversations for training from a declarative template.

A finite-state machine over the roles checks the turn order.  Every turn
becomes segments with a loss flag: markers carry no loss, texts carry it when
their role is trained on.  A backslash breaks up control strings inside texts,
so a text can never imitate a marker and reading back restores it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, trained roles and allowed turn order of a chat format.

    The three markers must differ, be at least two characters long and hold
    no backslash; the role stands between ``turn_open`` and ``text_open``.
    """

    turn_open: str = "[INST]"
    text_open: str = "[/INST]"
    turn_close: str = "</s>"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: Roles that may follow each state; "start" is the state before the first turn.
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_open, self.text_open, self.turn_close


def escape(text: Column, template: ChatTemplate) -> Column:
    """``text`` with backslashes doubled and one inserted into every control string."""
    controls = "|".join(rf"\Q{marker}\E" for marker in template.markers)
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, rf"(?s)(?=(?:{controls}))(.)", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_state(roles: Column, template: ChatTemplate) -> Column:
    """State after the last role; "invalid" once a role breaks the order."""
    steps = [
        part
        for state, following in template.order.items()
        for role in following
        for part in (F.lit(f"{state}>{role}"), F.lit(role))
    ]
    moves = F.create_map(*steps)
    return F.aggregate(
        roles,
        F.lit("start"),
        lambda state, role: F.coalesce(
            F.try_element_at(moves, F.concat(state, F.lit(">"), role)), F.lit("invalid")
        ),
    )


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format each conversation as one training text.

    Args:
        turns: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored.
            A null role or text is empty, a null turn comes first, equal turns
            are ordered by role and text, repeated rows are kept.
        template: markers, trained roles and turn order.

    Returns:
        ``conv_id``, ``valid_order`` (the state machine accepts the roles),
        ``segments`` (``text``, ``loss``) and ``formatted``, their texts in a row.
        Conversations in a wrong order are formatted too.  Empty input: no rows.
    """
    template = template or ChatTemplate()

    def segments(turn: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(
            F.lit(template.turn_open), escape(turn.role, template), F.lit(template.text_open)
        )
        return F.array(
            part(head, F.lit(False)),
            part(escape(turn.text, template), turn.role.isin(*template.loss_roles)),
            part(F.lit(template.turn_close), F.lit(False)),
        )

    row = F.struct(
        F.col("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(row)).alias("turns"))
        .select(
            "conv_id",
            (final_state(F.col("turns.role"), template) != "invalid").alias("valid_order"),
            F.flatten(F.transform("turns", segments)).alias("segments"),
        )
        .withColumn("formatted", F.array_join("segments.text", ""))
    )


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """Roles and texts of a formatted conversation, as they were before formatting."""
    template = template or ChatTemplate()
    turns = F.split(formatted, rf"\Q{template.turn_close}\E", -1)

    def turn(text: Column) -> Column:
        body = F.substr(text, F.lit(len(template.turn_open) + 1))
        parts = F.split(body, rf"\Q{template.text_open}\E", -1)
        return F.struct(
            unescape(F.get(parts, F.lit(0))).alias("role"),
            unescape(F.get(parts, F.lit(1))).alias("text"),
        )

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format conversations and summarise what their formatted output holds."""
    done = format_conversations(turns, template).withColumn(
        "turns", read_turns(F.col("formatted"), template)
    )
    trained = F.filter("segments", lambda s: s.loss)
    done = done.withColumn(
        "trained", F.array_join(F.transform(trained, lambda s: unescape(s.text)), "")
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
