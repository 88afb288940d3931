"""Conversations as training text: a finite-state machine over roles checks the
order of turns, and a declarative template turns each turn into text segments
that carry a loss flag.

Control strings that occur inside a text or a role are escaped, so the joined
segments parse back to the very turns they were made from. A null role or text
is an empty one. Turns are taken by turn number (null first), then role and
text, so repeated rows and ties have one order; every row is formatted, also
where the order of roles is wrong. A null conversation id is a conversation of
its own, and an empty table gives an empty result.

All turns of one conversation meet in one row, since its text is one value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The state of the machine before the first turn.
START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """``open`` + role + ``after_role`` + text + ``close`` for every turn.

    ``open`` and ``close`` start with ``<|``, which escaping keeps out of texts.
    ``follows`` names the roles allowed after each role; ``trained`` the roles
    whose texts count towards the loss."""

    open: str = "<|im_start|>"
    after_role: str = "\n"
    close: str = "<|im_end|>\n"
    trained: Sequence[str] = ("assistant",)
    follows: Mapping[str, Sequence[str]] = field(default_factory=lambda: {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })


def escape(text: Column) -> Column:
    """Put one more backslash between every ``<`` and ``|`` that only
    backslashes part; :func:`unescape` takes it out again."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """Also keeps line breaks out, which end a role."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``segments`` (an array of ``text`` and
    ``loss``) and ``n_order_errors``, the turns whose role may not follow the
    one before."""
    row = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    chats = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    before = F.concat(F.array(F.lit(START)), F.transform("turns", lambda t: t.role))

    def allowed(last: Column, role: Column) -> Column:
        steps = ((last == a) & role.isin(*after) for a, after in template.follows.items())
        return reduce(Column.__or__, steps, F.lit(False))

    wrong = F.filter("turns", lambda t, i: ~allowed(F.get(before, i), t.role))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.open), _escape_role(t.role), F.lit(template.after_role))
        parts = ((head, F.lit(False)), (escape(t.text), t.role.isin(*template.trained)), (F.lit(template.close), F.lit(False)))
        return F.array(*(F.struct(a.alias("text"), b.alias("loss")) for a, b in parts))

    return chats.select(
        conversation,
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.size(wrong).cast("bigint").alias("n_order_errors"),
    )


def joined(segments: Column) -> Column:
    """The formatted text."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def trained_text(segments: Column) -> Column:
    """The unescaped text under the loss flag."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def parse(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Read a formatted text back: an array of ``role`` and ``text``."""
    chunks = F.split(formatted, "\\Q" + template.open + "\\E")

    def turn(chunk: Column) -> Column:
        cut = F.instr(chunk, template.after_role)
        rest = F.substring(chunk, cut + len(template.after_role), F.length(chunk))
        return F.struct(
            _unescape_role(F.substring(chunk, F.lit(1), cut - 1)).alias("role"),
            unescape(F.substring(rest, F.lit(1), F.length(rest) - len(template.close))).alias("text"),
        )

    return F.transform(F.slice(chunks, F.lit(2), F.size(chunks) - 1), turn)


def chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back from the result: turns, digests
    of all turns and of the trained text, and the lengths of both texts."""
    chats = format_chats(turns).select(
        "conv_id", "n_order_errors",
        joined(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained"),
    )
    chats = chats.select("*", parse(F.col("formatted")).alias("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "n_order_errors",
    )
