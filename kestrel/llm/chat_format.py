"""Formatting conversations as training text with a loss mask.

A template declares the marks around a turn, the roles a model learns to write,
and a finite-state machine of the allowed turn order.  Each conversation becomes
a list of text segments, each with a flag that says whether it counts in the
loss.  Marks inside a text are escaped, so the formatted text can be read back
exactly.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, loss roles and turn order of a chat format.

    A turn is ``opening + role + header_end + text + closing``.  No mark may
    hold a backslash, and the marks may not overlap one another.
    ``transitions`` maps a state to the next one by role; a conversation is
    valid if its roles lead from ``start`` to one of ``final``.
    """

    opening: str = "<turn "
    header_end: str = ">"
    closing: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    final: tuple[str, ...] = ("answered",)
    transitions: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })

    def marks(self) -> list[tuple[str, str]]:
        """Strings that may not stand in a text, with what replaces them.  The backslash comes first."""
        return [("\\", "\\b"), (self.opening, "\\o"), (self.closing.rstrip("\n"), "\\c")]


def escape(text: Column, template: ChatTemplate) -> Column:
    """The text without any mark; every backslash in it begins one of the replacements."""
    for mark, code in template.marks():
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescape(text: Column, template: ChatTemplate) -> Column:
    """The exact inverse of ``escape``."""
    for mark, code in reversed(template.marks()):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def _escape_role(role: Column, template: ChatTemplate) -> Column:
    return F.replace(escape(role, template), F.lit(template.header_end), F.lit("\\e"))


def _unescape_role(role: Column, template: ChatTemplate) -> Column:
    return unescape(F.replace(role, F.lit("\\e"), F.lit(template.header_end)), template)


def _turn_order_is_valid(roles: Column, template: ChatTemplate) -> Column:
    """Runs the state machine over an array of roles; a missing transition leads to a dead state."""
    steps = F.create_map(*[F.lit(x) for state, by_role in template.transitions.items()
                           for role, after in by_role.items() for x in (f"{state}\n{role}", after)])
    end = F.aggregate(roles, F.lit(template.start),
                      lambda state, role: F.coalesce(F.try_element_at(steps, F.concat(state, F.lit("\n"), role)), F.lit("")))
    return end.isin(*template.final)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted, valid_order``.

    ``segments`` is an array of ``(text, loss)`` whose texts joined give
    ``formatted``.  The loss covers exactly the escaped texts of the template's
    loss roles, without marks.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Null roles and texts count as empty.  Turns stand by ``turn`` (null first),
    then role and text, so equal turn numbers have a fixed order; repeated rows
    all stay.  Rows with a null ``conv_id`` form one conversation.  An invalid
    turn order is flagged, not dropped.
    """
    one = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
           .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    if template.loss_roles:
        in_loss = lambda t: t["role"].isin(*template.loss_roles)
    else:
        in_loss = lambda t: F.lit(False)
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.opening), _escape_role(t["role"], template), F.lit(template.header_end)), F.lit(False)),
        segment(escape(t["text"], template), in_loss(t)),
        segment(F.lit(template.closing), F.lit(False)))))
    return (one.select("conv_id", segments.alias("segments"),
                       _turn_order_is_valid(F.transform("turns", lambda t: t["role"]), template).alias("valid_order"))
            .select("conv_id", "segments",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "valid_order"))


def read_back(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    # split() takes a regular expression; the marks are quoted for it.
    whole = F.split(formatted, f"\\Q{template.closing}\\E")
    turns = F.slice(whole, F.lit(1), F.greatest(F.size(whole) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        body = F.substr(piece, F.lit(len(template.opening) + 1))
        role = F.substring_index(body, template.header_end, 1)
        return F.struct(_unescape_role(role, template).alias("role"),
                        unescape(F.substr(body, F.length(role) + 1 + len(template.header_end)), template).alias("text"))

    return F.transform(turns, turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Formats conversations and sums up, from the formatted output alone, what a reader gets back.

    Per conversation: the number of turns and the SHA-256 of all roles and
    texts, each followed by a line feed; length and SHA-256 of the unescaped
    text under the loss mask; the length of the formatted text; and whether the
    turn order is valid.  Odd input is treated as ``format_conversations`` says.
    """
    back = format_conversations(turns, template).withColumn("turns", read_back(F.col("formatted"), template))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: unescape(s["text"], template)), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (back.withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid_order"))


def format_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every formatted conversation of the ``conversations`` table."""
    return conversation_digests(read_table(spark, tables_dir, "conversations"))
