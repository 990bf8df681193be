"""Chat conversations as training text, with the parts a model learns from marked.

A declarative template says how turns are written, which roles count towards the
loss and which role may follow which. Everything runs as Spark expressions: the
turns of a conversation are gathered in order, a state machine over their roles
finds the first turn out of order, and each turn becomes text segments with a
loss flag.

Control strings inside a text can't be mistaken for the template's own: every
``<|`` in a text is written ``<\\|``, every ``<\\|`` is written ``<\\\\|`` and so on,
which reading back undoes exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and in which order they may come.

    Both marks begin with ``<|`` and hold no backslash. ``after`` maps a state, the
    role of the turn before (``""`` at the start), to the roles that may follow.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    final: tuple[str, ...] = ("assistant",)
    after: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    """``text`` without any ``<|``, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    for plain, coded in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(coded))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, coded in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(coded), F.lit(plain))
    return role


def _first_bad_turn(turns: Column, template: ChatTemplate) -> Column:
    """Index of the first turn out of order; the number of turns if the last role may not end a chat; else null."""
    allowed = F.array(*(F.lit(f"{a}\n{b}") for a, roles in template.after.items() for b in roles))
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("bad"))

    def step(at: Column, turn: Column) -> Column:
        wrong = ~F.array_contains(allowed, F.concat(at["state"], F.lit("\n"), turn["role"]))
        return F.struct(
            turn["role"].alias("state"),
            (at["n"] + 1).alias("n"),
            F.coalesce(at["bad"], F.when(wrong, at["n"])).alias("bad"),
        )

    return F.aggregate(
        turns, start, step, lambda at: F.coalesce(at["bad"], F.when(~at["state"].isin(*template.final), at["n"]))
    )


def format_chats(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``formatted`` and ``first_bad_turn``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    read. ``segments`` is an array of ``(text, loss)`` whose texts joined are
    ``formatted``. Turns follow ``turn``, nulls first; turns with one number follow
    role and text, and repeated rows stay. Null roles and texts are empty. A
    conversation out of order is formatted all the same; ``first_bad_turn`` counts
    from 0, equals the number of turns where the conversation stops too early, and
    is null where the order is right. A conversation becomes one row and so must
    fit into one.
    """
    ordered = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.coalesce(F.col("role"), F.lit("")).alias("role"),
            F.coalesce(F.col("text"), F.lit("")).alias("text"),
        ).alias("t"),
    )
    chats = ordered.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def write(turn: Column) -> Column:
        parts = (
            (F.concat(F.lit(template.turn_start), _escape_role(turn["role"]), F.lit("\n")), F.lit(False)),
            (escape(turn["text"]), turn["role"].isin(*template.learned)),
            (F.lit(f"{template.turn_end}\n"), F.lit(False)),
        )
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return chats.select(
        "conv_id",
        F.flatten(F.transform("turns", write)).alias("segments"),
        _first_bad_turn(F.col("turns"), template).alias("first_bad_turn"),
    ).select(
        "conv_id",
        "segments",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "first_bad_turn",
    )


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    pieces = F.split(formatted, template.turn_start.replace("|", r"\|"))
    end = len(template.turn_end) + 1

    def read(piece: Column) -> Column:
        head = F.locate("\n", piece)
        return F.struct(
            _unescape_role(F.substring(piece, F.lit(1), head - 1)).alias("role"),
            unescape(F.substring(piece, head + 1, F.length(piece) - head - end)).alias("text"),
        )

    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), read)


def learned_text(segments: Column) -> Column:
    """The texts under the loss mask as they were, in order, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Lengths and SHA-256 digests of formatted conversations, read back from the output.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` all text under the loss mask.
    """
    read = format_chats(turns, template).select(
        "conv_id",
        read_turns(F.col("formatted"), template).alias("turns"),
        learned_text(F.col("segments")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "first_bad_turn",
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "first_bad_turn",
    )
