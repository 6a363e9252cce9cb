"""Rebuild conversations from their event log and render them for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

# Events that set a message's text anew; any other event adds to it.
RESETS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    """Hide the opening of control strings; no escaped text holds ``<|``."""
    return F.replace(F.replace(text, F.lit("<%"), F.lit("<%%")), F.lit("<|"), F.lit("<%|"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(F.replace(text, F.lit("<%|"), F.lit("<|")), F.lit("<%%"), F.lit("<%"))


def _escape_role(role: Column) -> Column:
    """A role stands on the line before the text, so its line breaks are hidden too."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<%n"))


def _unescape_role(role: Column) -> Column:
    return F.array_join(F.transform(F.split(role, "<%%", -1), lambda part: unescape(F.replace(part, F.lit("<%n"), F.lit("\n")))), "<%")


def fold_events(events: DataFrame) -> DataFrame:
    """Fold a log of ``conv_id, seq, message, kind, role, text`` into final messages.

    Events apply in the order of ``seq``.  A ``message`` event opens a message
    with its role and text, a ``delta`` appends streamed text, an ``edit``
    replaces all text so far, and a ``regenerate`` starts the text over, to be
    followed by new deltas.  Returns ``conv_id, message, role, text``.  Null
    texts are empty; the role is the latest one given, or empty; deltas that
    come before any opening event count as the start of their message.
    """
    event = F.struct(
        "seq", F.col("kind").isin(*RESETS).alias("resets"), F.coalesce("text", F.lit("")).alias("text"), F.col("role").alias("role")
    )
    log = F.array_sort(F.collect_list(event))
    folded = events.groupBy("conv_id", "message").agg(log.alias("log"))
    last_reset = F.array_max(F.transform("log", lambda e, i: F.when(e["resets"], i + 1).otherwise(1)))
    current = F.slice("log", last_reset, F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda role: role.isNotNull())
    return folded.select(
        "conv_id",
        "message",
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(current, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """Render each conversation with turn marks and a loss mask.

    Returns ``conv_id, segments``: pieces ``(text, trained)`` whose texts,
    joined, are the formatted conversation; the loss covers exactly those
    marked ``trained``, the assistant's own words.  Each message is rendered
    before conversations are gathered.
    """
    trained = F.col("role") == TRAINED_ROLE
    head = F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n"))
    pieces = F.array(
        F.struct(head.alias("text"), F.lit(False).alias("trained")),
        F.struct(escape(F.col("text")).alias("text"), trained.alias("trained")),
        F.struct(F.lit(TURN_END + "\n").alias("text"), F.lit(False).alias("trained")),
    )
    turns = messages.select("conv_id", "message", pieces.alias("pieces")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("message", "pieces"))).alias("turns")
    )
    return turns.select("conv_id", F.flatten(F.transform("turns", lambda turn: turn["pieces"])).alias("segments"))


def formatted_text(segments: str | Column = "segments") -> Column:
    """The conversation as one string."""
    return F.array_join(F.transform(segments, lambda piece: piece["text"]), "")


def trained_text(segments: str | Column = "segments") -> Column:
    """All text under the loss mask, with its control strings restored."""
    masked = F.filter(segments, lambda piece: piece["trained"])
    return F.array_join(F.transform(masked, lambda piece: unescape(piece["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """Read ``(role, text)`` of every turn back from a formatted conversation."""
    marked = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda part, place: place > 0)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.char_length(role) + 2, F.char_length(part) - F.char_length(role) - len("\n" + TURN_END + "\n"))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(marked, turn)


def format_conversations(events: DataFrame) -> DataFrame:
    """Event log to rendered conversations, with what a reader gets back from them.

    Returns ``conv_id, formatted, segments, turns``.  A conversation without
    events has no row.  One conversation becomes one value, so its length is
    bounded by what a row can hold.
    """
    rendered = render(fold_events(events))
    return rendered.select("conv_id", formatted_text().alias("formatted"), "segments").withColumn("turns", parse_turns(F.col("formatted")))


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the output."""
    content = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return formatted.select("conv_id", "formatted", "turns", trained_text().alias("trained"), content.alias("content")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode("content", "UTF-8"), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.encode("trained", "UTF-8"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
