"""Formatting conversations for training, with built-in expressions only.

A template declares how each role's turns are marked, which of them the loss covers, and a
finite-state machine that says which role may speak next. The machine's state is the role that
spoke last, so a turn is checked against its neighbour and no step needs a whole conversation.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.functions.text import map_values
from renewcast.operators.ordered import NextRow, nulls_last, position, scan_groups
from renewcast.operators.skew import detect_hot_keys


@dataclass(frozen=True)
class Role:
    """The marks around a role's turns, and that role as a state of the machine."""

    opening: str
    closing: str
    loss: bool = False
    followed_by: Collection[str] = ()
    may_start: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written.

    Every mark begins with one of the ``controls``. Inside a text, the first character of such a
    string is written as a character reference, like ``&#60;``, and so is ``&``; no text can then
    forge a turn. ``other`` marks the roles that are not listed, and holds ``{role}`` in its
    opening. ``loss_on_closing`` extends the loss to the closing mark, which teaches when to stop.
    """

    roles: Mapping[str, Role]
    other: Role
    controls: tuple[str, ...]
    beginning: str = ""
    loss_on_closing: bool = False

    def __post_init__(self):
        if self.other.opening.count("{role}") != 1:
            raise ValueError("The opening for other roles must hold {role} once")
        before, after = self.other.opening.split("{role}")
        openings = [before, *(role.opening for role in self.roles.values())]
        if not all(
            mark.startswith(self.controls)
            for mark in (*openings, after, *self.closings)
        ):
            raise ValueError("Every mark must begin with a control string")
        if sum(
            one.startswith(other) for one, other in product(openings, repeat=2)
        ) > len(openings):
            raise ValueError("No opening may begin with another")
        if any(re.search(r"[&;]|^#?\d*$", control) for control in self.controls):
            raise ValueError(
                "A control string must not look like part of a character reference"
            )
        for one, other in product(self.controls, repeat=2):
            tails = tuple(one[start:] for start in range(1, len(one)))
            if other.startswith(tails) or (other != one and other in one):
                raise ValueError(
                    f"The control strings {one!r} and {other!r} can overlap"
                )

    @property
    def closings(self) -> list[str]:
        """All closing marks."""
        return [role.closing for role in (*self.roles.values(), self.other)]

    def escape(self, text: Column) -> Column:
        """The text with no control string left in it."""
        changes = [
            (mark, _to_char_reference(mark[0]) + mark[1:])
            for mark in ("&", *self.controls)
        ]
        return _replace_each(text, changes)

    def unescape(self, text: Column) -> Column:
        """The inverse of :meth:`escape`."""
        initials = [*dict.fromkeys(control[0] for control in self.controls), "&"]
        return _replace_each(
            text, [(_to_char_reference(initial), initial) for initial in initials]
        )

    def of(self, role: Column, attribute: str) -> Column:
        """An attribute of the :class:`Role` that a column names."""
        listed = {name: getattr(known, attribute) for name, known in self.roles.items()}
        return F.coalesce(
            map_values(role, listed), F.lit(getattr(self.other, attribute))
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Whether the machine has a transition from ``state`` on ``role``."""
        moves = (
            (state == name) & role.isin(*it.followed_by)
            for name, it in self.roles.items()
        )
        return reduce(lambda one, other: one | other, moves, F.lit(False))


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _replace_each(text: Column, changes: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda so_far, change: F.replace(so_far, *map(F.lit, change)), changes, text
    )


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", followed_by=["user"], may_start=True),
        "user": Role("[INST]", "[/INST]", followed_by=["assistant"], may_start=True),
        "assistant": Role(
            "[ANSWER]", "</s>", loss=True, followed_by=["user"], may_end=True
        ),
    },
    other=Role("[ROLE]{role}[TEXT]", "[/TEXT]"),
    controls=tuple(
        "<s> </s> <<SYS>> <</SYS>> [INST] [/INST] [ANSWER] [ROLE] [TEXT] [/TEXT]".split()
    ),
    beginning="<s>",
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into segments with loss flags.

    Returns one row per turn: ``conv_id``, ``position`` from 1, the ``segments`` (opening mark,
    escaped text and closing mark, each with its ``loss`` flag) and ``violation``, which says why
    the machine rejects the conversation here, or is null. Rejected turns are still formatted.

    A null role or text counts as empty, and rows with a null ``conv_id`` are one conversation.
    Turns are ordered by ``turn`` with nulls last, and ties by role and text; repeated rows are
    separate turns. Texts are never cut. Other columns are ignored, and no rows give no rows.
    """
    filled = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select("conv_id", "turn", *filled)
    ordered = scan_groups(
        rows,
        ["conv_id"],
        [*nulls_last("turn"), "role", "text"],
        detect_hot_keys(rows, "conv_id"),
        position=position(),
        following=NextRow(F.struct("role")),
    )

    role = F.col("role")
    next_role = F.col("following.role")
    is_first = F.col("position") == 1
    bad_start = is_first & ~template.of(role, "may_start")
    bad_move = next_role.isNotNull() & ~template.allows(role, next_role)
    bad_end = next_role.isNull() & ~template.of(role, "may_end")
    violation = (
        F.when(bad_start, F.format_string("starts with %s", role))
        .when(bad_move, F.format_string("%s is followed by %s", role, next_role))
        .when(bad_end, F.format_string("ends with %s", role))
    )
    opening = F.replace(
        template.of(role, "opening"), F.lit("{role}"), template.escape(role)
    )
    loss = template.of(role, "loss")
    segments = F.array(
        _make_segment(
            F.concat_ws("", F.when(is_first, template.beginning), opening), F.lit(False)
        ),
        _make_segment(template.escape(F.col("text")), loss),
        _make_segment(
            template.of(role, "closing"), loss & F.lit(template.loss_on_closing)
        ),
    )
    return ordered.select(
        "conv_id", "position", segments.alias("segments"), violation.alias("violation")
    )


def _make_segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def join_turns(formatted: DataFrame, turns_per_row: int = 1024) -> DataFrame:
    """Put formatted turns together into ``text``, ``segments`` and the first ``violation``.

    A conversation continues on further rows, numbered by ``part``, after every ``turns_per_row``
    turns, so that no row grows with the length of a conversation.
    """
    part = F.floor((F.col("position") - 1) / turns_per_row).alias("part")
    turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    rejected_at = F.when(F.col("violation").isNotNull(), F.col("position"))
    parts = formatted.groupBy("conv_id", part).agg(
        F.flatten(turns["segments"]).alias("segments"),
        F.min_by("violation", rejected_at).alias("violation"),
    )
    return parts.withColumn("text", F.array_join("segments.text", ""))


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Read a formatted text back into an array of each turn's ``role`` and original ``text``."""
    before, after = map(re.escape, template.other.opening.split("{role}"))
    names = {role.opening: name for name, role in template.roles.items()}
    openings = "|".join([*map(re.escape, names), f"{before}.*?{after}"])
    turn = F.lit(
        f"(?s)({openings})(.*?)(?:{'|'.join(map(re.escape, template.closings))})"
    )

    def read(opening: Column, body: Column) -> Column:
        unlisted = template.unescape(
            F.regexp_extract(opening, f"(?s){before}(.*){after}", 1)
        )
        role = F.coalesce(map_values(opening, names), unlisted)
        return F.struct(role.alias("role"), template.unescape(body).alias("text"))

    return F.zip_with(
        *(F.regexp_extract_all(text, turn, group) for group in (1, 2)), read
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """The segments that the loss covers, unescaped and with nothing between them."""
    covered = F.filter(segments, lambda segment: segment["loss"])
    return template.unescape(F.array_join(covered["text"], ""))


def audit_formatted(
    joined: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Read the result of :func:`join_turns` back, and give counts and digests per conversation.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn, and ``loss_sha256``
    the text under the loss. SHA-256 cannot be put together from parts, so this check, unlike the
    formatting, needs each conversation to fit into one string.
    """
    turns = parse_turns(F.col("text"), template)
    listed = F.transform(
        turns, lambda it: F.concat_ws("\n", it["role"], it["text"], F.lit(""))
    )
    learnt = extract_loss_text(F.col("segments"), template)
    part = F.struct("part", listed.alias("turns"), learnt.alias("learnt"))
    whole = joined.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
        (F.count("violation") == 0).alias("valid_order"),
    )
    all_turns = F.flatten("parts.turns")
    all_learnt = F.array_join("parts.learnt", "")
    return whole.select(
        "conv_id",
        F.size(all_turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(all_turns, ""), 256).alias("turns_sha256"),
        F.length(all_learnt).cast("bigint").alias("loss_chars"),
        F.sha2(all_learnt, 256).alias("loss_sha256"),
        "formatted_chars",
        "valid_order",
    )
