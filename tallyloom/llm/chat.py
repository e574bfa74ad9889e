"""Format conversations for training: validate role order and produce text segments with a loss mask."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.exchange import Batches, map_arrow_columns
from tallyloom.llm.rows import pack_row, column, text_or_empty, unpack_row

# Maximum number of consecutive turn numbers from one conversation that are sorted in a single window partition.
_TURNS_PER_BLOCK = 256

_DIGEST_SCHEMA = (
    "digest struct<n_turns: bigint, turns_sha256: binary, loss_chars: bigint, loss_sha256: binary, "
    "formatted_chars: bigint, n_violations: bigint>"
)
_TURN_SCHEMA = "turn struct<segments: array<struct<text: string, loss: boolean>>, violation: string>"


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches the text literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def _default_transitions() -> dict[str, dict[str, str]]:
    return {
        "opened": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "consulted"},
        "consulted": {"tool": "consulted", "assistant": "answered"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the loss mask and the state machine that validates role order.

    A turn is ``turn_start``, the role, ``role_end``, the text, ``turn_end`` and ``separator``. The loss mask covers the
    text of ``loss_roles``, and also their ``turn_end`` if ``loss_on_end`` is set. Within roles and texts, ``escape`` is
    doubled and is inserted after the first character of every marker, including ``reserved`` ones.

    ``transitions`` maps each state to its allowed roles and their next states. A role must always lead to the same
    state, so the state machine can recover after an out-of-order turn and long conversations can be validated in
    parallel. A conversation begins in ``start`` and is complete if it ends in an ``accepting`` state.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False
    start: str = "opened"
    accepting: tuple[str, ...] = ("answered",)
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_transitions
    )

    def __post_init__(self):
        if (
            len(self.escape) != 1
            or len(self.role_end) != 1
            or self.escape == self.role_end
        ):
            raise ValueError(
                "escape and role_end must be two different single characters"
            )
        if any(
            len(marker) < 2 or self.escape in marker or self.role_end in marker
            for marker in self.markers
        ):
            raise ValueError(
                "a marker needs two characters or more, and may hold neither escape nor role_end"
            )
        if any(
            self.turn_end.startswith(marker[i:])
            for marker in self.markers
            for i in range(1, len(marker))
        ):
            raise ValueError(
                "turn_end may not begin as a marker ends, or a text's last characters could complete one"
            )
        if any(
            self.states[role] != state
            for edges in self.transitions.values()
            for role, state in edges.items()
        ):
            raise ValueError("a role must always lead to the same state")

    @property
    def markers(self) -> tuple[str, ...]:
        """The special tokens that must not appear unescaped in any text."""
        return self.turn_start, self.turn_end, *self.reserved

    @property
    def states(self) -> dict[str, str]:
        """The mapping from each role to the state it leads to."""
        return {
            role: state
            for edges in self.transitions.values()
            for role, state in edges.items()
        }

    def escaped(self, text: Column) -> Column:
        """Escape all markers and escape characters in the text."""
        doubled = F.replace(text, F.lit(self.escape), F.lit(2 * self.escape))
        pattern = "|".join(
            f"{_escape_regex(marker[0])}(?={_escape_regex(marker[1:])})"
            for marker in self.markers
        )
        return F.regexp_replace(doubled, pattern, f"$0\\{self.escape}")

    def unescaped(self, text: str) -> str:
        """Unescape the text, restoring its original value."""
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)

    def read_turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        escape = re.escape(self.escape)
        role_end = re.escape(self.role_end)
        role_pattern = f"((?:[^{escape}{role_end}]|{escape}.)*)"
        pattern = f"(?s){re.escape(self.turn_start)}{role_pattern}{role_end}(.*?){re.escape(self.turn_end)}"
        return [
            (self.unescaped(role), self.unescaped(text))
            for role, text in re.findall(pattern, formatted)
        ]

    def segments(self, role: Column, text: Column) -> Column:
        """Format one turn as an array of ``(text, loss)`` structs: header, text, end marker and separator."""
        escaped_role = F.replace(
            self.escaped(role), F.lit(self.role_end), F.lit(self.escape + self.role_end)
        )
        is_loss_role = role.isin(*self.loss_roles)
        parts = [
            (
                F.concat(F.lit(self.turn_start), escaped_role, F.lit(self.role_end)),
                F.lit(False),
            ),
            (self.escaped(text), is_loss_role),
            (F.lit(self.turn_end), is_loss_role & F.lit(self.loss_on_end)),
            (F.lit(self.separator), F.lit(False)),
        ]
        return F.array(
            *[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts]
        )

    def state_after(self, role: Column) -> Column:
        """Return the state after a turn with this role: ``start`` for a NULL role, and NULL for an unknown one."""
        cases = F.when(role.isNull(), self.start)
        return reduce(
            lambda acc, pair: acc.when(role == pair[0], pair[1]),
            self.states.items(),
            cases,
        )

    def permits(self, state: Column, role: Column) -> Column:
        """Return whether the role is allowed in the given state."""
        conditions = [
            state.eqNullSafe(name) & role.isin(*roles)
            for name, roles in self.transitions.items()
        ]
        return reduce(lambda acc, condition: acc | condition, conditions, F.lit(False))


def _add_turn_positions(df: DataFrame) -> DataFrame:
    """Add each turn's ``position``, the ``previous`` role and a flag for the ``last`` turn.

    Turns are sorted within blocks. One summary row per block propagates the turn count and last role across blocks.
    """
    sort_cols = [F.col("turn").asc_nulls_last(), "role", "text"]
    block_stats = df.groupBy("conversation", "block").agg(
        F.count("*").alias("n"),
        F.max(F.struct("turn", "role"))["role"].alias("closing"),
    )
    conv_window = Window.partitionBy("conversation")
    block_stats = block_stats.select(
        "conversation",
        "block",
        (F.sum("n").over(conv_window.orderBy("block")) - F.col("n")).alias("earlier"),
        F.lag("closing").over(conv_window.orderBy("block")).alias("carried"),
        F.sum("n").over(conv_window).alias("total"),
    )
    block_window = Window.partitionBy("conversation", "block").orderBy(*sort_cols)
    position = F.col("earlier") + F.row_number().over(block_window) - 1
    previous = F.coalesce(F.lag("role").over(block_window), "carried")
    ordered = df.join(block_stats, ["conversation", "block"]).withColumns(
        {"position": position, "previous": previous}
    )
    return ordered.withColumn("last", F.col("position") == F.col("total") - 1)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Validate and format every turn. A conversation's text is its turns' ``segments`` ordered by ``position``.

    Also adds the conversation's ``n_turns``, the ``state`` after the turn, and the turn's ``violation``:
    ``unknown_role``, ``out_of_order``, ``unfinished`` (a last turn that leaves the conversation incomplete) or NULL.
    Invalid turns are still formatted.

    A NULL role or text is treated as empty, and rows with a NULL conversation id form one conversation. NULL turn
    numbers sort last, ties are broken by role and text, and duplicate rows each count as a turn.
    """
    packed_df = pack_row(
        turns,
        F.struct(column(conversation_col).alias("id")).alias("conversation"),
        F.coalesce(
            F.floor(column(turn_col) / _TURNS_PER_BLOCK), F.lit(2**63 - 1)
        ).alias("block"),
        column(turn_col).alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    role = F.col("role")
    state = template.state_after(F.col("role"))
    violation = (
        F.when(state.isNull(), "unknown_role")
        .when(
            ~template.permits(template.state_after(F.col("previous")), role),
            "out_of_order",
        )
        .when(F.col("last") & ~state.isin(*template.accepting), "unfinished")
    )
    segments = template.segments(role, F.col("text")).alias("segments")
    checks = state.alias("state"), violation.alias("violation")
    return unpack_row(
        _add_turn_positions(packed_df),
        "position",
        F.col("total").alias("n_turns"),
        *checks,
        segments,
    )


def filter_valid_conversations(
    formatted: DataFrame, conversation_col: str = "conv_id"
) -> DataFrame:
    """Filter the output of ``format_turns`` to conversations with no violation in any turn."""
    packed_df = pack_row(
        formatted, F.struct(column(conversation_col).alias("id")).alias("conversation")
    )
    invalid_ids = (
        packed_df.filter("row.violation IS NOT NULL").select("conversation").distinct()
    )
    return unpack_row(packed_df.join(invalid_ids, "conversation", "left_anti"))


def _compute_digest(turns: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_violations = 0
    for turn in turns:
        formatted = "".join(segment["text"] for segment in turn["segments"])
        loss_text = template.unescaped(
            "".join(segment["text"] for segment in turn["segments"] if segment["loss"])
        )
        for role, text in template.read_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        n_violations += turn["violation"] is not None
    return (
        n_turns,
        turns_hash.digest(),
        loss_chars,
        loss_hash.digest(),
        formatted_chars,
        n_violations,
    )


def _digest_complete_conversations(
    batches: Batches, template: ChatTemplate
) -> Iterator[Sequence]:
    """Yield a digest for each conversation fully contained in one sorted batch, and pass other turns through."""
    for batch in batches:
        ids = batch["conv_id"]
        positions = batch["position"]
        turns = batch["turn"]
        conv_ids = ids.to_pylist()
        turn_counts = batch["n_turns"].to_pylist()
        complete_ids = []
        digests = []
        pending = np.ones(len(batch), bool)
        for start in np.flatnonzero(positions.to_numpy() == 0).tolist():
            stop = start + turn_counts[start]
            if stop <= len(batch) and conv_ids[stop - 1] == conv_ids[start]:
                complete_ids.append(conv_ids[start])
                digests.append(_compute_digest(turns[start:stop].to_pylist(), template))
                pending[start:stop] = False
        yield complete_ids, [0] * len(complete_ids), [None] * len(complete_ids), digests
        yield ids.filter(pending), positions.filter(pending), turns.filter(pending), [
            None
        ] * int(pending.sum())


def _digest_remaining_conversations(
    batches: Batches, template: ChatTemplate
) -> Iterator[Sequence]:
    def iter_digests() -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, digest), group in groupby(rows, itemgetter("conv_id", "digest")):
            yield conv_id, (
                tuple(digest.values())
                if digest
                else _compute_digest(map(itemgetter("turn"), group), template)
            )

    digests = iter_digests()
    while chunk := list(islice(digests, 4096)):
        yield list(zip(*chunk))


def audit_conversations(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conversation_col: str = "conv_id",
) -> DataFrame:
    """Parse the output of ``format_turns`` to verify that nothing was lost or injected. One row per ``conv_id``.

    ``n_turns`` and ``turns_sha256`` (over role, line feed, text and line feed for each turn) come from parsing the
    formatted text. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. The remaining
    columns are ``formatted_chars`` and ``n_violations``.

    A conversation contained in one batch, as short ones are after ``format_turns``, is hashed locally and its text is
    not shuffled again. Digests cannot be merged, so every other conversation is streamed through a single task.
    """
    conv_id = column(conversation_col).cast("bigint").alias("conv_id")
    sort_cols = ["conv_id", "position"]
    turns = formatted.select(
        conv_id, "position", "n_turns", F.struct("segments", "violation").alias("turn")
    )
    local_pass, final_pass = (
        partial(func, template=template)
        for func in (_digest_complete_conversations, _digest_remaining_conversations)
    )
    schema = f"conv_id bigint, position bigint, {_TURN_SCHEMA}, {_DIGEST_SCHEMA}"
    shuffled = map_arrow_columns(
        turns.sortWithinPartitions(sort_cols), local_pass, schema
    ).repartition("conv_id")
    digests = map_arrow_columns(
        shuffled.sortWithinPartitions(sort_cols),
        final_pass,
        f"conv_id bigint, {_DIGEST_SCHEMA}",
    )
    hex_cols = {name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    return digests.select("conv_id", "digest.*").withColumns(hex_cols)
