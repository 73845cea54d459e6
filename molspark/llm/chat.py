"""Format conversations for supervised training using only built-in DataFrame functions.

A ``ChatTemplate`` defines the markers around each role's text, the loss mask, and a finite-state
machine that validates the order of roles.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    flatten,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from molspark.functions.keys import floor_divide
from molspark.llm.frames import text_or_empty
from molspark.operators.joins import lookup_join, selective_join
from molspark.operators.ordering import rank_within, require_positive
from molspark.runtime import MaterializedFrame, stage

START, REJECTED = "start", "rejected"
# Fan-in of the tree aggregation that composes the state transitions of a long conversation.
FAN_IN = 1024


@dataclass(frozen=True)
class RoleFormat:
    """The markers around a role's text, with loss flags for the text and the closing marker."""

    opening: str
    closing: str
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role formats and the state machine that validates turn order.

    ``moves[state][role]`` is the next state; a missing transition permanently rejects the
    conversation. A role not in ``roles`` is rendered by name between the ``other_role`` markers.
    """

    beginning: str
    roles: Mapping[str, RoleFormat]
    moves: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        openings = [*(fmt.opening for fmt in self.roles.values()), self.other_role[0]]
        if len({*openings, self.beginning}) <= len(openings):
            raise ValueError("each role needs an opening marker of its own")
        for marker, other in product(self.markers, repeat=2):
            if len(marker) < 2 or "\\" in marker:
                raise ValueError(
                    f"the marker {marker!r} is too short or holds a backslash"
                )
            if marker[0] in other[1:] or (marker != other and other.startswith(marker)):
                raise ValueError(
                    f"text next to {marker!r} could be mistaken for {other!r}"
                )

    @property
    def markers(self) -> list[str]:
        role_markers = chain.from_iterable(
            (fmt.opening, fmt.closing) for fmt in self.roles.values()
        )
        return sorted(
            {*role_markers, *self.other_role, *filter(None, [self.beginning])}
        )

    @property
    def states(self) -> list[str]:
        targets = chain.from_iterable(
            transitions.values() for transitions in self.moves.values()
        )
        return sorted({START, REJECTED, *self.moves, *targets})

    def effect_of(self, role: str | None) -> list[int]:
        """Return each state's successor after a turn by ``role``, as indices into ``states``."""
        next_states = (
            self.moves.get(state, {}).get(role, REJECTED) for state in self.states
        )
        return list(map(self.states.index, next_states))


INSTRUCT = ChatTemplate(
    beginning="<s>",
    roles={
        "system": RoleFormat("[SYSTEM]", "[/SYSTEM]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", loss=True),
    },
    moves={
        START: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=frozenset({"answered"}),
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, turns_per_part: int = 1024
) -> DataFrame:
    """Format rows of ``(conv_id, turn, role, text)`` as training text.

    Each output row has ``conv_id``, ``part``, ``n_parts``, ``segments`` (structs of ``text`` and
    ``loss``) and ``formatted`` (the concatenated segments). Two flags describe the whole
    conversation: ``in_order`` if the state machine rejects no turn, and ``complete`` if it also
    ends in an accepting state. Invalid conversations are still formatted. Each conversation
    produces one row, unless it exceeds ``turns_per_part`` turns, in which case it is split into
    parts of at most that size, processed by different tasks.

    Null texts and roles are treated as empty strings, and text is never truncated. Rows are sorted
    by turn (nulls last), role and text, and duplicates are kept. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and an empty input produces no rows.
    """
    require_positive(turns_per_part=turns_per_part)
    message_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    turn = struct(isnull("turn").alias("last"), "turn", *message_cols).alias("turn")
    rows = turns.select(struct("conv_id").alias("key"), turn)
    skewed_keys = stage(
        rows.groupBy("key").count().where(col("count") > turns_per_part)
    )

    unskewed = lookup_join(rows, skewed_keys, ["key"], "left_anti").withColumn(
        "part", lit(0)
    )
    parts = _aggregate_turns(unskewed, template).withColumn("n_parts", lit(1))
    if skewed_keys.n_rows:
        parts = parts.unionByName(
            _split_long_conversations(rows, skewed_keys, template, turns_per_part)
        )

    body = flatten(transform("turns", lambda x: _build_turn_segments(x, template)))
    prefix = array(_make_segment(lit(template.beginning), False))
    final_state = lit(template.states)[col("effect")[template.states.index(START)]]
    return parts.select(
        "key.conv_id",
        (col("part") + 1).cast("bigint").alias("part"),
        col("n_parts").cast("bigint"),
        (final_state != REJECTED).alias("in_order"),
        final_state.isin(sorted(template.accepting)).alias("complete"),
        when(col("part") == 0, concat(prefix, body)).otherwise(body).alias("segments"),
    ).withColumn("formatted", array_join("segments.text", ""))


def escape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Double each backslash and insert a backslash after the first character of each marker."""
    patterns = (
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
        for marker in template.markers
    )
    return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn."""
    role_prefix, role_suffix, other_closing = template.other_role
    opening = _build_marker_pattern(fmt.opening for fmt in template.roles.values())
    closing = _build_marker_pattern(
        [*(fmt.closing for fmt in template.roles.values()), other_closing]
    )
    other_opening = f"{re.escape(role_prefix)}(.*?){re.escape(role_suffix)}"
    pattern = lit(f"(?s)(?:({opening})|{other_opening})(.*?)(?:{closing})")
    groups = enumerate(("opening", "name", "text"), start=1)
    matches = arrays_zip(
        *(
            regexp_extract_all(formatted, pattern, idx).alias(name)
            for idx, name in groups
        )
    )
    roles = _literal_map({fmt.opening: role for role, fmt in template.roles.items()})

    def parse_turn(match: Column) -> Column:
        role = coalesce(
            try_element_at(roles, match["opening"]), unescape(match["name"])
        )
        return struct(role.alias("role"), unescape(match["text"]).alias("text"))

    return transform(matches, parse_turn)


def extract_loss_text(segments: Column) -> Column:
    """Concatenate the unescaped text of the segments included in the loss, in order."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return array_join(
        transform(loss_segments, lambda segment: unescape(segment["text"])), ""
    )


def _aggregate_turns(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    """Collect each part's sorted ``turns`` and compose their state transitions into ``effect``."""

    def get_transition(role: Column) -> Column:
        roles = sorted(
            {name for transitions in template.moves.values() for name in transitions}
        )
        cases = (when(role == name, lit(template.effect_of(name))) for name in roles)
        return coalesce(*cases, lit(template.effect_of(None)))

    parts = rows.groupBy("key", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    return parts.withColumn(
        "effect",
        _compose_transitions(transform("turns.role", get_transition), template),
    )


def _split_long_conversations(
    rows: DataFrame, skewed_keys: MaterializedFrame, template: ChatTemplate, size: int
) -> DataFrame:
    """Split long conversations into parts of at most ``size`` turns.

    Each part carries the state transition of the whole conversation, composed by tree aggregation.
    """
    ranked = rank_within(
        selective_join(rows, skewed_keys, ["key"], "left_semi"), ["key"], ["turn"]
    )
    parts = _aggregate_turns(
        ranked.withColumn("part", floor_divide(col("rank") - 1, size)), template
    )
    merged = parts.select("key", "part", "effect", lit(1).alias("n_parts"))
    transitions = sort_array(collect_list(struct("part", "effect")))["effect"]
    max_turns = skewed_keys.frame.agg(F.max("count")).first()[0]
    while size < max_turns:
        merged = merged.groupBy(
            "key", floor_divide("part", FAN_IN).alias("stretch")
        ).agg(
            _compose_transitions(transitions, template).alias("effect"),
            F.sum("n_parts").alias("n_parts"),
        )
        merged = merged.withColumnRenamed("stretch", "part")
        size = size * FAN_IN
    return lookup_join(parts.drop("effect"), merged.drop("part"), ["key"])


def _compose_transitions(transitions: Column, template: ChatTemplate) -> Column:
    """Apply the transitions in order and return the final state for each initial state."""
    states = lit(list(range(len(template.states))))
    return transform(
        states, lambda state: aggregate(transitions, state, lambda acc, x: x[acc])
    )


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def wrap_text(opening: Column, fmt: RoleFormat) -> Column:
        return array(
            _make_segment(opening, False),
            _make_segment(escape(turn["text"], template), fmt.loss),
            _make_segment(lit(fmt.closing), fmt.loss_on_closing),
        )

    role_prefix, role_suffix, other_closing = template.other_role
    other_opening = concat(
        lit(role_prefix), escape(turn["role"], template), lit(role_suffix)
    )
    segments = wrap_text(other_opening, RoleFormat(role_prefix, other_closing))
    for role, fmt in template.roles.items():
        role_segments = wrap_text(lit(fmt.opening), fmt)
        segments = when(turn["role"] == role, role_segments).otherwise(segments)
    return segments


def _make_segment(text: Column, loss: bool) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _literal_map(entries: Mapping[str, str]) -> Column:
    keys_and_values = map(lit, chain.from_iterable(entries.items()))
    return create_map(*keys_and_values).cast("map<string,string>")


def _build_marker_pattern(markers: Iterable[str]) -> str:
    return "|".join(map(re.escape, markers))
