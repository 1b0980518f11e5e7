"""Normalize chat and instruction records from different layouts into a canonical turn schema.

A record's *fingerprint* is a hash of its field paths, such as ``messages[].role``. The fingerprint
selects one of the declared layouts, so a single column can mix any number of datasets. Everything
is implemented with native column expressions.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    map_from_arrays,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, VariantType

from rehearsal.functions.expressions import optimization_barrier, let

_OBJECT = "map<string, variant>"
_LIST = "array<variant>"


@dataclass(frozen=True)
class TurnMapping:
    """Maps source fields to one turn per record, or one per element of the array at ``each``.

    The turn's text is the values found at the ``text`` paths, joined by blank lines. Its role is
    either constant or read from ``role_path``. Constant-role turns with no text are dropped.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_path: str | None = None
    each: str | None = None

    def paths(self) -> set[str]:
        relative_paths = {*self.text, self.role_path} - {None}
        return (
            {f"{self.each}[].{path}" for path in relative_paths}
            if self.each
            else relative_paths
        )


@dataclass(frozen=True)
class ChatLayout:
    """A declarative mapping from a source layout to turns.

    A record matches if it has all ``required`` paths and each of its other paths is read by this
    layout, listed in ``ignored``, or unknown to all layouts. ``roles`` maps source role names to
    canonical ones.
    """

    name: str
    turns: tuple[TurnMapping, ...]
    required: tuple[str, ...]
    ignored: tuple[str, ...] = ()
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        return set(self.ignored).union(*(mapping.paths() for mapping in self.turns))

    def fingerprints(self) -> list[str]:
        optional = sorted(self.paths() - set(self.required))
        return [
            fingerprint([*self.required, *subset])
            for count in range(len(optional) + 1)
            for subset in combinations(optional, count)
        ]


_SYSTEM_TURN = TurnMapping(("system",), "system")

# Layouts commonly used by open chat and instruction datasets.
LAYOUTS = (
    ChatLayout(
        "messages",
        (
            _SYSTEM_TURN,
            TurnMapping(
                ("content", "content[].text"), role_path="role", each="messages"
            ),
        ),
        required=("messages[].role",),
        ignored=("prompt",),
    ),
    ChatLayout(
        "speakers",
        (_SYSTEM_TURN, TurnMapping(("value",), role_path="from", each="conversations")),
        required=("conversations[].from",),
        roles={
            "human": "user",
            "gpt": "assistant",
            "bot": "assistant",
            "model": "assistant",
        },
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            TurnMapping(("instruction", "input", "context"), "user"),
            TurnMapping(("output", "response"), "assistant"),
        ),
        required=("instruction",),
        ignored=("text",),
    ),
    ChatLayout(
        "prompt",
        (
            _SYSTEM_TURN,
            TurnMapping(("prompt",), "user"),
            TurnMapping(("completion", "response"), "assistant"),
        ),
        required=("prompt",),
    ),
    ChatLayout(
        "question",
        (
            _SYSTEM_TURN,
            TurnMapping(("context", "question"), "user"),
            TurnMapping(("answer",), "assistant"),
        ),
        required=("question",),
    ),
    ChatLayout(
        "turn",
        (TurnMapping(("text", "content"), role_path="role"),),
        required=("role",),
    ),
)


def fingerprint(paths: Iterable[str]) -> str:
    """Return the fingerprint of a record with the given field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _is_scalar(value: Column) -> Column:
    """Check whether a variant is a non-null scalar, such as a string or number."""
    return (
        value.try_cast(_OBJECT).isNull()
        & value.try_cast(_LIST).isNull()
        & ~_is_null(value)
    )


def _is_null(value: Column) -> Column:
    return value.isNull() | is_variant_null(value)


def field_paths(record: Column, depth: int) -> Column:
    """Return the sorted paths of a variant's scalar values, up to ``depth`` nesting levels."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = transform(
            map_entries(value.try_cast(_OBJECT)),
            lambda entry: make_node(concat_ws(".", path, entry["key"]), entry["value"]),
        )
        items = transform(
            value.try_cast(_LIST),
            lambda item: make_node(concat_ws("", path, lit("[]")), item),
        )
        return coalesce(fields, items, array(parent))

    nodes = aggregate(
        sequence(lit(1), lit(depth)),
        array(make_node(lit(None).cast("string"), record)),
        lambda level, _: flatten(transform(level, expand_node)),
    )
    leaves = F.filter(nodes, lambda node: _is_scalar(node["value"]))
    return sort_array(array_distinct(array_compact(leaves["path"])))


def _items(value: Column, path: str) -> Column:
    return coalesce(try_variant_get(value, f"$.{path}", _LIST), array().cast(_LIST))


def _extract_texts(value: Column, path: str) -> Column:
    """Extract the scalar values at ``path`` as an array of strings."""
    array_path, separator, subpath = path.partition("[].")
    if separator:
        return flatten(
            transform(
                _items(value, array_path), lambda item: _extract_texts(item, subpath)
            )
        )
    matches = array(try_variant_get(value, f"$.{path}", "variant"))
    return F.filter(matches, _is_scalar).cast("array<string>")


def _extract_turns(
    record: Column, mapping: TurnMapping, roles: Mapping[str, str]
) -> Column:
    def build_turn(value: Column) -> Column:
        role = lit(mapping.role)
        if mapping.role_path:
            role = source_role = array_join(
                _extract_texts(value, mapping.role_path), ""
            )
            if roles:
                role_map = create_map(
                    *[lit(name) for pair in roles.items() for name in pair]
                )
                role = let(
                    source_role,
                    lambda key: coalesce(try_element_at(role_map, key), key),
                )
        texts = array_remove(
            concat(*[_extract_texts(value, path) for path in mapping.text]), ""
        )
        return struct(role.alias("role"), array_join(texts, "\n\n").alias("text"))

    turns = (
        transform(_items(record, mapping.each), build_turn)
        if mapping.each
        else array(build_turn(record))
    )
    return (
        turns if mapping.role_path else F.filter(turns, lambda turn: turn["text"] != "")
    )


def normalize_chat_records(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Replace ``column`` (JSON strings, variants or structs) with normalized chat columns.

    Adds the record's field ``paths``, the ``fingerprint`` of the paths known to any layout, the
    name of the first matching ``layout``, and ``turns``, each with a ``role`` and ``text``.
    Existing columns with these names are overwritten. Null fields are treated as missing, and a
    message's missing role or text becomes an empty string.

    All rows are preserved. Null, malformed and unmatched records get a null layout and null turns;
    group them by ``paths`` to see which layouts still need to be declared.
    """
    converters = {StringType(): try_parse_json, VariantType(): col}
    to_variant = converters.get(records.schema[column].dataType, to_variant_object)
    known_paths = sorted(set().union(*(layout.paths() for layout in layouts)))
    depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)

    def to_array(values: Sequence[str]) -> Column:
        return split(lit("\n".join(values)), "\n")

    layout_names = {
        key: layout.name
        for layout in reversed(layouts)
        for key in layout.fingerprints()
    }
    layout_map = map_from_arrays(
        to_array(list(layout_names)), to_array(list(layout_names.values()))
    )
    turns = coalesce(
        *[
            when(
                col("layout") == layout.name,
                concat(
                    *[
                        _extract_turns(col(column), mapping, layout.roles)
                        for mapping in layout.turns
                    ]
                ),
            )
            for layout in layouts
        ]
    )
    fingerprint_input = array_join(
        array_intersect("paths", to_array(known_paths)), "\n"
    )
    return (
        records.withColumn(column, optimization_barrier(to_variant(column)))
        .withColumn("paths", field_paths(col(column), depth))
        .withColumn("fingerprint", sha2(fingerprint_input, 256))
        .withColumn(
            "layout", optimization_barrier(try_element_at(layout_map, "fingerprint"))
        )
        .withColumn("turns", optimization_barrier(turns))
        .drop(column)
    )
