"""Normalize chat records in any known layout to canonical turns, using only built-in Spark functions.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. It selects one of the
declared layouts, which specifies how to extract the turns. Fields that no layout reads are ignored, so records
may carry arbitrary metadata, and a single table may mix layouts.

Struct records are read directly: their paths come from the schema, and no value is serialized. Only JSON string
records are parsed.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from liftcast.functions.columns import (
    as_column,
    with_pushdown_barrier,
    coalesce_to_empty_string,
    coalesce_to_empty_array,
)
from liftcast.llm.execution import make_temp_column_name

NO_RECORD = "the record is null"
UNKNOWN_LAYOUT = "no layout has its fields"
JSON_PARSE_ERROR = "the JSON is malformed, or beyond the parser's 20 million characters per string or 128 MiB per record"

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class _Value:
    """A record or nested value, backed by either a typed column or a variant column."""

    column: Column
    is_typed: bool

    def text(self, path: str) -> Column:
        """Return the text at ``path``, concatenating all elements if the path traverses an array."""
        array_path, is_array, element_path = path.partition("[].")
        if is_array:
            return F.array_join(
                self.each(array_path, lambda item: item.text(element_path)), ""
            )
        return coalesce_to_empty_string(self._at(path, "string").cast("string"))

    def each(self, path: str, func: Callable[["_Value"], Column]) -> Column:
        """Apply ``func`` to each element of the array at ``path``."""
        return coalesce_to_empty_array(
            F.transform(
                self._at(path, "array<variant>"),
                lambda item: func(_Value(item, self.is_typed)),
            )
        )

    def _at(self, path: str, target_type: str) -> Column:
        if self.is_typed:
            return reduce(getitem, path.split("."), self.column)
        return F.try_variant_get(self.column, f"$.{path}", target_type)


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class Single:
    """A single turn with a fixed role. Its text is the non-empty values at ``paths``, separated by blank lines."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: _Value) -> Column:
        parts = F.array_remove(F.array(*map(record.text, self.paths)), "")
        return F.array(_build_turn(F.lit(self.role), F.array_join(parts, "\n\n")))


@dataclass(frozen=True)
class MessageSpec:
    """A single turn read from the ``role`` and ``text`` paths. ``renamed`` maps source roles to canonical roles."""

    role: str
    text: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return self.role, self.text

    def turn(self, message: _Value) -> Column:
        role = raw_role = message.text(self.role)
        for source_name, canonical_name in self.renamed.items():
            role = F.when(raw_role == source_name, canonical_name).otherwise(role)
        return _build_turn(role, message.text(self.text))

    def turns(self, record: _Value) -> Column:
        return F.array(self.turn(record))


@dataclass(frozen=True)
class MessageListSpec:
    """One turn per element of the array at ``path``, each read with a ``MessageSpec``."""

    path: str
    role: str
    text: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def turns(self, record: _Value) -> Column:
        return record.each(
            self.path, MessageSpec(self.role, self.text, self.renamed).turn
        )


Layouts = Mapping[str, Sequence[Single | MessageSpec | MessageListSpec]]

_DIALOGUE_LAYOUTS: Layouts = {
    "turns": [MessageListSpec("turns", "role", "text")],
    "messages": [MessageListSpec("messages", "role", "content")],
    "message_parts": [MessageListSpec("messages", "role", "content[].text")],
    "speakers": [
        MessageListSpec(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        )
    ],
    "prompt_response": [
        Single("user", ("prompt",)),
        Single("assistant", ("response",)),
    ],
    "prompt_completion": [
        Single("user", ("prompt",)),
        Single("assistant", ("completion",)),
    ],
    "instruction": [Single("user", ("instruction",)), Single("assistant", ("output",))],
    "instruction_input": [
        Single("user", ("instruction", "input")),
        Single("assistant", ("output",)),
    ],
}
# Fields that can hold a standalone turn for each role, as in logs with one record per turn.
_SINGLE_TURN_FIELDS = {
    "system": ["system"],
    "user": ["prompt", "instruction"],
    "assistant": ["response", "output"],
}
LAYOUTS: Layouts = {
    "turn": [MessageSpec("role", "text")],
    **{
        f"lone_{name}": [Single(role, (name,))]
        for role, names in _SINGLE_TURN_FIELDS.items()
        for name in names
    },
    **_DIALOGUE_LAYOUTS,
    **{
        f"system_{name}": [Single("system", ("system",)), *specs]
        for name, specs in _DIALOGUE_LAYOUTS.items()
    },
}


def with_canonical_turns(
    df: DataFrame, record: Column | str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add or replace the ``fingerprint``, ``layout``, ``turns`` (role and text structs) and ``problem`` columns.

    ``record`` is a struct, such as ``struct("*")``, or a JSON string. Null top-level fields are treated as missing,
    and nested nulls as empty. Records that are null, unparsable or match no layout are retained with null layout
    and turns, and the reason in ``problem``. Each row is converted independently and in full, including duplicates.
    """
    layout_paths = {
        name: sorted({path for spec in specs for path in spec.paths})
        for name, specs in layouts.items()
    }
    if len(set(map(tuple, layout_paths.values()))) < len(layout_paths):
        raise ValueError("Layouts must differ in the fields that they read")
    raw_col, parsed_col, known_paths = (
        make_temp_column_name(),
        make_temp_column_name(),
        set().union(*layout_paths.values()),
    )
    df = df.withColumn(raw_col, as_column(record))
    if isinstance(schema := df.schema[raw_col].dataType, StructType):
        known_paths &= set(_iter_schema_paths(schema))
        value, present_paths = _Value(F.col(raw_col), is_typed=True), _get_struct_paths(
            F.col(raw_col), known_paths
        )
    else:
        df = df.withColumn(parsed_col, with_pushdown_barrier(F.try_parse_json(raw_col)))
        value, present_paths = _Value(
            F.col(parsed_col), is_typed=False
        ), _get_json_paths(F.col(parsed_col), known_paths)
    df = df.withColumn(
        "fingerprint", with_pushdown_barrier(_fingerprint_paths(present_paths))
    )

    layout = F.lit(None).cast("string")
    turns = F.lit(None).cast(_TURNS_SCHEMA)
    for name in (
        name for name in layouts if known_paths.issuperset(layout_paths[name])
    ):
        matches = F.col("fingerprint") == _fingerprint_paths(F.lit(layout_paths[name]))
        layout = F.when(matches, name).otherwise(layout)
        turns = F.when(
            matches, F.concat(*(spec.turns(value) for spec in layouts[name]))
        ).otherwise(turns)
    problem = F.when(F.isnull(raw_col), NO_RECORD).when(
        value.column.isNull(), JSON_PARSE_ERROR
    )
    output_columns = {
        "layout": layout,
        "turns": turns,
        "problem": problem.when(layout.isNull(), UNKNOWN_LAYOUT),
    }
    return df.withColumns(output_columns).drop(raw_col, parsed_col)


def group_turns_by_conversation(df: DataFrame) -> DataFrame:
    """Aggregate one row per turn into a ``turns`` array per ``conv_id``. Rows with a null id form one conversation.

    Null roles and texts become empty strings. Turns are sorted by ``turn`` (nulls last), role and text, and duplicates
    are retained. Each conversation must fit in one row; ``format_turns`` renders any size without aggregating.
    """
    turn = F.struct(
        F.col("turn").isNull(),
        "turn",
        _build_turn(
            coalesce_to_empty_string("role"), coalesce_to_empty_string("text")
        ).alias("said"),
    )
    return df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn))["said"].alias("turns")
    )


def _fingerprint_paths(paths: Column) -> Column:
    return F.xxhash64(F.sort_array(paths))


def _iter_schema_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    if isinstance(data_type, StructType):
        for struct_field in data_type:
            if "." not in struct_field.name:
                yield from _iter_schema_paths(
                    struct_field.dataType,
                    f"{path}.{struct_field.name}" if path else struct_field.name,
                )
    elif isinstance(data_type, ArrayType):
        yield from _iter_schema_paths(data_type.elementType, f"{path}[]")
    else:
        yield path


def _get_struct_paths(record: Column, known_paths: set[str]) -> Column:
    """Return the ``known_paths`` whose top-level field is non-null in this row. All must exist in the schema."""
    root_fields = {
        path: path.split(".")[0].removesuffix("[]") for path in sorted(known_paths)
    }
    return F.array_compact(
        F.array(
            *(
                F.when(record[root].isNotNull(), path)
                for path, root in root_fields.items()
            )
        )
    )


def _get_json_paths(record: Column, known_paths: set[str]) -> Column:
    depth = max(path.count(".") + path.count("[]") for path in known_paths)
    fields = F.filter(_fields(record), lambda entry: ~F.is_variant_null(entry["value"]))
    present_paths = F.flatten(
        F.transform(
            fields, lambda entry: _get_leaf_paths(entry["value"], entry["key"], depth)
        )
    )
    return F.array_intersect(present_paths, F.lit(sorted(known_paths)))


def _fields(value: Column) -> Column:
    return F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))


def _get_leaf_paths(value: Column, path: Column, depth: int) -> Column:
    """Return all leaf paths of an object or array, up to ``depth`` levels below ``path``."""
    if not depth:
        return F.array(path)
    object_paths = F.transform(
        _fields(value),
        lambda entry: _get_leaf_paths(
            entry["value"], F.concat(path, F.lit("."), entry["key"]), depth - 1
        ),
    )
    array_paths = F.transform(
        F.try_variant_get(value, "$", "array<variant>"),
        lambda item: _get_leaf_paths(item, F.concat(path, F.lit("[]")), depth - 1),
    )
    return F.coalesce(F.flatten(object_paths), F.flatten(array_paths), F.array(path))
