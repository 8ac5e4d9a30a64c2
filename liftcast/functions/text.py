"""Name normalisation, SQL string literals and strict JSON parsing."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from liftcast.functions.columns import with_pushdown_barrier
from liftcast.schemas import TEXT, build_struct

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
# The key is random so that input text cannot forge the end of the JSON envelope.
_END_SENTINEL = uuid.uuid4().hex


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and trim leading and trailing spaces."""
    return F.trim(F.lower(name))


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column | str, schema: DataType
) -> DataFrame:
    """Parse ``text`` into ``output_col``, which is null unless the text is exactly one JSON value matching ``schema``.

    On its own, ``from_json`` returns partial results for truncated input and ignores trailing content. Wrapping
    the text in an envelope makes both cases detectable, because they corrupt the envelope.
    """
    envelope = F.from_json(
        F.concat(
            F.lit('{"parts":{"values":['), text, F.lit(f'],"{_END_SENTINEL}":[]}}}}')
        ),
        build_struct(parts=MapType(TEXT, ArrayType(schema)), malformed=TEXT),
        _STRICT_JSON,
    )
    parts = F.col(output_col)["parts"]
    values = F.col(output_col)["parts"]["values"]
    is_well_formed = F.col(output_col)["malformed"].isNull() & (
        F.map_keys(parts) == F.lit(["values", _END_SENTINEL])
    )
    value = F.when(is_well_formed & (F.array_size(values) == 1), F.get(values, 0))
    return df.withColumn(output_col, with_pushdown_barrier(envelope)).withColumn(
        output_col, value
    )


def sql_text(value: str) -> str:
    """Return ``value`` as a Spark SQL string literal, escaping everything except ASCII letters, digits and spaces."""
    escaped_chars = (
        c if c.isascii() and (c.isalnum() or c == " ") else f"\\U{ord(c):08X}"
        for c in value
    )
    return f"'{''.join(escaped_chars)}'"
