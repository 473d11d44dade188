"""Expressions over JSON text and nested structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructField, StructType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_column(c: ColumnOrName, schema: DataType | str, options: dict | None = None) -> Column:
    """Binary (UTF-8) or text JSON to a typed value.

    Anything that is not one complete JSON value of the schema's shape gives
    NULL; fields missing from the JSON or JSON ``null`` are NULL.  Where several
    fields of the value are needed, take them with ``inline`` or from a column of
    its own, so that the text is parsed once.
    """
    text = _col(c).cast("string")
    value = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    # A JSON parser stops behind the first value.  Text behind it could only go on with
    # a comma or a brace inside this object, and with a square bracket inside the array.
    wrapped = StructType([StructField("value", value), StructField("whole", BooleanType())])
    parsed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"whole":true}')), wrapped, options or {})
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(parsed["whole"] & alone, parsed["value"])


def parse_json_records(df: DataFrame, col: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON text column to rows: an object gives one row, an array one row per element.

    ``schema`` describes one record.  Without it, the record schema covers
    the fields of all values of the column.
    """
    c = F.col(col)
    if schema is None:
        # One array per value, so that objects and arrays of objects give the same schema.
        record = F.when(F.ltrim(c).startswith("["), c).otherwise(F.concat(F.lit("["), c, F.lit("]")))
        ddl = df.agg(F.schema_of_variant_agg(F.try_parse_json(record))).first()[0].replace("OBJECT<", "STRUCT<")
        if not ddl.startswith("ARRAY<STRUCT<"):
            raise ValueError(f"column {col!r} holds no JSON objects to infer a schema from")
        schema = ddl[len("ARRAY<"):-1]
    if isinstance(schema, str) and not schema.upper().startswith("STRUCT<"):
        schema = StructType.fromDDL(schema)
    if isinstance(schema, StructType):
        array_schema: DataType | str = ArrayType(schema)
    else:
        array_schema = f"ARRAY<{schema}>"
    parsed = F.when(
        F.ltrim(c).startswith("["), F.from_json(c, array_schema)
    ).otherwise(F.array(F.from_json(c, schema)))
    return df.select(F.inline(parsed))


def nested_field(c: ColumnOrName, path: str) -> Column:
    """A field inside a struct by dotted path, e.g. ``geocoding.countryCode3``."""
    out = _col(c)
    for part in path.split("."):
        out = out.getField(part)
    return out


def expand_struct(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """Promote a struct's fields to top-level columns, one level deep.

    ``keep`` lists other columns to carry in front; by default all others.
    """
    keep = [c for c in df.columns if c != col] if keep is None else keep
    return df.select(*keep, f"{col}.*")


def drop_nested_fields(c: ColumnOrName, *names: str) -> Column:
    """Copy a struct without some fields; unknown names are ignored.

    Dropping every field is an analysis error, not an empty struct; a NULL
    struct stays NULL.
    """
    return _col(c).dropFields(*names)
