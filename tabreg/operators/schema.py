"""Typing, binding and column roles.

Raw tables arrive as text. ``cast_numeric`` parses the numeric fields in one
projection, ``conform_schema`` binds a table to a declared record by name
(case-insensitively, like Spark's resolver) and fails on a missing field instead
of filling it with nulls, and ``select_by_role`` derives modelling roles from a
schema alone, never from values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.parsing import bad_count_sql, finite_sql, is_bad, parse_number, text_value_sql


class SchemaError(ValueError):
    """A table does not carry the fields a step needs."""


def resolve_names(columns: list[str], wanted: list[str]) -> dict[str, str]:
    """Map each wanted name to the table's spelling, case-insensitively; fail on a missing one."""
    by_lower: dict[str, str] = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    missing = [w for w in wanted if w.lower() not in by_lower]
    if missing:
        raise SchemaError(f"missing field(s) {missing}; table has {columns}")
    return {w: by_lower[w.lower()] for w in wanted}


def cast_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Parse text columns to double in one projection; bad or missing text becomes null."""
    return df.withColumns({c: parse_number(F.col(c)) for c in cols})


def bad_field_count(cols: list[Column]) -> Column:
    """Number of present-but-unparseable fields among ``cols``, as an int."""
    if not cols:
        return F.lit(0)
    total = sum((is_bad(c).cast("int") for c in cols), F.lit(0))
    return total.cast("int")


def type_record(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind a text table to ``schema`` by name and parse its double fields.

    Columns keep the table's order; record fields take the schema's spelling and
    type, extra columns are kept unchanged. A missing record field is an error.
    A ``bad_fields`` column counts unparseable numeric fields per row.
    """
    names = resolve_names(raw.columns, schema.fieldNames())
    spelling = {v: k for k, v in names.items()}
    numeric = {f.name for f in schema.fields if isinstance(f.dataType, T.NumericType)}
    # Every field is parsed here, once; what follows looks at the parsed values.
    parsed = {c: f"_value of {c}" for c in raw.columns if spelling.get(c, c) in numeric}
    values = raw.select("*", *[F.expr(text_value_sql(c)).alias(v) for c, v in parsed.items()])
    out = []
    for c in raw.columns:
        name = spelling.get(c, c)
        if c in parsed:
            out.append(F.expr(finite_sql(parsed[c])).cast(schema[name].dataType).alias(name))
        elif c in spelling:
            out.append(F.col(f"`{c}`").cast(schema[name].dataType).alias(name))
        else:
            out.append(F.col(f"`{c}`"))
    return values.select(*out, F.expr(bad_count_sql(parsed)).alias("bad_fields"))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Require every field of ``schema`` by name and type; record fields first, extras after."""
    names = resolve_names(df.columns, schema.fieldNames())
    wrong = [
        f.name for f in schema.fields
        if df.schema[names[f.name]].dataType != f.dataType
    ]
    if wrong:
        raise SchemaError(f"field(s) {wrong} do not have the declared type; cast them first")
    extras = [c for c in df.columns if c not in names.values()]
    return df.select(
        *[F.col(f"`{names[f.name]}`").alias(f.name) for f in schema.fields],
        *[F.col(f"`{c}`") for c in extras],
    )


@dataclass(frozen=True)
class Roles:
    """Modelling roles of a typed record."""

    categorical: list[str]
    numeric: list[str]
    label: str | None
    other: list[str]


def select_by_role(
    schema: T.StructType,
    record: list[str] | None = None,
    label: str | None = None,
    exclude: list[str] | tuple[str, ...] = (),
) -> Roles:
    """Roles from types and declared order: text is categorical, numbers numeric.

    The label is ``label`` when given, else the last numeric record field.
    Columns outside ``record`` (when given) and ``exclude`` are ``other`` and
    never become features.
    """
    names = schema.fieldNames() if record is None else list(record)
    in_record = [n for n in names if n in schema.fieldNames()]
    numeric_all = [n for n in in_record if isinstance(schema[n].dataType, T.NumericType)]
    text = [n for n in in_record if isinstance(schema[n].dataType, T.StringType)]
    if label is None:
        label = numeric_all[-1] if numeric_all else None
    elif label not in in_record:
        raise SchemaError(f"label {label!r} is not a field of the record")
    numeric = [n for n in numeric_all if n != label and n not in exclude]
    categorical = [n for n in text if n not in exclude]
    used = set(numeric) | set(categorical) | {label}
    other = [n for n in schema.fieldNames() if n not in used]
    return Roles(categorical, numeric, label, other)


def roles_table(spark, schema: T.StructType, record: list[str], label: str | None = None) -> DataFrame:
    """One row per column: ``column``, ``role``, ``position`` (record order, extras after)."""
    roles = select_by_role(schema, record, label)
    rows = []
    pos = 0
    for n in record:
        if n not in schema.fieldNames():
            continue
        role = (
            "label" if n == roles.label
            else "categorical" if n in roles.categorical
            else "numeric" if n in roles.numeric
            else "other"
        )
        rows.append((n, role, pos))
        pos += 1
    for n in schema.fieldNames():
        if n not in record:
            rows.append((n, "other", pos))
            pos += 1
    return spark.createDataFrame(rows, "column string, role string, position int")


def project_model_columns(df: DataFrame, roles: Roles) -> DataFrame:
    """Categorical, then numeric, then label columns; everything else is dropped."""
    cols = [*roles.categorical, *roles.numeric] + ([roles.label] if roles.label else [])
    return df.select(*cols)


def set_label(df: DataFrame, column: str, name: str = "label") -> DataFrame:
    """Expose ``column`` as ``name``; fails when the column is absent (a rename would not)."""
    resolved = resolve_names(df.columns, [column])[column]
    return df.withColumnRenamed(resolved, name)
