"""Binding of any rows to a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.songs import Staged


def conform_schema(df: DataFrame, ddl: str, by: str = "name") -> Staged:
    """Bind columns to a declared schema by name or position and convert them.

    Returns a :class:`~starloom.sources.songs.Staged` pair: rows whose every
    value converts, and the others with the names of the failing columns, so a
    bad value is reported instead of failing the whole load.
    """
    schema = T.StructType.fromDDL(ddl)
    if by == "position":
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"expected {len(schema.fields)} columns, found {len(df.columns)}")
        source = dict(zip(schema.names, df.columns))
    elif by == "name":
        missing = [n for n in schema.names if n not in df.columns]
        if missing:
            raise ValueError(f"columns missing: {missing}")
        source = {n: n for n in schema.names}
    else:
        raise ValueError("bind by 'name' or 'position'")
    raw = {f.name: F.col(f"`{source[f.name]}`") for f in schema.fields}
    typed = {f.name: raw[f.name].try_cast(f.dataType) for f in schema.fields}
    bad = F.concat_ws(
        ",", *[F.when(raw[n].isNotNull() & typed[n].isNull(), F.lit(n)) for n in schema.names]
    )
    out = df.select(*[typed[n].alias(n) for n in schema.names], bad.alias("__bad"))
    return Staged(
        out.where(F.col("__bad") == "").drop("__bad"),
        out.where(F.col("__bad") != "").withColumnRenamed("__bad", "failed_columns"),
    )
