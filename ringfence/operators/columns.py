"""Column name normalization, column mapping and schema alignment."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ringfence.errors import SchemaError


def _normalize_name(name: str) -> str:
    return name.strip().lower()


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "the table"
) -> DataFrame:
    """Return `df`, or raise `SchemaError` at planning time if a required column is missing."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise SchemaError(
            f"{table} has no column {', '.join(missing)}; it has {df.columns}"
        )
    return df


def normalize_headers(df: DataFrame, drop: Iterable[str] = ()) -> DataFrame:
    """Trim and lowercase the column names, and drop the listed columns if present."""
    names = [_normalize_name(name) for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise SchemaError(f"several columns are named {', '.join(duplicates)}")
    renamed = df if names == df.columns else df.toDF(*names)
    columns_to_drop = [_normalize_name(name) for name in drop]
    return renamed.drop(*columns_to_drop) if columns_to_drop else renamed


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Normalize column names and cast to the schema's types. Extra columns pass through."""
    df = require_columns(normalize_headers(df), schema.names, table)
    casts = {
        field.name: col(field.name).cast(field.dataType)
        for field in schema
        if df.schema[field.name].dataType != field.dataType
    }
    return df.withColumns(casts) if casts else df


def map_columns(
    df: DataFrame, mapping: Mapping[str, str], keep_others: bool = True
) -> DataFrame:
    """Rename columns using a source-to-target `mapping`.

    Matching ignores case and surrounding whitespace. A missing source column raises `SchemaError`.
    """
    renames = {_normalize_name(source): target for source, target in mapping.items()}
    df = require_columns(normalize_headers(df), renames)
    renamed = df.toDF(*(renames.get(name, name) for name in df.columns))
    return renamed if keep_others else renamed.select(*renames.values())


def project_to_layout(
    df: DataFrame,
    fields: Sequence[str],
    sources: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select `keep` followed by `fields`, each computed from its SQL expression in `sources`.

    Fields without a source expression are null, with string type.
    """
    field_exprs = (
        f"{sources.get(name, 'CAST(NULL AS STRING)')} AS `{name}`" for name in fields
    )
    return df.selectExpr(*keep, *field_exprs)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
