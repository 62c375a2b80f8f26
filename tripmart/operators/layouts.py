"""Conform source files with varying schemas to the lake's column names and types."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import nan_to_null
from tripmart.functions.parsing import cast_if_matches
from tripmart.schemas import LAKE_TRIPS, Schema

# Maps source column names to lake column names where they differ.
LAKE_COLUMN_MAPPING = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}


def rename_to_lake_columns(df: DataFrame) -> DataFrame:
    """Rename source columns to their lake names. Return the input unchanged if they already match."""
    lake_names = [
        LAKE_COLUMN_MAPPING.get(name.lower(), name.lower()) for name in df.columns
    ]
    return df if lake_names == df.columns else df.toDF(*lake_names)


def conform_to_schema(df: DataFrame, schema: Schema = LAKE_TRIPS) -> DataFrame:
    """Rename source columns to their lake names, then cast them with :func:`cast_to_schema`."""
    return cast_to_schema(rename_to_lake_columns(df), schema)


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name and cast them to its types. No rows are dropped.

    Missing columns, NaNs and values that cannot be cast become null. Integer casts truncate the fractional part.
    """
    source_types = dict(df.dtypes)
    return df.select(
        *(
            _cast_column(name, source_types.get(name), target_type)
            for name, target_type in schema.items()
        )
    )


def diff_schemas(
    expected: Schema, delivered: Schema
) -> list[tuple[str, str, str | None, str | None]]:
    """Return the schema differences as ``(column, change, expected type, delivered type)`` tuples."""
    changes = []
    for name in {**expected, **delivered}:
        expected_type = expected.get(name)
        delivered_type = delivered.get(name)
        if expected_type != delivered_type:
            change = (
                "added"
                if expected_type is None
                else "missing" if delivered_type is None else "retyped"
            )
            changes.append((name, change, expected_type, delivered_type))
    return changes


@cache
def _cast_column(name: str, delivered: str | None, wanted: str) -> Column:
    if delivered is None:
        return F.lit(None).cast(wanted).alias(name)
    if wanted == "double":
        return nan_to_null(
            name if delivered == wanted else F.col(name).try_cast(wanted)
        ).alias(name)
    if delivered == wanted:
        return F.col(name)
    if delivered == "string" and wanted in ("int", "bigint"):
        return cast_if_matches(F.trim(name), r"\A\d+\z", wanted).alias(name)
    return F.col(name).try_cast(wanted).alias(name)
