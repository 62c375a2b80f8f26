"""Strict JSON and CSV parsing with Spark's built-in parsers. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text only if it matches the pattern, since a plain Spark cast accepts padding and partial values."""
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def strict_timestamp(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` timestamp, returning null if it is invalid."""
    return cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_strict_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a ``bigint``, returning null for anything else."""
    return cast_if_matches(text, r"\A[+-]?\d+\z", "bigint")


def variant_text(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def parse_json_object(payload: Column, schema: Schema) -> Column:
    """Parse a payload into a struct, or return null unless it is exactly one complete JSON object.

    Fields with a type mismatch are null. Spark marks both type mismatches and syntax errors as corrupt records,
    so only those payloads are parsed a second time, with an empty schema, to distinguish the two cases.
    """
    payload_hash = F.xxhash64(payload)

    def parse_envelope(fields: Schema) -> Column:
        # from_json ignores content after the first value, so wrap the payload in an array between two sentinels.
        # They contain the payload's own hash, so a payload that closes or reopens the array cannot forge them.
        sentinel = F.concat(F.lit('{"_seal":'), payload_hash.cast("string"), F.lit("}"))
        wrapped = F.concat(
            F.lit('{"values":['),
            sentinel,
            F.lit(","),
            payload,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )
        envelope_schema = f"values array<struct<{to_ddl({**fields, '_seal': 'bigint'})}>>, flaw string"
        return F.array(F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS))

    def is_valid_envelope(envelope: Column) -> Column:
        first, last = (F.get(envelope["values"], index)["_seal"] for index in (0, 2))
        return (
            envelope["flaw"].isNull()
            & (F.array_size(envelope["values"]) == 3)
            & (first == payload_hash)
            & (last == first)
        )

    def extract_object(envelope: Column) -> Column:
        well_formed = F.when(is_valid_envelope(envelope), True).otherwise(
            F.exists(parse_envelope({}), is_valid_envelope)
        )
        return F.when(well_formed, F.get(envelope["values"], 1).dropFields("_seal"))

    return F.transform(parse_envelope(schema), extract_object)[0]


def parse_csv_record(line: Column, schema: Schema) -> Column:
    """Parse a CSV line into a struct, or return null unless it has one well-formed field per column.

    Quoted fields may contain commas and escape quotes by doubling them. Whitespace is kept and empty fields are null.
    """
    well_formed = line.rlike(
        r"\A" + ",".join([_CSV_FIELD_PATTERN] * len(schema)) + r"\z"
    )
    return F.when(well_formed, F.from_csv(line, to_ddl(schema), {"escape": '"'}))
