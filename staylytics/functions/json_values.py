"""Helpers for parsing loosely typed JSON.

Values are stored as variants, which preserve distinctions the booking feed relies on: `checkIn`
vs. `checkin`, the number 0 vs. the string "0", and a JSON null vs. a missing key. Malformed
input yields null instead of raising an error.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.functions.money import MONEY_TYPE

# Generated randomly per process so that input text cannot spoof the marker.
_END_MARKER = uuid.uuid4().hex
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
)


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new, expensive columns behind a pushdown barrier so downstream filters do not recompute them.

    Catalyst inlines a projected expression into every filter that it pushes below the projection,
    but it cannot push a filter below the generator that produces the column.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def with_json_values(df: DataFrame, text: str, paths: Mapping[str, str]) -> DataFrame:
    """Parse column `text` once and add a variant column for each name and dotted path in `paths`.

    Also adds `is_object`, which is true if the entire text is a single JSON object. Otherwise the
    extracted values are null. Duplicate keys resolve to their last value.
    """
    # Without this setting, a duplicate key in any object would make the entire text fail to parse.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value, so append an end marker to verify that there is no
    # trailing content after the object.
    wrapped_text = F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]'))
    wrapped_variant = F.when(
        F.col(text).rlike(r"^\s*\{"), F.try_parse_json(wrapped_text)
    )
    is_object = F.try_variant_get("_marked", "$[1]", "string").eqNullSafe(_END_MARKER)
    extracted_cols = {
        name: F.when(is_object, json_at("_marked", f"$[0].{path}"))
        for name, path in paths.items()
    }
    parsed_df = df.withColumn("_marked", wrapped_variant)
    return with_pushdown_barrier(
        parsed_df, extracted_cols | {"is_object": is_object}
    ).drop("_marked")


def json_at(value: Column | str, path: str) -> Column:
    """Extract the variant at `path`. A missing key yields SQL null; a JSON null yields a variant null."""
    return F.try_variant_get(value, path, "variant")


def json_fields(value: Column | str) -> Column:
    """Convert a JSON object to a map of variants. Other types yield null."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def json_elements(value: Column | str) -> Column:
    """Convert a JSON array to an array of variants. Other types yield null."""
    return F.try_variant_get(value, "$", "array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, null, array or object."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    is_json_name = type_name.isin("string", "boolean", "array", "object")
    return (
        F.when(is_json_name, type_name)
        .when(type_name == "void", "null")
        .otherwise("number")
    )


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def as_string(value: Column) -> Column:
    """Return the value of a JSON string. Other types yield null."""
    return F.when(_is_string(value), value.cast("string"))


def as_text(value: Column) -> Column:
    """Convert a variant to text: strings unquoted, numbers in plain notation, other non-null values as JSON."""
    decimal_variant = value.try_cast("decimal(38,18)").cast("variant")
    has_exponent = F.schema_of_variant(value) == "DOUBLE"
    return F.coalesce(F.when(has_exponent, decimal_variant), value).cast("string")


def _is_truthy(text: Column, value: Column) -> Column:
    is_falsy_literal = F.array_contains(F.expr("array('false', '0', '[]', '{}')"), text)
    return (text != "") & (~is_falsy_literal | _is_string(value))


def truthy_text(value: Column) -> Column:
    """Return the value as text, or null if it is missing, null, false, the number 0 or empty.

    The strings "0" and "false" are truthy.
    """
    text = as_text(value)
    return F.when(_is_truthy(text, value), text)


def truthy_fields(value: Column | str) -> Column:
    """Extract an object's truthy fields in one pass, as a map from key to `as_text` value."""
    # The text form is usually sufficient, so the variant is looked up only for ambiguous values.
    fields = json_fields(value)

    def normalize_number(key: Column, text: Column) -> Column:
        may_be_float = (text < ":") & (text.contains("E") | text.endswith(".0"))
        return F.when(may_be_float, as_text(fields[key])).otherwise(text)

    text_fields = F.transform_values(
        F.try_variant_get(value, "$", "map<string,string>"), normalize_number
    )
    return F.map_filter(text_fields, lambda key, text: _is_truthy(text, fields[key]))


def first_truthy(fields: Column, *keys: str) -> Column:
    """Return the value of the first of `keys` present in a `truthy_fields` map, or null if none is."""
    # Dozens of lookups under `coalesce` generate code that exceeds the JVM method size limit.
    return F.get(
        F.array_compact(F.array(*(F.element_at(fields, key) for key in keys))), 0
    )


def as_identifier(value: Column) -> Column:
    """Convert a non-empty string or non-zero integer to a string id. Other values yield null."""
    integer_text = F.regexp_extract(as_text(value), r"^-?[1-9]\d*\z", 0)
    return F.nullif(F.coalesce(as_string(value), integer_text), F.lit(""))


def as_int(value: Column) -> Column:
    """Cast an integer or a string of digits to int. Other values and overflows yield null."""
    text = as_text(value)
    is_integer = text.rlike(r"^\d+\z") | (text.rlike(r"^-\d+\z") & ~_is_string(value))
    return F.when(is_integer, text.try_cast("int"))


def parse_amount(text: Column, data_type: str = MONEY_TYPE) -> Column:
    """Parse a plain decimal string, rounding half away from zero to cents. Overflows yield null."""
    return F.when(text.rlike(r"^-?\d+(\.\d+)?\z"), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format. Invalid dates yield null."""
    return F.when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a T or space separator, assuming UTC if it has no offset."""
    minute_prefix = F.rpad(text, 16, "T00:00")
    suffix = F.substr(text, F.lit(17))
    default_seconds = F.when(~suffix.startswith(":"), ":00")
    default_zone = F.when(~suffix.rlike("[Z+-]"), "Z")
    normalized = F.concat_ws("", minute_prefix, default_seconds, suffix, default_zone)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))
