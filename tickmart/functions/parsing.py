"""Parsers for raw source text. Unparseable values become null."""

import json
import secrets

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmart.functions.binding import let

_NUMBER_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"
_SEOUL_TIME_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)\+09:00\z"
_DATE_PATTERN = r"^(?!0000)(\d{4})(\d\d)(\d\d)\z"
_EMBEDDED_DATE_PATTERN = r"\d{4}-\d\d-\d\d|\d{8}(?=T)"
_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_RFC_822_PATTERN = (
    r"^(?:(?:mon|tue|wed|thu|fri|sat|sun)\s*,?\s*)?"
    rf"(\d\d?)\s+({'|'.join(_MONTHS)})\s+(\d\d|[1-9]\d\d\d)\s+"
    r"(\d\d?):(\d\d)(?::([0-5]\d))?(?:\s*[+-]\d\d:?\d\d|\s+[a-z]+)?(?:\s*\(.*\))?\z"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = f"seal_{secrets.token_hex(16)}"


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal as a double. Accepts signs and padding, but rejects ``1,234``."""
    number = F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")
    return F.when(is_finite(number), number)


def parse_flag(text: Column) -> Column:
    """Parse a ``Y``/``N`` flag as a boolean."""
    return F.when(text == "Y", True).when(text == "N", False)


def parse_seoul_time(text: Column) -> Column:
    """Parse an ISO 8601 string ending in ``+09:00`` as a local ``timestamp_ntz``."""
    return F.regexp_extract(text, _SEOUL_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def parse_day(text: Column) -> Column:
    """Parse ``YYYYMMDD`` as a date."""
    return F.when(
        text.rlike(_DATE_PATTERN),
        F.regexp_replace(text, _DATE_PATTERN, "$1-$2-$3").try_cast("date"),
    )


def extract_date(text: Column) -> Column:
    """Extract the first ``YYYY-MM-DD`` or ``YYYYMMDDT`` date from a path or ID."""
    return parse_day(
        F.replace(F.regexp_extract(text, _EMBEDDED_DATE_PATTERN, 0), F.lit("-"))
    )


def parse_rfc822(text: Column) -> Column:
    """Parse an RFC 822 date such as ``Tue, 01 Apr 2025 09:30:00 +0900``, ignoring the time zone."""

    def build_timestamp(parts):
        day, year, hour, minute, second = (
            parts[i].cast("int") for i in (0, 2, 3, 4, 5)
        )
        month = F.array_position(F.lit(_MONTHS), parts[1]).cast("int")
        century = F.when(year < 69, 2000).when(year < 100, 1900).otherwise(0)
        return F.try_make_timestamp_ntz(
            year + century, month, day, hour, minute, second
        )

    lower_text = F.lower(text)
    fields = F.split(
        F.regexp_replace(lower_text, _RFC_822_PATTERN, "$1 $2 $3 $4 $5 0$6"), " "
    )
    return F.when(lower_text.rlike(_RFC_822_PATTERN), let(fields, build_timestamp))


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse JSON with a DDL ``schema``; return null unless it is exactly one well-formed object.

    Plain ``from_json`` returns partial results for truncated input and ignores trailing content.
    A field with a type mismatch becomes null without invalidating the object. Only malformed
    input and input with type mismatches is parsed more than once.
    """
    is_object = _parse_single_object(text, "unused STRING").isNotNull()
    return F.coalesce(
        _parse_single_object(text, schema),
        F.when(is_object, F.from_json(text, schema, _STRICT_JSON_OPTIONS)),
    )


def json_parse_error(text: Column) -> Column:
    """Return the error and its position for text rejected by ``parse_json_object``.

    Uses Python's parser because Spark's does not expose its error message. The message never
    includes the input, which may contain credentials. Null input returns null.
    """

    def get_error_message(invalid_json: str | None) -> str | None:
        if invalid_json is None:
            return None
        try:
            json.loads(invalid_json)
        except (ValueError, RecursionError) as error:
            return str(error)
        return "Expecting one object of standard JSON"

    @F.arrow_udf("string")
    def explain_json(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(get_error_message, texts.to_pylist()), pa.string(), size=len(texts)
        )

    return explain_json(text)


def _parse_single_object(text: Column, schema: str) -> Column:
    """Parse the text as the first element of a two-element array that ends with a sentinel.

    The array and the sentinel use a random key, so the input can neither close the array and forge
    the sentinel nor open another array under that key. The sentinel is therefore the second element
    only if the entire input is a single JSON value.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
        ),
        f"{_SENTINEL} ARRAY<STRUCT<{schema}, {_SENTINEL} BOOLEAN>>, {_SENTINEL}_damage STRING",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": f"{_SENTINEL}_damage"},
    )

    def unwrap(parsed):
        values = parsed[_SENTINEL]
        is_valid = parsed[f"{_SENTINEL}_damage"].isNull() & F.get(values, 1)[_SENTINEL]
        return F.when(is_valid, values[0].dropFields(_SENTINEL))

    return let(envelope, unwrap)
