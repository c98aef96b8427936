"""Classify raw conversion service responses and extract positions from the valid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    left,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
    trim,
    when,
    xxhash64,
)

from gridfence.functions.barrier import pushdown_barrier
from gridfence.functions.positions import POSITION_COLUMNS, has_finite_position

OK = "ok"
NO_REPLY = "no_reply"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"
REFUSED = "refused"
OUTCOMES = (OK, NO_REPLY, HTTP_ERROR, MALFORMED, REFUSED)

# Coordinates are read as strings because the service sometimes quotes its numbers.
_BODY_SCHEMA = (
    "status string, latitude string, longitude string, end_mark string, unparsed string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_JSON_WHITESPACE = " \t\r\n"
_DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"

# Most responses match this exact format and skip JSON parsing. Group 1 spans both coordinates.
_PLAIN_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+"
_FAST_PATH_REPLY_PATTERN = (
    rf'\A\{{"status":"ok",(?:"easting":{_PLAIN_NUMBER_PATTERN},"northing":{_PLAIN_NUMBER_PATTERN},)?+'
    rf'"latitude":({_PLAIN_NUMBER_PATTERN},"longitude":{_PLAIN_NUMBER_PATTERN})\}}\z'
)

# The JSON parser rejects numbers longer than 1000 digits. Group 2 captures the next long number
# outside a string literal, and group 1 captures the text before it.
_LONG_NUMBER_CHARS = 1000
_LONG_NUMBER_SCAN_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++'
    rf"|[0-9.eE+-]{{1,{_LONG_NUMBER_CHARS}}}+(?![0-9.eE+-]))*+)"
    rf"({_PLAIN_NUMBER_PATTERN}(?:[eE][+-]?+[0-9]++)?+)(?=\s*+(?:[,}}\]]|\z))"
)


def is_accepted() -> Column:
    """Check whether a classified response returned a valid position."""
    return col("outcome") == OK


def is_error_status() -> Column:
    """Check whether `http_status` is a client or server error."""
    return col("http_status").between(400, 599)


def with_outcome(responses_df: DataFrame) -> DataFrame:
    """Add `outcome`, `latitude` and `longitude` to rows with an `http_status` and a `body`.

    A response is 'ok' if it has a non-error HTTP status and its body is exactly one JSON object
    with status "ok" and finite coordinates. The position is null for all other outcomes.
    """
    outcome = (
        when(col("http_status").isNull(), NO_REPLY)
        .when(is_error_status(), HTTP_ERROR)
        .when(col("_status") != "ok", REFUSED)
        .when(col("_status").isNull() | ~has_finite_position(), MALFORMED)
        .otherwise(OK)
    )
    position_exprs = {
        column: when(is_accepted(), col(column)) for column in POSITION_COLUMNS
    }
    classified_df = _with_parsed_body(responses_df).withColumn("outcome", outcome)
    return classified_df.select(
        *responses_df.columns,
        pushdown_barrier(outcome=col("outcome"), **position_exprs),
    )


def with_cause(failures_df: DataFrame) -> DataFrame:
    """Add a `cause` and a human-readable `message` to responses classified as failures.

    The cause equals the outcome, except for malformed responses: these get 'bad_position' if the
    body is a single JSON object and 'bad_body' otherwise.
    """
    missing_columns = {"body", "client_error"}.difference(failures_df.columns)
    failures_df = failures_df.withColumns(
        dict.fromkeys(missing_columns, lit(None).cast("string"))
    )
    outcome = col("outcome")
    malformed_cause = when(col("_status").isNull(), "bad_body").otherwise(
        "bad_position"
    )
    message = (
        when(outcome == NO_REPLY, coalesce("client_error", lit("no reply came")))
        .when(outcome == HTTP_ERROR, format_string("HTTP error %d", "http_status"))
        .when(
            outcome == REFUSED, format_string("refused with the status '%s'", "_status")
        )
        .when(col("_status").isNull(), "the body is not one JSON object")
        .otherwise("the body has no finite latitude and longitude")
    )
    cause = when(outcome == MALFORMED, malformed_cause).otherwise(outcome)
    parsed_df = _with_parsed_body(failures_df.drop(*POSITION_COLUMNS))
    return parsed_df.select(
        *failures_df.columns, cause.alias("cause"), message.alias("message")
    )


def _with_parsed_body(responses_df: DataFrame) -> DataFrame:
    """Parse the body into a position and `_status` (null unless the body is one JSON object)."""
    body = col("_body")
    raw_coords = col("_values")
    parsed = col("_parsed")
    starts_with_brace = ltrim("body", lit(_JSON_WHITESPACE)).startswith("{")
    is_fast_path = raw_coords != ""
    is_single_object = parsed["unparsed"].isNull() & (
        parsed["end_mark"] == _end_marker(body)
    )
    status = when(is_fast_path, "ok").when(
        is_single_object, coalesce(parsed["status"], lit(""))
    )
    fast_path_coords = substring_index(raw_coords, ",", 1), substring_index(
        raw_coords, ":", -1
    )
    position_exprs = {
        column: when(is_fast_path, text.try_cast("double")).otherwise(
            _parse_double(parsed[column])
        )
        for column, text in zip(POSITION_COLUMNS, fast_path_coords)
    }
    return (
        responses_df.withColumn(
            "_body", when(~is_error_status() & starts_with_brace, col("body"))
        )
        .withColumn("_values", regexp_extract(body, _FAST_PATH_REPLY_PATTERN, 1))
        .withColumn("_opened", when(~is_fast_path, _strip_closing_brace(body)))
        .withColumn(
            "_parsed", _parse_with_end_marker(col("_opened"), _end_marker(body))
        )
        .withColumns({"_status": status, **position_exprs})
    )


def _end_marker(body: Column) -> Column:
    """Return the body's hash as a sentinel that the body is very unlikely to contain."""
    return xxhash64(body).cast("string")


def _strip_closing_brace(body: Column) -> Column:
    """Strip the trailing brace and surrounding whitespace. Return null if the brace is missing."""
    whitespace = lit(_JSON_WHITESPACE)
    text = rtrim(body, whitespace)
    return when(text.endswith("}"), trim(left(text, length(text) - 1), whitespace))


def _parse_with_end_marker(unclosed_json: Column, marker: Column) -> Column:
    """Append an `end_mark` field and a closing brace to a JSON object, then parse it.

    `from_json` ignores content after the first object. The marker detects this, because it is
    only part of the parsed object when there is no trailing content.
    """
    separator = when(unclosed_json == "{", "").otherwise(",")
    text = concat(
        _quote_long_numbers(unclosed_json),
        separator,
        lit('"end_mark":"'),
        marker,
        lit('"}'),
    )
    return from_json(text, _BODY_SCHEMA, _STRICT_JSON_OPTIONS)


def _quote_long_numbers(text: Column) -> Column:
    quoted = regexp_replace(text, _LONG_NUMBER_SCAN_PATTERN, '$1"$2"')
    return when(octet_length(text) > _LONG_NUMBER_CHARS, quoted).otherwise(text)


def _parse_double(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
