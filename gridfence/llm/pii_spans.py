"""Detect fixed-format PII and redact text spans.

Everything is implemented as column expressions. A span is a struct of `start`, `kind` and `end`.
Offsets are zero-based code point indices, and `end` is exclusive.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    forall,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from gridfence.llm.expressions import let, prefix_scan

DISCOVERED_KIND = "identifier"
SPANS_TYPE = "array<struct<start: int, kind: string, end: int>>"

# Regex patterns for the base PII kinds. The possessive quantifiers and leading guards don't affect
# what matches. They keep matching linear and avoid stack overflows on very long alphanumeric runs.
FORMATS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*FORMATS, DISCOVERED_KIND]

_CONTEXT_CHARS = 48
_UTF32_BYTES = 4
_UTF32_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def regex_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return each match's `start`, `end` and `value`, with the context `before` and `after` it.

    Spark doesn't expose match offsets, so they come from a cumulative sum of match and gap lengths.
    """

    def add_offsets(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        struct(matches.alias("values"), split(text, pattern).alias("gaps")), add_offsets
    )


def is_valid(kind: str, value: Column) -> Column:
    """Check whether a regex match passes the validation for its PII kind."""
    digits = regexp_replace(value, "[^0-9]", "")
    match kind:
        case "ip":
            octets = split(value, r"\.")
            return forall(
                octets, lambda n: coalesce(n.try_cast("int") <= 255, lit(False))
            )
        case "card":
            return let(
                digits,
                lambda number: length(number).between(12, 19)
                & _passes_luhn_check(number),
            )
        case "phone":
            return length(digits).between(9, 15)
    return lit(True)


def base_spans(text: Column) -> Column:
    """Return sorted spans for each pattern's valid leftmost matches. Kinds may overlap."""

    def find_spans(kind: str) -> Column:
        matches = regex_matches_with_offsets(text, FORMATS[kind])
        return transform(
            F.filter(matches, lambda m: is_valid(kind, m["value"])), as_span(kind)
        )

    return sort_spans(concat(*map(find_spans, FORMATS)))


def as_span(kind: str) -> Callable[[Column], Column]:
    """Return a function that converts any struct with `start` and `end` to a span of `kind`."""
    return lambda match: struct(
        match["start"].alias("start"),
        lit(kind).alias("kind"),
        match["end"].alias("end"),
    )


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, breaking ties by the order of `KINDS`."""
    keyed_spans = transform(
        spans,
        lambda span: struct(
            span["start"], array_position(lit(KINDS), span["kind"]), span.alias("span")
        ),
    )
    return sort_array(keyed_spans)["span"]


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as `<EMAIL>`. Overlapping spans share the first tag.

    `spans` must be sorted and non-empty. The text is sliced as fixed-width UTF-32, so seeking to a
    code point doesn't require a scan from the start.
    """

    def redact(bindings: Column) -> Column:
        utf32 = bindings["wide"]
        max_ends = bindings["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            part = substring(
                utf32, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
            )
            # The decoder strips one leading BOM, so prepend one to preserve any in the text.
            return decode(concat(lit(_UTF32_MARK), part), "UTF-32")

        def render_span(span: Column, i: Column) -> Column:
            cursor = zeroifnull(get(max_ends, i - 1))
            tag = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= cursor, concat(slice_text(cursor, span["start"]), tag)
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_span), ""), suffix)

    max_ends = prefix_scan(spans["end"], greatest)
    return let(
        struct(encode(text, "UTF-32").alias("wide"), max_ends.alias("covered")), redact
    )


def _passes_luhn_check(digits: Column) -> Column:
    def add_digit(acc: Column, pos_from_right: Column) -> Column:
        value = substring(digits, -pos_from_right, 1).cast("int") * (
            2 - pos_from_right % 2
        )
        return acc + when(value > 9, value - 9).otherwise(value)

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0
