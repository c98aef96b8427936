"""Check service reply classification against Python's JSON parser. All bodies are synthetic."""

import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridfence.functions.replies import with_outcome
from tests.tables import rows

VALID_BODY = '{"meta":{"status":"x","n":[1,"}"]},"status":"ok","latitude":51.5,"longitude":" -1e-1"}'
TYPICAL_BODY = '{"status":"ok","easting":529000,"northing":184000,"latitude":51.5,"longitude":-0.14}'

BODIES = [
    VALID_BODY,
    TYPICAL_BODY,
    f"{TYPICAL_BODY}\n",
    f"{TYPICAL_BODY}{TYPICAL_BODY}",
    TYPICAL_BODY.replace("51.5", "9" * 400),
    f" \t\r\n{VALID_BODY}\n",
    f"{VALID_BODY}{VALID_BODY}",
    f"{VALID_BODY},{VALID_BODY}",
    f"{VALID_BODY}]}}",
    f'{VALID_BODY},{{"status":"0"}}]}}',
    f'{VALID_BODY}],"items":[{VALID_BODY}',
    f"[{VALID_BODY}]",
    f"{VALID_BODY} // comment",
    VALID_BODY[:-1],
    VALID_BODY.replace('"', "'"),
    VALID_BODY.replace('"ok"', '"\\u006fk"'),
    VALID_BODY.replace('"ok"', '["ok"]'),
    VALID_BODY.replace("latitude", "Latitude"),
    VALID_BODY[:-1] + ",}",
    VALID_BODY[:-1] + ',"latitude":52}',
    VALID_BODY[:-1] + ',"latitude":null}',
    VALID_BODY[:-1] + ',"status":"busy"}',
    '{"latitude":"x",' + VALID_BODY[1:],
    VALID_BODY[:-1] + ',"end_mark":[],"unparsed":1}',
    VALID_BODY[:-1] + ',"end_mark":"0"} {}',
    VALID_BODY[:-1] + ',"more":{"a":1}',
    VALID_BODY[:-1] + ',"more":"}',
    "{}",
    "{ \n}",
    "{,}",
    "{",
    "null",
    "",
    None,
]
UNQUOTED_VALUES = [
    "0",
    "-0",
    "1E2",
    "1e999",
    "9" * 30,
    "NaN",
    "Infinity",
    "+1",
    "01",
    "1.",
    "true",
    "[1]",
]
QUOTED_VALUES = [
    "+5",
    ".5",
    "5.",
    " 5 ",
    "\\t5",
    "5\\n",
    "5d",
    "0x10",
    "1_0",
    "inf",
    "1e999",
    "",
    "٣",
]


def get_expected_classification(status, body):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_number(value):
        pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
        is_numeric = (
            isinstance(value, float)
            or isinstance(value, str)
            and re.fullmatch(pattern, value)
        )
        return float(value) if is_numeric else math.nan

    if status is None or 400 <= status <= 599:
        return "http_error" if status else "no_reply", None, None
    try:
        reply = json.loads(body or "", parse_constant=reject_constant, parse_int=float)
    except ValueError:
        reply = None
    if not isinstance(reply, dict):
        return "malformed", None, None
    if reply.get("status") != "ok":
        return "refused", None, None
    position = parse_number(reply.get("latitude")), parse_number(reply.get("longitude"))
    return (
        ("ok", *position)
        if all(map(math.isfinite, position))
        else ("malformed", None, None)
    )


def assert_classification_matches_reference(spark, replies):
    classified_df = with_outcome(
        spark.createDataFrame(replies, "http_status int, body string")
    )
    for status, body, *classification in rows(classified_df):
        assert tuple(classification) == get_expected_classification(status, body), body


def test_classifies_edge_case_bodies(spark):
    values = UNQUOTED_VALUES + [f'"{text}"' for text in QUOTED_VALUES]
    bodies = BODIES + [
        body.replace("51.5", value)
        for body in (VALID_BODY, TYPICAL_BODY)
        for value in values
    ]
    assert_classification_matches_reference(spark, [(200, body) for body in bodies])


def test_classifies_bodies_with_very_long_numbers(spark):
    digits = "7" * 1500
    values = [
        digits,
        f"-0.{digits}e+1",
        f"[1, {digits} ,{digits}]",
        f'"a\\" {digits},"',
    ]
    values += [
        f"0{digits}",
        f"{digits}.",
        f"{{{digits}:1}}",
        digits[:1000],
        digits[:1001],
    ]
    extra_field_bodies = [
        f'{VALID_BODY[:-1]},"fine":true,"extra":{value}}}' for value in values
    ]
    latitude_bodies = [VALID_BODY.replace("51.5", value) for value in values]
    assert_classification_matches_reference(
        spark, [(200, body) for body in extra_field_bodies + latitude_bodies]
    )


def test_http_status_takes_precedence_over_body(spark):
    statuses = [None, 100, 302, 399, 400, 503, 599, 600]
    assert_classification_matches_reference(
        spark, [(status, VALID_BODY) for status in statuses]
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.randoms(use_true_random=True))
def test_classifies_fuzzed_bodies(spark, rng):
    def mutate(body):
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            replacement = rng.choice(["", *'{}[]",:\\ \n\t0e.-+/u'])
            body = body[:offset] + replacement + body[offset + rng.randint(0, 2) :]
        return body

    assert_classification_matches_reference(
        spark, [(200, mutate(body)) for body in [VALID_BODY, TYPICAL_BODY] * 1500]
    )
