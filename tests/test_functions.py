"""Test timestamp, CSV and JSON functions against Python's standard library parsers.

The malformed lines and payloads are synthetic test data.
"""

import csv
import json
import random
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from reachmark.functions import times
from reachmark.functions.csv_lines import split_fields
from reachmark.functions.payloads import from_payload, to_payload
from reachmark.operators.validation import classify_lines
from reachmark.schemas import EVENT, EVENT_FIELDS
from tests.building import ts, create_df

DST_GAP_TIMESTAMP = ts("2024-03-10 02:30:00.5")


def evaluate_expression(spark, expression, texts):
    df = create_df(spark, "text string", [(text,) for text in texts]).select(
        "text", expression
    )
    return {text: value for text, value in df.collect()}


def test_timestamp_arithmetic_ignores_session_timezone(spark):
    timestamp = times.timestamp_literal(DST_GAP_TIMESTAMP)
    result_df = spark.range(1).select(
        times.format_time(timestamp),
        times.seconds_between(
            times.timestamp_literal(ts("2024-03-10 01:30")), timestamp
        ),
        times.add_duration(timestamp, timedelta(hours=24)),
        times.week_start(timestamp),
        times.date_key(timestamp),
        times.weekday_name(timestamp),
        times.format_time(times.timestamp_literal(times.MAX_TIMESTAMP)),
    )
    assert tuple(result_df.first()) == (
        "2024-03-10 02:30:00.500000",
        3600.5,
        ts("2024-03-11 02:30:00.5"),
        date(2024, 3, 4),
        20240310,
        "Sunday",
        "9999-12-31 23:59:59.000000",
    )


def test_as_utc_converts_timezone_aware_datetime():
    noon = datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert times.as_utc(noon) == ts("2024-01-01 10:00")


def test_parse_time_accepts_only_valid_timestamps_in_feed_format(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00.5",
        "0001-01-01 00:00:00.000001",
    ]
    invalid = [
        *(
            "2023-02-29 10:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 10:00:60",
            "2024-01-01",
        ),
        *(
            "2024-01-01T10:00:00",
            "2024-1-1 10:00:00",
            "2024-01-01 10:00:00Z",
            "1718010000",
        ),
        *("2024-01-01 10:00:00.", "2024-01-01 10:00:00.1234567", "0000-01-01 00:00:00"),
        *(
            " 2024-01-01 10:00:00",
            "2024-01-01 10:00:00\n",
            "２０２４-01-01 10:00:00",
            "",
        ),
    ]
    expected = {**{text: ts(text) for text in valid}, **dict.fromkeys(invalid)}
    assert evaluate_expression(spark, times.parse_time("text"), expected) == expected


def parse_rfc_4180_fields(line):
    """Parse a CSV line into five fields, or return None if it is malformed.

    Python's strict reader allows quotes in unquoted fields, so these are checked separately.
    """
    csv.field_size_limit(2**30)
    try:
        (fields,) = csv.reader([line], strict=True)
    except csv.Error:
        return None
    remaining = line
    for field in fields:
        is_quoted = remaining.startswith('"')
        if '"' in field and not is_quoted:
            return None
        remaining = remaining[len(field) + field.count('"') + 2 * is_quoted + 1 :]
    return fields if len(fields) == 5 else None


def test_split_fields_conforms_to_rfc_4180(spark):
    rng = random.Random(4180)

    def generate_field():
        text = "".join(rng.choices("ab ,\"\\#\t'é\0", k=rng.randrange(4)))
        return rng.choice([text, *['"' + text.replace('"', '""') + '"'] * 2])

    lines = {
        ",".join(generate_field() for _ in range(rng.choice([4, 5, 5, 5, 6])))
        for _ in range(6000)
    }
    lines.add('a,b,c,d,"' + 'long ""x"" ' * 50_000 + '"')
    parsed = evaluate_expression(spark, split_fields(F.col("text")), lines)
    actual = {
        line: row and [value or "" for value in row] for line, row in parsed.items()
    }
    assert actual == {line: parse_rfc_4180_fields(line) for line in lines}
    assert sum(fields is not None for fields in actual.values()) > 1500


def test_classify_lines_reports_first_validation_error(spark):
    expected_reasons = {
        "a,2024-01-01 10:00:00,0,,": None,
        "a,2024-01-01 10:00:00, ,NA,null": None,
        "a,2024-01-01 10:00:00,NA ,c,t": None,
        'a,2024-01-01 10:00:00,"#N/A N/A",c,t': "Missing lead_id",
        ",,,,": "Missing lead_id",
        "None,soon,L,c,t": "Missing event_id",
        "a,soon,L,c,t": "Invalid event_timestamp",
        ",,,": "Malformed row",
        'a,2024-01-01 10:00:00,L,c,"cut': "Malformed row",
    }
    rows = classify_lines(
        create_df(spark, "line_text string", zip(expected_reasons))
    ).collect()
    assert {row.line_text: row.reason for row in rows} == expected_reasons
    payloads = {row.line_text: json.loads(row.payload) for row in rows if row.reason}
    assert all(payload["line_text"] == line for line, payload in payloads.items())
    assert payloads["a,soon,L,c,t"]["event_timestamp"] == "soon"


def extract_json_strings(payload):
    def parse_constant(name):
        if name != "NaN":
            raise ValueError(name)

    try:
        parsed = json.loads(payload, parse_constant=parse_constant)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    values = [parsed.get(name) for name in EVENT_FIELDS]
    return tuple(value if isinstance(value, str) else None for value in values)


def test_from_payload_matches_python_json_parser(spark):
    rng = random.Random(8259)
    values = [
        "x",
        "",
        "NaN",
        'q": NaN',
        "back\\",
        "é\n",
        float("nan"),
        float("inf"),
        None,
        1,
        [{}],
    ]
    payloads = {
        "",
        "null",
        "NaN",
        "[]",
        "{}",
        '{"event_id": "a", "event_id": "b"}',
        "{'a': 1}",
    }
    payloads |= {
        '{"event_id": "a", "campaign_id": {"twice": 1, "twice": 2}}',
        '{"event_id":"a"},{"_end_of_payload":1}',
        '{"event_id":"a"},{"_end_of_payload":true}]} {',
        '{"event_id":"a"}],"elements":[{"event_id":"b"}',
        '{"\\u0065vent_id": "s", "lead_id": true, "sevent_id": "other"}',
    }
    for _ in range(3000):
        field_names = rng.sample([*EVENT_FIELDS, "other"], rng.randrange(6))
        text = json.dumps({name: rng.choice(values) for name in field_names})
        offset = rng.randrange(len(text) + 1)
        noise = rng.choice('{}[]",: xN')
        payloads.add(
            rng.choice([text, text[:offset], text[:offset] + noise + text[offset:]])
        )
    parsed = evaluate_expression(spark, from_payload("text"), payloads)
    actual = {payload: row and tuple(row) for payload, row in parsed.items()}
    assert actual == {payload: extract_json_strings(payload) for payload in payloads}


def test_payload_round_trip_preserves_nulls_and_microseconds(spark):
    event_df = create_df(spark, EVENT, [("", DST_GAP_TIMESTAMP, None, 'a, "b"', "é")])
    payload, parsed = event_df.select(
        to_payload("*"), from_payload(to_payload("*"))
    ).first()
    expected = ("", "2024-03-10 02:30:00.500000", None, 'a, "b"', "é")
    assert json.loads(payload) == dict(zip(EVENT_FIELDS, expected))
    assert tuple(parsed) == expected
