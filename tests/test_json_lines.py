"""Test the strict JSON Lines reader against Python's parser. All malformed lines are synthetic."""

from __future__ import annotations

import gzip
import json
import math
import random
import re
from collections import Counter

import pytest

from playstar.schemas import LOG_FEED, SONG_FEED, Feed
from playstar.sources import json_lines
from playstar.sources.json_lines import BAD_NUMBER, NOT_JSON_OBJECT
from tests import made_up
from tests.compare import assert_rows_equal, collect_rows

EDGE_CASE_LINES = [
    "{}",
    ' {"ts": 7, "year": 7}\t',
    '{"ts": null, "year": null, "song": null}',
    '{"ts": 9223372036854775807, "year": -9223372036854775808}',
    '{"ts": 9223372036854775808, "year": 9223372036854775808}',
    '{"ts": "7", "duration": "7.5"}',
    '{"ts": "", "duration": ""}',
    '{"ts": 7.0, "year": 1e3}',
    '{"ts": true, "year": [1]}',
    '{"duration": 7, "artist_latitude": -1.5e2}',
    '{"duration": 1e999}',
    '{"duration": "NaN"}',
    '{"duration": NaN}',
    '{"userId": 57, "song_id": 123456789012345678901234567890}',
    '{"length": 231.40, "title": 12345678.0}',
    '{"length": 1e999, "title": -1E-7}',
    '{"length": 2.50, "title": 2.50, "extra": {"length": 3.5, "title": 3.5}}',
    '{"userId": -0, "title": -0, "song_id": 0, "length": -0.0}',
    '{"\\u006Ce\\u006egth": 1.50, "t\\u0069tle": 1.50}',
    '{"song": true, "title": false}',
    '{"song": "first", "song": "last", "title": "first", "title": null}',
    '{"ts": "bad", "ts": 7, "song": "kept", "year": 1.5, "year": 7, "title": "kept"}',
    '{"ts": 7, "ts": "bad", "year": 7, "year": 1.5}',
    '{"TS": "other", "userid": "other", "Year": "other"}',
    '{"t\\u0073": "7", "y\\u0065ar": 7}',
    '{"extra": {"ts": "nested", "year": [{"year": "nested"}]}, "seal": 1, "misfit": "x"}',
    '{"song": "caf\\u00e9 \\ud83c\\udfb5 \\"\\\\", "title": "\\"year\\": 1.5, \\n"}',
    '{"song": "raw\ttab"}',
    '{"ts": 1} trailing',
    '{"ts": 1}{"ts": 2}',
    '{"ts": 1},{"ts": 2}',
    '{"ts": 1}]}',
    '[{"ts": 1}]',
    "{'ts': 1}",
    '{"ts": 01}',
    '{"ts": 1,}',
    '{"ts": "bad", "year": "bad", "cut',
    "[]",
    "null",
    "503",
    '""',
    '"text"',
    "plain text",
]
BLANK_LINES = ["", "   ", "\t"]


class RawNumber(str):
    """A JSON number stored as its original text."""


def parse_object(line: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(
            line,
            parse_int=RawNumber,
            parse_float=RawNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def typed_value(value: object, dtype: str) -> object:
    if value is None:
        return None
    if dtype == "string":
        return str(value) if isinstance(value, str) else json.dumps(value)
    if isinstance(value, RawNumber):
        if dtype == "double" and math.isfinite(float(value)):
            return float(value)
        if (
            dtype == "bigint"
            and re.fullmatch(r"-?\d+", value)
            and -(2**63) <= int(value) < 2**63
        ):
            return int(value)
    raise ValueError(value)


def outcome(line: str, feed: Feed) -> tuple | str:
    """Return the parsed record for a line, or its rejection reason."""
    document = parse_object(line)
    if document is None:
        return NOT_JSON_OBJECT
    try:
        return tuple(
            typed_value(document.get(name), dtype)
            for name, dtype in feed.fields.items()
        )
    except ValueError:
        return BAD_NUMBER


def corrupted_lines(count: int) -> list[str]:
    """Generate copies of a valid line with one or two random character edits each."""
    rng = random.Random(3)
    valid_line = '{"ts": 12, "song": "a\\"é", "title": 4.50, "year": 19, "duration": 2.5, "x": [1, {}]}'
    lines = []
    for _ in range(count):
        line = valid_line
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(line) + 1)
            replacement = rng.choice(["", *'{}[]",:\\.e-0 '])
            line = line[:pos] + replacement + line[pos + rng.randint(0, 1) :]
        lines.append(line)
    return lines


LINES = EDGE_CASE_LINES + corrupted_lines(3000)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("a.json", line) for line in LINES + BLANK_LINES]
    return made_up.frame(spark, "file_path string, line string", rows).repartition(4)


@pytest.mark.parametrize("feed", [LOG_FEED, SONG_FEED], ids=lambda feed: feed.name)
def test_every_line_is_blank_accepted_or_rejected(lines, feed):
    parsed = json_lines.parse_lines(lines, feed)
    outcomes = [(line, outcome(line, feed)) for line in LINES]
    assert_rows_equal(
        json_lines.rejected(parsed, feed),
        [
            (feed.name, "a.json", line, result)
            for line, result in outcomes
            if isinstance(result, str)
        ],
    )
    assert_rows_equal(
        json_lines.accepted(parsed), [o for _, o in outcomes if isinstance(o, tuple)]
    )


def test_profile_counts_last_value_of_each_top_level_field(lines):
    type_names = {
        RawNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    counts = Counter(
        (field, type_names.get(type(value), "null"))
        for line in LINES
        for field, value in (parse_object(line) or {}).items()
    )
    assert_rows_equal(
        json_lines.profile_fields(lines, LOG_FEED),
        [
            ("log", field, dtype, n, field in LOG_FEED.fields)
            for (field, dtype), n in counts.items()
        ],
    )


def test_reads_nested_and_compressed_files_with_source_paths(spark, tmp_path):
    made_up.write_lines(tmp_path / "2025" / "12" / "a.json", ['{"ts": 1}', "cut {"])
    (tmp_path / "b.json.gz").write_bytes(gzip.compress(b'{"ts": 2}\r\n{"ts": 3}'))
    parsed = json_lines.parse_lines(
        json_lines.read_lines(spark.read, str(tmp_path)), LOG_FEED
    )

    assert_rows_equal(json_lines.accepted(parsed).select("ts"), [(1,), (2,), (3,)])
    [(_, file_path, line, _)] = collect_rows(json_lines.rejected(parsed, LOG_FEED))
    assert file_path.endswith("/2025/12/a.json") and line == "cut {"


def test_write_read_round_trip_preserves_file_paths(spark, tmp_path):
    paths = ["a.json", "2025/11/ü 🎵%20=?.json", "", "_hidden", "x" * 180]
    rows = [(path, f"line {i}") for path in paths for i in range(3)]
    json_lines.write_lines(
        made_up.frame(spark, "file_path string, line string", rows), str(tmp_path)
    )
    assert_rows_equal(json_lines.read_lines(spark.read, str(tmp_path)), rows)
