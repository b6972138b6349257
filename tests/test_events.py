"""Events through JSON-lines files."""

import datetime
import math

from tablekit.plans.events import EVENT_JSON_SQL, event_json_load, read_event_lines, write_event_lines

from .oracle import assert_same


def test_events_come_back_unchanged(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        assert_same(event_json_load(spark, folder), folder, EVENT_JSON_SQL)


def test_odd_events(spark, tmp_path):
    # Made-up events with every kind of props.
    at = datetime.datetime(2024, 3, 31, 2, 30, 0, 123456)
    props = {'{"k": 3}': 3, '{"k": 2.0}': None, '{"k": "3"}': None, '{"k": 1e2}': None, '{"a": {"k": 1}}': None, "{}": None,
             '{\n "x": "a\\nb",\r\n "k": -7 }': -7, '{"k": 9223372036854775807}': 2**63 - 1, '{"k": 9223372036854775808}': None,
             '{"k": null}': None, "[1]": None, '{"k": 1': None, "": None, '{"k": 1} x': None, None: None}
    values = [float("nan"), math.inf, -math.inf, -0.0, 1e-300, None]
    rows = [(i, at if i % 3 else None, None if i % 4 == 1 else i, ' "Ä\t\\\n', values[i % 6], p) for i, p in enumerate(props)]
    rows += [(None, None, None, None, None, '{"k": 5}'), (None,) * 6, rows[0]]
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        write_event_lines(spark.createDataFrame(rows, schema), str(tmp_path / "lines"))
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        found = read_event_lines(spark, str(tmp_path / "lines")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    want = [(*r[:5], {**props, '{"k": 5}': 5}[r[5]]) for r in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
