"""Event records exchanged as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.columns import json_kind, parse_object
from tablekit.session import fresh_dir
from tablekit.sources.files import read_json
from tablekit.sources.tables import load

#: Time stamps as text with all their microseconds and no time zone.
TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
EVENT = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double"


def write_event_lines(events: DataFrame, path: str) -> None:
    """Write events as JSON lines, ``props`` as a nested object; nulls and unusable ``props`` are left out.

    The text of ``props`` goes into the line as it is, so its numbers keep the way they are written.
    """
    record = F.to_json(F.struct("event_id", "ts", "user_id", "event_type", "value"), TIMES)
    # A JSON text may hold line ends between its parts only, where a space means the same.
    props = F.when(parse_object(F.col("props")).isNotNull(), F.regexp_replace("props", "[\\r\\n]", " "))
    rest = F.substr(record, F.lit(2))
    line = F.when(props.isNull(), record).otherwise(
        F.concat(F.lit('{"props":'), props, F.when(record == "{}", "").otherwise(","), rest))
    events.select(line.alias("value")).write.text(path)


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Load such files: the fields of ``EVENT`` and ``k``, the field of ``props`` with that name if it is an integer."""
    rows = read_json(spark, path, f"{EVENT}, props string", **TIMES)
    k = F.variant_get(F.try_parse_json("props"), "$.k", "variant")
    whole = json_kind(k, F.get_json_object("props", "$.k")) == "int"
    return rows.select("event_id", "ts", "user_id", "event_type", "value", F.when(whole, F.try_variant_get(k, "$", "long")).alias("k"))


def event_json_load(spark: SparkSession, tables: str) -> DataFrame:
    """All events by way of JSON-lines files. Events whose ``props`` are no JSON object are reported beside the files."""
    events = load(spark, tables, "events").select(
        "event_id", F.col("ts").cast("timestamp_ntz").alias("ts"), "user_id", "event_type", "value", "props")
    path = fresh_dir(spark, "event_lines")
    write_event_lines(events, path)
    events.filter(F.col("props").isNotNull() & parse_object(F.col("props")).isNull()).select("event_id", "props").write.parquet(
        fresh_dir(spark, "event_quarantine"))
    return read_event_lines(spark, path)


EVENT_JSON_SQL = """
SELECT event_id, ts, user_id, event_type, value,
       CASE WHEN json_type(props, '$.k') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) END AS k
FROM (SELECT * REPLACE (CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN props END AS props) FROM events)
"""
