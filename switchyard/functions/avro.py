"""Registry-framed Avro for the transit topics.

A framed message is one magic byte 0, the schema id as a 4-byte big-endian
integer, then the Avro binary body. Framing and unframing are plain binary
expressions; the body is encoded and decoded with Spark's ``to_avro`` and
``from_avro``, which need the ``spark-avro`` package on the cluster.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro, to_avro

MAGIC = b"\x00"


def _record(name: str, fields: list[tuple[str, object]]) -> str:
    return json.dumps({"type": "record", "name": name, "namespace": "transit",
                       "fields": [{"name": n, "type": t} for n, t in fields]})


# Record schemas of the transit topics: the message key and the three event values.
EVENT_KEY_SCHEMA = _record("event_key", [("timestamp", "long")])
ARRIVAL_VALUE_SCHEMA = _record("arrival_value", [
    ("station_id", "long"), ("train_id", "string"), ("direction", "string"), ("line", "string"),
    ("train_status", "string"), ("prev_station_id", ["null", "long"]), ("prev_direction", ["null", "string"]),
])
TURNSTILE_VALUE_SCHEMA = _record("turnstile_value", [
    ("station_id", "long"), ("station_name", "string"), ("line", ["null", "string"]),
])
WEATHER_VALUE_SCHEMA = _record("weather_value", [("temperature", "float"), ("status", "string")])


def frame(body: Column, schema_id: int) -> Column:
    """Prefix an Avro body with the registry header for ``schema_id``."""
    header = MAGIC + int(schema_id).to_bytes(4, "big")
    return F.concat(F.lit(header), body)


def schema_id_of(message: Column) -> Column:
    """The schema id of a framed message, or null when the magic byte is missing."""
    head = F.substring(message, 1, 1)
    number = F.conv(F.hex(F.substring(message, 2, 4)), 16, 10).cast("long")
    return F.when(head == F.lit(MAGIC), number)


def body_of(message: Column) -> Column:
    """The Avro body of a framed message: everything after the 5-byte header."""
    return F.substring(message, 6, 2_147_483_647)


def decode(message: Column, schema: str) -> Column:
    """Decode a framed message into a struct of ``schema`` (needs ``spark-avro``)."""
    return from_avro(body_of(message), schema, {"mode": "PERMISSIVE"})


def encode(record: Column, schema: str, schema_id: int) -> Column:
    """Encode a struct as a framed message of ``schema`` (needs ``spark-avro``)."""
    return frame(to_avro(record, schema), schema_id)
