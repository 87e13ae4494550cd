"""Registry framing of Avro messages; the Avro body round trip runs only where spark-avro is installed."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from switchyard.functions import avro


def test_frame_header_round_trip(spark):
    df = spark.createDataFrame([(bytearray(b"body"),), (bytearray(b""),)], "b binary")
    framed = df.select(avro.frame(F.col("b"), 258).alias("m"))
    rows = framed.select(avro.schema_id_of(F.col("m")), avro.body_of(F.col("m"))).collect()
    assert [(r[0], bytes(r[1])) for r in rows] == [(258, b"body"), (258, b"")]
    unframed = spark.createDataFrame([(bytearray(b"\x01abcdef"),)], "m binary")
    assert unframed.select(avro.schema_id_of(F.col("m"))).first()[0] is None


def test_weather_record_round_trip(spark):
    rows = spark.createDataFrame([(-3.5, "windy")], "temperature float, status string")
    try:
        framed = rows.select(avro.encode(F.struct("temperature", "status"), avro.WEATHER_VALUE_SCHEMA, 7).alias("m"))
        back = framed.select(avro.schema_id_of(F.col("m")).alias("id"),
                             avro.decode(F.col("m"), avro.WEATHER_VALUE_SCHEMA).alias("r")).first()
    except AnalysisException as err:
        if "AVRO_NOT_LOADED" in str(err):
            pytest.skip("the spark-avro package is not on this cluster's classpath")
        raise
    assert back["id"] == 7 and (back["r"]["temperature"], back["r"]["status"]) == (-3.5, "windy")
