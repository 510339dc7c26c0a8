"""The retrained NOx model is kept only if it is better, and both scorers can load it."""

import uuid

from pyspark.sql import functions as F

from kiln.plans import retraining


def test_newest_stream_readings_are_held_out(spark):
    rows = [("export", str(i), None) for i in range(4)] + [("stream", str(i), i) for i in range(11)]
    history = spark.createDataFrame(rows, "source string, reading_id string, s long").withColumn("event_time", F.timestamp_seconds("s"))
    older, newest = retraining.split_newest(history)
    assert sorted(r["s"] for r in newest.collect()) == [9, 10] and older.count() == 13
