"""Group each user's events into sessions while they arrive as a stream.

The feed delivers its days in order and the events of a day in any order. A session ends
when nothing follows for a while. Once the feed is in a later day and that while has passed
before it began, a session can no longer grow: it is written out and its events are forgotten.

Under ``root``, ``closed/batch=<id>`` holds the sessions that ended with a micro-batch, and two
``open`` folders in turn hold the events of those that may grow. A batch always starts from
the folder of the one before it and replaces its own. Repeating it after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

GAP_MINUTES = 30  # so long after the last event, the next one starts a new session
EVENT = "event_id long, user_id long, ts timestamp_ntz"
SESSION = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, events long"


def _merged(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Join the spans of each key that follow each other within the gap."""
    order = Window.partitionBy(*keys).orderBy("session_start")
    pause = F.col("session_start") - F.lag("session_end").over(order)
    starts = F.coalesce((pause >= F.make_dt_interval(mins=F.lit(GAP_MINUTES))).cast("int"), F.lit(0))
    return (spans.withColumn("starts", starts).withColumn("number", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "number").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                          F.sum("events").alias("events")).drop("number"))


def find_sessions(events: DataFrame) -> DataFrame:
    """The sessions of distinct events. Each day is summed up by itself first, so a busy user isn't sorted in one task."""
    at = F.col("ts")
    moments = events.groupBy("user_id", at.cast("date").alias("day"), at.alias("session_start")).agg(F.count("*").alias("events"))
    days = _merged(moments.withColumn("session_end", F.col("session_start")), ["user_id", "day"])
    return _merged(days.drop("day"), ["user_id"]).select("user_id", "session_start", "session_end", "events")


def _open_events(spark: SparkSession, root: str, batch: int) -> DataFrame:
    return spark.read.schema(EVENT).parquet(f"{root}/open/{batch % 2}")


def add_events(batch: DataFrame, batch_id: int, root: str) -> None:
    """Take in one micro-batch of events; those without a user or a time are left out, repeats count once."""
    spark = batch.sparkSession
    events = batch.select("event_id", "user_id", F.col("ts").cast("timestamp_ntz").alias("ts")).where("user_id is not null and ts is not null")
    if batch_id:
        events = events.unionByName(_open_events(spark, root, batch_id - 1))
    events = events.distinct().persist()
    try:
        today = F.lit(events.agg(F.max("ts").cast("date")).first()[0]).cast("timestamp_ntz")
        sessions = find_sessions(events).withColumn("over", F.col("session_end") + F.make_dt_interval(mins=F.lit(GAP_MINUTES)) <= today)
        sessions.where("over").drop("over").write.mode("overwrite").parquet(f"{root}/closed/batch={batch_id}")
        growing = sessions.where("not over").groupBy("user_id").agg(F.min("session_start").alias("since"))
        (events.join(growing, "user_id").where("ts >= since").select("event_id", "user_id", "ts", F.lit(batch_id).alias("batch"))
         .write.mode("overwrite").parquet(f"{root}/open/{batch_id % 2}"))
    finally:
        events.unpersist()


def start_session_stream(events: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the sessions under ``root`` current; with the same ``checkpoint``, a stopped query goes on."""
    writer = events.writeStream.foreachBatch(lambda batch, batch_id: add_events(batch, batch_id, root)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def sessions_so_far(spark: SparkSession, root: str) -> DataFrame:
    """All sessions of the events taken in, those that may still grow included."""
    held = spark.read.schema(f"{EVENT}, batch int").parquet(f"{root}/open/*")
    last = held.agg(F.max("batch")).first()[0]  # as long as there are events, the newest are held
    closed = spark.read.schema(SESSION).parquet(f"{root}/closed/*")
    return closed.unionByName(find_sessions(held.where(F.col("batch") == F.lit(last)).drop("batch")))
