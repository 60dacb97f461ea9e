"""Replay of the request log through a response cache with a fixed lifetime.

A key's misses form a chain: each one is the first request at least a lifetime after
the miss before it.  Every request time points to the one that would follow it as a
miss.  Following these pointers one, two, four, eight steps at a time finds all misses
in a number of rounds that grows with the logarithm of the longest chain.  Time is cut
into spans of one lifetime.  Each span holds at most one miss of a key, so the requests
of a very popular key are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.operators.iterative import cut_lineage


def _followers(times: DataFrame, ttl: int) -> DataFrame:
    """(cache_key, at, next): each time of a key with the key's first time at least ``ttl`` later."""
    placed = times.select("cache_key", "at", F.floor(F.col("at") / ttl).alias("span"))
    in_order = Window.partitionBy("cache_key").orderBy("span")
    spans = (
        placed.groupBy("cache_key", "span").agg(F.min("at").alias("first"))
        .select(
            "cache_key", "span",
            # The first time after the next span, whether that one has requests or not.
            F.when(F.lead("span").over(in_order) == F.col("span") + 1, F.lead("first", 2).over(in_order))
            .otherwise(F.lead("first").over(in_order)).alias("beyond"),
        )
    )
    # Each time asks in the next span for the first time from a full lifetime on.
    asked = placed.select("cache_key", F.col("span") + 1, (F.col("at") + ttl).alias("time"), F.col("at").alias("asked"))
    known = placed.select("cache_key", "span", F.col("at").alias("time"), F.lit(None).cast("long").alias("asked"))
    onwards = (
        Window.partitionBy("cache_key", "span").orderBy("time", F.col("asked").isNull())
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    within = F.min(F.when(F.col("asked").isNull(), F.col("time"))).over(onwards)
    answered = (
        asked.toDF("cache_key", "span", "time", "asked").unionByName(known)
        .withColumn("within", within).where("asked IS NOT NULL")
        .select("cache_key", (F.col("span") - 1).alias("span"), F.col("asked").alias("at"), "within")
    )
    return answered.join(spans, ["cache_key", "span"]).select(
        "cache_key", "at", F.coalesce("within", "beyond").alias("next")
    ).where("next IS NOT NULL")


def _misses(times: DataFrame, ttl: int) -> DataFrame:
    """(cache_key, at): the times at which a response of each key is stored."""
    found = times.groupBy("cache_key").agg(F.min("at").alias("at"))
    jumps = cut_lineage(_followers(times, ttl))
    while not jumps.isEmpty():
        reached = found.join(jumps, ["cache_key", "at"]).select("cache_key", F.col("next").alias("at"))
        found = cut_lineage(found.unionByName(reached).distinct())
        further = jumps.select("cache_key", F.col("at").alias("next"), F.col("next").alias("last"))
        jumps = cut_lineage(jumps.join(further, ["cache_key", "next"]).select("cache_key", "at", F.col("last").alias("next")))
    return found


def replay_cache(requests: DataFrame, ttl_seconds: int = 300) -> DataFrame:
    """Which requests a cache answers that keeps each response for ``ttl_seconds``.

    Args:
        requests: ``request_id``, ``requested_at``, ``cache_key`` and ``storable``; a
            response that is not storable is computed for each request.  Requests of a
            key are taken by time, then id; the cache starts empty.

    Returns:
        ``request_id``, ``requested_at``, ``cache_key``, ``hit`` and ``stored_at``, the
        time when the answering response was stored; a miss stores it itself.
    """
    ttl = ttl_seconds * 1_000_000
    requests = cut_lineage(requests.withColumn("at", F.unix_micros("requested_at")))
    storable = requests.where("storable")
    times = cut_lineage(storable.groupBy("cache_key", "at").agg(F.min("request_id").alias("first_id")))
    misses = (
        _misses(times.drop("first_id"), ttl).join(times, ["cache_key", "at"])
        .select("cache_key", F.floor(F.col("at") / ttl).alias("span"), F.col("at").alias("stored"), "first_id")
    )
    before = misses.select("cache_key", F.col("span") + 1, F.col("stored").alias("earlier")).toDF("cache_key", "span", "earlier")
    stored = F.when(F.col("stored") <= F.col("at"), F.col("stored")).otherwise(F.col("earlier"))
    own = F.coalesce((F.col("stored") == F.col("at")) & (F.col("first_id") == F.col("request_id")), F.lit(False))
    answered = (
        storable.withColumn("span", F.floor(F.col("at") / ttl))
        .join(misses, ["cache_key", "span"], "left").join(before, ["cache_key", "span"], "left")
        .select("request_id", "requested_at", "cache_key", (~own).alias("hit"), F.timestamp_micros(stored).alias("stored_at"))
    )
    computed = requests.where(~F.col("storable")).select(
        "request_id", "requested_at", "cache_key", F.lit(False).alias("hit"), F.col("requested_at").alias("stored_at")
    )
    return answered.unionByName(computed)
