"""The response cache against a replay of one request after the other, on made-up requests."""

from __future__ import annotations

import datetime as dt
import random

from starboard.operators.cache import replay_cache
from starboard.plans import requests

UTC = dt.timezone.utc


def sequential(rows, ttl=300):
    """(request_id, hit, stored_at) of every request."""
    stored, out = {}, {}
    for request_id, at, key, storable in sorted(rows, key=lambda r: (r[1], r[0])):
        hit = storable and key in stored and at - stored[key] < dt.timedelta(seconds=ttl)
        if not hit:
            stored[key] = at
        out[request_id] = (hit, stored[key] if storable else at)
    return out


def test_replay_equals_a_sequential_one(spark):
    draw, start, rows = random.Random(8), dt.datetime(2017, 7, 1, tzinfo=UTC), []
    for k in range(3000):  # one key has most requests, some keys long pauses, some times are shared
        key = draw.choice(["hot"] * 12 + ["a", "b", "c", "never stored"])
        seconds = draw.randrange(0, 80_000, 5) if key != "a" else draw.randrange(0, 10) * 300
        rows.append((k, start + dt.timedelta(seconds=seconds, microseconds=k % 2), key, key != "never stored"))
    log = spark.createDataFrame(rows, "request_id long, requested_at timestamp, cache_key string, storable boolean")
    got = {r.request_id: (r.hit, r.stored_at.astimezone(UTC)) for r in replay_cache(log).collect()}
    assert got == sequential(rows)
    assert sum(hit for hit, _ in got.values()) > 1000
    assert replay_cache(log.limit(0)).count() == 0


def test_misses_of_the_staged_log_lie_a_lifetime_apart(spark, sf_mid):
    rows = requests.replay_response_cache(spark, sf_mid).collect()
    answered = requests.answer_api_requests(spark, sf_mid).where("cache_key IS NOT NULL").collect()
    assert len(rows) == len({r.request_id for r in rows}) == len(answered)
    empty = {r.request_id for r in answered if r.route.startswith("top_") and r.item_count == 0}
    want = sequential([(r.request_id, r.requested_at, r.cache_key, r.request_id not in empty) for r in rows])
    assert {r.request_id: (r.hit, r.stored_at) for r in rows} == want
