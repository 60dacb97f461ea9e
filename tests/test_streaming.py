"""Streaming jobs on small hand-made feed batches: restarts, replays, moves and late reviews."""

from __future__ import annotations

import datetime as dt

from starboard.schema import FEED_SCHEMA
from starboard.streaming import epochs, feed_streams
from starboard.streaming.feed_streams import VERSION_SCHEMA

T0 = dt.datetime(2017, 3, 1, 12, 0, 0)

# Made-up feed lines for the test.  Batch 1 brings r1 and r2; batch 2 brings a new version
# of r1 delivered twice,
# moves r2 to another product and month, and brings a late review r3; batch 3 holds an
# invalid line and a line without a review id.
BATCHES = {
    1: [
        (1, 1, T0, "r1", "c1", "p1", 5, "h", "b", "2017-02-28", "Y"),
        (1, 2, T0, "r2", "c2", "p1", 1, "h", "b", "2017-02-27", "Y"),
    ],
    2: [
        (2, 1, T0, "r1", "c1", "p1", 2, "h", "b", "2017-02-28", "Y"),
        (2, 1, T0, "r1", "c1", "p1", 2, "h", "b", "2017-02-28", "Y"),
        (2, 2, T0, "r2", "c2", "p2", 4, "h", "b", "2016-12-31", "Y"),
        (2, 3, T0, "r3", "c3", "p1", 4, "h", "b", "2015-06-01", "N"),
    ],
    3: [
        (3, 1, T0, "r4", "c4", "p1", 5, "h", "b", "not a date", "Y"),
        (3, 2, T0, None, "c5", "p1", 5, "h", "b", "2017-03-01", "Y"),
    ],
}


def _land(spark, folder, batch_id):
    spark.createDataFrame(BATCHES[batch_id], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_landing_survives_restart_and_replayed_micro_batch(spark, tmp_path):
    landing, staged, cp = (str(tmp_path / p) for p in ("landing", "staged", "cp"))
    _land(spark, landing, 1)
    feed_streams.land_feed(spark, landing, staged, cp)
    _land(spark, landing, 2)
    _land(spark, landing, 3)
    feed_streams.land_feed(spark, landing, staged, cp)
    rows = feed_streams.staged_feed(spark, staged).collect()
    keys = sorted((r["batch_id"], r["line_no"]) for r in rows)
    assert keys == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (3, 2)]

    # Running a micro-batch again (same epoch id, same input: batches 2 and 3 arrived
    # together in the second run) rewrites its folder: no duplicates, nothing lost.
    replay = spark.createDataFrame(BATCHES[2] + BATCHES[3], FEED_SCHEMA)
    feed_streams._land_batch(spark, staged)(replay, 1)
    feed_streams._land_batch(spark, staged)(replay, 1)
    again = sorted((r["batch_id"], r["line_no"]) for r in feed_streams.staged_feed(spark, staged).collect())
    assert again == keys


def test_upserts_and_running_counts_follow_latest_versions(spark, tmp_path):
    landing, out, cp = (str(tmp_path / p) for p in ("landing", "out", "cp"))
    _land(spark, landing, 1)
    feed_streams.track_reviews(spark, landing, out, cp)
    _land(spark, landing, 2)
    feed_streams.track_reviews(spark, landing, out, cp)
    _land(spark, landing, 3)
    feed_streams.track_reviews(spark, landing, out, cp)

    latest = {r["review_id"]: r for r in feed_streams.latest_reviews(spark, out).collect()}
    assert set(latest) == {"r1", "r2", "r3"}
    assert (latest["r1"]["batch_id"], latest["r1"]["star_rating"]) == (2, 2)
    assert latest["r2"]["product_id"] == "p2"

    counts = {(r["period"], r["product_id"]): r["review_count"]
              for r in feed_streams.monthly_product_counts(spark, out).collect()}
    assert counts == {("2017-02", "p1"): 1, ("2016-12", "p2"): 1, ("2015-06", "p1"): 1}

    customers = {(r["period"], r["customer_id"]): tuple(r)[2:]
                 for r in feed_streams.customer_monthly_stats(spark, out).collect()}
    assert customers == {
        ("2017-02", "c1"): (1, 1, 0),
        ("2016-12", "c2"): (1, 0, 1),
        ("2015-06", "c3"): (1, 0, 1),
    }


def test_merged_table_stays_right_and_small_over_many_epochs(spark, tmp_path):
    root, schema = str(tmp_path / "t"), VERSION_SCHEMA
    assert epochs.read_merged(spark, root, schema).isEmpty()
    newest = {}
    for epoch in range(11):
        # Made-up versions: every epoch renews one review and adds another.
        lines = [("r0", "c", "p", epoch, None, "Y", epoch, 1), (f"r{epoch + 1}", "c", "p", 1, None, "Y", epoch, 2)]
        newest |= {line[0]: epoch for line in lines}
        batch = spark.createDataFrame(lines, schema)
        for _ in range(1 + epoch % 2):
            epochs.merge_epoch(batch, root, epoch, schema, feed_streams._latest_per_review)
    stored = epochs.read_merged(spark, root, schema)
    assert len({f.rsplit("/", 2)[-2] for f in stored.inputFiles()}) == 3
    assert {r.review_id: r.batch_id for r in feed_streams.latest_reviews(spark, root).collect()} == newest


def test_csv_folder_ingests_each_file_once(spark, tmp_path):
    from starboard.schema import REVIEW_COLUMNS
    from starboard.sources.csv_text import parse_review_files
    from starboard.streaming import csv_streams

    header = ",".join(REVIEW_COLUMNS)
    # Made-up exports for the test: one good record each, plus a short record in b.csv.
    a = header + "\nUS,1,RA,PA,1,t,Books,5,0,0,N,Y,h,b,2005-09-01\n"
    b = header + "\r\nUS,2,RB,PB,2,t,Books,4.0,0,0,N,Y,h,\"x, y\",2005-09-02\r\nUS,3,RC\r\n"
    watch, out, cp = tmp_path / "watch", str(tmp_path / "out"), str(tmp_path / "cp")
    watch.mkdir()
    (watch / "a.csv").write_text(a, newline="")
    csv_streams.ingest_csv_folder(spark, str(watch), out, cp)
    (watch / "b.csv").write_text(b, newline="")
    csv_streams.ingest_csv_folder(spark, str(watch), out, cp)
    # The same file name landing again (rewritten in place) adds nothing.
    (watch / "a.csv").write_text(a, newline="")
    csv_streams.ingest_csv_folder(spark, str(watch), out, cp)

    schema = parse_review_files(spark.createDataFrame([], "file_name string, file_text string"))[0].schema
    rows = csv_streams.ingested_reviews(spark, out, schema).collect()
    assert sorted((r["file_name"], r["review_id"], r["star_rating"]) for r in rows) == [
        ("a.csv", "RA", 5), ("b.csv", "RB", 4)
    ]
    assert [r["review_body"] for r in rows if r["review_id"] == "RB"] == ["x, y"]


def test_staged_feed_has_few_files_however_many_batches(spark, tmp_path):
    landing, staged, cp = (str(tmp_path / p) for p in ("landing", "staged", "cp"))
    # Made-up feed lines: one in each of 60 batches.
    lines = [(b, 1, T0, f"r{b}", "c1", "p1", 5, "h", "b", "2017-02-28", "Y") for b in range(60)]
    for _ in range(2):
        spark.createDataFrame(lines, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        feed_streams.land_feed(spark, landing, staged, cp)
    stored = feed_streams.staged_feed(spark, staged)
    assert sorted(r.batch_id for r in stored.collect()) == list(range(60))
    assert len(stored.inputFiles()) < 20


def test_names_of_ingested_files_stay_in_few_folders(spark, tmp_path):
    from starboard.schema import REVIEW_COLUMNS
    from starboard.streaming import csv_streams

    watch, out, cp = tmp_path / "watch", str(tmp_path / "out"), str(tmp_path / "cp")
    watch.mkdir()
    for n in range(4):
        (watch / f"{n}.csv").write_text(",".join(REVIEW_COLUMNS) + "\n")
    csv_streams.ingest_csv_folder(spark, str(watch), out, cp, max_files_per_trigger=1)
    names = epochs.merged_before(spark, f"{out}/ingested_files", 4, csv_streams.INGESTED_SCHEMA)
    assert sorted(r.file_name for r in names.collect()) == [f"{n}.csv" for n in range(4)]
    assert len({f.rsplit("/", 2)[-2] for f in names.inputFiles()}) == 1
