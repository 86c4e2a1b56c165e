"""Jobs that follow a stream: what they give out while records still arrive.  All records are made up."""

import datetime as dt


def at(text):
    return dt.datetime.fromisoformat(f"2026-04-{text}").replace(tzinfo=dt.timezone.utc)


RECORDS = [
    (1, "docker.shop.web", at("06T10:00:00"), at("06T10:00:01")),
    (2, "docker.shop.web", at("06T23:59:59"), at("07T00:01:00")),  # exactly at the close: in time
    (3, "dockerd.shop", at("06T23:00:00"), at("07T00:01:30")),
    (4, "docker", at("06T23:59:58"), at("07T00:01:01")),  # late
    (5, "host.a.log", at("06T12:00:00"), at("07T00:10:00")),
    (6, "host.a.log", at("06T12:00:00"), at("07T00:10:01")),  # late
    (7, "docker.shop.web", at("07T00:00:00"), at("07T00:20:00")),
]
SCHEMA = "record_id long, tag string, time timestamp, received_at timestamp"


def loop_by_hand(samples, start, rounds):
    """One workload that grows above 1 a second and shrinks below 0.1, between 1 and 5 replicas."""
    count, out = start, []
    for n in range(rounds):
        rates = []
        for pod in {s[1]["pod"] for s in samples}:
            inside = sorted({(s[2], s[3]) for s in samples if s[1]["pod"] == pod and n * 30 - 300 < s[2] <= n * 30})
            if len(inside) > 1:
                grown = sum(b - a if b >= a else b for (_, a), (_, b) in zip(inside, inside[1:]))
                rates.append(grown / (inside[-1][0] - inside[0][0]))
        rate = sum(rates) / len(rates) if rates else None
        new = count + 1 if rate is not None and rate > 1 and count < 5 else (
            count - 1 if rate is not None and rate < 0.1 and count > 1 else count)
        if new != count:
            out.append((n, "shop", "Deployment", "web", count, new))
        count = new
    return out


def test_live_capture_publishes_archives_and_ranks_side_by_side(spark, tmp_path):
    import glob
    import json
    import threading
    import time

    from signalyard.plans import posts

    def arrive(ids):
        rows = [(i, at("06T10:00:00"), json.dumps({
            "lang": "en", "coordinates": {"coordinates": [-73.5, 40.5]}, "entities": {"hashtags": [{"text": f"T{i % 2}"}]}}))
            for i in ids]
        spark.createDataFrame(rows, "msg_id long, received_at timestamp, value string").coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/in/post_messages.parquet")

    dirs = {k: f"{tmp_path}/{k}" for k in ("checkpoint", "state", "archive", "topic", "document")}

    def run_until(archived, total):
        """Runs live in another thread until all is archived and ranked, then stops the streams."""
        failed = []

        def job():
            try:
                posts.captured_hashtag_ranking(spark, f"{tmp_path}/in", dirs, every="1 second")
            except Exception as error:
                failed.append(error)

        thread = threading.Thread(target=job)
        thread.start()
        for _ in range(120):
            lines = [x for path in glob.glob(f"{dirs['archive']}/part*") for x in open(path)]
            shown = "".join(open(path).read() for path in glob.glob(f"{dirs['document']}/part*"))
            if len(lines) >= archived and f"{total}" in shown or failed:
                break
            time.sleep(1)
        for query in spark.streams.active:
            query.stop()
        thread.join(60)
        assert not failed and not thread.is_alive()
        return lines, shown

    arrive(range(7))
    lines, _ = run_until(7, 4)
    assert len(lines) == 7
    arrive(range(7, 30))
    lines, shown = run_until(30, 15)
    assert len(lines) == 30 and spark.read.parquet(dirs["topic"]).select("msg_id").distinct().count() == 30
    assert "#t0" in shown and "#t1" in shown


def test_positions_are_appended_and_merged_once_enough_have_gathered(spark, tmp_path):
    """The reports are made up."""
    from signalyard.streaming.fleet import append_changes, merge_changes, positions
    vehicles, tiles = str(tmp_path / "vehicles"), str(tmp_path / "tiles")

    def add(batch_id, *rows):
        reports = spark.createDataFrame([(v, s, 10.0, 50.0, h, "r", "x", 0, at) for v, s, h, at in rows],
                                        "id string, s long, longitude double, latitude double, heading int, route_id string,"
                                        " run_id string, seconds_since_report int, at long")
        append_changes(reports.selectExpr("*", "timestamp_seconds(s) as time", "timestamp_seconds(at) as received_at"), batch_id, vehicles)

    def stored():
        return {(r.id, r.time.day, r.heading) for r in positions(spark, vehicles).collect()}

    day = 86_400
    add(0, ("a", 0, 1, 10), ("b", day, 2, 10), ("a", 0, 3, 11))
    assert stored() == {("a", 1, 3), ("b", 2, 2)}
    assert not merge_changes(spark, vehicles, tiles, least_rows=3)
    assert not (tmp_path / "vehicles").exists()
    add(1, ("a", 0, 4, 9), ("b", day, 5, 12))
    add(1, ("a", 0, 4, 9), ("b", day, 5, 12))  # repeated after a failure
    assert stored() == {("a", 1, 3), ("b", 2, 5)}
    assert merge_changes(spark, vehicles, tiles, least_rows=3)
    assert not merge_changes(spark, vehicles, tiles)
    assert stored() == {("a", 1, 3), ("b", 2, 5)}
    untouched = {x.name for x in (tmp_path / "vehicles" / "day=1970-01-01").iterdir()}
    add(2, ("b", day, 6, 13))
    assert stored() == {("a", 1, 3), ("b", 2, 6)}
    assert merge_changes(spark, vehicles, tiles)
    assert untouched == {x.name for x in (tmp_path / "vehicles" / "day=1970-01-01").iterdir()}
    assert spark.read.parquet(tiles).count() == 2
    add(0, ("c", 0, 7, 14))  # a new stream over the same tables counts its micro-batches from 0 again
    assert merge_changes(spark, vehicles, tiles)
    assert stored() == {("a", 1, 3), ("b", 2, 6), ("c", 1, 7)}
