"""Post and hashtag queries over the ``post_messages`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.time import floor_time
from signalyard.operators import posts as P
from signalyard.sources.tables import read_table

# Capture-job settings: the two location boxes (west, south, east, north)
# and the wanted languages of the deployed post publisher.
LOCATION_BOXES = [(-122.75, 36.8, -121.75, 37.8), (-74.0, 40.0, -73.0, 41.0)]
LANGUAGES = ["en"]
# Phrases tracked by the phrase filter in the example queries.
TRACK_PHRASES = ["orbitweek", "zu men"]
BATCH_SECONDS = 5


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_messages",
                      ["msg_id", "received_at", "value"])


def hashtag_extract(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_hashtags(messages(spark, root))


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.count_hashtags(hashtag_extract(spark, root))


def hashtag_top25(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    return P.top_hashtags(hashtag_counts(spark, root), n)


def ranking(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """Top ``n`` as ``(rank, text, weight)``, the ranking page's shape."""
    return (hashtag_top25(spark, root, n)
            .select("rank", F.col("hashtag").alias("text"),
                    F.col("count").alias("weight")))


def hashtag_weights(spark: SparkSession, root: str) -> DataFrame:
    return P.scale_weights(ranking(spark, root, 20))


def popularity_document(spark: SparkSession, root: str) -> DataFrame:
    return P.popularity_document(ranking(spark, root, 25))


def batch_counts(spark: SparkSession, root: str,
                 seconds: int = BATCH_SECONDS) -> DataFrame:
    """Counts per 5-second batch of arrival time, ranked within the batch."""
    tags = P.extract_hashtags(messages(spark, root),
                              keep=("msg_id", "received_at"))
    tags = tags.withColumn("batch_start", floor_time(F.col("received_at"), seconds))
    return P.rank_batches(P.count_hashtags(tags, by=("batch_start",)))


def hashtag_min_count(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    counts = batch_counts(spark, root).drop("rank")
    return P.min_count(counts, n).select("batch_start", "hashtag", "count")


def post_rejects(spark: SparkSession, root: str) -> DataFrame:
    return P.reject_messages(messages(spark, root)).select("msg_id", "received_at", "value")


def author_ids(spark: SparkSession, root: str) -> DataFrame:
    """The followed accounts of the example queries: every user id seen
    in the stream whose value ends in 007 (id mod 1000 = 7)."""
    parsed = P.with_parsed(messages(spark, root))
    uid = P.user_id(F.col(P.POST))
    return (parsed.select(uid.alias("user_id"))
            .filter(F.pmod(F.col("user_id"), F.lit(1000)) == 7).distinct())


def posts_by_author(spark: SparkSession, root: str) -> DataFrame:
    return (P.by_author(messages(spark, root), author_ids(spark, root))
            .select("msg_id", "user_id"))


def posts_by_phrase(spark: SparkSession, root: str) -> DataFrame:
    return P.by_phrase(messages(spark, root), TRACK_PHRASES).select("msg_id")


def posts_by_location(spark: SparkSession, root: str) -> DataFrame:
    return (P.by_location(messages(spark, root), LOCATION_BOXES)
            .select("msg_id", "longitude", "latitude"))


def post_selection(spark: SparkSession, root: str) -> DataFrame:
    return P.select_posts(messages(spark, root), follow=author_ids(spark, root),
                          track=TRACK_PHRASES, locations=LOCATION_BOXES,
                          languages=LANGUAGES).select("msg_id")


def hashtag_top_approx(spark: SparkSession, root: str, n: int = 25,
                       tracked: int = 10_000) -> DataFrame:
    """Top ``n`` from one sketch of ``tracked`` tags, whatever their number:
    an estimate is off by at most about ``4 / tracked`` of all hashtags."""
    top = hashtag_extract(spark, root).agg(F.expr(f"approx_top_k(hashtag, {n}, {tracked})").alias("top"))
    return P.top_hashtags(top.select(F.inline("top").alias("hashtag", "count")), n)


# DuckDB statement of the exact hashtag count, over a view post_messages.
HASHTAG_COUNTS_SQL = r"""
WITH p AS (
  SELECT msg_id, try_cast(value AS JSON) AS j FROM post_messages
  WHERE json_valid(value) AND regexp_matches(value, '^[ \t\r\n]*\{')
), e AS (
  SELECT msg_id, unnest(json_extract(j, '$.entities.hashtags[*]')) AS h FROM p
  WHERE json_type(j, '$.entities.hashtags') = 'ARRAY'
), t AS (
  SELECT CASE WHEN json_type(h, '$.text') IN ('VARCHAR','UBIGINT','BIGINT','INTEGER','DOUBLE')
              THEN h ->> 'text' END AS txt FROM e
)
SELECT '#' || lower(txt) AS hashtag, count(*) AS count FROM t
WHERE length(txt) > 0 AND NOT regexp_matches(txt, '[^\x00-\x7F]')
GROUP BY 1
"""

# The same rows with arrival time, per 5-second batch, ranked in each batch.
_TAGS_AT_SQL = r"""
WITH p AS (
  SELECT msg_id, received_at, try_cast(value AS JSON) AS j FROM post_messages
  WHERE json_valid(value) AND regexp_matches(value, '^[ \t\r\n]*\{')
), e AS (
  SELECT received_at, unnest(json_extract(j, '$.entities.hashtags[*]')) AS h FROM p
  WHERE json_type(j, '$.entities.hashtags') = 'ARRAY'
), t AS (
  SELECT received_at, CASE WHEN json_type(h, '$.text') IN ('VARCHAR','UBIGINT','BIGINT','INTEGER','DOUBLE')
              THEN h ->> 'text' END AS txt FROM e
)
SELECT received_at, '#' || lower(txt) AS hashtag FROM t
WHERE length(txt) > 0 AND NOT regexp_matches(txt, '[^\x00-\x7F]')
"""

HASHTAG_BATCH_FILES_SQL = f"""
WITH b AS (SELECT to_timestamp((epoch_us(received_at) // 5000000) * 5) AS batch_start, hashtag,
                  count(*) AS count FROM ({_TAGS_AT_SQL}) GROUP BY ALL)
SELECT batch_start, hashtag, count,
       row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, hashtag)::INTEGER AS rank
FROM b
"""

HASHTAG_MIN_COUNT_SQL = f"""
SELECT batch_start, hashtag, count FROM ({HASHTAG_BATCH_FILES_SQL}) WHERE count >= 2
"""

HASHTAG_TOP25_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, hashtag) AS INTEGER) AS rank, hashtag, count
FROM ({HASHTAG_COUNTS_SQL}) ORDER BY count DESC, hashtag LIMIT 25
"""


# ----------------------------------------------------------- streaming jobs

COUNT_PREFIX = "hashtags"


def _job_dirs(spark: SparkSession, name: str) -> dict[str, str]:
    from signalyard.session import scratch_path
    base = scratch_path(spark, name)
    return {k: f"{base}/{k}" for k in ("out", "checkpoint", "rejects", "state", "archive",
                                       "topic", "document")}


def hashtag_batch_files(spark: SparkSession, root: str, dirs: dict | None = None) -> DataFrame:
    """Whole counting job: streams the post messages, writes one committed
    directory of ``<tag> <count>`` lines per 5-second batch (rejects to
    their own folder), and returns the batches read back from disk."""
    from signalyard.streaming.hashtags import batch_files_result, run_batch_files
    from signalyard.streaming.sources import read_table_stream
    d = dirs or _job_dirs(spark, "hashtag-batches")
    run_batch_files(read_table_stream(spark, root, "post_messages"), d["out"], COUNT_PREFIX,
                    d["checkpoint"], d["rejects"], BATCH_SECONDS)
    return batch_files_result(spark, d["out"], COUNT_PREFIX)


def hashtag_totals_table(spark: SparkSession, root: str, dirs: dict | None = None) -> DataFrame:
    """Whole counting job in table mode: the keyed totals table after the
    stream has been processed."""
    from signalyard.streaming.hashtags import run_totals_table
    from signalyard.streaming.sources import read_table_stream
    d = dirs or _job_dirs(spark, "hashtag-totals")
    table = run_totals_table(read_table_stream(spark, root, "post_messages"), d["state"],
                             d["checkpoint"])
    return table.read()


def hashtag_popularity(spark: SparkSession, root: str, dirs: dict | None = None) -> DataFrame:
    """Whole ranking job: writes the count batches, folds the committed ones
    into totals exactly once, and publishes the top 25 (also as the
    ranking page's JSON document)."""
    from signalyard.streaming.hashtags import (fold_committed_batches, publish_ranking,
                                               run_batch_files)
    from signalyard.streaming.sources import read_table_stream
    d = dirs or _job_dirs(spark, "hashtag-ranking")
    run_batch_files(read_table_stream(spark, root, "post_messages"), d["out"], COUNT_PREFIX,
                    d["checkpoint"], d["rejects"], BATCH_SECONDS)
    table = fold_committed_batches(spark, d["out"], COUNT_PREFIX, d["state"])
    return publish_ranking(table.read(), d["document"])


def _capture(spark: SparkSession, root: str, d: dict, every: str | None = None) -> list[StreamingQuery]:
    from signalyard.streaming.hashtags import start_capture
    from signalyard.streaming.sources import read_table_stream
    return start_capture(read_table_stream(spark, root, "post_messages"), d["topic"], d["archive"],
                         d["checkpoint"], locations=LOCATION_BOXES, languages=LANGUAGES, every=every)


def post_archive(spark: SparkSession, root: str, dirs: dict | None = None, every: str | None = None) -> DataFrame:
    """Whole capture job with the deployed settings (no accounts or phrases,
    two location boxes, English): publishes and archives the kept posts and
    returns the topic's messages as ``msg_id, value``.  With ``every`` it
    runs live until stopped."""
    from signalyard.sources.topics import read_topic
    from signalyard.streaming.sources import finish
    d = dirs or _job_dirs(spark, "post-capture")
    finish(*_capture(spark, root, d, every))
    return read_topic(spark, None, d["topic"], stream=False)


def captured_hashtag_ranking(spark: SparkSession, root: str, dirs: dict | None = None,
                             every: str | None = None) -> DataFrame:
    """The post jobs in a row: captured posts go to a topic, hashtags are
    counted from that topic, and the top 25 are published.  With ``every``
    all of them run side by side until stopped, and the ranking is published
    after each micro-batch."""
    from signalyard.sources.topics import read_topic
    from signalyard.streaming.hashtags import publish_ranking, run_totals_table
    d = dirs or _job_dirs(spark, "captured-ranking")
    running = _capture(spark, root, d, every)
    table = run_totals_table(read_topic(spark, None, d["topic"]), d["state"], f"{d['checkpoint']}/totals", every=every,
                             beside=running, publish=(lambda totals: publish_ranking(totals, d["document"])) if every else None)
    return publish_ranking(table.read(), d["document"])


HASHTAG_TOTALS_TABLE_SQL = HASHTAG_COUNTS_SQL
HASHTAG_POPULARITY_SQL = f"""
SELECT rank, hashtag AS text, count AS weight FROM ({HASHTAG_TOP25_SQL})
"""
POST_ARCHIVE_SQL = r"""
WITH p AS (SELECT msg_id, value, try_cast(value AS JSON) AS j FROM post_messages
           WHERE json_valid(value) AND regexp_matches(value, '^[ \t\r\n]*\{')),
c AS (SELECT msg_id, value, j,
        CASE WHEN json_array_length(j, '$.coordinates.coordinates') = 2
              AND json_type(j, '$.coordinates.coordinates[0]') IN ('UBIGINT','BIGINT','DOUBLE','INTEGER')
              AND json_type(j, '$.coordinates.coordinates[1]') IN ('UBIGINT','BIGINT','DOUBLE','INTEGER')
             THEN CAST(j ->> '$.coordinates.coordinates[0]' AS DOUBLE) END AS lon,
        CASE WHEN json_array_length(j, '$.coordinates.coordinates') = 2
              AND json_type(j, '$.coordinates.coordinates[0]') IN ('UBIGINT','BIGINT','DOUBLE','INTEGER')
              AND json_type(j, '$.coordinates.coordinates[1]') IN ('UBIGINT','BIGINT','DOUBLE','INTEGER')
             THEN CAST(j ->> '$.coordinates.coordinates[1]' AS DOUBLE) END AS lat
      FROM p)
SELECT msg_id, value FROM c
WHERE json_type(j, '$.lang') = 'VARCHAR' AND (j ->> '$.lang') = 'en'
  AND ((lon BETWEEN -122.75 AND -121.75 AND lat BETWEEN 36.8 AND 37.8)
    OR (lon BETWEEN -74 AND -73 AND lat BETWEEN 40 AND 41))
"""

# Parsed posts with the fields the filters read (DuckDB), over post_messages.
_PARSED_SQL = r"""
SELECT msg_id, value, j,
  CASE WHEN json_type(j, '$.user.id') IN ('UBIGINT','BIGINT','INTEGER') THEN CAST(j ->> '$.user.id' AS BIGINT) END AS user_id,
  CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j ->> '$.text' END AS text,
  CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN j ->> '$.lang' END AS lang,
  CASE WHEN json_array_length(j, '$.coordinates.coordinates') = 2
        AND json_type(j, '$.coordinates.coordinates[0]') IN ('UBIGINT','BIGINT','DOUBLE','INTEGER')
        AND json_type(j, '$.coordinates.coordinates[1]') IN ('UBIGINT','BIGINT','DOUBLE','INTEGER')
       THEN CAST(j ->> '$.coordinates.coordinates[0]' AS DOUBLE) END AS longitude,
  CASE WHEN json_array_length(j, '$.coordinates.coordinates') = 2
        AND json_type(j, '$.coordinates.coordinates[0]') IN ('UBIGINT','BIGINT','DOUBLE','INTEGER')
        AND json_type(j, '$.coordinates.coordinates[1]') IN ('UBIGINT','BIGINT','DOUBLE','INTEGER')
       THEN CAST(j ->> '$.coordinates.coordinates[1]' AS DOUBLE) END AS latitude
FROM (SELECT msg_id, value, try_cast(value AS JSON) AS j FROM post_messages
      WHERE json_valid(value) AND regexp_matches(value, '^[ \t\r\n]*\{'))
"""

_PHRASE_SQL = r"""(list_has_all(list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda t: lower(t)), ['orbitweek'])
  OR list_has_all(list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda t: lower(t)), ['zu', 'men']))"""
_BOX_SQL = """((longitude BETWEEN -122.75 AND -121.75 AND latitude BETWEEN 36.8 AND 37.8)
  OR (longitude BETWEEN -74 AND -73 AND latitude BETWEEN 40 AND 41))"""

POSTS_BY_AUTHOR_SQL = f"""
SELECT msg_id, user_id FROM ({_PARSED_SQL}) WHERE user_id % 1000 = 7
"""
POSTS_BY_PHRASE_SQL = f"""
SELECT msg_id FROM ({_PARSED_SQL}) WHERE text IS NOT NULL AND {_PHRASE_SQL}
"""
POSTS_BY_LOCATION_SQL = f"""
SELECT msg_id, longitude, latitude FROM ({_PARSED_SQL}) WHERE {_BOX_SQL}
"""
POST_SELECTION_SQL = f"""
SELECT msg_id FROM ({_PARSED_SQL})
WHERE lang = 'en' AND (coalesce(user_id % 1000 = 7, false)
   OR coalesce(text IS NOT NULL AND {_PHRASE_SQL}, false) OR coalesce({_BOX_SQL}, false))
"""
POST_REJECTS_SQL = r"""
SELECT msg_id, received_at, value FROM post_messages
WHERE value IS NULL OR NOT json_valid(value) OR NOT regexp_matches(value, '^[ \t\r\n]*\{')
"""
HASHTAG_WEIGHTS_SQL = f"""
WITH t AS (SELECT * FROM ({HASHTAG_TOP25_SQL}) WHERE rank <= 20)
SELECT rank, hashtag AS text, count AS weight,
  (count - min(count) OVER ()) / max(count) OVER () * 60 + 15 AS size FROM t
"""

CAPTURED_HASHTAG_RANKING_SQL = HASHTAG_POPULARITY_SQL.replace("FROM post_messages", f"FROM ({POST_ARCHIVE_SQL})")
