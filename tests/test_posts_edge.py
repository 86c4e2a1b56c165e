"""Edge cases of the post operators on rows built here."""

from __future__ import annotations

import json

from signalyard.operators import posts as P


def messages(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id long, value string")


def test_hashtag_extraction_rules(spark):
    # Made up for the test, including truncated and non-object JSON.
    rows = messages(spark, [
        '{"entities":{"hashtags":[{"text":"Spark"},{"text":"spark"}]}}',
        '{"entities":{"hashtags":[{"text":"café"},{"x":1},{"text":""}]}}',
        '{}', '{"entities":null}', 'not json', None, '',
        '{"entities":{"hashtags":[{"text":42},{"text":true},{"text":null},{"text":"A b!"}]}}',
        '[1, 2]',
    ])
    got = sorted((r.msg_id, r.pos, r.hashtag) for r in P.extract_hashtags(rows).collect())
    assert got == [(0, 0, "#spark"), (0, 1, "#spark"), (7, 0, "#42"), (7, 3, "#a b!")]
    rejects = sorted(r.msg_id for r in P.reject_messages(rows).collect())
    assert rejects == [4, 5, 6, 8]


def test_rank_batch_orders_by_count_then_tag(spark):
    counts = spark.createDataFrame([("b", "#ab", 9), ("b", "#zz", 1), ("b", "#mm", 5)],
                                   "batch_start string, hashtag string, count long")
    ranked = sorted((r["rank"], r.hashtag) for r in P.rank_batches(counts).collect())
    assert [t for _, t in ranked] == ["#ab", "#mm", "#zz"]


def test_weight_sizes(spark):
    top = spark.createDataFrame([(1, "#a", 10), (2, "#b", 5), (3, "#c", 1)],
                                "rank int, text string, weight long")
    sizes = [round(r.size) for r in P.scale_weights(top).orderBy("rank").collect()]
    assert sizes == [69, 39, 15]


def test_popularity_document_empty_and_ordered(spark):
    empty = spark.createDataFrame([], "rank int, text string, weight long")
    assert P.popularity_document(empty).collect()[0].document == '{"popularity":[]}'
    ranking = spark.createDataFrame([(2, '#b"q', 3), (1, "#a", 5)], "rank int, text string, weight long")
    doc = P.popularity_document(ranking).collect()[0].document
    assert json.loads(doc) == {"popularity": [{"text": "#a", "weight": 5}, {"text": '#b"q', "weight": 3}]}
    assert " " not in doc


def test_top_all_ranks_every_row(spark):
    counts = spark.createDataFrame([(f"#t{i}", i % 7) for i in range(50)], "hashtag string, count long")
    ranked = P.top_hashtags(counts, 0).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 51))
    expected = sorted([(f"#t{i}", i % 7) for i in range(50)], key=lambda x: (-x[1], x[0]))
    assert [(r.hashtag, r["count"]) for r in ranked] == expected


def test_filters(spark):
    # Made-up posts and user ids.
    rows = messages(spark, [
        '{"user":{"id":1007},"text":"Orbit Week is here","lang":"en"}',
        '{"user":{"id":2},"text":"zu-men, ok","lang":"EN","coordinates":{"coordinates":[-74,40]}}',
        '{"user":{"id":3},"text":"nothing","lang":"en","coordinates":{"coordinates":[-73,41]}}',
        '{"user":{"id":"1007"},"text":"men zu","lang":"en"}',
        '{"text":"orbitweek","lang":"en","coordinates":{"coordinates":["-74",40]}}',
    ])
    assert sorted(r.msg_id for r in P.by_author(rows, [1007]).collect()) == [0]
    assert sorted(r.msg_id for r in P.by_phrase(rows, ["orbitweek", "zu men"]).collect()) == [1, 3, 4]
    boxes = [(-74, 40, -73, 41)]
    assert sorted(r.msg_id for r in P.by_location(rows, boxes).collect()) == [1, 2]
    kept = P.select_posts(rows, follow=[1007], track=["zu men"], locations=boxes)
    assert sorted(r.msg_id for r in kept.collect()) == [0, 2, 3]


def test_select_posts_needs_a_filter(spark):
    import pytest
    with pytest.raises(ValueError):
        P.select_posts(messages(spark, ["{}"]))
