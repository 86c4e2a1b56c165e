"""Inputs that are long, malformed, late or split; expected rows are written by hand.

All texts are made up for the tests."""

import pytest

from signalyard.operators import posts
from signalyard.sources.exposition import parse_exposition


def test_long_label_values(spark):
    long = 'a\\"b}' * 200_000
    line = f'up{{job="{long}",x="1"}} 3'
    row = parse_exposition(spark.createDataFrame([(line,)], "value string")).first()
    assert row.labels == {"job": 'a"b}' * 200_000, "x": "1"} and row.value == 3


def test_posts_are_one_strict_json_object(spark):
    def entities(tags):
        return '{"entities": {"hashtags": ' + tags + "}}"

    values = {1: entities('[{"text":"a"},5,{"text":"b"}]'), 2: entities('[{"text":"c"}]') + " more", 3: "{'entities': {}}",
              4: '{"a": NaN}', 5: '{"id": 1, "id": 2, "entities": {"hashtags": [{"text": "d"}]}}', 6: "[1]", 7: None, 8: "",
              9: entities('[{"text":1e20},{"text":7},{"text":1.5e0}]'), 10: '{"entities": null}', 11: "{} {}", 12: ' \n{"a":1} ',
              13: entities('[{"text":"e"}]')[:-1]}
    messages = spark.createDataFrame([(k, v) for k, v in values.items()], "msg_id long, value string")
    tags = {(r.msg_id, r.pos, r.hashtag) for r in posts.extract_hashtags(messages).collect()}
    assert tags == {(1, 0, "#a"), (1, 2, "#b"), (5, 0, "#d"), (9, 0, "#1" + "0" * 20), (9, 1, "#7"), (9, 2, "#1.5")}
    assert {r.msg_id for r in posts.reject_messages(messages).collect()} == {2, 3, 4, 6, 7, 8, 11, 13}
