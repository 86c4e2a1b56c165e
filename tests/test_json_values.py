"""What counts as one JSON object, and how numbers are written.  The values are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from signalyard.functions import json as J
from signalyard.operators import posts


@pytest.mark.parametrize("value, valid", [
    ('{"a":1}', True), (' {"a":"x\\"}]"} ', True), ('{}', True), ('{"a":1}] junk', False), ('{"a":1} junk', False),
    ('{"a":1},{"b":2}', False), ('{"a":1}],[{"b":1}', False), ('{"a":1}}', False), ('{"a":1},"mark":0} junk', False),
    ('{"a":1', False), ('{"a":1,}', False), ("{'a':1}", False), ('{"a":NaN}', False), ("[1]", False), ("1", False), ("", False),
    (None, False)])
def test_only_whole_objects_are_valid(spark, value, valid):
    row = spark.createDataFrame([(1, value)], "msg_id long, value string")
    assert row.select(J.is_object(F.col("value"))).first()[0] is valid
    assert posts.reject_messages(row).count() == (not valid)


def test_numbers_are_hashtags_in_plain_form(spark):
    values = {"1e30": "1" + "0" * 30, "1e-15": "0." + "0" * 14 + "1", "1.25E+3": "1250", "-2.5e-7": "-0.00000025", "5": "5",
              "100.5": "100.5", "1.2345678e20": "123456780000000000000", "12345678901234567890": "12345678901234567890"}
    text = '{"entities":{"hashtags":[' + ",".join(f'{{"text":{x}}}' for x in values) + "]}}"
    found = posts.extract_hashtags(spark.createDataFrame([(1, text)], "msg_id long, value string")).orderBy("pos").collect()
    assert [r.hashtag for r in found] == [f"#{x}" for x in values.values()]
