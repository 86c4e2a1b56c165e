"""Post stream operators: hashtag extraction, counts, rankings and filters.

Every operator takes a DataFrame of post messages with at least
``msg_id`` and ``value`` (the raw JSON text) and returns a DataFrame, so
the same code runs on a batch table and inside a streaming micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions import json as J
from signalyard.functions.ranking import ordinal

POST = "_post"
# The fixed, narrow schema the counting jobs read posts with: only the
# hashtag entries, each as JSON text, so that an odd one doesn't spoil the others.
HASHTAG_SCHEMA = "struct<entities: struct<hashtags: array<string>>>"


def with_parsed(messages: DataFrame) -> DataFrame:
    """Adds the parsed post (a variant) and whether it is a JSON object."""
    if POST in messages.columns:
        return messages
    parsed = J.parse_once(messages, "value", POST)
    return parsed.withColumn(POST, F.when(J.is_object(F.col("value")),
                                          F.col(POST)))


def reject_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is null, empty, not JSON, or JSON that is not an
    object.  An object that merely lacks hashtags is not a reject."""
    return messages.filter(~J.is_object(F.coalesce("value", F.lit(""))))


def _hashtag_text_v(text: Column) -> Column:
    """Text of one hashtag entry (a variant): strings as they are, numbers in
    decimal form; anything else is null."""
    return (F.when(J.is_string(text), F.variant_get(text, "$", "string"))
            .when(J.is_number(text), _plain(F.variant_get(text, "$", "string"))))


def _plain(number: Column) -> Column:
    """A number without an exponent."""
    parts = [F.regexp_extract(number, r"^(-?)(\d)\.(\d*?)0*E(-?\d+)$", i) for i in range(1, 5)]
    digits, power = F.concat(parts[1], parts[2]), parts[3].try_cast("int")
    large = F.concat_ws(".", F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0")),
                        F.nullif(F.substring(digits, power + 2, F.length(digits)), F.lit("")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return (F.when(number.contains("E"), F.concat(parts[0], F.when(power < 0, small).otherwise(large)))
            .otherwise(F.regexp_replace(number, r"\.0$", "")))


def extract_hashtags(messages: DataFrame, keep: Sequence[str] = ("msg_id",)
                     ) -> DataFrame:
    """One row per usable hashtag entry: ``#`` + text with A-Z lower-cased.

    Entries without text, with empty text or with any non-ASCII character
    are dropped; repeats within a post are kept.  ``pos`` is the entry's
    index in ``entities.hashtags``, counting every element from 0.  Posts
    are read with the narrow ``HASHTAG_SCHEMA``; text that is not a JSON
    document (or is truncated) yields no entries.
    """
    parsed = messages.select(*keep, J.object_as(F.col("value"), HASHTAG_SCHEMA).alias("_j"))
    entries = F.col("_j.entities.hashtags")
    exploded = parsed.select(*keep, F.posexplode(entries).alias("pos", "_e"))
    text = _hashtag_text_v(F.try_variant_get(F.try_parse_json("_e"), "$.text", "variant"))
    return (exploded.select(*keep, F.col("pos").cast("int").alias("pos"),
                            text.alias("_t"))
            .filter((F.length("_t") > 0) & F.col("_t").rlike(r"^[\x00-\x7F]+$"))
            .select(*keep, "pos", F.concat(F.lit("#"), F.lower("_t")).alias("hashtag")))


def count_hashtags(tags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per hashtag (and per ``by`` columns).  Spark aggregates
    partially before the shuffle, so a hot tag costs one row per task."""
    return tags.groupBy(*by, "hashtag").agg(F.count(F.lit(1)).alias("count"))


def min_count(counts: DataFrame, n: int) -> DataFrame:
    """Keeps tags whose count reaches ``n``; 0 or 1 keeps everything."""
    return counts if n <= 1 else counts.filter(F.col("count") >= n)


def top_hashtags(counts: DataFrame, n: int = 25, tag: str = "hashtag",
                 weight: str = "count") -> DataFrame:
    """Top ``n`` by count, ties broken by tag ascending, with ``rank`` from 1.

    ``n > 0`` plans as a take-ordered (each task keeps n rows); ``n = 0``
    ranks every row with a distributed sort."""
    order = [F.col(weight).desc(), F.col(tag).asc()]
    if n > 0:
        top = counts.orderBy(*order).limit(n)
        # At most n rows reach this window.
        rank = F.row_number().over(Window.orderBy(*order)).cast("int")
        return top.select(rank.alias("rank"), tag, weight)
    return ordinal(counts, order, "rank").select("rank", tag, weight)


def rank_batches(counts: DataFrame, batch: str = "batch_start") -> DataFrame:
    """Orders each batch's counts: count descending, then tag ascending."""
    w = Window.partitionBy(batch).orderBy(F.col("count").desc(), F.col("hashtag"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def scale_weights(top: DataFrame, weight: str = "weight") -> DataFrame:
    """Display size ``(weight - min) / max * 60 + 15`` over the given rows.

    The divisor is the maximum, as the ranking page computes it; ``top``
    is already limited (20 rows by default), so the frame is small."""
    everything = Window.partitionBy()
    lo = F.min(weight).over(everything)
    hi = F.max(weight).over(everything)
    size = F.try_divide(F.col(weight) - lo, hi).cast("double") * 60 + 15
    return top.withColumn("size", size)


def popularity_document(ranking: DataFrame) -> DataFrame:
    """The ranking as one JSON document ``{"popularity":[{text, weight}...]}``
    in rank order.  An empty ranking gives an empty list."""
    entries = F.array_sort(F.collect_list(F.struct("rank", "text", "weight")))
    ordered = F.transform(entries, lambda e: F.struct(e["text"].alias("text"),
                                                      e["weight"].alias("weight")))
    return ranking.agg(F.to_json(F.struct(ordered.alias("popularity"))).alias("document"))


# ---------------------------------------------------------------- filters

def user_id(parsed: Column) -> Column:
    uid = J.get(parsed, "$.user.id")
    return F.when(J.is_number(uid), F.try_variant_get(uid, "$", "bigint"))


def by_author(messages: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Messages whose ``user.id`` is among ``ids`` (a list, or a one-column
    DataFrame of ids joined as a semi join)."""
    parsed = J.fields_once(with_parsed(messages), {"user_id": user_id(F.col(POST))})
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).cast("bigint").alias("user_id"))
        return parsed.join(keys.distinct(), "user_id", "left_semi")
    return parsed.filter(F.col("user_id").isin([int(i) for i in ids]))


def _token_line(text: Column) -> Column:
    """The text's tokens (maximal runs of Unicode letters and digits),
    lower-cased, between single spaces: `` tok1 tok2 ... ``.  Tokens hold
    no spaces, so a word is a token exactly when `` word `` occurs."""
    tokens = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    return F.concat(F.lit(" "), F.lower(F.array_join(tokens, " ")), F.lit(" "))


def phrase_match(text: Column, phrases: Sequence[str]) -> Column:
    """True when every word of some phrase is a token of ``text``."""
    words = [[w.lower() for w in p.split(" ") if w] for p in phrases]
    words = [ws for ws in words if ws]
    if not words:
        return F.lit(False)
    line = _token_line(text)
    tests = []
    for ws in words:
        test = F.lit(True)
        for w in ws:
            test = test & line.contains(f" {w} ")
        tests.append(test)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def post_text(parsed: Column) -> Column:
    """The post's ``text`` when it is a JSON string."""
    text = J.get(parsed, "$.text")
    return F.when(J.is_string(text), F.variant_get(text, "$", "string"))


def by_phrase(messages: DataFrame, phrases: Sequence[str]) -> DataFrame:
    parsed = J.fields_once(with_parsed(messages), {"_text": post_text(F.col(POST))})
    return parsed.filter(F.col("_text").isNotNull() & phrase_match(F.col("_text"), phrases)) \
        .drop("_text")


def point(parsed: Column) -> tuple[Column, Column]:
    """``coordinates.coordinates`` as (longitude, latitude) when it is an
    array of exactly two numbers."""
    pair = J.get(parsed, "$.coordinates.coordinates", "array<variant>")
    ok = (F.size(pair) == 2) & J.is_number(pair[0]) & J.is_number(pair[1])
    lon = F.when(ok, F.try_variant_get(pair[0], "$", "double"))
    lat = F.when(ok, F.try_variant_get(pair[1], "$", "double"))
    return lon, lat


def in_boxes(lon: Column, lat: Column, boxes: Sequence[Sequence[float]]) -> Column:
    """Inside any (west, south, east, north) box; edges are inside."""
    if not boxes:
        return F.lit(False)
    tests = [lon.between(w, e) & lat.between(s, n) for w, s, e, n in boxes]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


def by_location(messages: DataFrame, boxes: Sequence[Sequence[float]]) -> DataFrame:
    lon, lat = point(F.col(POST))
    parsed = J.fields_once(with_parsed(messages), {"longitude": lon, "latitude": lat})
    return parsed.filter(in_boxes(F.col("longitude"), F.col("latitude"), boxes))


def select_posts(messages: DataFrame, follow: DataFrame | Sequence[int] = (),
                 track: Sequence[str] = (), locations: Sequence[Sequence[float]] = (),
                 languages: Sequence[str] = ("en",)) -> DataFrame:
    """Posts passing the author, phrase or location filter, in a wanted
    language (exact, case-sensitive).  At least one filter must be set."""
    has_follow = isinstance(follow, DataFrame) or len(list(follow)) > 0
    if not (has_follow or track or locations):
        raise ValueError("post selection needs follow, track or locations")
    lang = J.get(F.col(POST), "$.lang")
    lon, lat = point(F.col(POST))
    parsed = J.fields_once(with_parsed(messages), {
        "_lang": F.when(J.is_string(lang), F.variant_get(lang, "$", "string")),
        "_text": post_text(F.col(POST)), "_lon": lon, "_lat": lat,
        "_uid0": user_id(F.col(POST))})
    lang_ok = F.col("_lang").isin(list(languages))
    phrase_ok = F.col("_text").isNotNull() & phrase_match(F.col("_text"), track)
    loc_ok = in_boxes(F.col("_lon"), F.col("_lat"), locations)
    uid = F.col("_uid0")
    if isinstance(follow, DataFrame):
        keys = (follow.select(F.col(follow.columns[0]).cast("bigint").alias("_fid"))
                .distinct())
        parsed = (parsed.withColumn("_uid", uid)
                  .join(keys, F.col("_uid") == F.col("_fid"), "left")
                  .withColumn("_author", F.col("_fid").isNotNull()))
    else:
        ids = [int(i) for i in follow]
        parsed = parsed.withColumn("_author", F.coalesce(uid.isin(ids), F.lit(False))
                                   if ids else F.lit(False))
    keep = (F.col("_author") | F.coalesce(phrase_ok, F.lit(False)) | loc_ok) \
        & F.coalesce(lang_ok, F.lit(False))
    return parsed.filter(keep).drop("_author", "_uid", "_fid", "_lang", "_text", "_lon", "_lat",
                                    "_uid0")
