"""Toxicity score of documents from character n-grams.

A logistic model over the presence of character n-grams, each scaled by its
naive Bayes log-count ratio (how much more often it occurs in toxic texts).
Counts, features and the fit come from a sample of labelled documents of
bounded size; every document is then scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.tables import save, small, small_batches, text_blocks
from signalyard.sources.tables import read_table

SIZES = (3, 4, 5)
BUCKETS = 1 << 20
# Labelled documents of each class that the model is fitted on, at most.
SAMPLE = 5_000
FEATURES = 2_048
# Texts whose features a task holds at a time.
ROWS = 500
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """Feature number of each bucket (-1: none), a weight for each feature, and the intercept."""

    feature: np.ndarray
    weights: np.ndarray
    intercept: float


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of every character n-gram, for one size after the other."""
    lead = (data & 0xC0) != 0x80
    first = np.concatenate([[0], np.cumsum(lead)])[offsets]
    text = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    capital = ((text >= 65) & (text <= 90)) | ((text >= 0xC0) & (text <= 0xDE))
    text = np.where(capital, text + np.uint32(32), np.where(text < 33, np.uint32(32), text))
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for size in SIZES:
        count = len(text) - size + 1
        if count <= 0:
            continue
        total = np.full(count, size, np.uint32)
        for i in range(size):
            total += text[i:i + count] * _FACTORS[i]
        total = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        inside = row[:count] == row[size - 1:]
        yield row[:count][inside], (total >> np.uint32(12))[inside]


def _present(model_feature: np.ndarray, count: int, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each row, which of ``count`` features occur in it."""
    found = np.zeros((len(offsets) - 1, count), bool)
    for row, bucket in _ngrams(data, offsets):
        feature = model_feature[bucket]
        hit = np.flatnonzero(feature >= 0)
        found[row[hit], feature[hit]] = True
    return found


def _bucket_counts(sample: DataFrame) -> DataFrame:
    """``(bucket, toxic, clean)``: labelled documents of each class with an n-gram in the bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for start, data, offsets in text_blocks(batch.column(1)):
                keys = np.unique(np.concatenate(
                    [np.zeros(0, np.int64), *(row * BUCKETS + bucket for row, bucket in _ngrams(data, offsets))]))
                label = toxic[start + keys // BUCKETS]
                for side in (0, 1):
                    totals[side] += np.bincount(keys[label == side] % BUCKETS, minlength=BUCKETS)
        seen = np.flatnonzero(totals.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[1, seen]), pa.array(totals[0, seen])],
                                         ["bucket", "toxic", "clean"])

    return (sample.select("toxic", "text").mapInArrow(count, "bucket long, toxic long, clean long")
            .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def fit(labelled: DataFrame, sample: int = SAMPLE, features: int = FEATURES) -> ToxicityModel:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``toxic`` of 0 or 1).

    At most ``sample`` documents of each class are used, chosen by a hash of
    their id.  Rows with a null label are left out; without both classes the
    model scores every text 0.5.
    """
    known = labelled.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic"), "text")
    ids = None
    for side in (0, 1):
        some = known.where(F.col("toxic") == side).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        ids = some if ids is None else ids.union(some)
    rows = save(known.join(F.broadcast(ids.distinct()), "doc_id", "left_semi").repartition(12), "labelled-sample")
    sizes = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    none = np.full(BUCKETS, -1, np.int16)
    if len(sizes) < 2:
        return ToxicityModel(none, np.zeros(1, np.float32), 0.0)
    toxic, clean = (F.col("toxic") + 1) / (sizes[1] + 2), (F.col("clean") + 1) / (sizes[0] + 2)
    best = (_bucket_counts(rows).withColumn("ratio", F.log(toxic / clean))
            .withColumn("gain", (toxic - clean) * (toxic - clean) / (toxic + clean))
            .orderBy(F.desc("gain"), "bucket").limit(features).select("bucket", "ratio").toPandas())
    feature = none.copy()
    feature[best["bucket"]] = np.arange(len(best))
    ratios = best["ratio"].to_numpy(np.float32)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_blocks(batch.column(1), most=ROWS):
                bits = np.packbits(_present(feature, len(ratios), data, offsets), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(bits)), pa.array([x.tobytes() for x in bits], pa.binary())],
                    ["toxic", "bits"])

    table = rows.select("toxic", "text").mapInArrow(pack, "toxic long, bits binary").toArrow()
    labels = table["toxic"].to_numpy().astype(np.float32)
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(len(labels), -1)
    order = np.lexsort((*bits.T[:4], labels))  # the fit doesn't depend on how rows arrive
    weights, intercept = _logistic(bits[order], ratios, labels[order])
    return ToxicityModel(feature, (weights * ratios).astype(np.float32), intercept)


def _logistic(bits: np.ndarray, ratios: np.ndarray, labels: np.ndarray, steps: int = 150,
              penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights over scaled features by accelerated gradient descent; both classes weigh the same."""
    weigh = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum())).astype(np.float32)
    weights = ahead = np.zeros(len(ratios) + 1, np.float32)
    blocks = [(np.unpackbits(bits[a:a + 1000], axis=1, count=len(ratios)), slice(a, a + 1000))
              for a in range(0, len(bits), 1000)]
    scale = max(float((weigh[at] * ((x * ratios) ** 2).sum(1)).sum()) for x, at in blocks) * len(blocks) / 4 + 1
    for step in range(1, steps + 1):
        slope = penalty * ahead
        slope[-1] = 0
        for x, at in blocks:
            x = x.astype(np.float32)
            score = x @ (ahead[:-1] * ratios) + ahead[-1]
            gap = weigh[at] * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[at])
            slope[:-1] += (gap @ x) * ratios
            slope[-1] += gap.sum()
        new = ahead - slope / scale * 4
        ahead, weights = new + (step - 1) / (step + 2) * (new - weights), new
    return weights[:-1], float(weights[-1])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row: the probability that the text is toxic.

    Null and empty texts get the score of a text without any known n-gram.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in batches:
            for start, data, offsets in text_blocks(batch.column(1), most=ROWS):
                total = _present(model.feature, len(model.weights), data, offsets) @ model.weights + model.intercept
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(total)),
                     pa.array(1 / (1 + np.exp(-np.clip(total.astype(np.float64), -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Documents that are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    labels = labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    return fit(docs.select("doc_id", "text").join(small(labels), "doc_id"))


def toxic_documents(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity of every document, by a model of the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    scores = score(docs, _model(docs, read_table(spark, root, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, root: str, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    small_batches(spark)
    toxic = score(docs, _model(docs, read_table(spark, root, "labels"))).where(F.col("score") >= threshold)
    return docs.join(small(save(toxic.select("doc_id"), "toxic-documents")), "doc_id", "left_anti").select(docs.columns)
