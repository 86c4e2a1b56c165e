"""Message topics: unkeyed JSON values.

With a Kafka connector on the classpath a topic is read and written with
``format("kafka")``.  Without brokers, ``topic`` names a folder of Parquet
files that stands in for it; messages keep their text exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

MESSAGE = "msg_id bigint, value string"


def read_topic(spark: SparkSession, brokers: str | None, topic: str, stream: bool = True) -> DataFrame:
    """The messages of a topic as ``value``; a folder also has their ``msg_id``."""
    reader = spark.readStream if stream else spark.read
    if brokers:
        return (reader.format("kafka").option("kafka.bootstrap.servers", brokers).option("subscribe", topic)
                .option("startingOffsets", "earliest").load().selectExpr("cast(value as string) as value"))
    return reader.schema(MESSAGE).parquet(topic)


def write_topic(messages: DataFrame, brokers: str | None, topic: str) -> DataStreamWriter:
    """The writer that publishes a stream of ``msg_id, value``; start it with a checkpoint."""
    if brokers:
        return (messages.select("value").writeStream.format("kafka")
                .option("kafka.bootstrap.servers", brokers).option("topic", topic))
    return messages.writeStream.format("parquet").option("path", topic)
