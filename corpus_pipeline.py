"""A training corpus from raw documents: filtered, de-duplicated, cleaned and encoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.llm.benchmark_leaks import without_leaks
from signalyard.llm.jaccard_join import keep_first_copies
from signalyard.llm.secret_scan import mask_secrets
from signalyard.llm.sentence_pieces import encode_kept
from signalyard.llm.tables import save
from signalyard.llm.toxicity import without_toxic
from signalyard.sources.tables import read_table

# Each takes (spark, documents, folder of tables) and returns what it keeps of the documents; the
# last returns them as pieces.
STAGES = [
    ("toxicity", without_toxic),
    ("near copies", keep_first_copies),
    ("benchmark leaks", without_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode_kept),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``, each to the stored result of the one before."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
