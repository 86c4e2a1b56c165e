"""Secrets in texts: known forms by pattern, others by how random they look.

Two Markov models of characters, one of random strings and one of ordinary
identifiers, give a long token its log-likelihood ratio.  Both are counted
from labelled samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.spans import SPAN, apart, count, find, listed
from signalyard.llm.tables import save, small
from signalyard.sources.tables import read_table

KINDS = ("assign", "access", "hex")
_ASSIGN = (r"((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[pP][aA][sS][sS][wW][dD])|(?:[sS][eE][cC][rR][eE][tT])"
           r"|(?:[tT][oO][kK][eE][nN])|(?:[aA][pP][iI]_?[kK][eE][yY]))" r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# A run that is too short holds no later start that is long enough, so the length can be part of these.
_ACCESS, _HEX = r"AKIA[A-Z0-9]{12,}", r"(?<![0-9a-f])[0-9a-f]{32,}"
_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
# Labelled strings of each kind that the models are counted from, at most.
SAMPLE = 20_000


def known_secrets(text: Column) -> Column:
    """Spans of assigned passwords and tokens, access keys and long hexadecimal strings."""
    return F.concat(
        find(text, _ASSIGN, "assign", lambda x: F.length(F.regexp_extract(x, _ASSIGN, 2)) >= 8),
        find(text, _ACCESS, "access"), find(text, _HEX, "hex"))


def fit_models(samples: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """One row with ``ratios``: for each pair of ASCII characters the log-ratio of its two likelihoods.

    ``samples`` has ``text`` and ``random`` (true: a random string, false: an
    ordinary identifier).  At most ``sample`` strings of each kind are
    counted, chosen by hash.  Each pair counts a tenth more.
    """
    own = None
    for kind in (True, False):
        some = (samples.where(F.col("random") == kind).where("text is not null")
                .orderBy(F.xxhash64("text"), "text").limit(sample))
        own = some if own is None else own.union(some)
    characters = F.transform(F.split("text", ""), lambda c: F.least(F.ascii(c), F.lit(127)))
    pairs = (own.select("random", characters.alias("c")).where(F.size("c") > 1)
             .select("random", F.explode(F.zip_with(F.slice("c", 1, F.size("c") - 1), F.slice("c", 2, F.size("c")),
                                                    lambda a, b: a * 128 + b)).alias("pair")))
    counts = pairs.groupBy("pair").agg(F.count_if("random").alias("yes"), F.count_if(~F.col("random")).alias("no"))
    counts = (samples.sparkSession.range(128 * 128).withColumnRenamed("id", "pair").join(counts, "pair", "left")
              .select("pair", F.floor(F.col("pair") / 128).alias("before"),
                      (F.coalesce("yes", F.lit(0)) + 0.1).alias("yes"), (F.coalesce("no", F.lit(0)) + 0.1).alias("no")))
    totals = counts.groupBy("before").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    ratio = F.log(F.col("yes") / F.col("all_yes")) - F.log(F.col("no") / F.col("all_no"))
    return counts.join(totals, "before").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pair", ratio.alias("ratio")))), lambda x: x["ratio"])
        .alias("ratios"))


def randomness(text: Column, ratios: Column) -> Column:
    """The log-likelihood ratio of a string: above 0 it is rather random than an identifier."""
    def add(seen: Column, character: Column) -> Column:
        code = F.least(F.ascii(character), F.lit(127))
        gain = F.when(seen["before"] >= 0, F.get(ratios, seen["before"] * 128 + code)).otherwise(F.lit(0.0))
        return F.struct(code.alias("before"), (seen["sum"] + gain).alias("sum"))

    start = F.struct(F.lit(-1).alias("before"), F.lit(0.0).cast("double").alias("sum"))
    return F.aggregate(F.split(text, ""), start, add, lambda seen: seen["sum"])


def find_secrets(docs: DataFrame, models: DataFrame, least: float = 10.0) -> DataFrame:
    """``(doc_id, spans)`` for every row: all known forms, and tokens of a ratio of ``least`` or more.

    The latter are of kind ``random``, hold 16 characters or more, with digits
    and letters, and lie apart from the known forms.  Null texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    # A table of one row is taken as a value, not joined.
    own = docs.select("doc_id", known_secrets(text).alias("known"), find(text, _TOKEN, "random").alias("tokens"),
                      models.select("ratios").scalar().alias("ratios"))
    other = F.filter("tokens", lambda x: x["text"].rlike("[0-9]") & x["text"].rlike("[A-Za-z]") & apart(x, F.col("known"))
                     & (randomness(x["text"], F.col("ratios")) >= least))
    return own.select("doc_id", F.concat("known", other).cast(f"array<{SPAN}>").alias("spans"))


def labelled_strings(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Samples for :func:`fit_models`: secrets of known form, and the words of some documents.

    Words come from at most a fiftieth of ``sample`` documents, chosen by hash.
    """
    text = F.coalesce("text", F.lit(""))
    value = lambda x: F.when(x["kind"] == "assign", F.regexp_extract(x["text"], _ASSIGN, 2)).otherwise(x["text"])
    some = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max(1, sample // 50))
    texts = docs.select("doc_id", text.alias("text")).join(F.broadcast(some), "doc_id", "left_semi")
    secrets = docs.select(F.explode(F.transform(known_secrets(text), value)).alias("text"), F.lit(True).alias("random"))
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9_-])[A-Za-z_-]{6,}(?![A-Za-z0-9_-])"),
                                                        F.lit(0))).alias("text"), F.lit(False).alias("random"))
    return secrets.union(words)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: their number by known form, and all spans."""
    docs = read_table(spark, root, "documents")
    found = find_secrets(docs, save(fit_models(labelled_strings(docs)), "character-models"))
    return found.select("doc_id", *(count(F.col("spans"), kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed(F.col("spans"), KINDS).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans"), (*KINDS, "random")).alias("spans"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with the text of each secret replaced by ``[SECRET]``; all rows stay."""
    found = find_secrets(docs, save(fit_models(labelled_strings(docs)), "character-models"))
    spans = small(save(found.where(F.size("spans") > 0), "secret-spans"))
    # Overlapping spans are cut out as one: the text is put together from what lies between them.
    def add(seen: Column, span: Column) -> Column:
        between = F.when(span["start"] >= seen["at"], F.concat(
            F.substring(F.col("text"), seen["at"].cast("int") + 1, (span["start"] - seen["at"]).cast("int")), F.lit("[SECRET]")))
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"),
                        F.concat(seen["kept"], F.coalesce(between, F.lit(""))).alias("kept"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("kept"))
    masked = F.aggregate(F.array_sort("spans"), start, add, lambda seen: F.concat(
        seen["kept"], F.substring(F.col("text"), seen["at"].cast("int") + 1, F.length("text"))))
    text = F.when(F.col("spans").isNotNull(), masked).otherwise(F.col("text"))
    return (docs.join(spans, "doc_id", "left").withColumn("masked", text)
            .select(*(F.col("masked").alias("text") if c == "text" else F.length("masked").cast("long").alias(c)
                      if c == "n_chars" else F.col(c) for c in docs.columns)))
