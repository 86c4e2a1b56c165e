"""Personal data in texts: known forms by pattern, others by the labels in front of them.

The known forms are seeds.  The labels they follow (``contact:``,
``account =``) are patterns, and what else these labels introduce may be
personal data too.  Labels and values form a graph: a label is as reliable as
the values it introduces, a value as likely as its labels, round by round.
What reliable labels introduce is found even if its form is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.spans import SPAN, apart, count, find, listed
from signalyard.llm.tables import save, small
from signalyard.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Possessive groups, so that very long runs need no stack.  A run of address characters is
# tried from its start only, or from where the last match ended.
_EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
_LABELLED = (r"(?<![A-Za-z])[A-Za-z][A-Za-z_-]{1,30}+\x20{0,2}[:=#]\x20{0,2}[\"']?"
             r"(?=[^\s\"',;]{0,63}[0-9@])[^\s\"',;]{4,64}")
_LABEL = r"^([A-Za-z][A-Za-z_\x20-]*[:=#])[\x20\"']*(.*)$"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def add(seen: Column, digit: Column) -> Column:
        value = digit.cast("int")
        twice = F.when(value > 4, value * 2 - 9).otherwise(value * 2)
        return F.struct((~seen["even"]).alias("even"), (seen["sum"] + F.when(seen["even"], twice).otherwise(value)).alias("sum"))

    start = F.struct(F.lit(False).alias("even"), F.lit(0).alias("sum"))
    return F.aggregate(F.split(F.reverse(digits), ""), start, add, lambda seen: seen["sum"] % 10 == 0)


def known_data(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, card numbers and international phone numbers."""
    return F.concat(
        find(text, _EMAIL, "email"),
        find(text, _IP, "ip", lambda x: x.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        find(text, _CARD, "card", lambda x: F.length(_digits(x)).between(14, 19) & _luhn(_digits(x))),
        find(text, _PHONE, "phone", lambda x: F.length(_digits(x)).between(10, 15)))


def reliable_labels(values: DataFrame, rounds: int = 3, least: float = 0.8, support: int = 3) -> DataFrame:
    """Labels that mostly introduce personal data.

    ``values`` has ``label``, ``value`` and ``seed`` (whether the value is of
    a known form).  A label's score is the mean of its distinct values',
    with one more value of score 0 so that a few prove little; that of an
    unknown value is the mean of its labels'.  Labels of a score of ``least``
    or more and ``support`` seeds or more are returned.
    """
    edges = save(values.groupBy("label", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")), "label-values")
    scores = edges.groupBy("value").agg(F.max("seed").alias("score"))
    for _ in range(rounds):
        labels = (edges.join(scores, "value").groupBy("label")
                  .agg((F.sum("score") / (F.count("*") + 1)).alias("trust"), F.sum("seed").alias("seeds")))
        labels = save(labels, "labels")
        scores = (edges.join(labels, "label").groupBy("value")
                  .agg(F.greatest(F.max("seed"), F.avg("trust")).alias("score")))
    return labels.where((F.col("trust") >= least) & (F.col("seeds") >= support)).select("label")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row: all known forms, and values behind reliable labels.

    The latter are of kind ``labelled`` and lie apart from the known forms.
    Null texts have no spans.  The labels are learned from all of ``docs``.
    Rows that repeat a ``doc_id`` share the labelled values found.
    """
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", known_data(text).alias("known"), find(text, _LABELLED, "labelled").alias("labelled"))

    def value(x: Column) -> Column:
        start = x["end"] - F.length(F.regexp_extract(x["text"], _LABEL, 2))
        return F.struct(start.alias("start"), x["end"].alias("end"), x["kind"].alias("kind"),
                        F.regexp_extract(x["text"], _LABEL, 2).alias("text"),
                        F.lower(F.regexp_replace(F.regexp_extract(x["text"], _LABEL, 1), r"\x20+", " ")).alias("label"))

    own = save(own.withColumn("labelled", F.transform("labelled", value)), "known-data")
    seen = own.where(F.size("labelled") > 0).select("doc_id", "known", F.explode("labelled").alias("x"))
    seen = seen.select("doc_id", "x", (~apart(F.col("x"), F.col("known"))).alias("seed"))
    labels = reliable_labels(seen.select("x.label", F.col("x.text").alias("value"), "seed"))
    found = (seen.where("not seed").withColumn("label", F.col("x.label")).join(small(labels), "label", "left_semi")
             .groupBy("doc_id").agg(F.collect_set(F.struct("x.start", "x.end", "x.kind", "x.text")).alias("found")))
    return (own.select("doc_id", "known").join(small(found), "doc_id", "left")
            .select("doc_id", F.concat("known", F.coalesce("found", F.array().cast(f"array<{SPAN}>"))).alias("spans")))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: its number by known form, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    return found.select("doc_id", *(count(F.col("spans"), kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed(F.col("spans"), KINDS).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans"), (*KINDS, "labelled")).alias("spans"))
