"""Management-bean readings to named, labelled metric series.

A bean reads ``domain<key=value, ...><>attribute``.  Rules are tried in
order and the first whose pattern matches the whole bean wins; its name
and label templates take ``$n`` captures.  Beans no rule matches are
dropped.  Rules are resolved once per distinct bean and joined back to the
readings, so the rule chain does not run per reading.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.labels import series_key


@dataclass(frozen=True)
class BeanRule:
    pattern: str
    name: str
    labels: tuple[tuple[str, str], ...] = ()
    type: str | None = None


@dataclass(frozen=True)
class RuleSet:
    rules: Sequence[BeanRule] = field(default_factory=list)
    lowercase_name: bool = False
    lowercase_label_names: bool = False


R = BeanRule

# Broker exporter rules, in order (names lower-cased).
KAFKA = RuleSet([
    R(r"kafka.cluster<type=(.+), name=(.+), topic=(.+), partition=(.+)><>Value", "kafka_cluster_$1_$2",
      (("topic", "$3"), ("partition", "$4"))),
    R(r"kafka.log<type=Log, name=(.+), topic=(.+), partition=(.+)><>Value", "kafka_log_$1",
      (("topic", "$2"), ("partition", "$3"))),
    R(r"kafka.controller<type=(.+), name=(.+)><>(Count|Value)", "kafka_controller_$1_$2"),
    R(r"kafka.network<type=(.+), name=(.+)><>Value", "kafka_network_$1_$2"),
    R(r"kafka.network<type=(.+), name=(.+)PerSec, request=(.+)><>Count", "kafka_network_$1_$2_total",
      (("request", "$3"),)),
    R(r"kafka.network<type=(.+), name=(\w+), networkProcessor=(.+)><>Count", "kafka_network_$1_$2",
      (("request", "$3"),), "COUNTER"),
    R(r"kafka.network<type=(.+), name=(\w+), request=(\w+)><>Count", "kafka_network_$1_$2",
      (("request", "$3"),)),
    R(r"kafka.network<type=(.+), name=(\w+)><>Count", "kafka_network_$1_$2"),
    R(r"kafka.server<type=(.+), name=(.+)PerSec\w*, topic=(.+)><>Count", "kafka_server_$1_$2_total",
      (("topic", "$3"),)),
    R(r"kafka.server<type=(.+), name=(.+)PerSec\w*><>Count", "kafka_server_$1_$2_total", (), "COUNTER"),
    R(r"kafka.server<type=(.+), name=(.+), clientId=(.+), topic=(.+), partition=(.*)><>(Count|Value)",
      "kafka_server_$1_$2", (("clientId", "$3"), ("topic", "$4"), ("partition", "$5"))),
    R(r"kafka.server<type=(.+), name=(.+), topic=(.+), partition=(.*)><>(Count|Value)", "kafka_server_$1_$2",
      (("topic", "$3"), ("partition", "$4"))),
    R(r"kafka.server<type=(.+), name=(.+), topic=(.+)><>(Count|Value)", "kafka_server_$1_$2",
      (("topic", "$3"),), "COUNTER"),
    R(r"kafka.server<type=(.+), name=(.+), clientId=(.+), brokerHost=(.+), brokerPort=(.+)><>(Count|Value)",
      "kafka_server_$1_$2", (("clientId", "$3"), ("broker", "$4:$5"))),
    R(r"kafka.server<type=(.+), name=(.+), clientId=(.+)><>(Count|Value)", "kafka_server_$1_$2",
      (("clientId", "$3"),)),
    R(r"kafka.server<type=(.+), name=(.+)><>(Count|Value)", "kafka_server_$1_$2"),
    R(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*><>Count", "kafka_$1_$2_$3_total"),
    R(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, topic=(.+)><>Count", "kafka_$1_$2_$3_total",
      (("topic", "$4"),), "COUNTER"),
    R(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, topic=(.+), partition=(.+)><>Count",
      "kafka_$1_$2_$3_total", (("topic", "$4"), ("partition", "$5")), "COUNTER"),
    R(r"kafka.(\w+)<type=(.+), name=(.+)><>(Count|Value)", "kafka_$1_$2_$3_$4", (), "COUNTER"),
    R(r"kafka.(\w+)<type=(.+), name=(.+), (\w+)=(.+)><>(Count|Value)", "kafka_$1_$2_$3_$6",
      (("$4", "$5"),)),
], lowercase_name=True)

# Compute-cluster exporter rules, in order: master, worker, driver,
# streaming driver, executors, applications.
SPARK = RuleSet([
    R(r"metrics<name=master.(.*)><>Value", "spark_master_$1"),
    R(r"metrics<name=worker.(.*)><>Value", "spark_worker_$1"),
    R(r"metrics<name=(.*).driver.(DAGScheduler|BlockManager).(.*)><>Value", "spark_driver_$2_$3",
      (("app_id", "$1"),)),
    R(r"metrics<name=(.*).driver.(.*).StreamingMetrics.streaming.(.*)><>Value", "spark_streaming_driver_$3",
      (("app_id", "$1"), ("app_name", "$2"))),
    R(r"metrics<name=(.*)\.(.*).executor.(.*)><>Value", "spark_executor_$3",
      (("app_id", "$1"), ("executor_id", "$2"))),
    R(r"metrics<name=application.(.*)\.([0-9]+)\.(.*)><>Value", "spark_application_$3",
      (("app_name", "$1"), ("app_start_epoch", "$2"))),
])

# Coordination-service exporter rules, in order.
ZOOKEEPER = RuleSet([
    R(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d)><>(\w+)", "zookeeper_$2"),
    R(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d), name1=replica.(\d)><>(\w+)",
      "zookeeper_$3", (("replicaId", "$2"),)),
    R(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d), name1=replica.(\d), name2=(\w+)><>(\w+)",
      "zookeeper_$4", (("replicaId", "$2"), ("memberType", "$3"))),
    R(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d), name1=replica.(\d), name2=(\w+), "
      r"name3=(\w+)><>(\w+)", "zookeeper_$4_$5", (("replicaId", "$2"), ("memberType", "$3"))),
])

# Database exporter rules, in order (names and label names lower-cased).
CASSANDRA = RuleSet([
    R(r"org.apache.cassandra.metrics<type=(Connection|Streaming), scope=(\S*), name=(\S*)><>(Count|Value)",
      "cassandra_$1_$3", (("address", "$2"),)),
    R(r"org.apache.cassandra.metrics<type=(\S*)(?:, ((?!scope)\S*)=(\S*))?(?:, scope=(\S*))?, "
      r"name=(\S*)><>(Count|Value)", "cassandra_$1_$5", (("$1", "$4"), ("$2", "$3"))),
], lowercase_name=True, lowercase_label_names=True)

RULE_SETS = [KAFKA, SPARK, ZOOKEEPER, CASSANDRA]


def _anchored(p: str) -> str:
    return rf"\A(?:{p})\z"


def _fill(bean: Column, pattern: str, template: str) -> Column:
    """The template with the pattern's captures substituted."""
    if "$" not in template:
        return F.lit(template)
    return F.regexp_replace(bean, _anchored(pattern), template)


def _safe_name(name: Column) -> Column:
    """Metric names keep letters, digits, ``:`` and ``_``; runs of other
    characters or underscores become one underscore."""
    return F.regexp_replace(F.regexp_replace(name, r"[^a-zA-Z0-9:_]", "_"), "__+", "_")


def _resolve(bean: Column, rule: BeanRule, rules: RuleSet) -> Column:
    name = _fill(bean, rule.pattern, rule.name)
    if rules.lowercase_name:
        name = F.lower(name)
    pairs = []
    for k, v in rule.labels:
        key = _fill(bean, rule.pattern, k)
        if rules.lowercase_label_names:
            key = F.lower(key)
        pairs.append(F.struct(_safe_name(key).alias("k"), _fill(bean, rule.pattern, v).alias("v")))
    entries = F.array(*pairs) if pairs else F.array().cast("array<struct<k:string,v:string>>")
    kept = F.filter(entries, lambda e: (e["k"] != "") & (e["k"] != "_") & (e["v"] != ""))
    # The first entry wins when two templates give the same label name.
    labels = F.aggregate(kept, F.create_map().cast("map<string,string>"),
                         lambda acc, e: F.when(F.map_contains_key(acc, e["k"]), acc)
                         .otherwise(F.map_concat(acc, F.create_map(e["k"], e["v"]))))
    return F.struct(_safe_name(name).alias("name"), labels.alias("labels"),
                    F.lit(rule.type or "UNTYPED").alias("type"))


def name_beans(beans: DataFrame, rule_sets: Sequence[RuleSet] = tuple(RULE_SETS)) -> DataFrame:
    """``bean, name, labels, type`` for each distinct bean a rule matches."""
    bean = F.col("bean")
    chain = None
    for rules in rule_sets:
        for rule in rules.rules:
            cond = bean.rlike(_anchored(rule.pattern))
            value = _resolve(bean, rule, rules)
            chain = F.when(cond, value) if chain is None else chain.when(cond, value)
    resolved = beans.select("bean").distinct().withColumn("_r", chain)
    return (resolved.filter(F.col("_r").isNotNull())
            .select("bean", "_r.name", "_r.labels", "_r.type"))


def beans_to_series(readings: DataFrame, rule_sets: Sequence[RuleSet] = tuple(RULE_SETS)) -> DataFrame:
    named = name_beans(readings, rule_sets)
    return (readings.join(named, "bean")
            .withColumn("series_key", series_key(F.col("labels"))))
