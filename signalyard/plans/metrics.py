"""Dashboard and series queries over ``metric_samples``.

The broker dashboard reads container metrics of the ``streams`` namespace,
the database dashboard Cassandra metrics of ``db``, and the compute
dashboard Spark metrics of ``analytics``.  Every query reads the series on
an hourly grid over the two weeks of samples with a 5-minute lookback.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.labels import label
from signalyard.operators import series as S
from signalyard.sources.tables import read_table

GRID = S.Grid(datetime(2026, 4, 6, tzinfo=timezone.utc),
              datetime(2026, 4, 20, tzinfo=timezone.utc), timedelta(hours=1))
LOOKBACK = timedelta(minutes=5)
RATE_WINDOW = timedelta(minutes=5)
# The CPU panel divides a per-second rate by 300 once more; kept as the
# dashboard computes it.
CPU_DIVISOR = 300.0

READY = "kube_pod_container_status_ready"
CPU = "container_cpu_usage_seconds_total"
MEMORY = "container_memory_usage_bytes"
DISK = "container_fs_usage_bytes"
BYTES_IN = "kafka_server_brokertopicmetrics_bytesin_total"
TIMEOUTS = "cassandra_clientrequest_timeouts"
WORKERS = "spark_master_aliveWorkers"

BROKER_READY = [("container", "=", "kafka"), ("namespace", "=", "streams"),
                ("pod", "=~", "kafka-main-.*")]
BROKER_CONTAINERS = [("container_name", "=", "kafka"), ("namespace", "=", "streams"),
                     ("pod_name", "=~", "kafka-main-.*")]
NOT_POD = [("container_name", "!=", "POD")]


def samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples", ["name", "labels", "ts", "value"])


def vector(spark: SparkSession, root: str, name, matchers, base: DataFrame | None = None) -> DataFrame:
    """Series of ``name`` passing ``matchers`` read on the grid; ``base``
    reuses samples already read (the report reads the table once)."""
    picked = S.select_series(base if base is not None else samples(spark, root), name, matchers)
    return S.sample_at(picked, GRID, LOOKBACK)


def _out(df: DataFrame, *cols) -> DataFrame:
    return df.select(*cols)


def series_select(spark: SparkSession, root: str) -> DataFrame:
    matchers = [("namespace", "=", "streams"), ("container_name", "!=", "POD"),
                ("pod_name", "=~", "kafka-main-.*")]
    return _out(S.select_series(samples(spark, root), MEMORY, matchers),
                "name", "series_key", "ts", "value")


def series_sample_at(spark: SparkSession, root: str) -> DataFrame:
    matchers = [("namespace", "=", "streams"), ("container_name", "!=", "POD"),
                ("pod_name", "=~", "kafka-main-.*")]
    return _out(vector(spark, root, MEMORY, matchers), "series_key", "t", "value")


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    picked = S.select_series(samples(spark, root), CPU,
                             [("namespace", "=", "streams"), ("container_name", "!=", "POD")])
    return _out(S.counter_rate(picked, GRID, RATE_WINDOW), "series_key", "t", "rate")


def series_aggregate(spark: SparkSession, root: str) -> DataFrame:
    v = vector(spark, root, MEMORY, NOT_POD)
    return _out(S.aggregate_series(v, "sum", ["namespace"]),
                "namespace", "t", "value", "series")


def series_combine(spark: SparkSession, root: str) -> DataFrame:
    left = vector(spark, root, MEMORY, NOT_POD)
    right = vector(spark, root, DISK, NOT_POD)
    return _out(S.combine_series(left, right, "/"), "series_key", "t", "value")


def series_or(spark: SparkSession, root: str) -> DataFrame:
    pods = [("namespace", "=", "analytics"), ("pod_name", "=~", ".*-spark-.*")]
    left = vector(spark, root, MEMORY, [("container_name", "=", "spark-master")] + pods)
    right = vector(spark, root, MEMORY, [("container_name", "=", "worker")] + pods)
    return _out(S.series_or(left, right), "series_key", "t", "value", "side")


def _ready_count(v: DataFrame) -> DataFrame:
    """Per step, the number of series whose value is 1."""
    return (S.filter_value(v, "==", 1).groupBy("t")
            .agg(F.count(F.lit(1)).alias("ready")))


def series_or_default(spark: SparkSession, root: str) -> DataFrame:
    v = vector(spark, root, READY, [("namespace", "=", "analytics")])
    counts = _ready_count(v).withColumnRenamed("ready", "value")
    return _out(S.or_default(counts, GRID.frame(spark)), "t",
                F.col("value").cast("bigint").alias("value"))


def label_values(spark: SparkSession, root: str) -> DataFrame:
    picked = samples(spark, root).filter(
        (F.col("name") == READY) & (label(F.col("labels"), "namespace") == "streams"))
    return S.label_values(picked, READY, "pod", ".*kafka.*")


def series_summary(spark: SparkSession, root: str) -> DataFrame:
    v = vector(spark, root, MEMORY, [("namespace", "=", "db"), ("container_name", "!=", "POD")])
    return _out(S.summarize_series(v), "series_key", "avg", "max", "current")


def series_filter_value(spark: SparkSession, root: str) -> DataFrame:
    return _out(S.filter_value(vector(spark, root, READY, []), "==", 1),
                "series_key", "t", "value")


def status_map(spark: SparkSession, root: str) -> DataFrame:
    return _out(S.map_status(vector(spark, root, READY, [])), "series_key", "t", "status")


def availability_status(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    counts = _ready_count(vector(spark, root, READY, BROKER_READY, base))
    full = S.or_default(counts, GRID.frame(spark), 0, "ready")
    full = full.withColumn("ready", F.col("ready").cast("bigint"))
    return _out(S.map_status(full, "ready"), "t", "ready", "status")


def running_containers(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    v = vector(spark, root, READY, BROKER_READY + [("release", "!=", "prom")], base)
    return _out(_ready_count(v), "t", "ready")


def total_memory(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    v = vector(spark, root, MEMORY, BROKER_CONTAINERS, base)
    return _out(S.aggregate_series(v, "sum"), "t", "value")


def cpu_per_pod(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    """``sum(rate) / (300 * series) * 100`` per pod, where ``series`` counts
    the pod's series with a sample in the lookback window."""
    picked = S.select_series(base if base is not None else samples(spark, root), CPU,
                             BROKER_CONTAINERS)
    rates = (S.counter_rate(picked, GRID, RATE_WINDOW)
             .groupBy(label(F.col("labels"), "pod_name").alias("pod_name"), "t")
             .agg(F.sum("rate").alias("r")))
    present = (S.sample_at(picked, GRID, LOOKBACK)
               .groupBy(label(F.col("labels"), "pod_name").alias("pod_name"), "t")
               .agg(F.count(F.lit(1)).alias("c")))
    value = F.col("r") / (F.lit(CPU_DIVISOR) * F.col("c")) * 100
    return rates.join(present, ["pod_name", "t"]).select("pod_name", "t", value.alias("value"))


def total_cpu(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    return cpu_per_pod(spark, root, base).groupBy("t").agg(F.sum("value").alias("value"))


def pod_gauges(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    return _out(vector(spark, root, [MEMORY, DISK], BROKER_CONTAINERS, base),
                "name", "series_key", "t", "value")


def topic_bytes_in(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    v = vector(spark, root, BYTES_IN, [("topic", "!=", ""),
                                       ("kubernetes_namespace", "=", "streams"),
                                       ("kubernetes_pod_name", "=~", "kafka-main-.*")], base)
    return _out(S.aggregate_series(v, "sum", ["kubernetes_pod_name"]),
                "kubernetes_pod_name", "t", "value")


def request_timeouts(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    v = vector(spark, root, TIMEOUTS, [("kubernetes_namespace", "=", "db"),
                                       ("app", "=", "cassandra")], base)
    return _out(S.aggregate_series(v, "avg", ["kubernetes_pod_name", "clientrequest"]),
                "kubernetes_pod_name", "clientrequest", "t", "value")


def live_workers(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    v = vector(spark, root, WORKERS, [("release", "=", "spark"),
                                      ("kubernetes_namespace", "=", "analytics"),
                                      ("kubernetes_pod_name", "=~", ".*-spark-.*")], base)
    return _out(v, "series_key", "t", "value")


# Containers, namespace and pods of each service with a dashboard.
SERVICES = {
    "broker": (["kafka"], "streams", "kafka-main-.*"),
    "coordination": (["zookeeper"], "streams", "kafka-main-.*"),
    "database": (["cassandra"], "db", "cass-.*"),
    "compute": (["spark-master", "worker"], "analytics", ".*-spark-.*"),
}


def _service(container: str, namespace: str, pod: str) -> Column:
    """The service that a series belongs to by the labels of these names, or null."""
    return F.coalesce(*(
        F.when(label(F.col("labels"), container).isin(containers)
               & (label(F.col("labels"), namespace) == space)
               & label(F.col("labels"), pod).rlike(rf"\A(?:{pods})\z"), F.lit(name))
        for name, (containers, space, pods) in SERVICES.items()))


def _exported(namespace: str, pods: str, more: Column) -> Column:
    """Whether a series exported by a service's own pods passes."""
    return ((label(F.col("labels"), "kubernetes_namespace") == namespace)
            & label(F.col("labels"), "kubernetes_pod_name").rlike(rf"\A(?:{pods})\z") & more)


def service_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """Every measure of every service at each step: ``service, measure,
    series, t, value``.

    All gauges are read on the grid at once.  Each series is given its
    service and the measures it adds to, and one aggregate makes the values."""
    labels = F.col("labels")
    own = _service("container_name", "namespace", "pod_name")
    ready = _service("container", "namespace", "pod")
    service = (
        F.when(F.col("name") == READY, F.when(label(labels, "container") != "worker", ready))
        .when(F.col("name").isin(MEMORY, DISK, CPU), own)
        .when((F.col("name") == BYTES_IN)
              & _exported("streams", SERVICES["broker"][2], label(labels, "topic") != ""), F.lit("broker"))
        .when((F.col("name") == TIMEOUTS) & (label(labels, "kubernetes_namespace") == "db")
              & (label(labels, "app") == "cassandra"), F.lit("database"))
        .when((F.col("name") == WORKERS)
              & _exported("analytics", SERVICES["compute"][2], label(labels, "release") == "spark"), F.lit("compute")))
    names = [READY, CPU, MEMORY, DISK, BYTES_IN, TIMEOUTS, WORKERS]
    picked = S.select_series(samples(spark, root), names).withColumn("service", service).filter("service is not null")
    gauges = S.sample_at(picked.drop("service"), GRID, LOOKBACK).withColumn("service", service)

    none, pod = F.lit(""), label(labels, "kubernetes_pod_name")
    up = (F.col("name") == READY) & (F.col("value") == 1)
    adds = [
        (up, "ready", none), (up & (label(labels, "release") != "prom"), "running", none),
        (F.col("name") == MEMORY, "memory_total", none), (F.col("name") == MEMORY, "memory", F.col("series_key")),
        (F.col("name") == DISK, "disk", F.col("series_key")), (F.col("name") == BYTES_IN, "topic_bytes", pod),
        (F.col("name") == TIMEOUTS, "timeouts", F.concat_ws(" ", label(labels, "clientrequest"), pod)),
        (F.col("name") == WORKERS, "workers", F.col("series_key"))]
    measures = F.filter(F.array(*(
        F.when(test, F.struct(F.lit(measure).alias("measure"), series.alias("series")))
        for test, measure, series in adds)), lambda x: x.isNotNull())
    values = gauges.select("service", F.explode(measures).alias("m"), "t", "value").select("service", "m.*", "t", "value")
    # A step without any ready container counts 0.
    never = GRID.frame(spark).select(
        F.explode(F.array(*map(F.lit, SERVICES))).alias("service"), F.lit("ready").alias("measure"),
        none.alias("series"), "t", F.lit(0.0).alias("value"))
    value = F.when(F.col("measure") == "timeouts", F.avg("value")).otherwise(F.sum("value"))
    values = values.unionByName(never).groupBy("service", "measure", "series", "t").agg(value.alias("value"))

    # CPU per container; a pod with both compute containers shows its master's.
    each = ["service", label(labels, "container_name").alias("container"), label(labels, "pod_name").alias("series"), "t"]
    rates = (S.counter_rate(picked.filter(F.col("name") == CPU).drop("service"), GRID, RATE_WINDOW)
             .withColumn("service", own).groupBy(*each).agg(F.sum("rate").alias("r")))
    present = gauges.filter(F.col("name") == CPU).groupBy(*each).agg(F.count(F.lit(1)).alias("c"))
    cpu = (rates.join(present, ["service", "container", "series", "t"])
           .withColumn("value", F.col("r") / (F.lit(CPU_DIVISOR) * F.col("c")) * 100)
           .groupBy("service", "series", "t").agg(F.min_by("value", "container").alias("value"))
           .select("service", F.explode(F.array(F.struct(F.lit("cpu").alias("measure"), "series"),
                                                F.struct(F.lit("cpu_total").alias("measure"), none.alias("series"))))
                   .alias("m"), "t", "value")
           .groupBy("service", "m.measure", "m.series", "t").agg(F.sum("value").alias("value")))
    return values.unionByName(cpu)


def service_report(spark: SparkSession, root: str, service: str = "broker") -> DataFrame:
    """The dashboard of one service as ``measure, series, t, value, status``;
    ``status`` says whether any container was ready."""
    report = service_dashboards(spark, root).filter(F.col("service") == service)
    status = F.when(F.col("measure") == "ready", F.when(F.col("value") > 0, "UP").otherwise("DOWN"))
    return report.select("measure", "series", "t", "value", status.alias("status"))


# ----------------------------------------------------------- DuckDB oracles
# Brute-force statements over a view ``metric_samples``: every sample is
# range-joined to every grid step whose lookback window holds it.

SERIES_KEY_SQL = ("array_to_string(list_transform(list_sort(map_entries(labels)), "
                  "lambda e: e.key || '=' || coalesce(e.value, '')), ',')")
GRID_SQL = ("SELECT unnest(generate_series(TIMESTAMPTZ '2026-04-06 00:00:00+00', "
            "TIMESTAMPTZ '2026-04-20 00:00:00+00', INTERVAL 1 HOUR)) AS t")


def _lbl(k):
    return f"coalesce(labels['{k}'], '')"


def _selection_sql(names, where):
    names_sql = ", ".join(f"'{n}'" for n in names)
    return (f"SELECT DISTINCT name, {SERIES_KEY_SQL} AS series_key, labels, ts, value "
            f"FROM metric_samples WHERE name IN ({names_sql}) AND ({where or 'true'})")


def _vector_sql(names, where):
    return f"""(WITH s AS ({_selection_sql(names, where)}), g AS ({GRID_SQL}),
  c AS (SELECT s.*, g.t FROM s JOIN g ON s.ts <= g.t AND s.ts > g.t - INTERVAL 5 MINUTE)
  SELECT name, series_key, any_value(labels) AS labels, t, arg_max(value, (ts, value)) AS value
  FROM c GROUP BY name, series_key, t)"""


def _rate_sql(names, where):
    return f"""(WITH s AS ({_selection_sql(names, where)}), g AS ({GRID_SQL}),
  c AS (SELECT s.*, g.t FROM s JOIN g ON s.ts <= g.t AND s.ts > g.t - INTERVAL 5 MINUTE),
  d AS (SELECT *, lag(value) OVER (PARTITION BY name, series_key, t ORDER BY ts, value) AS pv FROM c)
  SELECT name, series_key, any_value(labels) AS labels, t,
         sum(CASE WHEN pv IS NULL THEN 0 WHEN value >= pv THEN value - pv ELSE value END)
           / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate
  FROM d GROUP BY name, series_key, t HAVING count(*) >= 2)"""


_BROKER = (f"{_lbl('container_name')} = 'kafka' AND {_lbl('namespace')} = 'streams' "
           f"AND regexp_full_match({_lbl('pod_name')}, 'kafka-main-.*')")
_BROKER_READY = (f"{_lbl('container')} = 'kafka' AND {_lbl('namespace')} = 'streams' "
                 f"AND regexp_full_match({_lbl('pod')}, 'kafka-main-.*')")
_SELECT_WHERE = (f"{_lbl('namespace')} = 'streams' AND {_lbl('container_name')} <> 'POD' "
                 f"AND regexp_full_match({_lbl('pod_name')}, 'kafka-main-.*')")

SERIES_SELECT_SQL = (f"SELECT name, series_key, ts, value FROM "
                     f"({_selection_sql([MEMORY], _SELECT_WHERE)})")
SERIES_SAMPLE_AT_SQL = f"SELECT series_key, t, value FROM {_vector_sql([MEMORY], _SELECT_WHERE)}"
COUNTER_RATE_SQL = (f"SELECT series_key, t, rate FROM {_rate_sql([CPU], _lbl('namespace') + " = 'streams' AND " + _lbl('container_name') + " <> 'POD'")}")
SERIES_AGGREGATE_SQL = (f"SELECT {_lbl('namespace')} AS namespace, t, sum(value) AS value, "
                        f"count(*) AS series FROM {_vector_sql([MEMORY], _lbl('container_name') + " <> 'POD'")} GROUP BY ALL")
SERIES_COMBINE_SQL = f"""SELECT l.series_key, l.t, CASE WHEN r.value = 0 THEN NULL ELSE l.value / r.value END AS value
FROM {_vector_sql([MEMORY], _lbl('container_name') + " <> 'POD'")} l
JOIN {_vector_sql([DISK], _lbl('container_name') + " <> 'POD'")} r USING (series_key, t)"""
_OR_PODS = f"{_lbl('namespace')} = 'analytics' AND regexp_full_match({_lbl('pod_name')}, '.*-spark-.*')"
SERIES_OR_SQL = f"""WITH l AS (SELECT * FROM {_vector_sql([MEMORY], _lbl('container_name') + " = 'spark-master' AND " + _OR_PODS)}),
r AS (SELECT * FROM {_vector_sql([MEMORY], _lbl('container_name') + " = 'worker' AND " + _OR_PODS)})
SELECT series_key, t, value, 'left' AS side FROM l
UNION ALL SELECT series_key, t, value, 'right' FROM r
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.series_key = r.series_key AND l.t = r.t)"""
SERIES_OR_DEFAULT_SQL = f"""WITH v AS (SELECT * FROM {_vector_sql([READY], _lbl('namespace') + " = 'analytics'")}),
g AS ({GRID_SQL})
SELECT g.t, (SELECT count(*) FROM v WHERE v.t = g.t AND v.value = 1) AS value FROM g"""
LABEL_VALUES_SQL = (f"SELECT DISTINCT labels['pod'] AS value FROM metric_samples WHERE name = '{READY}' "
                    f"AND {_lbl('namespace')} = 'streams' AND labels['pod'] IS NOT NULL "
                    f"AND regexp_full_match(labels['pod'], '.*kafka.*')")
SERIES_SUMMARY_SQL = f"""SELECT series_key, avg(value) FILTER (WHERE NOT isnan(value)) AS avg,
  max(value) FILTER (WHERE NOT isnan(value)) AS max,
  arg_max(value, t) FILTER (WHERE NOT isnan(value)) AS current
FROM {_vector_sql([MEMORY], _lbl('namespace') + " = 'db' AND " + _lbl('container_name') + " <> 'POD'")} GROUP BY series_key"""
SERIES_FILTER_VALUE_SQL = f"SELECT series_key, t, value FROM {_vector_sql([READY], '')} WHERE value = 1"
STATUS_MAP_SQL = f"""SELECT series_key, t, CASE WHEN isnan(value) OR value = 0 THEN 'DOWN'
  WHEN value BETWEEN 1 AND 100 THEN 'UP' END AS status FROM {_vector_sql([READY], '')}"""
AVAILABILITY_STATUS_SQL = f"""WITH v AS (SELECT * FROM {_vector_sql([READY], _BROKER_READY)}), g AS ({GRID_SQL}),
r AS (SELECT g.t, (SELECT count(*) FROM v WHERE v.t = g.t AND v.value = 1) AS ready FROM g)
SELECT t, ready, CASE WHEN ready = 0 THEN 'DOWN' WHEN ready BETWEEN 1 AND 100 THEN 'UP' END AS status FROM r"""
RUNNING_CONTAINERS_SQL = (f"SELECT t, count(*) AS ready FROM "
                          f"{_vector_sql([READY], _BROKER_READY + ' AND ' + _lbl('release') + " <> 'prom'")} "
                          f"WHERE value = 1 GROUP BY t")
TOTAL_MEMORY_SQL = f"SELECT t, sum(value) AS value FROM {_vector_sql([MEMORY], _BROKER)} GROUP BY t"
CPU_PER_POD_SQL = f"""WITH r AS (SELECT {_lbl('pod_name')} AS pod_name, t, sum(rate) AS r FROM {_rate_sql([CPU], _BROKER)} GROUP BY ALL),
c AS (SELECT {_lbl('pod_name')} AS pod_name, t, count(*) AS c FROM {_vector_sql([CPU], _BROKER)} GROUP BY ALL)
SELECT pod_name, t, r / (300 * c) * 100 AS value FROM r JOIN c USING (pod_name, t)"""
TOTAL_CPU_SQL = f"SELECT t, sum(value) AS value FROM ({CPU_PER_POD_SQL}) GROUP BY t"
POD_GAUGES_SQL = f"SELECT name, series_key, t, value FROM {_vector_sql([MEMORY, DISK], _BROKER)}"
TOPIC_BYTES_IN_SQL = f"""SELECT {_lbl('kubernetes_pod_name')} AS kubernetes_pod_name, t, sum(value) AS value
FROM {_vector_sql([BYTES_IN], _lbl('topic') + " <> '' AND " + _lbl('kubernetes_namespace') + " = 'streams' AND regexp_full_match(" + _lbl('kubernetes_pod_name') + ", 'kafka-main-.*')")} GROUP BY ALL"""
REQUEST_TIMEOUTS_SQL = f"""SELECT {_lbl('kubernetes_pod_name')} AS kubernetes_pod_name, {_lbl('clientrequest')} AS clientrequest, t, avg(value) AS value
FROM {_vector_sql([TIMEOUTS], _lbl('kubernetes_namespace') + " = 'db' AND " + _lbl('app') + " = 'cassandra'")} GROUP BY ALL"""
LIVE_WORKERS_SQL = f"""SELECT series_key, t, value FROM {_vector_sql([WORKERS], _lbl('release') + " = 'spark' AND " + _lbl('kubernetes_namespace') + " = 'analytics' AND regexp_full_match(" + _lbl('kubernetes_pod_name') + ", '.*-spark-.*')")}"""
# The broker's rows of the dashboards, from the statements of its measures.
BROKER_DASHBOARD_SQL = f"""
SELECT 'ready' AS measure, '' AS series, t, ready::DOUBLE AS value FROM ({AVAILABILITY_STATUS_SQL})
UNION ALL SELECT 'running', '', t, ready::DOUBLE FROM ({RUNNING_CONTAINERS_SQL})
UNION ALL SELECT 'memory_total', '', t, value FROM ({TOTAL_MEMORY_SQL})
UNION ALL SELECT 'cpu_total', '', t, value FROM ({TOTAL_CPU_SQL})
UNION ALL SELECT 'cpu', pod_name, t, value FROM ({CPU_PER_POD_SQL})
UNION ALL SELECT CASE name WHEN '{MEMORY}' THEN 'memory' ELSE 'disk' END, series_key, t, value FROM ({POD_GAUGES_SQL})
UNION ALL SELECT 'topic_bytes', kubernetes_pod_name, t, value FROM ({TOPIC_BYTES_IN_SQL})
"""
