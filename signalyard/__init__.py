"""signalyard: Spark jobs for event and operations data.

Five workloads share one set of DataFrame operators:

* posts   - hashtag extraction, counting, ranking and post filters
* logs    - multi-line record joining, per-service parsing, daily indexes
* metrics - label relabelling, series selection, step-grid reads, rates,
            dashboard measures, plain-text metric roll-ups and scaling rules
* fleet   - vehicle positions keyed by vehicle and by map tile, clusters
* traces  - service-to-service links from spans

Operators are ``DataFrame -> DataFrame`` functions that work the same on
batch and streaming inputs wherever Spark allows.  ``signalyard.plans``
assembles them into named queries that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
