"""chargewatch: a Spark-native pipeline for electric-vehicle charging-network risk.

Raw station and weather feed lines (Bronze) are parsed and cleaned into Silver
snapshots, loaded into typed landing tables, and modelled into a Gold star
schema: a station dimension, a weather-zone dimension, a per-connector risk
fact and an append-only status history. Reports, data-quality checks,
incremental ingestion and streaming Silver maintenance are built on top.

Every stage is a function from DataFrames to a DataFrame; I/O stays at the
edges (``chargewatch.sources`` and the sinks in ``chargewatch.plans``).
"""

__all__ = ["config", "session"]
