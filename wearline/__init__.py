"""wearline: equipment-health analytics on Spark.

Turns turbofan telemetry and stored model scores into remaining-life labels,
window features, fitted models, alerts, routed work orders and fleet reports.
Every operator is a DataFrame-in, DataFrame-out function; the ``plans``
package composes them into named jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
