"""fathomkit: vehicle telemetry analytics on Spark.

Per-run, time-ordered analyses (energy, dive profile, voltage sags, motion
anomalies, humidity health, sample-counter quality) over the wide, sparse
``sensor_data`` table, plus CSV drop ingest, vertical slicing and streaming
upkeep jobs. Every function takes and returns DataFrames; all work is planned
by Catalyst and runs in the JVM.
"""

from fathomkit.schema import CANONICAL_COLUMNS, SIGNAL_COLUMNS, ID_COLUMNS

__all__ = ["CANONICAL_COLUMNS", "SIGNAL_COLUMNS", "ID_COLUMNS"]
