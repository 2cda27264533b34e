"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds one Parquet dataset per table: ``telemetry.parquet``
(sensor rows), ``telemetry_drops.parquet`` (CSV file versions) and
``signal_groups.parquet`` (column group configuration).
"""
