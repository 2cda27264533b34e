"""Canonical sensor_data schema and conformance of foreign inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Signal columns of the sensor table, in table order.
SIGNAL_COLUMNS = [
    "battery_voltage_v",
    "battery_current_a",
    "depth_m",
    "humidity_pct",
    "imu_ax_mps2",
    "imu_ay_mps2",
    "imu_az_mps2",
]
IMU_COLUMNS = ["imu_ax_mps2", "imu_ay_mps2", "imu_az_mps2"]

# Identifier columns; `source` is optional in inputs.
ID_COLUMNS = ["timestamp_utc", "seq", "run_id", "source"]

# Columns every input must be able to supply (source is optional).
REQUIRED_COLUMNS = ["timestamp_utc", "seq", "run_id"] + SIGNAL_COLUMNS

CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in SIGNAL_COLUMNS]
    + [T.StructField("source", T.StringType())]
)
CANONICAL_COLUMNS = [f.name for f in CANONICAL_SCHEMA.fields]

# Canonical rows converted from a dropped CSV file, with the file's path.
INGEST_SCHEMA = T.StructType(CANONICAL_SCHEMA.fields + [T.StructField("path", T.StringType())])


# Larger counts are nanoseconds: as microseconds they would lie after the year 5000.
NANOS_FROM = 10**17

# How files of different writers can be read together: wide integers, timestamps as stored.
MIXED_FILES_SCHEMA = T.StructType([
    T.StructField(f.name, T.LongType()) if f.name in ("timestamp_utc", "seq") else f for f in CANONICAL_SCHEMA.fields])


def _timestamp(df: DataFrame, name: str) -> Column:
    """Coerce a timestamp column of any supported physical form to an instant."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        # Wall-clock values written without a zone are UTC by convention.
        return parse_utc_timestamp(c.cast("string"))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        # Stored counts since the epoch. Nanosecond timestamps are read as such, and in folders of
        # mixed files microsecond ones too; no instant of this century is in the range of both.
        return F.timestamp_micros(F.when(F.abs(c) >= NANOS_FROM, F.expr(f"`{name}` div 1000")).otherwise(c))
    if isinstance(dtype, T.StringType):
        return parse_utc_timestamp(c)
    return c.cast("timestamp")


def parse_utc_timestamp(text: Column) -> Column:
    """Lenient ISO-8601 parse: 'T' or space, 'Z', '+hh:mm' or no offset (UTC).

    Text without an offset is read as UTC whatever the session zone is; text
    that is empty, lacks a full date or is not a valid instant becomes NULL
    instead of failing.
    """
    t = F.trim(text)
    has_zone = F.endswith(t, F.lit("Z")) | t.rlike(r"(Z|z|[+-]\d\d:?\d\d)$")
    with_zone = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(r"^\d{4}-\d\d?-\d\d?"), with_zone.try_cast("timestamp"))


def conform(df: DataFrame) -> DataFrame:
    """Select the canonical columns by name with canonical types.

    Column order in the input does not matter; ``seq`` is widened to bigint;
    timestamps may be instants, zone-less, or nanosecond longs; a missing
    ``source`` column becomes NULL. Missing required columns raise.
    """
    present = set(df.columns)
    missing = [c for c in REQUIRED_COLUMNS if c not in present]
    if missing:
        raise ValueError(f"sensor input lacks columns: {missing}")
    cols = [_timestamp(df, "timestamp_utc").alias("timestamp_utc"),
            F.col("seq").cast("bigint").alias("seq"),
            F.col("run_id").cast("string").alias("run_id")]
    cols += [F.col(c).cast("double").alias(c) for c in SIGNAL_COLUMNS]
    cols.append((F.col("source").cast("string") if "source" in present
                 else F.lit(None).cast("string")).alias("source"))
    return df.select(*cols)
