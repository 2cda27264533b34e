"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

import fathomkit
from fathomkit.session import new_work_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    For results that are read several times or that end a long lineage: a lost
    executor then costs a read of the files, not the work before them.
    """
    folder = new_work_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


_shipped: set[str] = set()  # applications whose workers have the package


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, which run its functions, once per application."""
    if spark.sparkContext.applicationId not in _shipped:
        home = os.path.dirname(os.path.abspath(fathomkit.__file__))
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/fathomkit", "zip", os.path.dirname(home), os.path.basename(home))
        spark.sparkContext.addPyFile(archive)
        _shipped.add(spark.sparkContext.applicationId)
