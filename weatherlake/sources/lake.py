"""The data lake: dated datasets in the landing, cleansed and trusted layers.

Layout: ``<root>/<layer>/snapshot_date=<yyyy-MM-dd>/``.  A run writes one
date of one layer and replaces only that date, so reruns are idempotent and
other dates stay untouched.  Landing snapshots are JSON Lines exports of the
document collection; cleansed and trusted datasets are Parquet.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Lake zones: the three layers, plus the rows the dashboard serves.
LAYERS = ("landing", "cleansed", "trusted", "serving")
# Layers a cleaning or report job may write; landing is written only by the export.
WRITABLE_LAYERS = ("cleansed", "trusted")

_SNAPSHOT_DIR = re.compile(r"^snapshot_date=(\d{4}-\d{2}-\d{2})$")


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` in its terms."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the (possibly distributed) file system."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = file_system(spark, path)
    fs.mkdirs(hpath)


def dated_path(root: str, layer: str, run_date: dt.date | str, dataset: str | None = None) -> str:
    """``<root>/<layer>[/<dataset>]/snapshot_date=<run_date>``."""
    if layer not in LAYERS:
        raise ValueError(f"unknown lake layer {layer!r}; expected one of {LAYERS}")
    day = run_date.isoformat() if isinstance(run_date, dt.date) else str(run_date)
    dt.date.fromisoformat(day)
    parts = [root.rstrip("/"), layer] + ([dataset] if dataset else []) + [f"snapshot_date={day}"]
    return "/".join(parts)


def snapshot_dates(spark: SparkSession, root: str, layer: str = "landing") -> list[dt.date]:
    """Dates of the snapshots of ``layer``, from the folder listing (no data is read)."""
    fs, hpath = file_system(spark, f"{root.rstrip('/')}/{layer}")
    if not fs.exists(hpath):
        return []
    dates = []
    for status in fs.listStatus(hpath):
        m = _SNAPSHOT_DIR.match(status.getPath().getName())
        if status.isDirectory() and m:
            dates.append(dt.date.fromisoformat(m.group(1)))
    return sorted(dates)


def latest_snapshot_date(spark: SparkSession, root: str, layer: str = "landing") -> dt.date:
    """The greatest snapshot date of ``layer``, even when that snapshot is empty."""
    dates = snapshot_dates(spark, root, layer)
    if not dates:
        raise FileNotFoundError(f"no snapshot in {root}/{layer}")
    return dates[-1]


def write_layer(
    df: DataFrame,
    root: str,
    layer: str,
    run_date: dt.date | str,
    dataset: str | None = None,
) -> str:
    """Writes ``df`` as Parquet to one date of a cleansed or trusted dataset, replacing that date.

    An unknown layer, or ``landing``, is rejected before anything is written.
    Overwriting the dated folder (rather than dynamic partition overwrite)
    also replaces it when the new frame is empty.
    """
    if layer not in WRITABLE_LAYERS:
        raise ValueError(f"layer {layer!r} cannot be written here; expected one of {WRITABLE_LAYERS}")
    path = dated_path(root, layer, run_date, dataset)
    df.write.mode("overwrite").parquet(path)
    return path


def read_layer(
    spark: SparkSession,
    root: str,
    layer: str,
    run_date: dt.date | str,
    schema: StructType,
    dataset: str | None = None,
) -> DataFrame:
    """Reads one date of a Parquet dataset; other dates are never listed or read."""
    return spark.read.schema(schema).parquet(dated_path(root, layer, run_date, dataset))
