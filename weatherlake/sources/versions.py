"""Tables that change while others read them, and survive a stop at any moment.

Nothing is overwritten.  A change writes the parts it concerns (a date, say) to new folders; then
one small file, the next entry of ``<table>/_current``, says which folder holds each part.  It
appears whole by a rename, so readers see the table before the change or after it, never between.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from weatherlake.sources import lake

POINTERS = "_current"
#: Partition column that tells the folders of one part's versions apart.
VERSION = "table_version"


class VersionedTable:
    """A table whose parts, one for each value of the column ``part``, are replaced as a whole.

    Without ``part`` the whole table is one part.  One writer at a time may change a table: of two,
    the later one fails and changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, part: str | None = None) -> None:
        self.spark, self.root, self.part = spark, root.rstrip("/"), part
        self._retired: list[list[str]] = []  # folders made here that later versions don't use
        self._made: set[str] = set()

    def _current(self) -> tuple[int, dict[str, str]]:
        """The number of the current version and the folder of each part."""
        files, folder = lake.file_system(self.spark, f"{self.root}/{POINTERS}")
        if not files.exists(folder):
            return 0, {}
        names = [f.getPath().getName() for f in files.listStatus(folder)]
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, {}
        text = self.spark.read.text(f"{self.root}/{POINTERS}/{number:012d}", wholetext=True).first()[0]
        return number, json.loads(text)

    def read(self, schema: StructType, parts: list | None = None) -> DataFrame:
        """The current version, or only the given parts of it; empty if nothing was ever written."""
        _, folders = self._current()
        paths = [path for part, path in folders.items() if parts is None or part in set(map(str, parts))]
        if not paths:
            return self.spark.createDataFrame([], schema)
        held = self.spark.read.schema(StructType([*schema.fields, StructField(VERSION, StringType())]))
        return held.option("basePath", self.root).parquet(*(f"{self.root}/{p}" for p in paths)).select(*schema.fieldNames())

    def replace(self, rows: DataFrame, parts: list | None = None) -> None:
        """Makes ``rows`` the new content of ``parts``; parts without rows leave the table."""
        version = uuid.uuid4().hex
        keys = [self.part, VERSION] if self.part else [VERSION]
        labelled = rows.withColumn(VERSION, F.lit(version))
        if self.part:
            labelled = labelled.hint("rebalance", self.part)  # few files a part, but large parts are split
        labelled.write.mode("append").partitionBy(*keys).parquet(self.root)
        changed = {str(p): f"{self.part}={p}/{VERSION}={version}" for p in parts or []} if self.part else {"": f"{VERSION}={version}"}
        written = {part: path for part, path in changed.items() if lake.exists(self.spark, f"{self.root}/{path}")}
        number, folders = self._current()
        kept = {part: path for part, path in folders.items() if part not in changed}
        self._point_to(number + 1, kept | written)
        self._made |= set(written.values())
        self._clean([path for part, path in folders.items() if part in changed])

    def _point_to(self, number: int, folders: dict[str, str]) -> None:
        files, place = lake.file_system(self.spark, f"{self.root}/{POINTERS}/{number:012d}")
        _, draft = lake.file_system(self.spark, f"{self.root}/{POINTERS}/.draft-{uuid.uuid4().hex}")
        out = files.create(draft)
        out.write(json.dumps(folders).encode())
        out.close()
        if files.exists(place) or not files.rename(draft, place):
            raise RuntimeError(f"{self.root} was changed by another writer")

    def _clean(self, replaced: list[str]) -> None:
        """Deletes folders that this object made and that two versions have done without."""
        self._retired.append([path for path in replaced if path in self._made])
        if len(self._retired) > 2:
            for path in self._retired.pop(0):
                files, folder = lake.file_system(self.spark, f"{self.root}/{path}")
                files.delete(folder, True)
