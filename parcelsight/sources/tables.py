"""Reading the raw tables and writing result tables.

Raw tables live in one folder as ``<name>.parquet``. They are always read with a
declared schema so a drifting file cannot change column types silently.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import schemas

def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (every row, every column)."""
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass
class Tables:
    """Lazily read raw tables of one folder, plus their cleaned forms.

    Cleaned tables are plain lazy plans; nothing is computed until an action.
    Spark broadcasts lookup tables by their real size, at planning or while it runs.
    """

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict)

    def raw(self, name: str) -> DataFrame:
        key = ("raw", name)
        if key not in self._cache:
            self._cache[key] = read_table(self.spark, self.base_dir, name)
        return self._cache[key]

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def lines(self) -> DataFrame:
        from ..operators import cleaning
        return self._memo("lines", lambda: cleaning.clean_lines(self.raw("raw_lines")))

    @property
    def deliveries(self) -> DataFrame:
        from ..operators import cleaning
        return self._memo("deliveries", lambda: cleaning.clean_deliveries(self.raw("raw_deliveries")))

    @property
    def ratings(self) -> DataFrame:
        from ..operators import cleaning
        return self._memo("ratings", lambda: cleaning.valid_ratings(self.raw("ratings")))

    @property
    def couriers(self) -> DataFrame:
        from ..operators import cleaning
        return self._memo("couriers", lambda: cleaning.clean_couriers(self.raw("couriers")))

    @property
    def products(self) -> DataFrame:
        return self._memo("products", lambda: self.raw("products"))

    @property
    def ingredients(self) -> DataFrame:
        return self._memo("ingredients", lambda: self.raw("ingredients"))

    @property
    def recipe_items(self) -> DataFrame:
        from ..operators import cleaning
        return self._memo("recipe_items", lambda: cleaning.normalize_recipes(self.raw("recipes")))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet. ``mode`` follows DataFrameWriter: overwrite, append,
    errorifexists (create only) or ignore (create if absent)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# Versioned tables. A write never replaces files in place: each run writes a new
# version folder and then a small commit marker; readers take the newest
# committed version, so a failed or concurrent write is never half-visible and
# nothing earlier is deleted.

def _stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _markers(spark: SparkSession, folder: str, schema: str):
    try:
        return spark.read.option("recursiveFileLookup", "true").schema(schema).json(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root``; return its folder."""
    spark = df.sparkSession
    version = _stamp()
    path = f"{root}/{name}/data/v={version}"
    write_table(df, path, mode="errorifexists", partition_by=partition_by)
    marker = spark.createDataFrame([(version,)], "version string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/{name}/_commits/{version}")
    return path


def current_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame | None:
    """The newest committed version of table ``name``, or None if it was never written."""
    markers = _markers(spark, f"{root}/{name}/_commits", "version string")
    if markers is None:
        return None
    latest = markers.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    return read_written(spark, f"{root}/{name}/data/v={latest}", schema)


# Logs of micro-batches. Each batch is a folder of its own; once BATCHES_TOGETHER of them are
# complete, they are also written together, in files of a good size, and readers take those.

BATCHES_TOGETHER = 100


def _newest(markers: DataFrame | None, key: str) -> dict[int, str]:
    return {} if markers is None else dict(markers.groupBy(key).agg(F.max("attempt")).collect())


def _merged(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """The newest attempt of each merged group of batches, by the group's number."""
    return _newest(_markers(spark, f"{root}/{name}/_merges", "together long, attempt string"), "together")


def _attempts(spark: SparkSession, folder: str, keys: str, paths: dict[int, str], schema) -> DataFrame:
    reader = spark.read.option("basePath", folder)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[f"{folder}/{keys}={key}/attempt={attempt}" for key, attempt in paths.items()]).drop("attempt")


def _single_batches(spark: SparkSession, root: str, name: str, attempts: dict[int, str], schema) -> DataFrame:
    rows = _attempts(spark, f"{root}/{name}/data", "batch_id", attempts, schema)
    return rows.withColumn("batch_id", (F.col("batch_id") if "batch_id" in rows.columns else F.lit(None)).cast("long"))


def _merge_batches(spark: SparkSession, root: str, name: str, together: int, schema, partition_by: list[str]) -> None:
    """Write the batches of one group together; a batch keeps its id in a column."""
    attempts = _newest(_markers(spark, f"{root}/{name}/_commits/{together}", "batch_id long, attempt string"), "batch_id")
    if not attempts:
        return
    attempt = _stamp()
    rows = _single_batches(spark, root, name, attempts, schema).hint("rebalance", *partition_by)
    write_table(rows, f"{root}/{name}/merged/together={together}/attempt={attempt}", "errorifexists", partition_by)
    marker = spark.createDataFrame([(together, attempt)], "together long, attempt string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/{name}/_merges/{together}-{attempt}")


def publish_batch(df: DataFrame, root: str, name: str, batch_id: int, partition_by: list[str] | None = None,
                  merge: bool = True) -> str:
    """Write one micro-batch of an append log. A replayed batch writes a new attempt
    that supersedes the earlier one; readers use the newest attempt per batch.

    ``merge=False`` is for logs of which only the last batch is ever read."""
    spark = df.sparkSession
    attempt, together = _stamp(), int(batch_id) // BATCHES_TOGETHER
    path = f"{root}/{name}/data/batch_id={batch_id}/attempt={attempt}"
    write_table(df, path, mode="errorifexists", partition_by=partition_by)
    marker = spark.createDataFrame([(int(batch_id), attempt)], "batch_id long, attempt string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/{name}/_commits/{together}/{batch_id}-{attempt}")
    if merge:
        done = max(_merged(spark, root, name), default=-1) + 1
        # Groups before this batch's are complete. A batch of a merged group can only be a late replay.
        for group in [*range(done, together), *([together] if together < done else [])]:
            _merge_batches(spark, root, name, group, df.schema, partition_by or [])
    return path


def batch_rows(spark: SparkSession, root: str, name: str, batch_id: int, schema) -> DataFrame | None:
    """Rows of one committed batch (its newest attempt), or None if there is none. Looks at the
    markers of that batch only, however many batches there are."""
    markers = _markers(spark, f"{root}/{name}/_commits/{batch_id // BATCHES_TOGETHER}/{batch_id}-*", "batch_id long, attempt string")
    attempt = markers.agg(F.max("attempt")).first()[0] if markers is not None else None
    return None if attempt is None else read_written(spark, f"{root}/{name}/data/batch_id={batch_id}/attempt={attempt}", schema)


def committed_batches(spark: SparkSession, root: str, name: str, schema=None,
                      before: int | None = None) -> DataFrame | None:
    """Rows of every committed batch (newest attempt each), with a ``batch_id`` column.

    ``before`` keeps only batches with a smaller id. Returns None when nothing
    qualifies. What passes through the driver is one marker for each merged group and
    for each batch since, at most twice ``BATCHES_TOGETHER``.
    """
    merged = _merged(spark, root, name)
    last = max(merged, default=-1)
    since = f"/{{{last + 1},{last + 2}}}" if merged else ""
    single = _newest(_markers(spark, f"{root}/{name}/_commits{since}", "batch_id long, attempt string"), "batch_id")
    if before is not None:
        single = {batch: attempt for batch, attempt in single.items() if batch < before}
        merged = {group: attempt for group, attempt in merged.items() if group * BATCHES_TOGETHER < before}
    rows = _single_batches(spark, root, name, single, schema) if single else None
    if merged:
        if schema is not None:
            fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
            schema = T.StructType([*fields, T.StructField("batch_id", T.LongType())])
        together = _attempts(spark, f"{root}/{name}/merged", "together", merged, schema).drop("together")
        if before is not None:
            together = together.where(F.col("batch_id") < before)
        rows = together if rows is None else rows.unionByName(together)
    return rows
