"""Intermediate results, materialized in the cluster's shared checkpoint directory.

They survive executor loss and truncate the lineage of iterative jobs. Their size is measured
during the write, so that a later join can decide whether to broadcast them.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, replace
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from wordheft.sources.filesystem import OwnedFolder, escape_glob

_owned_folders: dict[str, OwnedFolder] = {}


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame with its row count, uncompressed size and any ``totals``."""

    frame: DataFrame
    rows: int
    size_bytes: int
    totals: dict[str, Any]
    folder: str | None = None

    def select(self, *columns: Column | str) -> Snapshot:
        """Select or rename columns. The metrics remain valid as upper bounds."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column | str) -> Snapshot:
        """Filter rows. The metrics remain valid as upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def release(self) -> None:
        """Delete the files of a :func:`parquet_snapshot`. It must not be read afterwards."""
        if self.folder in _owned_folders:
            _owned_folders.pop(self.folder).remove()


def snapshot(table: DataFrame | Snapshot, **totals: Column) -> Snapshot:
    """Materialize a DataFrame as a reliable checkpoint. A snapshot is returned unchanged.

    ``totals`` are global aggregates, observed during the write without an extra Spark job.
    """
    if isinstance(table, Snapshot):
        return table
    checkpoint_folder(table.sparkSession)
    observed_df, observation = _observe_metrics(table, totals)
    return _build_snapshot(observed_df.checkpoint(), observation)


def parquet_snapshot(table: DataFrame, **totals: Column) -> Snapshot:
    """Materialize a DataFrame like :func:`snapshot`, but as Parquet.

    This has more startup overhead, but the storage can be released. Use it for loop state:
    a checkpoint inherits Spark's size estimate, which every self-join squares, so in a loop
    the estimates would soon grow large enough to stall query planning.
    """
    spark = table.sparkSession
    folder = create_scratch_folder(spark, "table")
    observed_df, observation = _observe_metrics(table, totals)
    observed_df.write.parquet(f"{folder}/rows")
    stored_df = spark.read.schema(table.schema).parquet(escape_glob(f"{folder}/rows"))
    return replace(_build_snapshot(stored_df, observation), folder=folder)


class LoopState:
    """The state of an iterative job. Only the latest iteration's snapshot is retained."""

    def __init__(self):
        self._current: Snapshot | None = None

    def advance(self, table: DataFrame, **totals: Column) -> Snapshot:
        """Materialize the next state, then release the previous one, which it may depend on."""
        previous, self._current = self._current, parquet_snapshot(table, **totals)
        if previous is not None:
            previous.release()
        return self._current


def checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, setting it if needed.

    The setting is optional only in local mode, where executors share the driver's disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or _get_local_temp_dir().name)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder that exists until :func:`cleanup_scratch_folders` runs."""
    folder = OwnedFolder(
        spark, f"{checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    _owned_folders[folder.path] = folder
    return folder.path


def cleanup_scratch_folders() -> None:
    """Remove the scratch folders that this process created."""
    while _owned_folders:
        _owned_folders.popitem()[1].remove()


def total_bytes(table: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory bytes of ``table``, rounding up."""
    column_sizes = (
        _size_estimate_sql(_quote_identifier(field.name), field.dataType)
        for field in table.schema
    )
    return F.expr(
        f"coalesce(sum({' + '.join(['8L', *column_sizes])}), 0) AS size_bytes"
    )


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local mode, removed at process exit."""
    return tempfile.TemporaryDirectory(prefix="wordheft-", ignore_cleanup_errors=True)


def _size_estimate_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _size_estimate_sql(
                f"{expr}.{_quote_identifier(field.name)}", field.dataType
            )
            for field in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _size_estimate_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        element_size = _size_estimate_sql("item", data_type.elementType)
        return f"24 + coalesce(aggregate({expr}, 0L, (bytes, item) -> bytes + {element_size}), 0)"
    return "24" if isinstance(data_type, DecimalType) else "8"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _observe_metrics(
    table: DataFrame, totals: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aggregates = [F.expr("count(*) AS rows"), total_bytes(table)]
    aggregates += [total.alias(name) for name, total in totals.items()]
    return table.observe(observation, *aggregates), observation


def _build_snapshot(df: DataFrame, observation: Observation) -> Snapshot:
    metrics = dict(observation.get)
    return Snapshot(df, metrics.pop("rows"), metrics.pop("size_bytes"), metrics)
