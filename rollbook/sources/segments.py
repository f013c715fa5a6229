"""Partitioned datasets, where each batch reads and rewrites only the affected partitions (segments).

A layout is a SQL partition expression. It returns a date or a number, which are much cheaper to sort than strings.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollbook.functions.sql import unique_column_name
from rollbook.operators.sizing import fits_one_task, limit
from rollbook.sources.database import DENSE_COMPRESSION, Dataset
from rollbook.sources.files import Folder

# Partition expression shared by attendance and all other datasets partitioned by class date.
BY_CLASS_WEEK = "trunc(class_date, 'week')"
# The placeholder that Spark uses in directory names for a null partition value.
NULL_SEGMENT = "__HIVE_DEFAULT_PARTITION__"


def build_hash_partition_expr(spark: SparkSession, *key_columns: str) -> str:
    """Build a hash partition expression for a table that is only accessed by key."""
    return f"pmod(xxhash64({', '.join(key_columns)}), {limit(spark, 'keySegments')})"


@dataclass(frozen=True)
class Segments:
    """A dataset split into the partitions that a batch rewrites (``reopened``) and the rest (``untouched``)."""

    layout: str
    reopened: Dataset
    untouched: Dataset

    @classmethod
    def touched_by(
        cls, df: DataFrame, dataset: Dataset, partition_expr: str
    ) -> "Segments":
        """Select the partitions affected by ``df``, or the whole dataset if it does not use ``partition_expr`` yet."""
        if dataset.layout != partition_expr:
            return cls(partition_expr, dataset, replace(dataset, paths=()))
        partitions = df.selectExpr(f"{partition_expr} AS segment").distinct()
        affected_values = {
            value or NULL_SEGMENT
            for value, in partitions.selectExpr("string(segment)").collect()
        }
        affected_paths = [
            path for path in dataset.paths if path.rpartition("=")[2] in affected_values
        ]
        unaffected_paths = sorted(set(dataset.paths) - set(affected_paths))
        return cls(
            partition_expr,
            replace(dataset, paths=affected_paths),
            replace(dataset, paths=unaffected_paths),
        )


@dataclass(frozen=True)
class ReplaceSegments:
    """Replace the affected partitions with ``rows``. ``private`` columns are stored but hidden from readers.

    Small partitions are rebalanced into one file each. Large ones are written directly by the tasks that hold their
    rows, which avoids shuffling rows that a merge leaves unchanged.
    """

    rows: DataFrame
    segments: Segments
    private: Collection[str] = ()

    def write(self, location: str, previous: Dataset | None) -> Dataset:
        partition_column = unique_column_name(self.rows, "segment")
        partition_expr = self.segments.layout
        df = self.rows.withColumn(partition_column, expr(partition_expr))
        if fits_one_task(self.segments.reopened.read(self.rows.sparkSession)):
            df = df.hint("rebalance", partition_column)
        df.write.parquet(
            location, partitionBy=partition_column, compression=DENSE_COMPRESSION
        )
        new_paths = [
            f"{location}/{name}"
            for name in Folder(self.rows.sparkSession, location).names(partition_column)
        ]
        public_columns = {
            name: data_type
            for name, data_type in self.rows.dtypes
            if name not in self.private
        }
        return Dataset(
            public_columns,
            [*self.segments.untouched.paths, *new_paths],
            layout=partition_expr,
        )
