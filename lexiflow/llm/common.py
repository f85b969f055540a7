"""Helpers shared by the corpus operators: bounded Arrow batches and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiflow.session import new_scratch_dir

ROWS_AT_A_TIME = 256


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    """Cut incoming Arrow batches into short ones, so few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Cuts the lineage without depending on any executor's disk: tasks that are
    run again after an executor is lost read the same files.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` made and that nothing reads any more."""
    jvm = spark.sparkContext._jvm
    for folder in {name.rpartition("/")[0] for name in table.inputFiles()}:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def join_values(rows: DataFrame, values: DataFrame, key: str, weight: str) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has one row per ``key``, when few keys may hold most rows.

    ``weight`` is a column of ``values`` with the number of ``rows`` of its key;
    it is left out of the result.  Keys with over a thousandth of all rows number
    less than a thousand, so their values are broadcast; only the rows of other
    keys are exchanged.
    """
    total = values.agg(F.sum(weight)).first()[0] or 0
    common = F.col(weight) * 1000 > total
    heavy = F.broadcast(values.where(common).drop(weight))
    light = rows.join(heavy.select(key), key, "left_anti").join(values.where(~common).drop(weight), key)
    return rows.join(heavy, key).unionByName(light)
