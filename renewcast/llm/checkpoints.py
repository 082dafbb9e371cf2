"""Checkpoint intermediate DataFrames to shared storage, minimising their size and lifetime."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from renewcast.sources.filesystem import temporary_scope
from renewcast.sources.storage import create_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Most columns are hashes, which do not benefit from dictionary encoding.
# Small row groups keep the files splittable.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` so that it survives executor loss, and clean up its shuffle files."""
    return _write_and_reload(df, create_scratch_path(df.sparkSession, label))


def checkpoint_result(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``build`` and delete the intermediate checkpoints it created."""
    path = create_scratch_path(spark, label)
    with temporary_scope():
        return _write_and_reload(build(), path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.format("parquet").options(**_PARQUET_OPTIONS).save(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)
