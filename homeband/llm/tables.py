"""Helpers for loading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from homeband.sources.tables import table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer file ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise FileNotFoundError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, name)
