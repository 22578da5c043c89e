"""Helpers for locating and broadcasting tokenizer files."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary (a few megabytes) under the key "file", so executors need no local copy.

    Each Python worker loads the dict once, and its tasks use it to cache objects built from the file.
    """
    return spark.sparkContext.broadcast(
        {"file": Path(path).read_text(encoding="utf-8")}
    )
