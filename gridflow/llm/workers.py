"""Manage Python worker memory and broadcast vocabulary files, since workers share no filesystem with the driver."""

import ctypes
import gc
import hashlib
import os
import platform
from collections.abc import Callable
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession

from gridflow.sources.files import read_bytes

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

_tokenizer_cache: dict[tuple, Any] = {}


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about `BATCH_BYTES`, unless a size is already configured.

    Each running task holds several off-heap copies of its batch: in Arrow vectors, the socket buffer and the Python
    worker. A row larger than the limit is still sent whole, so results are unaffected.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. The Arrow and glibc allocators would otherwise retain it until process exit."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the local directory in TOKENIZER_DIR."""
    return f"{directory or Path(os.environ['TOKENIZER_DIR']).resolve().as_uri()}/{name}"


class BroadcastTokenizer:
    """A tokenizer that each worker builds once from a broadcast file and reuses, with its caches, across tasks.

    A worker caches one tokenizer at a time, so memory stays bounded when successive jobs use different tokenizers.
    """

    MAX_BYTES = 64 << 20

    def __init__(self, spark: SparkSession, path: str, factory: Callable[[bytes], Any]):
        content = read_bytes(spark, path, self.MAX_BYTES)
        self._key = (factory, hashlib.sha256(content).digest())
        self._content = spark.sparkContext.broadcast(content)

    def load(self) -> Any:
        if self._key not in _tokenizer_cache:
            _tokenizer_cache.clear()
            _tokenizer_cache[self._key] = self._key[0](self._content.value)
        return _tokenizer_cache[self._key]
