"""Load and broadcast the vocabulary files of public tokenizers."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 64_000_000


def broadcast_vocabulary(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast the bytes of a vocabulary file so that executors do not need a local copy.

    A relative ``file`` is resolved against the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return spark.sparkContext.broadcast(path.read_bytes())
