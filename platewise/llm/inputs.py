"""Input loaders for the corpus jobs and the pipeline.

An input directory contains ``documents``, ``labels``, ``embeddings`` and ``conversations`` as ``NAME.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from platewise.llm.byte_pairs import ByteRanks
from platewise.llm.tokenization import Vocabulary
from platewise.llm.toxicity import ToxicityModel, train_toxicity
from platewise.session import ARROW_BATCH_SETTING, SETTINGS

VOCABULARY_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table from ``input_dir``, setting the recommended Arrow batch size if the session has none configured."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, SETTINGS[ARROW_BATCH_SETTING])
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents in ``input_dir``, excluding the 20% holdout set."""
    labels = read_table(spark, input_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, input_dir, "documents"), labels)


def rotating_weights(place: Column) -> Column:
    """Assign the repeating weights 1, 2, 3 by each source's position in sorted order."""
    return place % 3 + 1


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the tokenizer file at ``path``, defaulting to ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``."""
    return Vocabulary.load(path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def load_ranks(path: str | None = None) -> ByteRanks:
    """Load the rank file at ``path``, defaulting to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
    return ByteRanks.load(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))


def is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
