"""Pipeline from raw documents to a source-weighted mix of token ids, with each stage's output written as Parquet.

Every stage processes untruncated text, returns empty output for empty input, and passes other columns through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from platewise.llm.credentials import redact_secrets
from platewise.llm.frames import null_to_empty, packed, unpack_row
from platewise.llm.inputs import (
    load_vocabulary,
    read_table,
    rotating_weights,
    train_toxicity_model,
)
from platewise.llm.mixing import mix_sources
from platewise.llm.near_duplicates import drop_near_duplicates
from platewise.llm.tokenization import round_trip
from platewise.llm.toxicity import drop_toxic
from platewise.session import new_temp_path


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the input directory's labels.

    Null text is scored as empty. Only the text is scored, so duplicate rows are all kept or all dropped.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, linked by 80% overlap of five-word shingles.

    Text that is null or has no words matches nothing, and rows with a null id are all kept. Rows with the same
    id and text are reduced to one.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a redaction marker. All rows are kept, including duplicates.

    Null text stays null. ``n_chars`` is added or overwritten with the length of the redacted text.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that the sources match their target weights.

    A null source is its own group, null or empty text is kept once, and duplicate rows are sampled equally often.
    """
    return mix_sources(docs, rotating_weights)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ``ids`` and flag whether they decode back to the original.

    Null or empty text yields no ids. Existing ``ids``, ``n_tokens`` and ``lossless`` columns are overwritten.
    """
    metric_cols = {
        "n_tokens": size("ids").cast("long"),
        "lossless": col("decoded") == null_to_empty("text"),
    }
    encoded_df = round_trip(packed(docs, "text"), load_vocabulary())
    return unpack_row(encoded_df, ids=col("ids"), **metric_cols).drop("text")


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("secrets", redact),
    ("mixing", mix),
    ("tokenization", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the input directory's documents and return the final stage's output.

    Each stage writes to a new ``<out_dir>/<stage name>``. ``out_dir`` defaults to a path in the session's shared directory.
    """
    out_dir = out_dir or new_temp_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
