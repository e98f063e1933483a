"""Read and write newline-delimited JSON, the format used to exchange tables with the analytics store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline_outer

from platewise.functions import json_shapes
from platewise.functions.json_shapes import (
    JSON_WRITE_OPTIONS,
    JsonDocument,
    ObjectSchema,
    serialize_json,
    with_documents,
)
from platewise.functions.money import MONEY_TYPE
from platewise.schemas import Schema
from platewise.sources.changes import CHANGE_COLUMN
from platewise.sources.tables import Table

_REQUIRED_SHAPES = {
    "string": json_shapes.TEXT,
    "timestamp": json_shapes.TIMESTAMP,
    "boolean": json_shapes.BOOLEAN,
    "int": json_shapes.INT32,
    "bigint": json_shapes.INT64,
    MONEY_TYPE: json_shapes.AMOUNT,
}
_OPTIONAL_SHAPES = {
    "string": json_shapes.OPTIONAL_TEXT,
    "timestamp": json_shapes.OPTIONAL_TIMESTAMP,
}


def append_ndjson(df: DataFrame, path: str, schema: Schema) -> None:
    """Append one JSON object per row to a directory, with money as strings and timestamps in RFC 3339."""
    df.select(serialize_json(_build_json_shape(schema))).write.mode("append").text(path)


def read_ndjson(
    spark: SparkSession, path: str, schema: Schema
) -> tuple[DataFrame, DataFrame]:
    """Read a directory and return the valid typed rows, plus the ``file`` and ``line`` of each malformed record.

    Blank lines are skipped. Missing or mistyped values are never coerced to null or zero.
    """
    document = JsonDocument("_row", "line", _build_json_shape(schema))
    lines_df = spark.read.text(path).selectExpr(
        "value AS line", "_metadata.file_path AS file"
    )
    parsed_df = with_documents(lines_df.filter(col("line").rlike(r"\S")), document)
    valid_df = parsed_df.filter(document.is_well_formed).selectExpr(
        *document.shape.columns(document.root)
    )
    return valid_df, parsed_df.filter(f"NOT {document.is_well_formed}").select(
        "file", "line"
    )


class NdjsonChangeFeed:
    """An append-only NDJSON export of a keyed table's changes, with one directory per batch.

    Deleted rows are written again as tombstones under ``_withdrawn``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self._added = _NdjsonWriter(spark, path, schema)
        self._withdrawn = _NdjsonWriter(spark, f"{path}/_withdrawn", schema)

    def extend(self, batch_id: int, changes_df: DataFrame) -> None:
        """Export a batch's changes, unless an earlier attempt already committed them."""
        for writer, sign in ((self._withdrawn, -1), (self._added, 1)):
            df = changes_df.filter(col(CHANGE_COLUMN) == sign)
            if not df.isEmpty():
                writer.commit(df, batch_id)

    def read(self) -> DataFrame:
        """Return the exported rows that have not been deleted, each with its raw ``line``."""
        lines_df = self._added.read()
        if self._withdrawn.commits():
            lines_df = lines_df.exceptAll(self._withdrawn.read())
        parsed = array(from_json("value", self._added.fields.ddl, JSON_WRITE_OPTIONS))
        return lines_df.select(inline_outer(parsed), col("value").alias("line"))


class _NdjsonWriter(Table):
    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        super().__init__(spark, path)
        self.fields = schema

    def read(self) -> DataFrame:
        return self.spark.read.text(
            [self._folder(commit_id) for commit_id in self.commits()]
        ).select("value")

    def _write(self, df: DataFrame, path: str) -> None:
        append_ndjson(df, path, self.fields)


def _build_json_shape(schema: Schema) -> ObjectSchema:
    return ObjectSchema(
        {
            column: (
                _OPTIONAL_SHAPES if column in schema.optional else _REQUIRED_SHAPES
            )[column_type]
            for column, column_type in schema.types.items()
        }
    )
