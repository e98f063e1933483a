"""Strictly typed JSON parsing and serialization on top of ``from_json`` and ``to_json``.

``from_json`` alone is lenient: it coerces numbers to strings, fills missing fields with nulls and
ignores anything after the first value. A ``JsonSchema`` declares a document once and provides the Spark
schema to parse it with, a validation predicate, and the conversions in both directions. Schemas generate
SQL strings, so a document with dozens of fields is sent to the JVM as a single expression.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, to_json

from platewise.functions.ids import UUID_PATTERN
from platewise.functions.money import MONEY_TYPE

JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

_RFC_3339_PATTERN = r"\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)"
_PLAIN_AMOUNT_PATTERN = r"-?\d{1,8}(\.\d\d?)?"
# Matches a numeric field value with an exponent or more than two decimal places. A quote after a letter or
# digit always closes a string, so this never matches inside a string literal.
_NON_PLAIN_NUMBER_PATTERN = (
    r'("(?<=\w")\s*:\s*-?\d++)(?:(?:\.\d++)?[eE][+-]?\d++|\.\d{3,}+)(?![eE])'
)
# Spark's cast rejects leap seconds and offsets beyond 18 hours, so parse up to the minute and apply both as intervals.
_FALLBACK_TIMESTAMP_SQL = (
    "try_cast(upper(left(@, 16)) || ':00Z' AS timestamp_ltz)"
    r" + try_cast(regexp_extract(@, r'^.{17}(([0-5]\d|60)(\.\d{1,6})?)') AS interval second)"
    r" - try_cast(if(upper(@) LIKE '%Z', '0:0', regexp_extract(@, r'[+-]([01]\d|2[0-3]):\d\d$', 0))"
    " AS interval hour to minute)"
)
_PARSE_TIMESTAMP_SQL = (
    f"coalesce(try_cast(upper(@) AS timestamp_ltz), {_FALLBACK_TIMESTAMP_SQL})"
)
# An unguessable field name, so that no payload can close or spoof the wrapper object it is parsed in.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'error')"
)


@dataclass(frozen=True)
class ScalarSchema:
    """Schema for a scalar value. In the SQL templates, ``@`` is the placeholder for the value."""

    column_type: str
    parsed_type: str
    test: str
    to_column: str = "@"
    to_wire: str = "@"

    def check(self, value: str) -> str:
        return self.test.replace("@", value)

    def read(self, value: str) -> str:
        return self.to_column.replace("@", value)

    def write(self, value: str) -> str:
        return self.to_wire.replace("@", value)


@dataclass(frozen=True)
class ObjectSchema:
    """Schema for an object with the given fields. Extra fields are allowed and field order is ignored."""

    fields: Mapping[str, JsonSchema]

    @property
    def column_type(self) -> str:
        return f"struct<{','.join(f'{name}:{schema.column_type}' for name, schema in self.fields.items())}>"

    @property
    def parsed_type(self) -> str:
        return f"struct<{','.join(f'{name}:{schema.parsed_type}' for name, schema in self.fields.items())}>"

    def check(self, value: str) -> str:
        return " AND ".join(
            schema.check(f"{value}.{name}") for name, schema in self.fields.items()
        )

    def columns(self, value: str) -> list[str]:
        """Return one aliased, typed SQL expression per field."""
        return [
            f"{schema.read(f'{value}.{name}')} AS {name}"
            for name, schema in self.fields.items()
        ]

    def read(self, value: str) -> str:
        return f"struct({', '.join(self.columns(value))})"

    def write(self, value: str | None = None) -> str:
        """Return SQL for the wire format of the struct ``value``, or of the matching top-level columns if omitted."""
        prefix = f"{value}." if value else ""
        fields = [
            f"{schema.write(prefix + name)} AS {name}"
            for name, schema in self.fields.items()
        ]
        return f"struct({', '.join(fields)})"


@dataclass(frozen=True)
class ArraySchema:
    """Schema for a possibly empty array of objects."""

    element: ObjectSchema

    @property
    def column_type(self) -> str:
        return f"array<{self.element.column_type}>"

    @property
    def parsed_type(self) -> str:
        return f"array<{self.element.parsed_type}>"

    def check(self, value: str) -> str:
        return f"forall({value}, element -> {self.element.check('element')})"

    def read(self, value: str) -> str:
        return f"transform({value}, element -> {self.element.read('element')})"

    def write(self, value: str) -> str:
        return f"transform({value}, element -> {self.element.write('element')})"


JsonSchema = ScalarSchema | ObjectSchema | ArraySchema

ANY_VALUE = ScalarSchema("string", "string", "true")
UUID = ScalarSchema("string", "string", rf"@ RLIKE r'\A{UUID_PATTERN}\z'")
INT32 = ScalarSchema("int", "int", "@ IS NOT NULL")
INT64 = ScalarSchema("bigint", "bigint", "@ IS NOT NULL")
BOOLEAN = ScalarSchema("boolean", "boolean", "@ IS NOT NULL")
TEXT = ScalarSchema(
    "string", "variant", "schema_of_variant(@) = 'STRING'", "cast(@ AS string)"
)
OPTIONAL_TEXT = replace(
    TEXT, test="nvl(schema_of_variant(@), 'VOID') IN ('STRING', 'VOID')"
)
TIMESTAMP = ScalarSchema(
    "timestamp",
    "string",
    rf"@ RLIKE r'\A{_RFC_3339_PATTERN}\z' AND {_PARSE_TIMESTAMP_SQL} IS NOT NULL",
    _PARSE_TIMESTAMP_SQL,
)
OPTIONAL_TIMESTAMP = replace(TIMESTAMP, test=f"(@ IS NULL OR {TIMESTAMP.test})")
AMOUNT = ScalarSchema(
    MONEY_TYPE,
    "variant",
    rf"cast(@ AS string) RLIKE r'\A{_PLAIN_AMOUNT_PATTERN}\z'",
    f"try_cast(@ AS {MONEY_TYPE})",
    "cast(@ AS string)",
)


def enum_schema(*allowed_values: str) -> ScalarSchema:
    """Return a schema for a string that must exactly match one of the allowed values."""
    return ScalarSchema(
        "string", "string", f"@ IN ({', '.join(map(repr, allowed_values))})"
    )


@dataclass(frozen=True)
class JsonDocument:
    """A JSON column ``text`` to validate against the schema ``shape`` and parse into the column ``name``.

    Rows where ``only_if`` is not true are not parsed and are treated as malformed.
    """

    name: str
    text: str
    shape: JsonSchema
    only_if: str = "true"

    @property
    def parse(self) -> str:
        text = self.text
        if MONEY_TYPE in self.shape.column_type:
            # Parsing loses a number's notation, so rewrite non-plain numbers to a value that fails amount validation.
            text = f"regexp_replace({text}, r'{_NON_PLAIN_NUMBER_PATTERN}', '$1.001')"
        # Inside a wrapper object, trailing content becomes either a syntax error or an extra key.
        wrapped = f"""concat('{{"{_SENTINEL_KEY}":{{"value":', {text}, ',"{_SENTINEL_KEY}":null}}}}')"""
        schema = f"{_SENTINEL_KEY} map<string, {self.shape.parsed_type}>, error string"
        return f"from_json(if({self.only_if}, {wrapped}, NULL), '{schema}', {_STRICT_JSON_OPTIONS})"

    @property
    def root(self) -> str:
        """SQL for the parsed value, before type conversion."""
        return f"get(map_values({self.name}.{_SENTINEL_KEY}), 0)"

    @property
    def is_well_formed(self) -> str:
        """SQL predicate for whether the text is exactly one JSON value matching the schema. Never null."""
        is_single_value = f"map_keys({self.name}.{_SENTINEL_KEY}) = array('value', '{_SENTINEL_KEY}') AND {self.name}.error IS NULL"
        # Unlike AND, if() guarantees that the field checks are skipped for rows that were not parsed.
        return f"(if({is_single_value}, {self.shape.check(self.root)}, NULL) IS TRUE)"

    @property
    def value(self) -> str:
        """SQL for the typed value, which is null if the text is malformed."""
        return f"if({self.is_well_formed}, {self.shape.read(self.root)}, NULL)"


def with_documents(rows: DataFrame, *documents: JsonDocument) -> DataFrame:
    """Add a parsed column for each JSON document.

    The columns pass through a generator, which blocks Catalyst's predicate pushdown. Otherwise the parse
    would be inlined into every filter condition and evaluated once per field. Parsing happens in a separate
    projection because size estimates ignore generator output, and an underestimate would cause a large
    table to be broadcast.
    """
    parse_exprs = ", ".join(
        f"{document.parse} AS {document.name}" for document in documents
    )
    return rows.selectExpr("*", f"struct({parse_exprs}) AS _parsed").selectExpr(
        *rows.columns, "inline(array(_parsed))"
    )


def serialize_json(schema: ObjectSchema) -> Column:
    """Serialize the columns matching the schema's field names to a JSON string."""
    return to_json(expr(schema.write()), JSON_WRITE_OPTIONS)
