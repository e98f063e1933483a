"""UUID validation and deterministic id generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, md5, regexp_replace

UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def is_uuid(text: Column) -> Column:
    """Return whether the entire string is a lowercase, hyphenated UUID."""
    return text.rlike(rf"\A{UUID_PATTERN}\z")


def derived_id(entity_type: str, *natural_key: Column | str) -> Column:
    """Return a deterministic, name-based (version 3) UUID for an entity type and natural key.

    Task retries and reruns produce the same id, and the version digit prevents collisions with the
    random (version 4) ids that the services generate.
    """
    digest = md5(concat_ws(":", lit(entity_type), *natural_key))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
