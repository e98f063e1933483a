from __future__ import annotations

from collections.abc import Iterator

import pytest

from platewise.llm.inputs import load_vocabulary
from platewise.llm.tokenization import Vocabulary


@pytest.fixture
def tiny_batches(spark) -> Iterator[None]:
    """Lower the Arrow batch size so that small inputs span multiple batches, as a large table would."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()
