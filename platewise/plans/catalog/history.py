"""Incrementally maintain the three catalog tables and their version history (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by

from platewise.domain import MENU_TOPIC
from platewise.operators import catalog
from platewise.operators.catalog import ENTITIES, FOOD, CatalogEntity
from platewise.operators.commands import flag_late_arrivals
from platewise.operators.keyed import union_by_name
from platewise.plans.state import Platform
from platewise.schemas import LOGS
from platewise.session import run_concurrently, materialize
from platewise.sources.buckets import BucketedTable
from platewise.sources.journal import Journal, JournalRevision

DEFAULT_CUTOFFS = tuple(datetime(2025, 2, day, tzinfo=timezone.utc) for day in (3, 5))

_OUTPUT_COLUMNS = ("parent_id", "name", "description", "price", "is_active")


def catalog_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Split the catalog changes at the ``cuts`` timestamps, apply one run per period, and return all row versions."""
    stored = StoredCatalog(Platform(spark, data_dir, out_dir))
    for run_no, (start, end) in enumerate(pairwise([None, *sorted(cuts), None]), 1):
        changes = stored.platform.requests("catalog_changes", before=end)
        stored.update(
            changes if start is None else changes.filter(col("ts") >= start), run_no
        )
    versions = union_by_name(
        _with_common_columns(entity, stored.history(entity).read())
        for entity in ENTITIES
    )
    return versions.select("entity", "id", *catalog.VERSION_COLUMNS, *_OUTPUT_COLUMNS)


def catalog_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = datetime(2025, 2, 4, tzinfo=timezone.utc),
) -> DataFrame:
    """Apply any new catalog changes, then return a point-in-time snapshot read only from the history tables."""
    stored = StoredCatalog(Platform(spark, data_dir, out_dir))
    stored.update(stored.platform.requests("catalog_changes"))
    snapshot = union_by_name(
        _with_common_columns(
            entity, catalog.get_versions_as_of(stored.history(entity).read(), as_of)
        )
        for entity in ENTITIES
    )
    return snapshot.select("entity", "id", "version_no", "valid_from", *_OUTPUT_COLUMNS)


def late_catalog_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the on-time catalog changes, then the late-arriving ones, and return the resulting corrections.

    A change is late if one that arrived before it has a later timestamp. The result has a row for each late change,
    and for each on-time change whose verdict now differs from ``verdict_before``. ``action`` shows whether its message
    was added to or retracted from the menu topic. Accepted changes include their version's ``version_no`` and
    ``valid_to``.
    """
    stored = StoredCatalog(Platform(spark, data_dir, out_dir))
    changes = stored.platform.requests("catalog_changes")
    flagged_changes = materialize(flag_late_arrivals(changes, changes.columns))
    for predicate in ("NOT is_late", "is_late"):
        stored.update(flagged_changes.filter(predicate).select(*changes.columns))
    records = stored.platform.warehouse.topic(MENU_TOPIC).records()
    versions = union_by_name(
        stored.history(entity).read().select("seq", "version_no", "valid_to")
        for entity in ENTITIES
    )
    return (
        flagged_changes.join(stored.journal.outcomes(), ["seq", "ts", "target_id"])
        .filter("is_late OR verdict != first_verdict")
        .join(
            records.groupBy("seq").agg(max_by("action", "revision").alias("action")),
            "seq",
            "left",
        )
        .join(versions, "seq", "left")
        .selectExpr(
            *("seq", "ts", "entity", "op", "target_id", "is_late"),
            *(
                "if(is_late, NULL, first_verdict) AS verdict_before",
                "verdict",
                "action",
                "version_no",
                "valid_to",
            ),
        )
    )


class StoredCatalog:
    """The catalog stored in a warehouse. Each run needs only its own changes, which may arrive out of order.

    Only a create can affect the verdicts for other rows, so any other late change triggers re-evaluation of
    just its own target.
    """

    def __init__(self, platform: Platform) -> None:
        self.platform = platform
        schema = f"{LOGS['catalog_changes'].ddl}, run_no int, verdict string"
        self.journal = Journal(
            platform.warehouse,
            "catalog_changes",
            schema,
            "target_id",
            col("op") == "create",
        )
        self._storers = {
            entity.table: partial(self._store, entity) for entity in ENTITIES
        }

    def history(self, entity: CatalogEntity) -> BucketedTable:
        """Return the entity's history table, which has all source columns plus ``catalog.VERSION_COLUMNS``."""
        initial_versions = catalog.build_initial_versions(
            self.platform.export.read(entity.table)
        )
        return self.platform.warehouse.bucketed(
            f"history/{entity.table}", "id", initial_versions
        )

    def update(self, changes: DataFrame, run_no: int = 1) -> DataFrame:
        """Evaluate, store and publish the new changes, and return the verdicts for all input changes."""
        verdicts = self.judge(changes, run_no)
        self.journal.deliver(topic=self._announce, **self._storers)
        return verdicts

    def judge(self, changes: DataFrame, run_no: int = 1) -> DataFrame:
        """Record only the verdicts and rejections, deferring table updates and events to the next run.

        The run is numbered ``run_no``, or the next available number if that is higher.
        """
        if last_batch := self.journal.entries.batches()[-1:]:
            self.journal.deliver(**self._storers)
            (last_run_no,) = (
                self.journal.entries.changes(last_batch).agg(F.max("run_no")).first()
            )
            run_no = max(run_no, (last_run_no or 0) + 1)
        return self.journal.process(
            changes.withColumn("run_no", lit(run_no)), self._judge
        )

    def _judge(self, new_changes: DataFrame, replayed_changes: DataFrame) -> DataFrame:
        changes = new_changes.unionByName(replayed_changes.drop("verdict"))

        def get_prior_rows(entity: CatalogEntity) -> DataFrame:
            referenced_rows = self.platform.table(entity.table).around(
                catalog.get_referenced_ids(changes, entity)
            )
            return referenced_rows.join(
                catalog.get_accepted_changes(replayed_changes, entity).filter(
                    "op = 'create'"
                ),
                "id",
                "anti",
            )

        return catalog.evaluate_changes(changes, *map(get_prior_rows, ENTITIES))

    def _store(self, entity: CatalogEntity, revision: JournalRevision) -> None:
        history = self.history(entity)
        revised_changes = catalog.get_accepted_changes(revision.changes, entity)
        ids = revised_changes.select("id").distinct()
        retained_versions = history.find(ids).join(
            revised_changes.withColumnRenamed("ts", "valid_from"),
            ["seq", "valid_from"],
            "anti",
        )
        versions = materialize(
            catalog.extend_history(entity, retained_versions, revision.verdicts)
        )
        run_concurrently(
            self.platform.spark,
            lambda: history.put(ids, versions),
            lambda: self.platform.table(entity.table).put(
                ids, versions.filter(isnull("valid_to"))
            ),
        )

    def _announce(self, revision: JournalRevision) -> None:
        messages = map(catalog.menu_messages, (revision.verdicts, revision.replaced))
        self.platform.warehouse.publish(MENU_TOPIC, *messages)


def _with_common_columns(entity: CatalogEntity, versions: DataFrame) -> DataFrame:
    parent_key = "category_id" if entity is FOOD else entity.parent
    return versions.withColumns(
        {
            "entity": lit(entity.name),
            "parent_id": col(parent_key),
            "is_active": col(entity.flag),
        }
    )
