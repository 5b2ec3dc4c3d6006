"""Apply batches of row-level change requests to a table keyed by `id`."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cartatlas.operators.ordering import with_global_row_number
from cartatlas.sinks.versioned import CommitMetadata, VersionedTable

logger = logging.getLogger(__name__)

FIND = "find"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


@dataclass(frozen=True)
class ChangeCounts:
    """Number of rows inserted, updated and deleted by a batch."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0


def get_last_assigned_id(table: VersionedTable, max_stored_id: int | None) -> int:
    """Return the highest id ever assigned in the table."""
    return max(max_stored_id or 0, table.notes.get("last_id", 0))


def collapse_updates_and_deletes(
    requests: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse updates and deletes to one row per `id`, with an `is_deleted` flag and the `latest` request's values."""
    return requests.groupBy("id").agg(
        F.bool_or(F.col("request_kind") == DELETE).alias("is_deleted"),
        F.max_by(F.struct(*value_cols), "request_id").alias("latest"),
    )


def _stage_updates_and_deletes(
    table: VersionedTable, requests: DataFrame
) -> tuple[list[str], dict[str, int]]:
    """Stage a table rewrite that applies the latest update per id and drops ids with any delete request."""
    value_cols = [name for name in table.schema.names if name != "id"]
    observation = Observation()
    retained_df = (
        table.read()
        .join(collapse_updates_and_deletes(requests, value_cols), "id", "left")
        .observe(
            observation,
            F.count_if(~F.col("is_deleted")).alias("updated"),
            F.count_if("is_deleted").alias("deleted"),
            F.max("id").alias("highest_id"),
        )
        .filter("is_deleted IS NOT TRUE")
    )
    current_values = F.coalesce("latest", F.struct(*value_cols)).alias("current")
    return (
        table.stage(retained_df.select("id", current_values).select("id", "current.*")),
        observation.get,
    )


def _stage_inserts(
    table: VersionedTable, requests: DataFrame, last_id: int
) -> tuple[list[str], int]:
    """Stage one row per request, assigning sequential ids after `last_id` in `request_id` order."""
    numbered_df = with_global_row_number(
        requests.drop("id"), ["request_id"], "id"
    ).withColumn("id", F.col("id") + last_id)
    observation = Observation()
    return (
        table.stage(numbered_df.observe(observation, F.count("*").alias("inserted"))),
        observation.get["inserted"],
    )


def apply_requests(
    table: VersionedTable,
    requests: DataFrame,
    batch_id: str,
    kinds: Collection[str] = (INSERT, UPDATE, DELETE),
    notes: CommitMetadata | None = None,
) -> ChangeCounts:
    """Apply requests of the given `kinds` in a single commit, as if run sequentially in `request_id` order.

    An update overwrites all values, including with nulls, and does not restore a deleted row. Updates and deletes
    ignore unknown ids and never affect rows inserted by the same batch. Ids are never reused. Batches are idempotent:
    reapplying one is a no-op that returns its original counts.
    """
    batch_key = f"batch:{batch_id}"
    if batch_key in table.notes:
        return ChangeCounts(**table.notes[batch_key])

    update_delete_kinds = [kind for kind in kinds if kind in (UPDATE, DELETE)]
    if update_delete_kinds:
        parts, metrics = _stage_updates_and_deletes(
            table, requests.filter(F.col("request_kind").isin(update_delete_kinds))
        )
    else:
        parts = table.parts
        metrics = table.read().agg(F.max("id").alias("highest_id")).first().asDict()
    last_id = get_last_assigned_id(table, metrics["highest_id"])

    new_parts, inserted_count = [], 0
    if INSERT in kinds:
        new_parts, inserted_count = _stage_inserts(
            table, requests.filter(F.col("request_kind") == INSERT), last_id
        )

    counts = ChangeCounts(
        inserted_count, metrics.get("updated", 0), metrics.get("deleted", 0)
    )
    table.commit(
        parts + new_parts,
        {
            batch_key: asdict(counts),
            "last_id": last_id + inserted_count,
            **(notes or {}),
        },
    )
    logger.info(
        "Batch %s: %d rows inserted, %d updated, %d deleted",
        batch_id,
        *asdict(counts).values(),
    )
    return counts
