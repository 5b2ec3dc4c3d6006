"""Apply batches of row-level requests to a stored report table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartatlas.operators.joins import Lookup
from cartatlas.operators.ordering import (
    RunningAggregate,
    with_global_row_number,
    with_running_aggregates,
)
from cartatlas.sinks.report_store import ReportStore, ReportTable
from cartatlas.sinks.row_changes import (
    DELETE,
    FIND,
    INSERT,
    UPDATE,
    ChangeCounts,
    get_last_assigned_id,
)
from cartatlas.sinks.versioned import VersionedTable
from cartatlas.workspace import materialize

_AUDIT_SCHEMA = "request_id bigint, request_kind string"


def open_editable_copy(
    spark: SparkSession, folder: str, parquet_path: str, schema: str
) -> VersionedTable:
    """Open an editable copy of a stored report. `request_id` and `request_kind` record each row's last write."""
    table = VersionedTable(spark, folder, f"{schema}, {_AUDIT_SCHEMA}")
    table.start_from(parquet_path)
    return table


def _resolve_requests(
    existing: DataFrame, requests: DataFrame, table: ReportTable
) -> DataFrame:
    """Compute each request's result in `request_id` order. Range partitioning spreads hot keys across tasks."""
    kind = F.col("request_kind")
    request_id = F.col("request_id")
    running_state = with_running_aggregates(
        requests.select(
            "request_id", "request_kind", "id", F.struct(*table.columns).alias("given")
        ),
        ["request_id"],
        RunningAggregate(
            "last_update",
            "max",
            F.when(kind == UPDATE, F.struct("request_id", "given")),
        ),
        RunningAggregate("first_delete", "min", F.when(kind == DELETE, request_id)),
        within=["id"],
    )
    targets = Lookup(requests.select("id").distinct()).join_to(
        existing, ["id"], "left_semi"
    )
    joined = Lookup(
        targets.select("id", F.struct(*table.columns).alias("stored"))
    ).join_to(running_state, ["id"], "left")
    has_target = F.isnotnull("stored") & (
        request_id <= F.coalesce("first_delete", request_id)
    )
    row_count = F.when(
        (kind == INSERT) | kind.isin(FIND, UPDATE, DELETE) & has_target, 1
    ).otherwise(0)
    found_row = F.when(
        (kind == FIND) & has_target, F.coalesce("last_update.given", "stored")
    )
    results = joined.withColumns({"row_count": row_count, "found": found_row})
    return results.select("request_id", "request_kind", "row_count", "found.*")


def serve_requests(
    store: ReportStore, table: ReportTable, requests: DataFrame, batch_id: str
) -> tuple[DataFrame, ChangeCounts]:
    """Apply find, insert, update and delete requests to a report table atomically, as if run sequentially.

    Each result has a `row_count`, and a find also returns the row's values at that point in the batch. Replaying a
    batch writes nothing and returns its original change counts, but the results reflect the current table state.
    """
    results = materialize(_resolve_requests(store.read(table), requests, table))
    return results, store.apply(table, requests, batch_id)


def upsert_products(table: VersionedTable, ranking: DataFrame) -> None:
    """Upsert a ranking's sales counts into an editable product report, deduplicating by category and title.

    The latest existing row for each key is retained with its ID. `request_kind` records whether the row was updated
    or inserted, and is null for rows that are not in the ranking.
    """
    last_id = get_last_assigned_id(table, table.read().agg(F.max("id")).first()[0])
    incoming = with_global_row_number(
        ranking, ["category", "good"], "number"
    ).selectExpr(
        "category",
        "good AS title",
        "sales_count AS new_count",
        f"number + {last_id} AS new_id",
    )
    existing_id, new_id = F.max("id"), F.max("new_id")
    merged = (
        table.read()
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("category", "title")
        .agg(
            F.coalesce(existing_id, new_id).alias("id"),
            F.coalesce(F.max("new_count"), F.max_by("sales_count", "id")).alias(
                "sales_count"
            ),
            F.when(existing_id.isNull(), INSERT)
            .when(new_id.isNotNull(), UPDATE)
            .alias("request_kind"),
            F.lit(None).alias("request_id"),
        )
    )
    table.replace(merged)
