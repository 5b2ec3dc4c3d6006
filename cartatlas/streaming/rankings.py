"""Streaming versions of the category, product and country reports. Late and duplicate rows are all counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cartatlas.functions import money
from cartatlas.operators.subnet_index import CountryIndex
from cartatlas.operators.tallies import merge_sales_aggregates, count_sales, with_spend
from cartatlas.plans import sales
from cartatlas.plans.countries import aggregate_sales_by_country
from cartatlas.sinks.versioned import CommitMetadata, VersionedTable
from cartatlas.streaming.job import (
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    commit_each_batch,
    upsert_aggregates,
)


class CategoryCounts(StreamJob):
    """Maintains the purchase count and rank of each category."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "counts": commit_each_batch(
                count_sales(stream, "category"), self._table(), self._commit
            )
        }

    def result(self) -> DataFrame:
        return sales.rank_categories(self._table().read())

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/counts", "category string, sales_count bigint"
        )

    def _commit(
        self, table: VersionedTable, updates_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        table.replace(upsert_aggregates(table.read(), updates_df, "category"), metadata)


class TopProducts(StreamJob):
    """Maintains the top ten products in each category by purchase count.

    The state store holds every product's count. A product can only enter the top ten in a batch that increases its
    count, so the new ranking needs only the previous ranking and the updated counts.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "ranking": commit_each_batch(
                count_sales(stream, "category", "good"), self._table(), self._commit
            )
        }

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> VersionedTable:
        schema = "category string, place int, good string, sales_count bigint"
        return VersionedTable(self.spark, f"{self.folder}/ranking", schema)

    def _commit(
        self, table: VersionedTable, updates_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        table.replace(
            sales.rank_top_products(
                upsert_aggregates(table.read(), updates_df, "category", "good")
            ),
            metadata,
        )


class CountrySpend(StreamJob):
    """Maintains purchase count and spend per country. The table is the only state; each batch is merged in once."""

    def __init__(self, spark: SparkSession, job_dir: str, index: CountryIndex):
        super().__init__(spark, job_dir)
        self._index = index.resident()

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "totals": commit_each_batch(
                stream.select("ip", "amount"), self._table(), self._commit
            )
        }

    def result(self) -> DataFrame:
        return with_spend(self._table().read())

    def _table(self) -> VersionedTable:
        schema = f"country_id int, sales_count bigint, cents {money.CENTS_TYPE}"
        return VersionedTable(self.spark, f"{self.folder}/totals", schema)

    def _commit(
        self, table: VersionedTable, purchases: DataFrame, metadata: CommitMetadata
    ) -> None:
        table.replace(
            merge_sales_aggregates(
                table.read().unionByName(
                    aggregate_sales_by_country(purchases, self._index)
                ),
                "country_id",
            ),
            metadata,
        )
