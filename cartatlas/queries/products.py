"""Category and product sales rankings, and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from cartatlas.operators.tallies import count_sales
from cartatlas.plans import baskets, sales
from cartatlas.queries import inputs
from cartatlas.sources.tables import read_table


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per category and rank all categories."""
    return sales.rank_categories(
        count_sales(inputs.purchases(spark, data_dir), "category")
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most purchased categories in the history."""
    return sales.top_categories(inputs.purchases(spark, data_dir))


def category_counts_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per category, merging spellings that differ in case, surrounding spaces or Unicode form."""
    return sales.normalized_category_counts(inputs.purchases(spark, data_dir))


def merge_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the category counts stored by previous runs to the counts from the purchase history."""
    stored_counts = read_table(spark, data_dir, "stored_category_sales")
    return sales.accumulate_category_counts(
        stored_counts, inputs.purchases(spark, data_dir)
    )


def category_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by category and product."""
    return count_sales(inputs.purchases(spark, data_dir), "category", "good")


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each category's ten most purchased products, one row per rank."""
    return sales.top_products(inputs.purchases(spark, data_dir))


def top_products_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per category with its ten most purchased products in an array sorted by rank."""
    return sales.top_product_lists(inputs.purchases(spark, data_dir))


def monthly_top_product_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten products per category and month, with their rank in the previous month."""
    return sales.monthly_rank_changes(inputs.purchases(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes covering 80, 15 and 5 percent of it."""
    return sales.abc_classes(inputs.purchases(spark, data_dir))


def goods_bought_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the ten products most often purchased immediately after it."""
    return baskets.top_next_products(inputs.purchases(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return baskets.product_families(inputs.purchases(spark, data_dir))


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with twenty iterations of PageRank over the purchase transition graph."""
    return baskets.product_page_rank(inputs.purchases(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of categories, with a minimum support of two percent of buyers."""
    return baskets.frequent_category_sets(inputs.purchases(spark, data_dir))
