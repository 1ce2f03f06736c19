"""Queries on baskets and frequent itemsets."""

from pyspark.sql import DataFrame, SparkSession

from cotaste.functions.text import format_itemset
from cotaste.jobs import itemsets as jobs
from cotaste.jobs.reviews import read_products, read_reviews
from cotaste.jobs.suggestions import recommend_from_baskets
from cotaste.operators import baskets, itemsets
from cotaste.operators.reviews import brand_baskets
from cotaste.plans.scratch import frees_intermediates, scratch_path, store
from cotaste.queries.labels import labelled_union
from cotaste.queries.tables import get_table_path
from cotaste.sources.readers import read_basket_pairs

MIN_SUPPORT = 10
COMMON_PAIR_PERCENT = 2
BRAND_SET_PERCENT = 1
BRAND_SET_MIN_SUPPORT = 5


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_basket_pairs(spark, get_table_path(data_dir, "basket_pairs"))


def _store_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(baskets.build_baskets(_read_purchases(spark, data_dir)))


def _format_itemsets(itemsets_df: DataFrame) -> DataFrame:
    return itemsets_df.selectExpr(
        f"{format_itemset('items')} AS itemset", "size(items) AS set_size", "support"
    )


def _run_frequent_itemsets(spark: SparkSession, data_dir: str, case: int) -> DataFrame:
    path = get_table_path(data_dir, "basket_pairs")
    return _format_itemsets(
        jobs.frequent_itemsets(spark, case, path, MIN_SUPPORT, scratch_path(spark)).rows
    )


@frees_intermediates
def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every set of products bought in full by at least ten users."""
    return _run_frequent_itemsets(spark, data_dir, case=1)


@frees_intermediates
def frequent_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every set of users who bought at least ten of the same products."""
    return _run_frequent_itemsets(spark, data_dir, case=2)


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's products and each product's users as sorted lists."""
    purchases = _read_purchases(spark, data_dir)
    summaries_by_case = {
        case: baskets.summarize_baskets(baskets.build_baskets(purchases, case))
        for case in baskets.BASKET_CASES
    }
    return labelled_union("basket_case", summaries_by_case)


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual products that appear in at least ten baskets."""
    baskets_df = baskets.build_baskets(_read_purchases(spark, data_dir))
    return baskets.frequent_items(baskets_df, MIN_SUPPORT).toDF("item_id", "support")


@frees_intermediates
def extend_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate triples from the pairs that appear in at least 2% of the baskets."""
    baskets_df = _store_baskets(spark, data_dir)
    pairs = itemsets.frequent_pairs(
        baskets_df, baskets.min_support_from_percent(baskets_df, COMMON_PAIR_PERCENT)
    )
    return itemsets.extend_itemsets(pairs).selectExpr(
        f"{format_itemset('items')} AS itemset", "n_parents AS n_frequent_pairs"
    )


@frees_intermediates
def itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets that contain each supplied candidate itemset."""
    candidate_sets = spark.read.parquet(get_table_path(data_dir, "candidate_sets"))
    return baskets.itemset_support(_store_baskets(spark, data_dir), candidate_sets)


@frees_intermediates
def frequent_brand_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of brands reviewed in full by at least 1% of customers, with a minimum support of five."""
    reviews = read_reviews(spark, get_table_path(data_dir, "review_lines"))
    baskets_df = store(
        brand_baskets(
            reviews, read_products(spark, get_table_path(data_dir, "product_lines"))
        )
    )
    min_support = baskets.min_support_from_percent(
        baskets_df, BRAND_SET_PERCENT, BRAND_SET_MIN_SUPPORT
    )
    return _format_itemsets(itemsets.frequent_itemsets(baskets_df, min_support))


@frees_intermediates
def bought_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules with a single-product consequent, with their confidence and lift."""
    baskets_df = _store_baskets(spark, data_dir)
    rules = itemsets.association_rules(
        itemsets.frequent_itemsets(baskets_df, MIN_SUPPORT), baskets_df
    )
    return rules.selectExpr(
        f"{format_itemset('antecedent')} AS antecedent", "* EXCEPT (antecedent)"
    )


@frees_intermediates
def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unpurchased products, ranked by association rule confidence."""
    path = get_table_path(data_dir, "basket_pairs")
    return recommend_from_baskets(spark, path, MIN_SUPPORT, scratch_path(spark)).rows
