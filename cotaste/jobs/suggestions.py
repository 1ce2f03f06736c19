"""Jobs that write recommendation tables for items, users and baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.jobs.outputs import overwrites_output
from cotaste.jobs.result import JobResult
from cotaste.operators import itemsets, nearest_items
from cotaste.operators.baskets import build_baskets
from cotaste.operators.evaluation import liked_items, list_hits
from cotaste.operators.factor_recommendations import als_recommendations
from cotaste.operators.factorization import FactorModel, als_train
from cotaste.operators.item_recommendations import item_cf_recommendations
from cotaste.operators.ratings import current_ratings, store_training_tables
from cotaste.plans.scratch import store, store_with_metrics
from cotaste.plans.skew import lookup_join
from cotaste.plans.tasks import run_concurrently
from cotaste.sources.readers import (
    read_basket_pairs,
    read_holdout,
    read_item_pairs,
    read_ratings,
)
from cotaste.sources.writers import write_table


@overwrites_output("output")
def top_similar_items(
    spark: SparkSession, ratings_path: str, output: str, k: int = 10
) -> JobResult:
    """Write the ``k`` most similar items for each item, based on user overlap."""
    similar_items = nearest_items.top_similar_items(
        read_ratings(spark, ratings_path), k
    )
    return JobResult(write_table(similar_items, output))


@overwrites_output("output")
def recommend_from_items(
    spark: SparkSession, ratings_path: str, pairs_path: str, output: str, k: int = 10
) -> JobResult:
    """Write each user's top ``k`` unrated items using item-based collaborative filtering."""
    ratings = store(current_ratings(read_ratings(spark, ratings_path)))
    recommendations = item_cf_recommendations(
        ratings, read_item_pairs(spark, pairs_path), k
    )
    return JobResult(write_table(recommendations, output))


@overwrites_output("output")
def bought_together_rules(
    spark: SparkSession, pairs_path: str, support: int, output: str
) -> JobResult:
    """Write association rules with a single-item consequent, derived from all frequent itemsets."""
    baskets = store(build_baskets(read_basket_pairs(spark, pairs_path)))
    rules = itemsets.association_rules(
        itemsets.frequent_itemsets(baskets, support), baskets
    )
    return JobResult(write_table(rules, output))


@overwrites_output("output")
def recommend_from_baskets(
    spark: SparkSession, pairs_path: str, support: int, output: str, k: int = 10
) -> JobResult:
    """Write each user's top ``k`` products by applying association rules to their basket."""
    baskets = store(build_baskets(read_basket_pairs(spark, pairs_path)))
    rules = itemsets.association_rules(
        itemsets.frequent_itemsets(baskets, support), baskets
    )
    recommendations = itemsets.basket_recommendations(rules, baskets, k)
    return JobResult(
        write_table(
            recommendations.toDF("user_id", "item_rank", "item_id", "confidence"),
            output,
        )
    )


@overwrites_output("output")
def compare_recommenders(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    pairs_path: str,
    output: str,
    k: int = 10,
    min_rating: float = 4.0,
) -> JobResult:
    """Compare the hit rates of the ALS and item-based recommenders on highly rated holdout items.

    Both recommenders use all training ratings, but generate recommendations only for the evaluated users.
    """
    holdout = read_holdout(spark, holdout_path)
    train, latest_ratings = store_training_tables(
        read_ratings(spark, ratings_path), holdout
    )
    liked = store(liked_items(holdout, min_rating))
    users = store(liked.groupBy("user_id").agg(F.expr("count(*) AS n_liked")))
    user_histories = store(lookup_join(latest_ratings, {"user_id": users}, "left_semi"))

    def recommend_with_als() -> DataFrame:
        model = als_train(train)
        eval_user_factors = store(
            model.side("user").join(users, "user_id", "left_semi")
        )
        return als_recommendations(
            FactorModel.of(eval_user_factors, model.side("item")), user_histories, k
        )

    def recommend_with_item_cf() -> DataFrame:
        return item_cf_recommendations(
            latest_ratings, read_item_pairs(spark, pairs_path), k, user_histories
        )

    recs_by_model = dict(
        zip(
            ("als", "item_cf"),
            run_concurrently(spark, recommend_with_als, recommend_with_item_cf),
            strict=True,
        )
    )
    for name, recommendations in recs_by_model.items():
        hits = list_hits(recommendations, liked).toDF(
            "user_id", f"{name}_items", f"{name}_hits"
        )
        users = users.join(hits, "user_id", "left").fillna(
            {f"{name}_items": "", f"{name}_hits": 0}
        )
    count_columns = ["n_liked", *(f"{name}_hits" for name in recs_by_model)]
    users, metrics = store_with_metrics(
        users, *(f"coalesce(sum({column}), 0) AS {column}" for column in count_columns)
    )

    columns = ["user_id", "n_liked"]
    for name in recs_by_model:
        hit_rate = metrics[f"{name}_hit_rate"] = metrics[f"{name}_hits"] / max(
            metrics["n_liked"], 1
        )
        columns += [
            f"{name}_items",
            f"{name}_hits",
            F.lit(hit_rate).alias(f"{name}_hit_rate"),
        ]
    return JobResult(write_table(users.select(*columns), output), metrics)
