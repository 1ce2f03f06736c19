"""Derive training data and mean ratings from the rating log (``line_id, user_id, item_id, rating``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.functions.numeric import is_finite
from cotaste.plans.scratch import store
from cotaste.plans.sizing import estimate_task_count, is_small
from cotaste.plans.skew import lookup_join, salt_counts_per_key

PAIR_KEY = ("user_id", "item_id")


def project_ratings(
    df: DataFrame,
    item: str,
    rating: str,
    user: str | None = None,
    order: str | None = None,
) -> DataFrame:
    """Project a DataFrame onto the rating log schema; the ``order`` column becomes ``line_id``."""
    column_mapping = {"line_id": order, "user_id": user, "item_id": item}
    id_cols = [
        F.col(source).alias(target)
        for target, source in column_mapping.items()
        if source
    ]
    return df.select(*id_cols, F.col(rating).cast("double").alias("rating"))


def distinct_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, item_id`` pairs, regardless of rating."""
    return ratings.select(*PAIR_KEY).distinct()


def filter_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows whose rating is null, NaN or infinite."""
    return ratings.filter(is_finite("rating"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest finite rating per pair, keeping its ``line_id``."""
    return (
        filter_finite_ratings(ratings)
        .groupBy(*PAIR_KEY)
        .agg(
            F.expr("max_by(rating, line_id) AS rating"),
            F.expr("max(line_id) AS line_id"),
        )
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``user_id, item_id, rating`` with the latest finite rating per pair."""
    return latest_ratings(ratings).drop("line_id")


def _split_in_bounded_tasks(
    ratings: DataFrame, holdout: DataFrame, *partition_cols: str
) -> DataFrame:
    holdout_markers = holdout.selectExpr(*PAIR_KEY, "true AS _held_out").dropna()
    combined = ratings.unionByName(holdout_markers, allowMissingColumns=True)
    return (
        combined.repartition(estimate_task_count(combined), *partition_cols)
        .withColumn(
            "_held_out", F.expr("max(_held_out) OVER (PARTITION BY user_id, item_id)")
        )
        .filter("_held_out IS NULL")
        .select(*(F.col(field.name).cast(field.dataType) for field in ratings.schema))
    )


def holdout_split(
    ratings: DataFrame, holdout: DataFrame, for_grouping: bool = False
) -> DataFrame:
    """Remove every row whose pair is in the holdout set, regardless of rating.

    ``for_grouping`` repartitions a large log into partitions of bounded size, so it can be grouped by pair
    without another shuffle. Each user's rows are then colocated, unless any user is a hot key.
    """
    if for_grouping and not is_small(ratings):
        has_hot_user, has_hot_pair = salt_counts_per_key(ratings, "user_id", PAIR_KEY)
        if not has_hot_pair:
            return _split_in_bounded_tasks(
                ratings, holdout, *(PAIR_KEY if has_hot_user else ["user_id"])
            )
    return lookup_join(
        ratings, {PAIR_KEY: distinct_pairs(holdout)}, "left_anti"
    ).select(*ratings.columns)


def training_ratings(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return the current ratings of the pairs that are not in the holdout set."""
    return current_ratings(holdout_split(ratings, holdout, for_grouping=True))


def store_training_tables(
    ratings: DataFrame, holdout: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the finite ratings outside the holdout set; return all of them and the latest per pair.

    For a large log without hot pairs, both results come from a single shuffle and are views of one table.
    """
    train = filter_finite_ratings(holdout_split(ratings, holdout, for_grouping=True))
    if is_small(ratings) or any(salt_counts_per_key(ratings, PAIR_KEY)):
        train = store(train)
        return train.select(*PAIR_KEY, "rating"), store(current_ratings(train))
    is_last_expr = "row_number() OVER (PARTITION BY user_id, item_id ORDER BY line_id DESC) = 1 AS is_last"
    flagged = store(train.selectExpr(*PAIR_KEY, "rating", is_last_expr))
    return flagged.drop("is_last"), flagged.filter("is_last").drop("is_last")


def distinct_entities(ratings: DataFrame) -> DataFrame:
    """Return a single row with the exact counts ``n_users, n_items, n_pairs, n_rows``."""
    pair_counts = ratings.groupBy(*PAIR_KEY).agg(F.expr("count(*) AS n_rows"))
    exploded = pair_counts.selectExpr(
        "n_rows", "posexplode(array(user_id, item_id)) AS (side, id)"
    )
    id_counts = exploded.groupBy("side", "id").agg(
        F.expr("count(*) AS n_pairs"), F.expr("sum(n_rows) AS n_rows")
    )
    return id_counts.selectExpr(
        "count_if(side = 0) AS n_users",
        "count_if(side = 1) AS n_items",
        "coalesce(sum(n_pairs) FILTER (WHERE side = 0), 0) AS n_pairs",
        "coalesce(sum(n_rows) FILTER (WHERE side = 0), 0) AS n_rows",
    )


def _mean_rating_by(train: DataFrame, key: str) -> DataFrame:
    return train.groupBy(key).agg(
        F.expr("count(*) AS n"), F.expr("avg(rating) AS mean")
    )


def user_means(train: DataFrame) -> DataFrame:
    """Return the rating count and mean per user as ``user_id, n, mean``."""
    return _mean_rating_by(train, "user_id")


def item_means(train: DataFrame) -> DataFrame:
    """Return the rating count and mean per item as ``item_id, n, mean``."""
    return _mean_rating_by(train, "item_id")


def user_totals(train: DataFrame) -> DataFrame:
    """Return ``user_id, n, total``, from which both the mean and leave-one-out means can be derived."""
    return train.groupBy("user_id").agg(
        F.expr("count(*) AS n"), F.expr("sum(rating) AS total")
    )


def with_leave_one_out_mean(df: DataFrame, totals: DataFrame, user: str) -> DataFrame:
    """Add ``other_mean``: the mean rating of the user in column ``user``, excluding the row's own ``rating``."""
    return lookup_join(df, {user: totals.toDF(user, "_n", "_total")}).selectExpr(
        "* EXCEPT (_n, _total)", "try_divide(_total - rating, _n - 1) AS other_mean"
    )


def leave_one_out_means(train: DataFrame) -> DataFrame:
    """Add to each rating its user's mean over all other items; null if there are none."""
    return with_leave_one_out_mean(train, user_totals(train), "user_id")


def diff_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming ratings that are new or changed, with their upsert ``outcome``.

    Both inputs must have one rating per pair. The outcome is ``inserted`` or ``updated``.
    """
    return (
        incoming.join(
            existing.withColumnRenamed("rating", "previous"), list(PAIR_KEY), "left"
        )
        .filter("rating IS DISTINCT FROM previous")
        .selectExpr(
            *PAIR_KEY,
            "rating",
            "if(previous IS NULL, 'inserted', 'updated') AS outcome"
        )
    )
