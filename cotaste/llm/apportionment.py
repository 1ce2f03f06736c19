"""Weighted apportionment of a total among any number of parties, given as rows of a materialized table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.plans.ordering import add_global_row_number, running_total
from cotaste.plans.scratch import store, store_with_metrics
from cotaste.plans.sizing import fan_out


def allocate_capped_shares(
    parties: DataFrame, weight: Column, cap: Column, total: float
) -> Column:
    """Return each party's weighted share of ``total``, redistributing any excess over ``cap`` by weight.

    If the caps of all parties with nonzero weight sum to less than the total, each receives its cap.
    """
    share_per_weight = 0.0
    while True:
        is_capped = weight * share_per_weight > cap
        agg_exprs = F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        capped_total, uncapped_weight = parties.agg(*agg_exprs).first()
        next_share_per_weight = (
            (total - (capped_total or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_share_per_weight <= share_per_weight:
            return F.least(weight * share_per_weight, cap.cast("double"))
        share_per_weight = next_share_per_weight


def allocate_sainte_lague(
    parties: DataFrame, key: str, votes_col: str, n_seats: int
) -> DataFrame:
    """Add a ``seats`` column using the Sainte-Laguë method (highest quotients votes / 1, votes / 3, ...).

    Ties go to the lower ``key``. The method is equivalent to rounding each party's share of some house
    size, and the rounded total differs from that size by at most half a seat per party. House sizes of
    ``n_seats - n_parties`` and ``n_seats + n_parties`` therefore give lower and upper bounds on each
    party's seats, and only the seats between those bounds need to be ranked.
    """
    n_parties, total_votes = parties.selectExpr("count(*)", f"sum({votes_col})").first()

    def rounded_share(house_size: int) -> Column:
        return F.floor(
            F.col(votes_col) * (house_size / total_votes if total_votes else 0) + 0.5
        )

    min_seats = rounded_share(max(n_seats - n_parties, 0))
    max_seats = rounded_share(n_seats + n_parties)
    bounds, metrics = store_with_metrics(
        parties.withColumns({"_sure": min_seats, "_most": max_seats}),
        "coalesce(sum(_sure), 0) AS seats",
    )
    candidates = bounds.filter("_sure < _most").selectExpr(
        "*", "explode(sequence(_sure + 1, _most)) AS _seat"
    )
    ranked = add_global_row_number(
        candidates,
        f"{votes_col} / (2 * _seat - 1) DESC, {key}",
        "_place",
        start=metrics["seats"],
    )
    awarded = (
        ranked.filter(f"_place < {n_seats}")
        .groupBy(key)
        .agg(F.expr("max(_seat) AS _won"))
    )
    allocation = bounds.join(awarded, key, "left").withColumn(
        "seats", F.coalesce("_won", "_sure")
    )
    return allocation.drop("_sure", "_most", "_won")


def seats_by_divisor(
    parties: DataFrame, key: str, seats: str, n_rounds: int
) -> DataFrame:
    """Distribute each party's ``seats`` across rounds by highest quotient, ending each round at a common divisor.

    Returns ``key, round, first, n_seats`` for each round in which a party receives seats. Round and per-party
    seat indices are zero-based. A party's seat count varies by at most one between rounds, but round totals
    may vary by up to one seat per party.
    """
    seat_counts = parties.selectExpr(
        key, f"bigint({seats}) AS _votes", f"least(_votes, {n_rounds}) AS _wins"
    )
    party_rounds = fan_out(seat_counts.filter("_wins > 0"), key).selectExpr(
        "*", "explode(sequence(0, _wins - 1)) AS _no"
    )
    return party_rounds.selectExpr(
        key,
        f"ceil((_no + 0.5d) * {n_rounds} / _wins) - 1 AS round",
        "floor(_votes * (_no / _wins) + 0.5d) AS first",
        "floor(_votes * ((_no + 1) / _wins) + 0.5d) - first AS n_seats",
    )


def _split_seat_ranges(parties: DataFrame, n_rounds: int, margin: float) -> DataFrame:
    """Split the seats of each ``party, votes`` row into ``first, n_seats`` ranges that never cross a round boundary.

    Each seat whose quotient falls within ``margin`` rounds of a boundary gets its own range.
    """

    def seats_at(round_expr: str) -> str:
        return f"floor(votes * (({round_expr}) / {n_rounds}) + 0.5d)"

    start_splits = f"sequence({seats_at('no')}, {seats_at(f'no + {margin}d')})"
    end_splits = f"sequence({seats_at(f'no + 1 - {margin}d')}, {seats_at('no + 1')})"
    ranges_expr = "zip_with(cuts, slice(cuts, 2, size(cuts)), (low, high) -> (low AS first, high - low AS n_seats))"
    large_parties = fan_out(parties.filter(f"votes > {n_rounds}"), "party")
    party_rounds = large_parties.selectExpr(
        "*", f"explode(sequence(0, {n_rounds - 1})) AS no"
    )
    split_points = fan_out(party_rounds, "party", "no").selectExpr(
        "*", f"concat({start_splits}, {end_splits}) AS cuts"
    )
    small_parties = parties.filter(f"votes BETWEEN 1 AND {n_rounds}")
    single_seats = small_parties.selectExpr(
        "*", "explode(sequence(0L, votes - 1))", "1L"
    )
    return (
        split_points.selectExpr("party", "votes", f"inline({ranges_expr})")
        .filter("n_seats > 0")
        .union(single_seats)
    )


def seats_by_round(
    parties: DataFrame, key: str, seats: str, n_rounds: int
) -> DataFrame:
    """Like ``seats_by_divisor``, but round totals vary by at most one seat, while a party's count may vary more.

    After each round, the cumulative allocation matches ``allocate_sainte_lague`` for that house size. A seat's
    rank is within half a seat per party of the position implied by its quotient, so only seats near a round
    boundary are ranked individually. The cost scales with ``min(total seats, parties * rounds)``.
    """
    parties = parties.selectExpr(f"{key} AS party", f"bigint({seats}) AS votes")
    n_parties, house_size = parties.selectExpr(
        "count_if(votes > 0)", "greatest(sum(votes), 1)"
    ).first()
    seat_ranges = _split_seat_ranges(
        parties, n_rounds, margin=min((n_parties / 2 + 1) * n_rounds / house_size, 0.5)
    )
    ranked = running_total(
        store(seat_ranges),
        "votes / (2 * first + 1) DESC, party, first",
        "n_seats",
        "place",
    )
    round_index = F.expr(f"place::decimal(19) * {n_rounds} DIV {house_size} AS round")
    grouped = ranked.groupBy(F.col("party").alias(key), round_index)
    return grouped.agg(F.expr("min(first) AS first"), F.expr("sum(n_seats) AS n_seats"))
