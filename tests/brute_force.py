"""Brute-force reference implementations in plain Python, for inputs of a few hundred rows."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def group_by_key(pairs):
    """Group ``(key, value)`` pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def jaccard(a, b):
    return len(a & b) / len(a | b)


def cosine(a, b):
    return len(a & b) / math.sqrt(len(a) * len(b))


def find_similar_pairs(sets, similarity_fn, threshold):
    """Return ``(id_a, id_b, n_common, score)`` for all pairs scoring at or above the threshold."""
    scored = (
        (a, b, similarity_fn(sets[a], sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, len(sets[a] & sets[b]), score)
        for a, b, score in scored
        if score >= threshold
    ]


def frequent_itemsets(baskets, min_support):
    """Return ``(sorted items, support)`` for each frequent itemset by counting every subset of every basket."""
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    return [
        (list(items), support)
        for items, support in counts.items()
        if support >= min_support
    ]


def pearson(first, second):
    """Return the Pearson correlation of two mappings over their common keys, or 0 if undefined."""
    points = [
        (Fraction(first[key]), Fraction(second[key]))
        for key in first.keys() & second.keys()
    ]
    if not points:
        return 0
    mean_x, mean_y = (sum(values) / len(points) for values in zip(*points, strict=True))
    sum_cross_products = sum((x - mean_x) * (y - mean_y) for x, y in points)
    squared_denominator = sum((x - mean_x) ** 2 for x, _ in points) * sum(
        (y - mean_y) ** 2 for _, y in points
    )
    return (
        round(sum_cross_products / math.sqrt(squared_denominator), 9)
        if squared_denominator
        else 0
    )


def rank_raters(by_user, user, item):
    """Return an item's ``(rater, weight, rating)`` tuples by descending absolute weight to a user, then ID."""
    others = {
        other: ratings
        for other, ratings in by_user.items()
        if item in ratings and other != user
    }
    weighted = [
        (other, pearson(by_user.get(user, {}), ratings), ratings[item])
        for other, ratings in others.items()
    ]
    return sorted(
        (rater for rater in weighted if rater[1]),
        key=lambda rater: (-abs(rater[1]), -rater[0]),
    )


def compute_legacy_score(by_user, user, ranked_raters, k):
    """Score a user-item pair with the legacy formula, given the ranked raters with IDs above the user's."""
    mean = sum(by_user[user].values()) / len(by_user[user])
    if len(ranked_raters) <= k:
        return round(mean, 9)
    last_rater, _, last_rating = max(ranked_raters)
    baseline = (sum(by_user[last_rater].values()) - last_rating) / (
        len(by_user[last_rater]) - 1
    )
    by_weight = {w: rating for _, w, rating in sorted(ranked_raters)}
    weights = [w for _, w, _ in ranked_raters[:k]]
    return round(
        mean
        + sum(w * (by_weight[w] - baseline) for w in weights) / sum(map(abs, weights)),
        9,
    )


def shortest_paths(edges):
    """Map ``(root, vertex)`` to ``(distance, number of shortest paths)``."""
    neighbours = group_by_key([*edges, *(edge[::-1] for edge in edges)])
    paths = {}
    for root in neighbours:
        frontier, distance = {root: 1}, 0
        while frontier:
            paths.update(
                {
                    (root, vertex): (distance, count)
                    for vertex, count in frontier.items()
                }
            )
            next_frontier = Counter()
            for vertex, count in frontier.items():
                next_frontier.update(
                    {v: count for v in neighbours[vertex] if (root, v) not in paths}
                )
            frontier, distance = next_frontier, distance + 1
    return paths


def betweenness(edges):
    """Map each edge to the fraction of shortest paths that use it, summed over all vertex pairs."""
    paths = shortest_paths(edges)
    return {
        (u, v): sum(
            paths[s, u][1] * paths[v, t][1] / count
            for (s, t), (distance, count) in paths.items()
            if (s, u) in paths and paths[s, u][0] + 1 + paths[v, t][0] == distance
        )
        for u, v in edges
    }


def connected_components(vertices, edges):
    """Map each vertex to the smallest vertex in its connected component."""
    labels = {vertex: vertex for vertex in vertices}
    while any(labels[u] != labels[v] for u, v in edges):
        for u, v in edges:
            labels[u] = labels[v] = min(labels[u], labels[v])
    return labels


def modularity_by_cut(removal_order):
    """Return ``(step, n_components, residual, standard)`` after each edge removal, as exact fractions."""
    m, edges = len(removal_order), set(removal_order)
    degrees = Counter(vertex for edge in removal_order for vertex in edge)
    rows = []
    for step in range(1, m + 1):
        labels = connected_components(degrees, removal_order[step:])
        residual_degrees = Counter(
            vertex for edge in removal_order[step:] for vertex in edge
        )
        groups = group_by_key(
            (community, vertex) for vertex, community in labels.items()
        ).values()
        residual = sum(
            ((i, j) in edges)
            - Fraction(residual_degrees[i] * residual_degrees[j], 2 * m)
            for group in groups
            for i, j in combinations(sorted(group), 2)
        )
        intra_fraction = Fraction(sum(labels[u] == labels[v] for u, v in edges), m)
        expected_fraction = sum(
            Fraction(sum(degrees[vertex] for vertex in group), 2 * m) ** 2
            for group in groups
        )
        rows.append(
            (
                step,
                len(groups),
                Fraction(residual, 2 * m),
                intra_fraction - expected_fraction,
            )
        )
    return rows
