"""Fixed-size set bitmaps, used to prune most candidate pairs before comparing set elements.

Each element sets one bit, selected by its hash. A bit set in only one of two bitmaps implies an
element that the sets do not share, so these filters have no false negatives (Sandes, Teodoro
and Melo, "Bitmap filter", 2020). A bitmap is a struct of 64-bit words. All functions take and
return SQL expression strings.
"""

WORDS = ("w0", "w1", "w2", "w3")


def bitmap_agg(element: str, over: str = "") -> str:
    """Aggregate the elements of a group, or of the window given by ``over``, into a bitmap."""
    word_index = f"pmod(shiftright(xxhash64({element}), 6), {len(WORDS)})"
    bit_mask = f"shiftleft(1L, int(xxhash64({element}) & 63))"
    fields = (
        f"bit_or(if({word_index} = {i}, {bit_mask}, 0L)) {over} AS {name}"
        for i, name in enumerate(WORDS)
    )
    return f"struct({', '.join(fields)})"


def _count_difference_bits(left: str, right: str) -> str:
    return (
        "("
        + " + ".join(f"bit_count({left}.{word} & ~{right}.{word})" for word in WORDS)
        + ")"
    )


def overlap_upper_bound(a: str, b: str) -> str:
    """Return an upper bound on the intersection size of two sets with ``size`` and ``bitmap`` fields."""
    only_a = _count_difference_bits(f"{a}.bitmap", f"{b}.bitmap")
    only_b = _count_difference_bits(f"{b}.bitmap", f"{a}.bitmap")
    return f"least({a}.size - {only_a}, {b}.size - {only_b})"


def may_overlap(left: str, right: str) -> str:
    """Return a predicate that is false only if the sets represented by the two bitmaps are disjoint."""
    return (
        "("
        + " OR ".join(f"({left}.{word} & {right}.{word}) != 0" for word in WORDS)
        + ")"
    )


def may_contain(superset: str, subset: str) -> str:
    """Return a predicate on two bitmaps that is false only if ``superset`` does not contain ``subset``."""
    return f"({_count_difference_bits(subset, superset)} = 0)"
