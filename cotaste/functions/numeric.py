"""Numeric expressions. All functions take and return SQL expression strings."""

# Weights and scores are rounded before ranking or comparison so that tie-breaking does not
# depend on the floating-point summation order across tasks.
DECIMALS = 9


def is_finite(value: str) -> str:
    """Return a predicate that is true if the value is not null, NaN or infinite."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def round_score(value: str) -> str:
    """Round a number of any magnitude to the precision used for score comparisons."""
    return f"round({value}, {DECIMALS})"


def round_fraction(value: str) -> str:
    """Round a number between -1 and 1 like ``round_score``, avoiding its slow decimal arithmetic."""
    return (
        f"(signum({value}) * floor(abs({value}) * 1e{DECIMALS} + 0.5d) / 1e{DECIMALS})"
    )


def trailing_zero_bits(value: str) -> str:
    """Count the trailing zero bits of an integer, regardless of sign. Returns 0 for an input of 0."""
    return f"if({value} = 0, 0, bit_count(~{value} & ({value} - 1)))"
