"""Decimal ratios with exact rounding."""


def ratio(
    numerator: str, denominator: str, precision: int, scale: int, factor: int = 1
) -> str:
    """Compute ``factor * numerator / denominator`` as a decimal rounded half away from zero; null on division by zero.

    Decimal division already rounds its result, and double rounding can be off by one in the last digit. To avoid this,
    the quotient is truncated to ``scale + 1`` decimal places, which is all the final rounding needs. Operands
    may have up to two decimal places.
    """
    scaled = f"CAST(CAST({numerator} AS decimal(26,2)) * {factor * 10 ** (scale + 1)} AS decimal(34,2))"
    divisor = f"CAST(nullif({denominator}, 0) AS decimal(26,2))"
    truncated = f"CAST(({scaled} - {scaled} % {divisor}) / {divisor} AS decimal(28,0))"
    return f"CAST(round({truncated} * 0.{'0' * scale}1, {scale}) AS decimal({precision},{scale}))"


def percent(part: str, total: str, precision: int = 5, scale: int = 2) -> str:
    """Compute ``part`` as a percentage of ``total``, rounded as in :func:`ratio`."""
    return ratio(part, total, precision, scale, factor=100)
