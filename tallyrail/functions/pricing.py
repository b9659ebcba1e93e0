"""Cost estimates for model calls, stored as integer units of 1e-7 dollars so that sums are exact."""

from decimal import Decimal

from tallyrail.functions.expressions import case_when, quote

# List prices in dollars per million (input, output) tokens, keyed by (provider, model).
PRICES = {("borel", "borel-4"): (Decimal("2.50"), Decimal("10.00"))}
DEFAULT_PRICE = (Decimal("3.00"), Decimal("15.00"))

UNITS_PER_DOLLAR = 10_000_000


def cost_units(usage: str) -> str:
    """Compute the cost of one token usage entry. Null token counts are treated as zero."""

    def build_cost_expr(price: tuple[Decimal, Decimal]) -> str:
        input_rate, output_rate = (
            dollars * UNITS_PER_DOLLAR / 1_000_000 for dollars in price
        )
        return f"coalesce({usage}.input_tokens, 0) * {input_rate} + coalesce({usage}.output_tokens, 0) * {output_rate}"

    price_cases = [
        (
            f"{usage}.provider = {quote(provider)} AND {usage}.model = {quote(model)}",
            build_cost_expr(price),
        )
        for (provider, model), price in PRICES.items()
    ]
    return f"CAST(round({case_when(price_cases, build_cost_expr(DEFAULT_PRICE))}) AS bigint)"


def units_to_dollars(units: str) -> str:
    return f"CAST(CAST({units} AS decimal(24,0)) / {UNITS_PER_DOLLAR} AS decimal(24,7))"
