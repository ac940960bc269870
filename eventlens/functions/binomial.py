"""The exact binomial test, as a SQL expression."""

from eventlens.functions.sql import Sql, let, literal


def binomial_critical_value(trials: Sql, success_prob: float, alpha: Sql) -> Sql:
    """Return the largest k such that P(X <= k) <= `alpha` for X ~ Binomial(`trials`, `success_prob`), or -1 if none.

    Sums the binomial terms directly, computing each from the previous one. Terms more than twelve standard deviations
    plus fifty from the mean are negligible in double precision and are skipped, so the cost is O(sqrt(`trials`)).
    """
    if not 0 < success_prob <= 0.5:
        raise ValueError("the chance of a success must be above 0 and at most 0.5")
    mean = f"({trials}) * {literal(success_prob)}"
    half_width = f"(12 * sqrt({mean} * {literal(1 - success_prob)}) + 50)"
    k_values = f"sequence(greatest(0L, floor({mean} - {half_width})), least(bigint({trials}), ceil({mean} + {half_width})))"

    def sum_terms(threshold: Sql) -> Sql:
        return f"""aggregate({k_values}, named_struct('term', 1D, 'total', 0D, 'last', -1L), (so_far, k) -> named_struct(
            'term', so_far.term * (({trials}) - k) / (k + 1) * {literal(success_prob / (1 - success_prob))},
            'total', so_far.total + so_far.term,
            'last', if(so_far.total + so_far.term <= {threshold}, k, so_far.last)))"""

    return let(
        "tail_mass",
        f"({alpha}) * {sum_terms('0D')}.total",
        f"{sum_terms('tail_mass')}.last",
    )
