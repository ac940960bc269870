"""Assess each sector's impact label using a distribution-free confidence interval for its median shift."""

from pyspark.sql import DataFrame

from eventlens.functions.binomial import binomial_critical_value
from eventlens.functions.labels import impact_label
from eventlens.functions.numbers import round_half_even
from eventlens.functions.sql import columns, literal
from eventlens.operators.running import with_row_number
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.scratch import materialize


def compute_label_confidence(
    metrics: DataFrame,
    impact: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each sector in `impact` with confidence bounds for its median shift, their labels and whether they agree.

    Each stock is below the true median with probability 0.5, so the k-th smallest and k-th largest shifts enclose it
    unless fewer than k fall on one side. A sector with too few stocks for any k gets null bounds and `is_firm` false.
    """
    shifts = metrics.selectExpr("sector", "performance_shift AS shift").filter(
        "shift IS NOT NULL"
    )
    critical_value = binomial_critical_value(
        "count", 0.5, literal((1 - confidence) / 2)
    )
    sector_sizes = (
        shifts.groupBy("sector")
        .count()
        .selectExpr("sector", "count AS shift_count", f"{critical_value} + 1 AS k")
    )
    bounds = columns(
        "max(shift) FILTER (WHERE place = k) AS shift_low",
        "max(shift) FILTER (WHERE place = shift_count + 1 - k) AS shift_high",
    )
    ranked = with_row_number(shifts, "place", ["shift"], ["sector"]).join(
        materialize(sector_sizes), "sector"
    )
    labels = (
        f"if(shift_{bound} IS NULL, NULL, {impact_label(round_half_even(f'shift_{bound}', 2), settings)}) AS label_{bound}"
        for bound in ("low", "high")
    )
    labelled = impact.join(
        ranked.groupBy("sector", "shift_count").agg(*bounds), "sector", "left"
    ).selectExpr(
        "sector",
        "coalesce(shift_count, 0) AS shift_count",
        "median_performance_shift",
        "impact_label",
        "shift_low",
        "shift_high",
        *labels,
    )
    return labelled.selectExpr(
        "*", "coalesce(label_low = label_high, false) AS is_firm"
    )
