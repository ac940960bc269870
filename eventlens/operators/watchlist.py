"""Select the symbols to watch within the live feed's subscription limit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from eventlens.functions.sql import Sql, literals
from eventlens.operators.impact import order_by_shift_desc
from eventlens.operators.picking import keep_first, top_n
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.scratch import materialize

TIERS = ("winner", "loser", "flagship", "control", "filler", "default")


def select_winners_and_losers(
    companies: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the stocks with the largest increases and decreases in mean return, ranked by magnitude on each side."""
    shifts = companies.selectExpr("symbol", "performance_shift")
    limit = settings.watchlist_per_side
    winners = top_n(
        shifts.filter("performance_shift > 0"), limit, order_by_shift_desc()
    )
    losers = top_n(
        shifts.filter("performance_shift < 0"),
        limit,
        ["performance_shift", desc("symbol")],
    )
    return winners.selectExpr("'winner' AS side", "*").union(
        losers.selectExpr("'loser' AS side", "*")
    )


def select_sector_flagships(
    companies: DataFrame,
    sectors: DataFrame,
    excluded: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the largest company by market cap in each non-neutral sector, skipping symbols in `excluded`.

    The result is limited to the first `settings.watchlist_flagships` sectors by name.
    """
    candidates = companies.selectExpr("sector", "symbol", "market_cap").filter(
        "market_cap IS NOT NULL"
    )
    largest = top_n(
        candidates.join(excluded, "symbol", "left_anti"),
        1,
        [desc("market_cap"), "symbol"],
        ["sector"],
    )
    flagships = largest.join(
        sectors.filter("impact_label != 'neutral'"), "sector", "left_semi"
    )
    return top_n(
        flagships.selectExpr(*candidates.columns),
        settings.watchlist_flagships,
        ["sector"],
    )


def build_watchlist(
    companies: DataFrame,
    sectors: DataFrame,
    presets: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the watchlist in tier order, up to its size limit. If the dimensions are empty, only presets are used.

    Winners, losers and flagships come from the study, and controls from the presets. The best remaining stocks
    fill the free slots. A filler that is also a control is deduplicated, which frees its slot for a preset default.
    """
    size = settings.watchlist_size
    top_movers = select_winners_and_losers(companies, settings)
    flagships = select_sector_flagships(companies, sectors, top_movers, settings)
    study_entries = materialize(
        _build_tier_entries(top_movers, "side").union(
            _build_tier_entries(flagships, "'flagship'")
        )
    )
    controls = presets.filter("kind = 'control'").join(
        study_entries, "symbol", "left_anti"
    )
    remaining = companies.filter("performance_shift IS NOT NULL").join(
        study_entries, "symbol", "left_anti"
    )
    fillers = top_n(remaining, size, order_by_shift_desc())
    selected = top_n(
        study_entries.union(_build_tier_entries(controls, "kind", "seq")).union(
            _build_tier_entries(fillers, "'filler'")
        ),
        size,
        ["turn"],
    )
    padded = selected.drop("position").union(
        _build_tier_entries(presets.filter("kind = 'default'"), "kind", "seq")
    )
    return top_n(keep_first(padded, ["symbol"], "turn"), size, ["turn"]).drop("turn")


def _build_tier_entries(df: DataFrame, tier: Sql, rank: Sql = "position") -> DataFrame:
    """Return symbols with their `tier` and a sort key, `turn`, that orders by tier and then by rank."""
    sort_key = f"struct(array_position(array({literals(TIERS)}), {tier}) AS tier, bigint({rank}) AS place)"
    return df.selectExpr("symbol", f"{tier} AS tier", f"{sort_key} AS turn")
