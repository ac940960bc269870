"""Event study configuration: dates, thresholds and sizes."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction


@dataclass(frozen=True)
class Settings:
    """Parameters for one study. The defaults describe the 2026-01-01 event as of 2026-04-29.

    Ages are measured from `as_of` rather than wall-clock time, so replays are deterministic.
    """

    event_date: date = date(2026, 1, 1)
    as_of: datetime = datetime(2026, 4, 29, tzinfo=UTC)

    # Loading
    member_count_range: tuple[Fraction, Fraction] = (
        Fraction(490, 500),
        Fraction(520, 500),
    )
    profile_max_age_days: int = 30
    lookback: timedelta = timedelta(days=30)

    # Event study. Label cutoffs are inclusive lower bounds; sectors below the last cutoff are `strong_negative`.
    sector_aliases: tuple[tuple[str, str], ...] = (
        ("Financials", "Financial Services"),
    )
    label_cutoffs: tuple[tuple[float, str], ...] = (
        (0.15, "strong_positive"),
        (0.05, "positive"),
        (-0.05, "neutral"),
        (-0.15, "negative"),
    )
    flat_shift: float = 0.05
    min_pre_days: int = 100

    # Watchlist
    watchlist_size: int = 50
    watchlist_per_side: int = 15
    watchlist_flagships: int = 10

    # Live scoring
    baseline_date: date = date(2024, 12, 31)
    baseline_volume_days: int = 30
    spike_pct: float = 5.0
    extreme_pct: float = 10.0
    volume_multiple: float = 2.0
    sensitive_labels: tuple[str, ...] = ("negative", "strong_negative")
    throttle: timedelta = timedelta(seconds=5)
    cooldown: timedelta = timedelta(seconds=300)
    tick_retention: timedelta = timedelta(days=7)

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        cutoffs = [cutoff for cutoff, _ in self.label_cutoffs]
        if cutoffs != sorted(cutoffs, reverse=True):
            raise ValueError("label_cutoffs must run from the highest to the lowest")


DEFAULT_SETTINGS = Settings()
