"""Classification expressions for event periods, impact labels and alert types."""

from eventlens.functions.sql import Sql, literal, literals
from eventlens.settings import Settings

NORMAL = "normal"
EXTREME_UP = "alert_extreme_up"
SPIKE = "alert_spike"
EXTREME_DOWN = "alert_extreme_down"
CRASH = "alert_crash"
EVENT_SENSITIVE = "alert_event_sensitive"
VOLUME_SPIKE = "alert_volume_spike"


def event_period(day: Sql, event_date: Sql) -> Sql:
    """Return 'post' on or after the event date, otherwise 'pre'."""
    return f"if({day} >= {event_date}, 'post', 'pre')"


def canonical_sector(sector: Sql, settings: Settings) -> Sql:
    """Map a sector alias to its canonical name, leaving unmapped names unchanged."""
    alias_exprs = (
        f"if({sector} = {literal(alias)}, {literal(name)}, NULL)"
        for alias, name in settings.sector_aliases
    )
    return f"coalesce({', '.join([*alias_exprs, sector])})"


def impact_label(median_shift: Sql, settings: Settings) -> Sql:
    """Return the label for the highest cutoff that a sector's median shift meets."""
    when_clauses = (
        f"WHEN {median_shift} >= {literal(cutoff)} THEN {literal(label)}"
        for cutoff, label in settings.label_cutoffs
    )
    return f"CASE {' '.join(when_clauses)} ELSE 'strong_negative' END"


def alert_types(
    impact: Sql, label: Sql, volume: Sql, baseline_volume: Sql, settings: Settings
) -> Sql:
    """Return the alert types triggered by a tick in priority order, or ['normal'] if there are none."""
    spike_pct = literal(settings.spike_pct)
    extreme_pct = literal(settings.extreme_pct)
    is_event_sensitive = f"{impact} <= -{spike_pct} AND {label} IN ({literals(settings.sensitive_labels)})"
    is_volume_spike = f"{baseline_volume} > 0 AND {volume} >= {baseline_volume} * {literal(settings.volume_multiple)}"
    alert_array = f"""array(
        CASE WHEN {impact} >= {extreme_pct} THEN '{EXTREME_UP}'
             WHEN {impact} >= {spike_pct} THEN '{SPIKE}'
             WHEN {impact} <= -{extreme_pct} THEN '{EXTREME_DOWN}'
             WHEN {impact} <= -{spike_pct} THEN '{CRASH}'
             ELSE '' END,
        if({is_event_sensitive}, '{EVENT_SENSITIVE}', ''),
        if({is_volume_spike}, '{VOLUME_SPIKE}', ''))"""
    # `array_remove` supports whole-stage codegen; `array_compact` would be interpreted.
    return f"if(abs({impact}) >= {spike_pct} OR {is_volume_spike}, array_remove({alert_array}, ''), array('{NORMAL}'))"
