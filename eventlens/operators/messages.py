"""Chat message formatting for alerts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from eventlens.functions import labels
from eventlens.functions.numbers import finite_or_null
from eventlens.functions.sql import Sql, literal, with_columns
from eventlens.functions.text import format_signed, format_whole
from eventlens.settings import DEFAULT_SETTINGS, Settings

# Title, RGB colour and description template for each alert type. Thresholds are filled in from the settings.
_ALERT_STYLES = {
    labels.EXTREME_UP: (
        "Extreme Spike",
        0x16A34A,
        "At least {0.extreme_pct:g}% above its base price",
    ),
    labels.SPIKE: (
        "Price Spike",
        0x22C55E,
        "At least {0.spike_pct:g}% above its base price",
    ),
    labels.EXTREME_DOWN: (
        "Extreme Crash",
        0x991B1B,
        "At least {0.extreme_pct:g}% below its base price",
    ),
    labels.CRASH: (
        "Price Drop",
        0xEF4444,
        "At least {0.spike_pct:g}% below its base price",
    ),
    labels.EVENT_SENSITIVE: (
        "Event-Sensitive",
        0xF97316,
        "Falling in a sector that the event hurt",
    ),
    labels.VOLUME_SPIKE: (
        "Volume Spike",
        0xA855F7,
        "At least {0.volume_multiple:g} times its usual daily volume",
    ),
}
_DEFAULT_COLOR = 0x6B7280
_DEFAULT_DESCRIPTION = "An alert type defined by its sender"
_FAILURE_COLOR = 0x991B1B
_FAILURE_TITLE = "🚨 Pipeline Critical Error"
_MAX_ERROR_CHARS, _MAX_BODY_CHARS = 500, 1500


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the alert requests whose price and impact are non-null and finite."""
    return requests.filter(
        f"{finite_or_null('price')} IS NOT NULL AND {finite_or_null('impact_pct')} IS NOT NULL"
    )


def with_alert_content(
    alerts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each alert's `title`, `description`, `color` and `fields`. Null or empty fields are omitted."""
    style_cases = (
        f"WHEN '{name}' THEN {_style_struct(literal(title), literal(description.format(settings)), color)}"
        for name, (title, color, description) in _ALERT_STYLES.items()
    )
    default_style = _style_struct(
        "alert_type", literal(_DEFAULT_DESCRIPTION), _DEFAULT_COLOR
    )
    ratio = (
        f"try_divide({finite_or_null('volume')}, {finite_or_null('baseline_volume')})"
    )
    volume_text = f"format_string('%s (%s× baseline)', {format_whole('volume')}, {format_signed(ratio, 1)})"
    fields = {
        "Symbol": "'**' || symbol || '**'",
        "Price": f"'$' || {format_signed('price', 2)}",
        "Impact": f"{format_signed('impact_pct', 2, plus='+')} || '%'",
        "Sector": "sector",
        "Event Impact": "impact_label",
        "Volume": f"if({ratio} IS NULL, NULL, {volume_text})",
    }
    return _with_content_columns(
        alerts,
        f"CASE alert_type {' '.join(style_cases)} ELSE {default_style} END",
        fields,
    )


def with_failure_content(failures: DataFrame) -> DataFrame:
    """Add `title`, `description`, `color` and `fields` to failure records containing `job`, `task` and `error`."""
    return _with_content_columns(
        failures,
        _style_struct("'Job Failed'", "error", _FAILURE_COLOR),
        {"Job": "job", "Task": "task"},
    )


def find_exhausted_tasks(attempts: DataFrame) -> DataFrame:
    """Return deduplicated failure messages for attempts in a scheduler log that failed with no retries left."""
    body = rf"""concat_ws('\n',
        '**DAG:** ' || job,
        '**Task:** ' || task,
        '**Attempt:** ' || attempt,
        '**Error:** ```' || coalesce(left(error_text, {_MAX_ERROR_CHARS}), 'None') || '```',
        '**Log:** ' || coalesce(log_link, 'None'))"""
    stage = "job || '.' || task"
    messages = attempts.filter("outcome = 'failed' AND attempt > retries").selectExpr(
        "seq",
        "run_id",
        "job",
        "task",
        "attempt",
        "ended_at",
        f"{stage} AS stage",
        f"{literal(_FAILURE_TITLE)} AS title",
        rf"'**Stage:** ' || {stage} || '\n\n' || left({body}, {_MAX_BODY_CHARS}) AS description",
        f"{_FAILURE_COLOR} AS color",
    )
    return messages.distinct()


def with_webhook_payload(messages: DataFrame, time_column: str) -> DataFrame:
    """Add a `message` column containing the JSON payload, ready to post to a chat webhook."""
    inline_fields = "transform(fields, field -> struct(field.name AS name, field.value AS value, true AS inline))"
    fields = inline_fields if "fields" in messages.columns else "NULL"
    embed = f"struct(title, description, color, {fields} AS fields, {time_column} AS timestamp)"
    return with_columns(
        messages,
        {
            "message": f"to_json(struct(array({embed}) AS embeds), map('timeZone', 'UTC'))"
        },
    )


def _style_struct(title: Sql, description: Sql, color: int) -> Sql:
    return f"struct({title} AS title, {description} AS description, {color} AS color)"


def _with_content_columns(
    df: DataFrame, style: Sql, fields: Mapping[str, Sql]
) -> DataFrame:
    entries = ", ".join(
        f"struct({literal(name)} AS name, {value} AS value)"
        for name, value in fields.items()
    )
    non_empty_fields = f"filter(array({entries}), field -> field.value != '')"
    return df.selectExpr("*", f"{style} AS style").selectExpr(
        *df.columns, "style.*", f"{non_empty_fields} AS fields"
    )
