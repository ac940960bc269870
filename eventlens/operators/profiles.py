"""Company profiles: staleness detection and parsing of the provider's JSON responses."""

from pyspark.sql import DataFrame

from eventlens.functions.json_values import json_integer, json_string, parse_json_object
from eventlens.functions.sql import pushdown_barrier
from eventlens.functions.times import age_in_days, format_timestamp, parse_timestamp
from eventlens.operators.picking import keep_last
from eventlens.settings import DEFAULT_SETTINGS, Settings

# The provider response fields used to build a profile.
_PROFILE_RESPONSE_SCHEMA = "longName: string, sector: string, industry: string, marketCap: string, longBusinessSummary: string"


def find_stale_profiles(
    members: DataFrame, profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return members that need a profile refresh, with the first matching `reason` and, for 'old', the age in days."""
    age = age_in_days(parse_timestamp("updated_at"), settings.as_of)
    stored = profiles.selectExpr("symbol", "sector", f"{age} AS age", "true AS stored")
    reason = f"""
        CASE WHEN stored IS NULL THEN 'no_profile'
             WHEN sector IS NULL OR sector = '' THEN 'no_sector'
             WHEN age IS NULL THEN 'bad_time'
             WHEN age >= {settings.profile_max_age_days} THEN 'old' END"""
    classified = members.join(stored, "symbol", "left").selectExpr(
        "symbol", f"{reason} AS reason", "age"
    )
    stale = classified.filter("reason IS NOT NULL")
    return stale.selectExpr(
        "symbol", "reason", "if(reason = 'old', age, NULL) AS age_days"
    )


def parse_latest_profiles(
    responses: DataFrame, requested_symbols: DataFrame
) -> DataFrame:
    """Parse a profile for each requested symbol from its latest response that is a valid JSON object.

    Malformed responses are skipped. Missing or wrongly typed values become null.
    """
    parsed = responses.selectExpr(
        "*",
        f"{pushdown_barrier(parse_json_object('body', _PROFILE_RESPONSE_SCHEMA))} AS answer",
    )
    profiles = parsed.filter("answer IS NOT NULL").selectExpr(
        "seq",
        "symbol",
        f"{json_string('answer.longName')} AS full_name",
        f"{json_string('answer.sector')} AS sector",
        f"{json_string('answer.industry')} AS industry",
        f"{json_integer('answer.marketCap')} AS market_cap",
        f"{json_string('answer.longBusinessSummary')} AS business_summary",
        f"{format_timestamp('fetched_at')} AS updated_at",
    )
    return (
        keep_last(profiles, ["symbol"])
        .drop("seq")
        .join(requested_symbols, "symbol", "left_semi")
    )
