"""Map symbols to sectors and sectors to impact labels."""

from pyspark.sql import DataFrame

from eventlens.functions.labels import canonical_sector
from eventlens.operators.picking import keep_first
from eventlens.settings import DEFAULT_SETTINGS, Settings


def sector_map(
    profiles: DataFrame, members: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each symbol's sector, industry and `source`: the profile if it has a sector, otherwise the member list.

    Sector and industry always come from the same source, because the sources use different taxonomies.
    """
    profile_sectors = profiles.selectExpr(
        "symbol", "sector", "industry", "'profile' AS source"
    )
    member_sectors = members.selectExpr(
        "symbol", "gics_sector", "gics_sub_industry", "'member_list'"
    )
    preferred = keep_first(
        profile_sectors.union(member_sectors).filter("sector != ''"),
        ["symbol"],
        "source != 'profile'",
    )
    return preferred.selectExpr(
        "symbol",
        f"{canonical_sector('sector', settings)} AS sector",
        "industry",
        "source",
    )


def with_sector(df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add `sector` and `industry` by symbol. Both are 'Unknown' if unmapped; a mapped null industry stays null."""
    return df.join(sectors, "symbol", "left").selectExpr(
        *df.columns,
        "coalesce(sector, 'Unknown') AS sector",
        "if(sector IS NULL, 'Unknown', industry) AS industry",
    )


def with_sector_label(df: DataFrame, sector_impact: DataFrame) -> DataFrame:
    """Add the `impact_label` of each row's sector, or 'unknown' for a sector that is not in the study.

    Spark broadcasts the labels once it knows their size, which avoids shuffling a large sector into a single task.
    """
    labelled = df.join(
        sector_impact.selectExpr("sector", "impact_label"), "sector", "left"
    )
    return labelled.selectExpr(
        *df.columns, "coalesce(impact_label, 'unknown') AS impact_label"
    )
