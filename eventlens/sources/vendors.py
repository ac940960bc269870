"""Normalize vendor-specific input formats to the landing zone schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from eventlens.functions.sql import Sql, literal
from eventlens.functions.times import parse_date, to_utc_date
from eventlens.sources.landing import SCHEMAS, MissingColumns
from eventlens.sources.scratch import materialize

# Map the vendor headers of member lists and price downloads to landing column names.
MEMBER_HEADERS = {
    "Symbol": "symbol",
    "Security": "security_name",
    "GICS Sector": "gics_sector",
    "GICS Sub-Industry": "gics_sub_industry",
    "Headquarters Location": "headquarters_location",
}
PRICE_HEADERS = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
}


def read_member_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a single member list CSV as `member_listing` rows in file order. Extra columns are ignored."""
    raw_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    if missing := [header for header in MEMBER_HEADERS if header not in raw_df.columns]:
        raise MissingColumns(f"{path} lacks the columns {', '.join(missing)}")
    renamed_columns = (
        raw_df[header].alias(name) for header, name in MEMBER_HEADERS.items()
    )
    return raw_df.select(monotonically_increasing_id().alias("seq"), *renamed_columns)


def read_profile_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read JSON Lines files and return valid `profile_responses` rows and each corrupt record's `file` and `line`.

    A record has a `seq`, a `symbol`, an ISO timestamp `fetched_at` (UTC unless specified) and the response `body`,
    either inline or as a quoted string. It is corrupt if it is invalid JSON, or if any of the first three fields is
    missing or has the wrong type. A valid record with a malformed body is kept, and the refresh skips it later.
    """
    options = {
        "columnNameOfCorruptRecord": "line",
        "timeZone": "UTC",
        "allowSingleQuotes": False,
    }
    parsed_df = spark.read.options(**options).json(
        path, f"{SCHEMAS['profile_responses']}, line string", mode="PERMISSIVE"
    )
    # Spark only detects parse errors in the columns a query reads, so materialize all columns once.
    records = materialize(parsed_df.withColumn("file", col("_metadata.file_path")))
    is_valid = "line IS NULL AND seq IS NOT NULL AND symbol IS NOT NULL AND fetched_at IS NOT NULL"
    line_expr = "coalesce(line, to_json(struct(seq, symbol, fetched_at, body), map('timeZone', 'UTC'))) AS line"
    return records.filter(is_valid).drop("file", "line"), records.filter(
        f"NOT ({is_valid})"
    ).selectExpr("file", line_expr)


def unpivot_download(download: DataFrame, symbol: str | None = None) -> DataFrame:
    """Unpivot a download with a `Date` column and one struct column per symbol into `backfill_panels` rows.

    Pass `symbol` for a single-symbol download, which has flat OHLCV columns. Unparseable numbers become null,
    and rows without a valid date are dropped.
    """
    if symbol is None:
        symbols = (
            field.name
            for field in download.schema
            if isinstance(field.dataType, StructType)
        )
        bar_exprs = [
            _bar_struct_expr(name, "`{}`.".format(name.replace("`", "``")))
            for name in symbols
        ]
    else:
        bar_exprs = [_bar_struct_expr(symbol, "")]
    if not bar_exprs:
        raise MissingColumns(
            "the download has no column per symbol; name the symbol that it is for"
        )
    date_expr = (
        to_utc_date("Date")
        if dict(download.dtypes).get("Date") == "timestamp"
        else parse_date("string(Date)")
    )
    panels = download.selectExpr(
        "0L AS seq",
        f"{date_expr} AS panel_date",
        f"array({', '.join(bar_exprs)}) AS bars",
    )
    return panels.filter("panel_date IS NOT NULL")


def _bar_struct_expr(symbol: str, prefix: str) -> Sql:
    prices = ", ".join(
        f"try_cast({prefix}{header} AS double) AS {name}"
        for header, name in PRICE_HEADERS.items()
    )
    volume = f"try_cast(try_cast({prefix}Volume AS double) AS bigint)"
    return f"struct({literal(symbol)} AS symbol, {prices}, {volume} AS volume)"
