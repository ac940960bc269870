"""Estimates and statistical models for validating the study's impact labels."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import estimates
from eventlens.operators.clustering import cluster_stock_reactions
from eventlens.operators.confidence import compute_label_confidence
from eventlens.operators.impact import compute_stock_metrics
from eventlens.operators.market_model import compute_abnormal_returns
from eventlens.plans.study import Study
from eventlens.queries.inputs import read_recorded_ticks
from eventlens.reports.series import market_timeline
from eventlens.settings import DEFAULT_SETTINGS, Settings


def sector_impact_approx(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label sectors by approximate median performance shift, with a rank error well under 1%."""
    metrics = compute_stock_metrics(Study.from_landing(spark, folder, settings).silver)
    return estimates.approximate_sector_impact(metrics, settings)


def sector_label_confidence(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assess the reliability of each sector label using a 95% confidence interval for the median shift."""
    study = Study.from_landing(spark, folder, settings)
    return compute_label_confidence(study.figures, study.sector_impact, settings)


def sector_return_quantiles_approx(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate quantiles of each sector's daily returns before and after the event."""
    return estimates.approximate_return_quantiles(
        Study.from_landing(spark, folder, settings).silver
    )


def live_symbols_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct symbol count and the deduplicated tick count per day."""
    return estimates.summarize_daily_tick_activity(read_recorded_ticks(spark, folder))


def market_model_abnormal_returns(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a market model to each stock's pre-event returns and compute its post-event abnormal returns."""
    facts = Study.from_landing(spark, folder, settings).facts
    return compute_abnormal_returns(facts, market_timeline(facts), settings)


def stock_reaction_clusters(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group stocks into five clusters by event reaction, for comparison with the five sector impact labels."""
    return cluster_stock_reactions(
        Study.from_landing(spark, folder, settings).stock_metrics
    )
