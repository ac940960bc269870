"""Shared query inputs, derived from a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.scoring import (
    get_first_prices,
    score_ticks,
    resolve_scoring_baselines,
)
from eventlens.operators.ticks import accepted_ticks
from eventlens.plans.building import Stager, stage_star
from eventlens.plans.parallel import run_in_parallel
from eventlens.plans.study import LiveStudy, Study
from eventlens.settings import Settings
from eventlens.sources.landing import Landing
from eventlens.sources.scratch import materialize
from eventlens.sources.warehouse import TableFiles


def stage_landed_star(
    stager: Stager, folder: str, settings: Settings
) -> list[TableFiles]:
    """Stage the star schema, materializing the daily rows once for all four tables."""
    study = Study.from_landing(stager.spark, folder, settings)
    return stage_star(stager, study.over(materialize(study.silver)))


def read_recorded_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted ticks as a batch DataFrame."""
    return accepted_ticks(Landing(spark, folder).read("trade_ticks"))


def compute_recorded_baselines(
    spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    """Compute the baselines that the scoring stream would use for each symbol from `read_recorded_ticks`."""
    baselines, first_prices = run_in_parallel(
        spark,
        lambda: LiveStudy.from_landing(spark, folder, settings).baselines,
        lambda: materialize(get_first_prices(read_recorded_ticks(spark, folder))),
    )
    return materialize(resolve_scoring_baselines(baselines, first_prices))


def scored_ticks(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    """Score the recorded ticks in batch, producing the same rows as the scoring stream."""
    return score_ticks(
        read_recorded_ticks(spark, folder),
        compute_recorded_baselines(spark, folder, settings),
        settings,
    )
