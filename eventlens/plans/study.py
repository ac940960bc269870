"""Derive the event study tables from the silver daily table and company profiles."""

import threading
from collections.abc import Callable
from functools import wraps
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import impact, scoring, star
from eventlens.operators.bars import clean_bars
from eventlens.operators.daily import silver_daily
from eventlens.operators.sectors import sector_map
from eventlens.plans.parallel import run_in_parallel
from eventlens.settings import DEFAULT_SETTINGS, Settings
from eventlens.sources.landing import Landing
from eventlens.sources.scratch import materialize
from eventlens.sources.tables import COMPANIES, SECTOR_SUMMARY, Table
from eventlens.sources.warehouse import TableFiles


def _locked_cached_property(
    derive: Callable[["Study"], DataFrame | TableFiles],
) -> property:
    """Create a thread-safe cached property that is computed once per study."""

    @wraps(derive)
    def get_or_compute(study: "Study") -> DataFrame | TableFiles:
        with study._locks.setdefault(derive, threading.Lock()):
            if derive not in study._tables:
                study._tables[derive] = derive(study)
            return study._tables[derive]

    return property(get_or_compute)


class Study:
    """Lazily computed tables for one event study.

    The daily rows are aggregated once into `figures`, which feeds all stock-level and sector-level metrics.
    """

    def __init__(
        self,
        silver: DataFrame,
        members: DataFrame,
        profiles: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.spark = silver.sparkSession
        self.silver = silver
        self.members = members
        self.profiles = profiles
        self.settings = settings
        self._tables: dict[Callable, DataFrame | TableFiles] = {}
        self._locks: dict[Callable, threading.Lock] = {}

    @classmethod
    def from_landing(
        cls, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Self:
        """Build a study from the raw bar history, member list and profiles in a landing folder."""
        landing = Landing(spark, folder)
        members = landing.read("index_members")
        profiles = landing.read("company_profiles")
        bars = clean_bars(landing.read("price_history"))
        silver = silver_daily(
            bars, members, sector_map(profiles, members, settings), settings
        )
        return cls(silver, members, profiles, settings)

    def over(self, silver: DataFrame) -> "WholeStudy":
        """Return a copy of this study backed by materialized daily rows, for building multiple tables."""
        return WholeStudy(silver, self.members, self.profiles, self.settings)

    @_locked_cached_property
    def sector_map(self) -> DataFrame:
        return sector_map(self.profiles, self.members, self.settings)

    @_locked_cached_property
    def stored_sector_map(self) -> DataFrame:
        return materialize(self.sector_map)

    @_locked_cached_property
    def figures(self) -> DataFrame:
        return materialize(impact.compute_stock_metrics(self.silver))

    @_locked_cached_property
    def sector_impact(self) -> DataFrame:
        return impact.sector_impact(self.figures, self.settings)

    @_locked_cached_property
    def stock_metrics(self) -> DataFrame:
        return impact.stock_metrics(self.figures, self.sector_impact)

    @_locked_cached_property
    def enriched_companies(self) -> DataFrame:
        return impact.enrich_companies(
            self.profiles, self.sector_map, self.figures, self.sector_impact
        )

    @_locked_cached_property
    def sector_summary(self) -> DataFrame:
        return impact.sector_summary(self.sector_impact, self.figures)

    @_locked_cached_property
    def ranks(self) -> DataFrame:
        return impact.rank_stocks(self.figures)

    @_locked_cached_property
    def stock_ranking(self) -> DataFrame:
        return impact.stock_ranking(self.ranks, self.stock_metrics, self.profiles)

    @_locked_cached_property
    def company_keys(self) -> DataFrame:
        return star.company_keys(self.profiles)

    @_locked_cached_property
    def sector_days(self) -> DataFrame:
        """The `count` of bars per date and sector, which provides the dates, sectors and total row count in one pass.

        Its size is bounded by dates times sectors, so it is coalesced to one partition to avoid further shuffles.
        """
        return materialize(self.silver.groupBy("date", "sector").count()).coalesce(1)

    @_locked_cached_property
    def sector_keys(self) -> DataFrame:
        return star.with_sector_key(self.sector_days.select("sector").distinct())

    @_locked_cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.sector_days, self.settings)

    @_locked_cached_property
    def dim_company(self) -> DataFrame:
        inputs = run_in_parallel(
            self.spark,
            lambda: self.company_keys,
            lambda: self.companies,
            lambda: self.ranks,
        )
        return star.dim_company(*inputs)

    @_locked_cached_property
    def dim_sector(self) -> DataFrame:
        return star.with_sector_key(self.sector_summary)

    @_locked_cached_property
    def fact_daily(self) -> DataFrame:
        """The daily fact table. Surrogate keys depend only on natural keys, so it need not wait for dimension metrics."""
        return star.fact_daily(
            self.silver,
            *run_in_parallel(
                self.spark, lambda: self.company_keys, lambda: self.sector_keys
            )
        )

    @_locked_cached_property
    def companies(self) -> DataFrame:
        """The company dimension without surrogate key and rank, avoiding two global sorts when neither is needed."""
        return star.build_company_attributes(self.enriched_companies, self.figures)

    @_locked_cached_property
    def facts(self) -> DataFrame:
        """The fact table without its surrogate keys."""
        return star.build_fact_rows(self.silver, self.profiles)

    @property
    def unkeyed_star(self) -> star.StarSchema:
        """A substitute for the published star schema, for queries that join on symbol and sector."""
        return star.StarSchema(
            star.dim_date(self.silver, self.settings),
            self.companies,
            self.sector_impact,
            self.facts,
        )


class WholeStudy(Study):
    """A study for building multiple tables. Materializes `sector_impact` because most of them depend on it."""

    @_locked_cached_property
    def sector_impact(self) -> DataFrame:
        return materialize(super().sector_impact)


class StagedStudy(WholeStudy):
    """A study that writes its companies and sector summary with `stage` and builds the dimensions from those files."""

    def __init__(
        self, study: Study, stage: Callable[[Table, DataFrame], TableFiles]
    ) -> None:
        super().__init__(study.silver, study.members, study.profiles, study.settings)
        self._stage = stage

    @_locked_cached_property
    def staged_companies(self) -> TableFiles:
        companies = impact.enrich_companies(
            self.profiles, self.stored_sector_map, self.figures, self.sector_impact
        )
        return self._stage(COMPANIES, companies)

    @_locked_cached_property
    def staged_summary(self) -> TableFiles:
        return self._stage(SECTOR_SUMMARY, super().sector_summary)

    @_locked_cached_property
    def enriched_companies(self) -> DataFrame:
        return self.staged_companies.rows

    @_locked_cached_property
    def sector_summary(self) -> DataFrame:
        return self.staged_summary.rows


class LiveStudy(Study):
    """A study that computes the live scoring baselines in the same pass as the stock metrics."""

    @_locked_cached_property
    def _measured(self) -> DataFrame:
        baseline_aggs = scoring.baseline_agg_exprs(self.settings)
        return materialize(
            impact.compute_stock_metrics(
                scoring.with_trading_recency(self.silver), also=baseline_aggs
            )
        )

    @_locked_cached_property
    def figures(self) -> DataFrame:
        return self._measured.drop("base_price", "baseline_volume")

    @_locked_cached_property
    def baselines(self) -> DataFrame:
        """The scoring baselines, equivalent to running `compute_live_baselines` on this study's star schema."""
        symbol_baselines = self._measured.selectExpr(
            "symbol", "base_price", "baseline_volume"
        )
        return self.enriched_companies.selectExpr(
            "symbol", "sector", "impact_label"
        ).join(symbol_baselines, "symbol", "left")
