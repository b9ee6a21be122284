"""One monitoring run over a data set folder: every layer as a lazy DataFrame.

``Build`` wires the silver and gold builders together once, so that reports,
look-back rules and prompts share the same plan fragments.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from varzea import profile as P
from varzea.plans import cleaning as C
from varzea.plans import monitoring as M
from varzea.sources.tables import RawTables


class Build:
    """Lazy layers of one run; nothing is computed until an action."""

    def __init__(self, spark: SparkSession, base_dir: str, profile: P.Profile = P.DEFAULT):
        self.spark = spark
        self.base_dir = base_dir
        self.profile = profile
        self.raw = RawTables(spark, base_dir)

    # silver
    @cached_property
    def municipality_dim(self) -> DataFrame:
        return C.municipality_dim(self.raw.municipalities)

    @cached_property
    def facility_dim(self) -> DataFrame:
        return C.facility_dim(
            self.raw.facilities, self.raw.facility_beds, self.raw.facility_names, self.profile
        )

    @cached_property
    def diagnosis_dictionary(self) -> DataFrame:
        return C.diagnosis_dictionary(self.raw.diagnosis_codes)

    @cached_property
    def procedure_dictionary(self) -> DataFrame:
        return C.procedure_dictionary(self.raw.procedure_codes, self.profile.markers)

    @cached_property
    def admissions_fact(self) -> DataFrame:
        return C.admissions_fact(self.raw.admissions, self.diagnosis_dictionary, self.profile)

    @cached_property
    def production_fact(self) -> DataFrame:
        return C.production_fact(self.raw.outpatient_production, self.procedure_dictionary, self.profile)

    # gold
    @cached_property
    def facility_monthly_admissions(self) -> DataFrame:
        return M.facility_monthly_admissions(self.admissions_fact, self.profile)

    @cached_property
    def facility_monthly_production(self) -> DataFrame:
        return M.facility_monthly_production(self.production_fact, self.profile)

    @cached_property
    def monitoring_table(self) -> DataFrame:
        return M.monitoring_table(
            self.facility_monthly_admissions,
            self.facility_monthly_production,
            self.facility_dim,
            self.municipality_dim,
            self.profile,
        )

    def monitoring_from(self, admissions_fact: DataFrame, production_fact: DataFrame) -> DataFrame:
        """Monitoring table over other cleaned facts, with this run's dimensions."""
        return M.monitoring_table(
            M.facility_monthly_admissions(admissions_fact, self.profile),
            M.facility_monthly_production(production_fact, self.profile),
            self.facility_dim,
            self.municipality_dim,
            self.profile,
        )
