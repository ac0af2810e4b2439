"""The six data products, their contracts, and the models they are built from.

``build_models`` wires the dependency graph as function calls over the two
loaded tables; nothing is computed until a product is read or written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tidewater.plans import research
from tidewater.plans import sustainability as sus

# Declared contracts: column names and Spark types, in order.
PRODUCT_CONTRACTS: dict[str, list[tuple[str, str]]] = {
    "works_by_country_year": [
        ("country_code", "string"), ("publication_year", "bigint"), ("works", "bigint"),
        ("open_access_works", "bigint"), ("open_access_share", "double"),
        ("sdg_tagged_works", "bigint"), ("sdg_tagged_share", "double"),
        ("citations", "bigint"), ("mean_fwci", "double")],
    "topic_trends": [
        ("topic_id", "string"), ("topic_name", "string"), ("publication_year", "bigint"),
        ("works", "bigint"), ("share_of_year", "double")],
    "chemical_sector_by_country_year": [
        ("country_code", "string"), ("reporting_year", "bigint"),
        ("chemical_facilities", "bigint"), ("polymer_facilities", "bigint"),
        ("chemical_co2_tonnes", "double"), ("polymer_co2_tonnes", "double"),
        ("polymer_nmvoc_tonnes", "double"), ("confidential_values", "bigint")],
    "reporting_coverage": [
        ("country_code", "string"), ("reporting_year", "bigint"), ("facilities", "bigint"),
        ("status", "string")],
    "air_release_revisions": [
        ("facility_id", "string"), ("reporting_year", "bigint"), ("pollutant", "string"),
        ("from_version", "bigint"), ("revised_in_version", "bigint"),
        ("previous_releases_kg", "double"), ("revised_releases_kg", "double"),
        ("change_type", "string")],
    "research_vs_emissions": [
        ("country_code", "string"), ("year", "bigint"), ("polymer_works", "bigint"),
        ("sdg_tagged_share", "double"), ("open_access_share", "double"),
        ("polymer_facilities", "bigint"), ("polymer_co2_tonnes", "double"),
        ("chemical_facilities", "bigint"), ("chemical_co2_tonnes", "double")],
}

# Columns each model requires to be filled.
REQUIRED: dict[str, list[str]] = {
    "works": ["id", "updated_date", "is_xpac"],
    "history": ["facility_id", "reporting_year", "pollutant", "valid_from_version"],
    "stage_works": ["work_id"],
    "stage_air_releases": ["country_code"],
    "countable_works": ["work_id", "publication_year"],
    "work_countries": ["country_code"],
    "works_by_country_year": ["country_code", "publication_year"],
    "topic_trends": ["topic_id", "publication_year"],
    "chemical_sector_by_country_year": ["country_code", "reporting_year"],
    "reporting_coverage": ["country_code", "reporting_year"],
    "air_release_revisions": ["facility_id"],
    "research_vs_emissions": ["country_code", "year"],
}

# Unique keys each model declares.
UNIQUE_KEYS: dict[str, list[str]] = {
    "works": ["id"],
    "stage_works": ["work_id"],
    "countable_works": ["work_id"],
    "work_countries": ["work_id", "country_code"],
    "stage_air_releases": ["facility_id", "reporting_year", "pollutant"],
    "works_by_country_year": ["country_code", "publication_year"],
    "topic_trends": ["topic_id", "publication_year"],
    "chemical_sector_by_country_year": ["country_code", "reporting_year"],
    "reporting_coverage": ["country_code", "reporting_year"],
    "research_vs_emissions": ["country_code", "year"],
}

# Products in dependency order.
PRODUCTS = list(PRODUCT_CONTRACTS)


@dataclass
class Models:
    """Every model of the product build, as lazy DataFrames."""
    works: DataFrame
    history: DataFrame
    landed_releases: DataFrame
    country_codes: DataFrame
    reporting_exits: DataFrame
    as_of: dt.date
    cache: dict = field(default_factory=dict)
    accepted_releases: list[int] | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.cache:
            self.cache[name] = getattr(self, f"_{name}")()
        return self.cache[name]

    def _stage_works(self):
        return research.stage_works(self.works, self.as_of)

    def _countable_works(self):
        return research.countable_works(self["stage_works"])

    def _work_countries(self):
        return research.work_countries(self["countable_works"])

    def _works_by_country_year(self):
        return research.works_by_country_year(self["work_countries"])

    def _topic_trends(self):
        return research.topic_trends(self["countable_works"])

    def _stage_air_releases(self):
        return sus.stage_air_releases(self.history, self.country_codes)

    def _chemical_sector_by_country_year(self):
        return sus.chemical_sector_by_country_year(self["stage_air_releases"])

    def _reporting_coverage(self):
        return sus.reporting_coverage(self["stage_air_releases"], self.reporting_exits)

    def _air_release_revisions(self):
        return sus.air_release_revisions(self.history)

    def _research_vs_emissions(self):
        return sus.research_vs_emissions(self["chemical_sector_by_country_year"],
                                         self["works_by_country_year"])

    def materialize(self, names: list[str]) -> None:
        """Checkpoint models that several consumers read, so each is computed once.

        The checkpoint goes to the shared checkpoint folder and cuts lineage;
        products are small aggregates, so this costs little at any scale.
        """
        for name in names:
            self.cache[name] = self[name].checkpoint()

    def model(self, name: str) -> DataFrame:
        if name == "works":
            return self.works
        if name == "history":
            return self.history
        return self[name]
