"""Inputs of a job: the raw extract rows and the lookups, read from one folder of tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from natalstat.operators.lookup import attach_occupation_hierarchy
from natalstat.plans.births import births as build_births
from natalstat.plans.births import raw_birth_year
from natalstat.plans.births import current_rows
from natalstat.sources.tables import Lookups, read_extract, read_table


@dataclass
class Inputs:
    spark: SparkSession
    base: str
    raw: DataFrame
    lookups: Lookups

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> "Inputs":
        return cls(spark, base, read_extract(spark, base), Lookups.read(spark, base))

    def births(self, with_entry: bool = False, occupation: bool = False, year: int | None = None) -> DataFrame:
        """The fact table; with occupation, also the mother's occupation hierarchy.

        With year, only births of that year: other years' raw rows are dropped before the
        deduplication shuffle.
        """
        keep = raw_birth_year() == year if year is not None else None
        df = build_births(self.raw, self.lookups, with_entry=with_entry, keep=keep)
        if occupation:
            df = attach_occupation_hierarchy(df, self.lookups)
        return df

    def current(self) -> DataFrame:
        return current_rows(self.raw)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)
