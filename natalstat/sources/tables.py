"""Readers for the registry tables and the small lookup tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


@dataclass
class Lookups:
    """Dimension tables used by the cleaning and report jobs.

    Joins leave it to Spark to broadcast a lookup, by its size in bytes. Labels are read on first use.
    """

    codebook: DataFrame
    municipalities: DataFrame
    occupations: DataFrame
    occupation_groups: DataFrame | None = None
    states: DataFrame | None = None
    labels: dict = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, base: str, with_groups: bool = True, with_states: bool = True) -> "Lookups":
        tables = {
            "codebook": read_table(spark, base, "codebook"),
            "municipalities": read_table(spark, base, "municipalities"),
            "occupations": read_table(spark, base, "occupations"),
        }
        if with_groups:
            tables["occupation_groups"] = read_table(spark, base, "occupation_groups")
        if with_states:
            tables["states"] = read_table(spark, base, "states")
        return cls.of(**tables)

    @classmethod
    def of(cls, **tables: DataFrame) -> "Lookups":
        return cls(**tables)

    def code_labels(self) -> dict[str, dict[str, str]]:
        """column_name -> {code: label} of the codebook, the lowest label per code; entries without a name or code are left out."""
        if not self.labels:
            named = self.codebook.where(F.col("column_name").isNotNull() & F.col("code").isNotNull())
            for r in named.groupBy("column_name", "code").agg(F.min("label").alias("label")).collect():
                self.labels.setdefault(r["column_name"], {})[r["code"]] = r["label"]
        return self.labels


def read_extract(spark: SparkSession, base: str) -> DataFrame:
    """The raw extract rows as landed (one row per record line)."""
    return read_table(spark, base, "birth_extract")
