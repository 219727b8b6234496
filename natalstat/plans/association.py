"""Binary risk flags and the tests of association between them.

All tests start from the table of distinct flag patterns: births grouped by year and the
eleven flags. It has at most years × 3^11 rows however many births there are, and it is
built with map-side partial aggregation, so the only shuffle carries pattern counts, never
births. Cochran's Q, the 55 McNemar pairs and the flag tables are sums over that table.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat import rules
from natalstat.functions import FLAG_COLUMNS, binary_flags, chi2_sf
from natalstat.plans.context import Inputs
from natalstat.session import reliable_checkpoint

OUTCOME = "idanomal_binario"
FACTORS = [c for c in FLAG_COLUMNS if c != OUTCOME]
PAIRS = list(combinations(FLAG_COLUMNS, 2))


def risk_flags(births: DataFrame) -> DataFrame:
    """entry, ano_nasc and the eleven flags (1 risk, 0 reference, null unknown)."""
    return births.select("entry", "ano_nasc", *[expr.alias(name) for name, expr in binary_flags().items()])


def flag_patterns(flags: DataFrame) -> DataFrame:
    """Births per year and distinct combination of the eleven flags (null is a value)."""
    return flags.groupBy("ano_nasc", *FLAG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def unpivot(flags: DataFrame) -> DataFrame:
    """One row per birth and factor: the factor's flag value and the birth's outcome."""
    return flags.select(
        "entry", "ano_nasc", F.col(OUTCOME).alias("outcome"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("value")) for c in FACTORS])).alias("_f"),
    ).select("entry", "ano_nasc", "_f.factor", "_f.value", "outcome")


def flag_tables(patterns: DataFrame) -> DataFrame:
    """Year × factor × flag value × outcome counts, from the pattern table."""
    long = patterns.select(
        "ano_nasc", F.col(OUTCOME).alias("outcome"), "n",
        F.explode(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("flag")) for c in FACTORS])).alias("_f"),
    )
    return long.groupBy("ano_nasc", "_f.factor", "_f.flag", "outcome").agg(F.sum("n").cast("long").alias("n"))


def complete_patterns(patterns: DataFrame) -> DataFrame:
    """Pattern counts over all years, subjects only (all eleven flags known)."""
    known = patterns.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FLAG_COLUMNS]))
    return known.groupBy(*FLAG_COLUMNS).agg(F.sum("n").cast("long").alias("n"))


def cochran_q(patterns: DataFrame) -> DataFrame:
    """Cochran's Q that the eleven flags have equal proportions over the same subjects."""
    k = len(FLAG_COLUMNS)
    subjects = complete_patterns(patterns)
    row_total = sum((F.col(c) for c in FLAG_COLUMNS[1:]), F.col(FLAG_COLUMNS[0]))
    sums = subjects.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("subjects"),
        *[F.coalesce(F.sum(F.col(c) * F.col("n")), F.lit(0)).cast("double").alias(f"_c{i}") for i, c in enumerate(FLAG_COLUMNS)],
        F.coalesce(F.sum(row_total * row_total * F.col("n")), F.lit(0)).cast("double").alias("_r2"),
    )
    col_totals = [F.col(f"_c{i}") for i in range(k)]
    total = sum(col_totals[1:], col_totals[0])
    sum_sq = sum((c * c for c in col_totals[1:]), col_totals[0] * col_totals[0])
    denom = F.lit(k) * total - F.col("_r2")
    q = F.when(denom != 0, F.lit(k - 1) * (F.lit(k) * sum_sq - total * total) / denom)
    out = sums.select("subjects", F.lit(k).alias("k"), q.alias("q"), F.lit(k - 1).alias("df"))
    return out.withColumn("p_value", chi2_sf("q", k - 1))


def pairwise_mcnemar(patterns: DataFrame) -> DataFrame:
    """McNemar's test for every pair of flags, with Bonferroni-adjusted p-values."""
    subjects = complete_patterns(patterns)
    aggs = []
    for i, (a, b) in enumerate(PAIRS):
        aggs.append(F.coalesce(F.sum(F.when((F.col(a) == 1) & (F.col(b) == 0), F.col("n"))), F.lit(0)).alias(f"_b{i}"))
        aggs.append(F.coalesce(F.sum(F.when((F.col(a) == 0) & (F.col(b) == 1), F.col("n"))), F.lit(0)).alias(f"_c{i}"))
    wide = subjects.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(a).alias("flag_a"), F.lit(b).alias("flag_b"), F.col(f"_b{i}").cast("long").alias("b"),
                 F.col(f"_c{i}").cast("long").alias("c"))
        for i, (a, b) in enumerate(PAIRS)
    ])
    long = wide.select(F.inline(rows))
    b, c = F.col("b").cast("double"), F.col("c").cast("double")
    chi2 = F.when(b + c == 0, F.lit(None).cast("double")).when(b == c, F.lit(0.0)).otherwise(
        (F.abs(b - c) - 1) * (F.abs(b - c) - 1) / (b + c)
    )
    out = long.withColumn("chi2", chi2).withColumn("p_value", chi2_sf("chi2", 1))
    return out.withColumn("p_adjusted", F.least(F.lit(1.0), F.col("p_value") * F.lit(float(len(PAIRS)))))


def cochran_armitage(births: DataFrame) -> DataFrame:
    """Cochran-Armitage test for a linear trend over birth years in each state's anomaly share.

    Counts per state and year are taken first (one row per state-year); the sums of the test
    run over that small table. Scores are shifted by the state's first year, which leaves the
    statistic unchanged and keeps the sums of squares small.
    """
    kept = births.where(F.col("ano_nasc").isNotNull() & F.col("mun_res_uf").isNotNull())
    per_year = kept.groupBy("mun_res_uf", "ano_nasc").agg(
        F.count_if(F.col("idanomal") == rules.CASE).cast("long").alias("r"), F.count(F.lit(1)).cast("long").alias("n")
    )
    per_year = reliable_checkpoint(per_year)
    first = per_year.groupBy("mun_res_uf").agg(F.min("ano_nasc").alias("_s0"))
    scored = per_year.join(first, "mun_res_uf").withColumn("s", (F.col("ano_nasc") - F.col("_s0")).cast("double"))
    sums = scored.groupBy("mun_res_uf").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.sum("r").cast("long").alias("cases"),
        F.sum("n").cast("long").alias("births"),
        F.sum(F.col("s") * F.col("r")).alias("_sr"),
        F.sum(F.col("s") * F.col("n")).alias("_sn"),
        F.sum(F.col("s") * F.col("s") * F.col("n")).alias("_ssn"),
    )
    p = F.col("cases") / F.col("births")
    num = F.col("_sr") - p * F.col("_sn")
    var = p * (1 - p) * (F.col("_ssn") - F.col("_sn") * F.col("_sn") / F.col("births"))
    z = F.when(var > 0, num / F.sqrt(var))
    out = sums.withColumn("z", z).withColumn("p_value", chi2_sf(F.col("z") * F.col("z"), 1))
    return out.select("mun_res_uf", "years", "cases", "births", "z", "p_value")


# ---------------------------------------------------------------- registered queries


def _flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return risk_flags(Inputs.read(spark, sf_dir).births(with_entry=True))


def _patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    births = Inputs.read(spark, sf_dir).births(with_entry=False)
    return flag_patterns(births.select("ano_nasc", *[expr.alias(name) for name, expr in binary_flags().items()]))


def run_binary_risk_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The outcome and ten binary risk-factor flags of every birth."""
    return _flags(spark, sf_dir)


def run_distinct_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Births per year and distinct combination of the eleven flags."""
    return _patterns(spark, sf_dir).select("ano_nasc", *FLAG_COLUMNS, F.col("n").cast("long").alias("n"))


def run_unpivot_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per birth and risk factor."""
    return unpivot(_flags(spark, sf_dir))


def run_risk_flag_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Year × factor × flag × outcome birth counts."""
    return flag_tables(_patterns(spark, sf_dir))


def run_cochran_q(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cochran's Q over the eleven flags."""
    return cochran_q(_patterns(spark, sf_dir))


def run_pairwise_mcnemar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """McNemar's test for all 55 pairs of flags."""
    return pairwise_mcnemar(_patterns(spark, sf_dir))


def run_cochran_armitage_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cochran-Armitage trend test per state of residence."""
    return cochran_armitage(Inputs.read(spark, sf_dir).births())
