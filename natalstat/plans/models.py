"""Models of congenital-anomaly risk: adjusted odds ratios and a per-birth risk score.

The odds ratios are fitted by Newton-Raphson on the table of distinct flag patterns, with the
pattern counts as frequency weights. That table has at most 2^11 rows whatever the number of births, and the
weighted likelihood equals the per-birth likelihood, so the fit is exact and cheap. The risk
score is a Spark ML pipeline trained on earlier birth years and applied to later ones.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from natalstat.functions import (
    age_band,
    apgar_band,
    binary_flags,
    education_group,
    gestation_group,
    losses_band,
    plurality_group,
    sex_group,
    weight_band,
)
from natalstat.plans.association import FACTORS, OUTCOME, complete_patterns, flag_patterns
from natalstat.plans.context import Inputs
from natalstat.session import reliable_checkpoint, stored

INTERCEPT = "intercept"
ODDS_SCHEMA = StructType([
    StructField("term", StringType()), StructField("coefficient", DoubleType()), StructField("std_error", DoubleType()),
    StructField("odds_ratio", DoubleType()), StructField("z", DoubleType()),
])


def varying_factors(subjects: DataFrame) -> list[str]:
    """Factor flags that take both values among the subjects (one aggregate row)."""
    row = subjects.agg(*[(F.min(c) != F.max(c)).alias(c) for c in FACTORS]).first()
    return [c for c in FACTORS if row[c]]


def _information(subjects: DataFrame, used: list[str], beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score vector and observed information of the weighted logistic likelihood at beta.

    One aggregation over the pattern table: the sums of n·(y − p)·x and n·p(1 − p)·x·xᵀ.
    """
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in used]
    eta = sum((F.lit(float(b)) * x for b, x in zip(beta[1:], xs[1:])), F.lit(float(beta[0])))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    n = F.col("n").cast("double")
    y = F.col(OUTCOME).cast("double")
    k = len(xs)
    aggs = [F.sum(n * (y - p) * xs[i]).alias(f"g{i}") for i in range(k)]
    aggs += [F.sum(n * p * (F.lit(1.0) - p) * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)]
    row = subjects.agg(*aggs).first()
    grad = np.array([row[f"g{i}"] for i in range(k)], dtype=float)
    info = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            info[i, j] = info[j, i] = row[f"h{i}_{j}"]
    return grad, info


def adjusted_odds_ratios(patterns: DataFrame, max_iter: int = 100, tol: float = 1e-10) -> DataFrame:
    """Unpenalised logistic regression of the outcome on the ten factor flags.

    Newton-Raphson on the pattern counts (frequency weights): each step is one aggregation of
    the score and information over the pattern table, and only the small (terms × terms)
    system is solved on the driver. Standard errors are the square roots of the diagonal of
    the inverse information at the optimum. A factor that is constant among the subjects
    cannot be estimated and gets a row of nulls. When no finite optimum exists (a flag
    separates the outcome, so the information matrix loses rank as the steps diverge), every
    term is null. The small pattern table is checkpointed to the shared work folder first,
    since every step reads it again.
    """
    spark = patterns.sparkSession
    subjects = reliable_checkpoint(complete_patterns(patterns))
    used = varying_factors(subjects)
    rows: dict[str, tuple] = {c: (c, None, None, None, None) for c in [INTERCEPT, *FACTORS]}
    beta = np.zeros(len(used) + 1)
    info = None
    for _ in range(max_iter):
        grad, info = _information(subjects, used, beta)
        if not np.all(np.isfinite(info)) or np.linalg.matrix_rank(info) < len(beta):
            info = None
            break
        step = np.linalg.solve(info, grad)
        beta = beta + step
        if np.max(np.abs(step)) < tol * (1.0 + np.max(np.abs(beta))):
            _, info = _information(subjects, used, beta)
            break
    else:
        raise RuntimeError(f"the odds ratios did not settle within {max_iter} steps")
    if info is not None:
        errors = np.sqrt(np.diag(np.linalg.inv(info)))
        for name, b, se in zip([INTERCEPT, *used], beta, errors):
            odds = math.exp(b) if b < 700 else math.inf
            rows[name] = (name, float(b), float(se), odds, float(b / se) if se else None)
    return spark.createDataFrame([rows[t] for t in [INTERCEPT, *FACTORS]], ODDS_SCHEMA)


# Report strata used as categorical features of the risk score.
SCORE_FEATURES = {
    "age_band": age_band,
    "losses_band": losses_band,
    "apgar_band": apgar_band,
    "weight_band": weight_band,
    "education_group": education_group,
    "gestation_group": gestation_group,
    "plurality_group": plurality_group,
    "sex_group": sex_group,
}
TEXT_FEATURES = ["parto", "consultas", "racacormae"]


def score_frame(births: DataFrame) -> DataFrame:
    """entry, year, label and the categorical features, nulls as their own 'unknown' level."""
    cats = {name: F.coalesce(build(), F.lit("unknown")) for name, build in SCORE_FEATURES.items()}
    cats.update({c: F.coalesce(F.col(c), F.lit("unknown")) for c in TEXT_FEATURES})
    label = binary_flags()[OUTCOME].cast("double")
    return births.select("entry", "ano_nasc", label.alias("label"), *[v.alias(k) for k, v in cats.items()])


FACTOR_COLUMNS = [*SCORE_FEATURES, *TEXT_FEATURES]


def risk_pipeline(columns: list[str]) -> Pipeline:
    """Logistic regression on categorical columns, with rows weighted by n."""
    index = StringIndexer(inputCols=columns, outputCols=[f"{c}_i" for c in columns], handleInvalid="keep", stringOrderType="alphabetAsc")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in columns], outputCols=[f"{c}_v" for c in columns], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in columns], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="n", maxIter=50, regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[index, enc, vec, lr])


def held_out_scores(births: DataFrame, held_out_years: int = 2) -> tuple[DataFrame, DataFrame]:
    """Scores of the births of the latest years by a model of all earlier ones, and the births that it learned from.

    The latest years are the highest birth years that occur. The factors of the births are stored once; the
    model learns from the number of births of each combination of factors and outcome, which gives the same fit
    as the births themselves. Without an earlier year there are no scores.
    """
    frame = stored(score_frame(births).where(F.col("ano_nasc").isNotNull()), "risk-factors")
    years = [r[0] for r in frame.select("ano_nasc").distinct().orderBy(F.desc("ano_nasc")).limit(held_out_years + 1).collect()]
    if len(years) <= held_out_years:
        nothing = frame.where("false")
        return nothing.withColumn("probability", F.lit(0.0)), nothing
    known = frame.where(F.col("ano_nasc") <= years[-1])
    combinations = known.groupBy(*FACTOR_COLUMNS, "label").agg(F.count("*").cast("double").alias("n"))
    model = risk_pipeline(FACTOR_COLUMNS).fit(combinations)
    scored = model.transform(frame.where(F.col("ano_nasc") > years[-1]).withColumn("n", F.lit(1.0)))
    return scored.select("entry", "ano_nasc", "label", vector_to_array("probability")[1].alias("probability")), known


def anomaly_risk_score(births: DataFrame, held_out_years: int = 2) -> DataFrame:
    """Probability of a congenital anomaly for every birth of the latest years, from a model of all earlier years."""
    scored, _ = held_out_scores(births, held_out_years)
    return scored.select("entry", "ano_nasc", F.col("label").cast("int").alias("idanomal_binario"), "probability")


def evaluate_scores(scored: DataFrame, known: DataFrame) -> DataFrame:
    """How well scores (ano_nasc, label, probability) foretell the outcome, per year.

    auc is the share of pairs of a case and another birth in which the case scores higher, equal scores counting
    half: births are counted per score, and the others below each score are summed within narrow bands of scores
    and over the bands, so that no task sorts all births of a year. brier is the mean squared error of the
    scores, brier_baseline that of the share of cases among the births known before.
    """
    odds = F.log(F.greatest("probability", F.lit(1e-300))) - F.log(F.greatest(1 - F.col("probability"), F.lit(1e-300)))
    outcomes = [F.count_if(F.col("label") == value).alias(name) for value, name in ((1, "cases"), (0, "others"))]
    scores = scored.groupBy("ano_nasc", F.floor(odds * 64).alias("band"), "probability").agg(*outcomes)
    bands = scores.groupBy("ano_nasc", "band").agg(F.sum("others").alias("others"))
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    below = lambda window: F.coalesce(F.sum("others").over(window), F.lit(0))
    bands = bands.select("ano_nasc", "band", below(before("ano_nasc", "band")).alias("bands_below"))
    ranked = scores.withColumn("below", below(before("ano_nasc", "band", "probability"))).join(bands, ["ano_nasc", "band"])
    won = F.sum(F.col("cases") * (F.col("bands_below") + F.col("below") + F.col("others") / 2))
    p, cases, others = F.col("probability"), F.sum("cases"), F.sum("others")
    share = known.select(F.avg("label")).scalar()
    years = ranked.groupBy("ano_nasc").agg(
        (cases + others).alias("births"), cases.alias("cases"),
        F.try_divide(won, cases.cast("double") * others).alias("auc"),
        F.sum(p * (F.col("cases") + F.col("others"))).alias("expected_cases"),
        (F.sum(F.col("cases") * (1 - p) * (1 - p) + F.col("others") * p * p) / (cases + others)).alias("brier"),
    ).withColumn("_share", share)
    s = F.col("_share")
    baseline = (F.col("cases") * (1 - s) * (1 - s) + (F.col("births") - F.col("cases")) * s * s) / F.col("births")
    return years.withColumn("brier_baseline", baseline).drop("_share")


def run_adjusted_odds_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mutually adjusted odds ratios of the ten risk flags."""
    births = Inputs.read(spark, sf_dir).births()
    flags = births.select("ano_nasc", *[expr.alias(name) for name, expr in binary_flags().items()])
    return adjusted_odds_ratios(flag_patterns(flags))


def run_anomaly_risk_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-birth anomaly probability for the latest years from a model of the earlier ones."""
    return anomaly_risk_score(Inputs.read(spark, sf_dir).births(with_entry=True))


def run_evaluate_risk_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well the anomaly risk score foretells the births of years that its model has not seen."""
    return evaluate_scores(*held_out_scores(Inputs.read(spark, sf_dir).births(with_entry=True)))
