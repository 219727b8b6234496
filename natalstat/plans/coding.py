"""How well the registry's fields are filled, and where their coding changes from one year to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.functions import parse_registry_date, strip_ws, to_int
from natalstat.operators.lookup import attach_municipality
from natalstat.plans.context import Inputs
from natalstat.session import reliable_checkpoint
from natalstat.sources.extracts import RECORD_KEY, file_state, file_year
from natalstat.sources.tables import Lookups

#: Columns decoded by another column's entries in the codebook.
SHARED_BOOKS = {"RACACORN": "RACACOR", "RACACOR_RN": "RACACOR"}
#: Coded columns without entries, in which 9 means unknown.
UNLISTED_CODES = ["IDANOMAL", "LOCNASC", "ESTCIVMAE", "ESCMAE2010", "KOTELCHUCK"]
#: Counts and ages in which 99 means unknown, besides all columns that start with QTD.
COUNTS = ["IDADEMAE", "IDADEPAI", "APGAR1", "APGAR5", "CONSPRENAT", "MESPRENAT"]
PLACES = ["CODMUNRES", "CODMUNNASC"]


def means_unknown(column: str, labels: dict[str, dict[str, str]]) -> Column:
    """Whether a filled value of the column says that the answer isn't known; implausible values do not."""
    text, tests = strip_ws(column), [F.lit(False)]
    book = labels.get(SHARED_BOOKS.get(column, column))
    if book:
        tests.append(~text.isin([code for code, label in book.items() if label.lower() != "ignorado"]))
    if column in UNLISTED_CODES:
        tests.append(text == "9")
    if column in COUNTS or column.startswith("QTD"):
        tests.append(F.coalesce(to_int(column) == 99, F.lit(False)))
    if column == "PESO":
        tests.append(F.coalesce(to_int(column) == 9999, F.lit(False)))
    if column in PLACES:
        tests.append(text.endswith("0000"))
    found = tests[0]
    for test in tests[1:]:
        found = found | test
    return found


def field_completeness(current: DataFrame, lookups: Lookups) -> DataFrame:
    """For each birth year, state of residence and field: births, and those without a value or with an unknown one.

    All fields are counted side by side in one aggregation. The diagnosis codes are left out, since no code there
    means no anomaly.
    """
    labels = lookups.code_labels()
    fields = [c for c in current.columns if c not in (*RECORD_KEY, "published_at", "CODANOMAL")]
    placed = attach_municipality(current.withColumn("_place", to_int("CODMUNRES")), lookups, "_place")
    counts = []
    for c in fields:
        empty = F.coalesce(strip_ws(c) == "", F.lit(True))
        counts += [F.count_if(empty).alias(f"missing_{c}"), F.count_if(~empty & means_unknown(c, labels)).alias(f"unknown_{c}")]
    groups = placed.groupBy(F.year(parse_registry_date("DTNASC")).alias("ano_nasc"), "mun_res_uf").agg(F.count("*").alias("births"), *counts)
    each = [F.struct(F.lit(c).alias("field"), F.col(f"missing_{c}").alias("missing"), F.col(f"unknown_{c}").alias("unknown")) for c in fields]
    rows = groups.select("ano_nasc", "mun_res_uf", "births", F.explode(F.array(*each)).alias("_field")).select("*", "_field.*").drop("_field")
    columns = ["ano_nasc", "mun_res_uf", "field", "births", "missing", "unknown"]
    return rows.select(*columns, ((F.col("births") - F.col("missing") - F.col("unknown")) / F.col("births") * 100).alias("known_pct"))


def coding_shifts(current: DataFrame, lookups: Lookups) -> DataFrame:
    """How far each coded field's mix of values in a state moved since the year before, by the year of the files.

    distance is the share of births that would need another value to restore the old mix: 0 for the same mix, 1
    where no value of one year occurs in the other. No value is a value too. chi_square is Pearson's statistic.
    """
    coded = {*lookups.code_labels(), *SHARED_BOOKS, *UNLISTED_CODES, "TPROBSON"}
    each = [F.struct(F.lit(c).alias("field"), F.coalesce(strip_ws(c), F.lit("")).alias("value")) for c in current.columns if c in coded]
    rows = current.select(file_state().alias("state"), file_year().try_cast("int").alias("year"), F.explode(F.array(*each)).alias("_field"))
    counts = reliable_checkpoint(rows.select("state", "year", "_field.*").groupBy("state", "year", "field", "value").count())
    now, before = F.col("now"), F.col("before")
    both = counts.withColumnsRenamed({"count": "now"}).withColumn("before", F.lit(0).cast("long"))
    both = both.unionByName(counts.select("state", (F.col("year") + 1).alias("year"), "field", "value", F.lit(0).cast("long").alias("now"), F.col("count").alias("before")))
    both = both.groupBy("state", "year", "field", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    totals = both.groupBy("state", "year", "field").agg(F.sum("now").alias("births"), F.sum("before").alias("previous_births")).where("births > 0 and previous_births > 0")
    share = lambda count, total: count / F.col(total)
    expected = lambda total: (now + before) * F.col(total) / (F.col("births") + F.col("previous_births"))
    excess = F.pow(now - expected("births"), 2) / expected("births") + F.pow(before - expected("previous_births"), 2) / expected("previous_births")
    keys = ["state", "year", "field", "births", "previous_births"]
    return both.join(totals, ["state", "year", "field"]).groupBy(*keys).agg(
        F.count("*").alias("n_values"), (F.sum(F.abs(share(now, "births") - share(before, "previous_births"))) / 2).alias("distance"), F.sum(excess).alias("chi_square")
    )


def run_field_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing and unknown values of every field per birth year and state."""
    inputs = Inputs.read(spark, sf_dir)
    return field_completeness(inputs.current(), inputs.lookups)


def run_coding_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fields whose mix of codes changed in a state since the year before."""
    inputs = Inputs.read(spark, sf_dir)
    return coding_shifts(inputs.current(), inputs.lookups)
