"""Data-quality reports on the raw extracts and derived summaries of the fact table.

validate_extract counts problems per landed file in one aggregation and sets the current
rows that cannot be placed in time or space aside in a quarantine table; release revisions
compare the last two releases of each state-year from per-release counts only; late records
measure, per state-year, the share of records received a year or more after the birth, which
is what a preliminary release of that year lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalstat import rules
from natalstat.functions import (
    age_band,
    classify,
    display_rank,
    education_group,
    gestation_group,
    losses_band,
    parse_registry_date,
    sex_group,
    to_int,
    whole_years_between,
)
from natalstat.functions.codes import code_pieces
from natalstat.plans.context import Inputs
from natalstat.plans.reports import state_rates
from natalstat.session import run_folder
from natalstat.sources.extracts import current_release_filter, current_rows, file_state, file_year, latest_releases

QUARANTINE_COLUMNS = ["source_file", "published_at", "CONTADOR", "DTNASC", "CODMUNRES", "reason"]


def placement_checks(raw_rows: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Raw rows with a known-municipality flag and a readable-birth-date flag.

    The municipality codes are reduced to one row per code before the join, so the join
    can never multiply rows.
    """
    codes = municipalities.select(F.col("codmunres").alias("_known")).distinct()
    code = to_int(F.col("CODMUNRES"))
    tagged = raw_rows.withColumn("_code", code).join(codes, F.col("_code") == F.col("_known"), "left")
    return tagged.withColumns({
        "_bad_date": parse_registry_date(F.col("DTNASC")).isNull(),
        "_unknown_mun": F.col("_known").isNull(),
    }).drop("_code", "_known")


def validate(raw_rows: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per landed file: rows, re-sent copies, unplaceable rows, flag disagreements, supersession."""
    checked = placement_checks(raw_rows, municipalities)
    flag = F.col("IDANOMAL")
    codes = F.col("CODANOMAL")
    per_file = checked.groupBy("source_file", "published_at").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("CONTADOR").cast("long").alias("_distinct"),
        F.count_if(F.col("_bad_date")).cast("long").alias("bad_birth_date"),
        F.count_if(F.col("_unknown_mun")).cast("long").alias("unknown_municipality"),
        F.count_if(((flag == "1") & codes.isNull()) | ((flag == "2") & codes.isNotNull())).cast("long").alias("flag_disagrees"),
    )
    latest = F.broadcast(latest_releases(raw_rows).withColumnRenamed("published_at", "_latest"))
    tagged = per_file.withColumns({"_state": file_state(), "_year": file_year()})
    joined = tagged.join(
        latest, tagged["_state"].eqNullSafe(latest["_state"]) & tagged["_year"].eqNullSafe(latest["_year"]), "left"
    )
    return joined.select(
        "source_file", "published_at", "rows",
        (F.col("rows") - F.col("_distinct")).alias("repeated"),
        "bad_birth_date", "unknown_municipality", "flag_disagrees",
        (F.col("published_at") != F.col("_latest")).alias("superseded"),
    )


def quarantine(raw_rows: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Current rows with an unreadable birth date or an unknown municipality, with the reason."""
    checked = placement_checks(current_release_filter(raw_rows), municipalities)
    bad = checked.where(F.col("_bad_date") | F.col("_unknown_mun"))
    reason = F.concat_ws(
        ";", F.when(F.col("_bad_date"), F.lit("bad_birth_date")), F.when(F.col("_unknown_mun"), F.lit("unknown_municipality"))
    )
    return bad.withColumn("reason", reason).dropDuplicates(["source_file", "CONTADOR"]).select(*QUARANTINE_COLUMNS)


def release_revisions(raw_rows: DataFrame) -> DataFrame:
    """The last two releases of every state-year that has more than one, compared.

    Distinct rows are counted per release (one row per file and record), then ranked per
    state-year; only release-level counts reach the window, never records.
    """
    distinct_rows = raw_rows.select("source_file", "published_at", "CONTADOR", "CODANOMAL").dropDuplicates(
        ["source_file", "CONTADOR"]
    )
    per_release = distinct_rows.groupBy(
        file_state().alias("state"), file_year().try_cast("int").alias("year"), "published_at"
    ).agg(F.count(F.lit(1)).cast("long").alias("rows"), F.count("CODANOMAL").cast("long").alias("cases"))
    w = Window.partitionBy("state", "year").orderBy(F.col("published_at").desc())
    ranked = per_release.withColumn("_rank", F.dense_rank().over(w))
    latest = ranked.where(F.col("_rank") == 1).select("state", "year", F.col("published_at").alias("latest"),
                                                      F.col("rows").alias("latest_rows"), F.col("cases").alias("latest_cases"))
    earlier = ranked.where(F.col("_rank") == 2).select("state", "year", F.col("published_at").alias("earlier"),
                                                       F.col("rows").alias("earlier_rows"), F.col("cases").alias("earlier_cases"))
    out = earlier.join(latest, [earlier["state"].eqNullSafe(latest["state"]), earlier["year"].eqNullSafe(latest["year"])])
    return out.select(
        earlier["state"], earlier["year"], "earlier", "latest", "earlier_rows", "latest_rows", "earlier_cases",
        "latest_cases", (F.col("latest_rows") - F.col("earlier_rows")).alias("added"),
    )


def late_records(raw_rows: DataFrame) -> DataFrame:
    """Per state and birth year of the current release: records received a year or more late.

    A record is late when a whole year or more passed from its birth date (DTNASC) to the
    date it was received (DTRECEBIM). Records with either date unreadable are counted apart
    (undated) and left out of the share. The state and year are the release's, from the file
    name. Each record counts once; the aggregation is partial per task, so the shuffle carries
    one row per state-year per task, whatever the size of a state.
    """
    rows = current_rows(raw_rows).select(
        file_state().alias("state"),
        file_year().try_cast("int").alias("year"),
        parse_registry_date(F.col("DTNASC")).alias("_born"),
        parse_registry_date(F.col("DTRECEBIM")).alias("_received"),
    )
    dated = F.col("_born").isNotNull() & F.col("_received").isNotNull()
    late = dated & (whole_years_between(F.col("_born"), F.col("_received")) >= 1)
    counts = rows.groupBy("state", "year").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_if(dated).cast("long").alias("dated"),
        F.count_if(late).cast("long").alias("late"),
    )
    share = F.when(F.col("dated") > 0, F.col("late") / F.col("dated"))
    return counts.select(
        "state", "year", "records", (F.col("records") - F.col("dated")).alias("undated"), "late",
        share.cast("double").alias("late_share"),
    )


def mother_age_conflicts(births: DataFrame) -> DataFrame:
    """Births whose mother's age from the repaired birth date differs from the recorded one by over a year."""
    derived = whole_years_between("dtnascmae", "dtnasc")
    listed = births.where(
        F.col("dtnasc").isNotNull() & F.col("dtnascmae").isNotNull() & F.col("idademae").isNotNull()
        & (F.col("idademae") < 99)
    ).withColumn("derived_age", derived.cast("int"))
    return listed.where(F.abs(F.col("derived_age") - F.col("idademae")) > 1).select(
        "entry", "source_file", "contador", "dtnasc", "dtnascmae", "idademae", "derived_age"
    )


def anomaly_code_counts(births: DataFrame) -> DataFrame:
    """Births carrying each diagnosis code, per year; a code repeated in one birth counts once."""
    pieces = births.where(F.col("codanomal").isNotNull()).select(
        "ano_nasc", F.explode(F.array_distinct(code_pieces("codanomal"))).alias("code")
    )
    counts = pieces.groupBy("ano_nasc", "code").agg(F.count(F.lit(1)).cast("long").alias("births"))
    return counts.withColumn("priority", F.col("code").isin(*rules.PRIORITY_CODES))


def weight_quartiles(births: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate birth-weight quartiles per year and state, with exact birth counts.

    percentile_approx keeps a bounded sketch per group (relative rank error 1/accuracy), so a
    state holding a large share of the births costs no more memory than a small one.
    """
    kept = births.where(F.col("peso").isNotNull() & F.col("ano_nasc").isNotNull() & F.col("mun_res_uf").isNotNull())
    q = kept.groupBy("ano_nasc", "mun_res_uf").agg(
        F.count(F.lit(1)).cast("long").alias("births"),
        F.percentile_approx("peso", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select("ano_nasc", "mun_res_uf", "births", *[F.col("_q")[i].cast("int").alias(n) for i, n in
                                                          enumerate(["p25", "p50", "p75"])])


def distinct_municipalities(births: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct municipalities of residence per year and state (HyperLogLog++)."""
    kept = births.where(F.col("codmunres").isNotNull() & F.col("ano_nasc").isNotNull() & F.col("mun_res_uf").isNotNull())
    return kept.groupBy("ano_nasc", "mun_res_uf").agg(
        F.count(F.lit(1)).cast("long").alias("births"),
        F.approx_count_distinct("codmunres", rsd).cast("long").alias("municipalities"),
    )


def classified_rates(rates: DataFrame) -> DataFrame:
    """Every state-year rate classed under the four class scales."""
    return rates.select(
        "ano_nasc", "mun_res_uf", "incidencia",
        classify("incidencia", rules.OVERALL_SCALE).alias("overall"),
        classify("incidencia", rules.PRIORITY_SCALE).alias("priority"),
        classify("incidencia", rules.EDUCATION_SCALE).alias("education"),
        classify("incidencia", rules.FACTOR_SCALE).alias("factor"),
    )


def pivot_outcome(births: DataFrame) -> DataFrame:
    """Cases and non-cases per year and state as columns; an outcome with no births is null."""
    counts = births.groupBy("ano_nasc", "mun_res_uf").agg(
        F.count_if(F.col("idanomal") == rules.CASE).alias("_sim"),
        F.count_if(F.col("idanomal") == rules.NON_CASE).alias("_nao"),
    )
    sim = F.when(F.col("_sim") > 0, F.col("_sim")).cast("long")
    nao = F.when(F.col("_nao") > 0, F.col("_nao")).cast("long")
    out = counts.select("ano_nasc", "mun_res_uf", sim.alias("sim"), nao.alias("nao"))
    rate = F.col("sim").cast("double") / (F.col("sim") + F.col("nao")) * F.lit(100000.0)
    return out.withColumn("incidencia", rate)


# Report strata with a display order: factor name -> column builder over the fact table.
ORDERED_FACTORS = {
    "age_band": age_band,
    "losses_band": losses_band,
    "education_group": education_group,
    "gestation_group": gestation_group,
    "sex_group": sex_group,
}


def ordered_levels(births: DataFrame) -> DataFrame:
    """Births per report stratum, with the stratum's display rank (0 when unlisted).

    Each birth contributes one row per factor through one projection; the counts are then a
    single aggregation with at most a handful of groups per factor.
    """
    long = births.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("factor"), build().alias("stratum")) for name, build in ORDERED_FACTORS.items()
    ])).alias("_s")).select("_s.factor", "_s.stratum")
    counts = long.groupBy("factor", "stratum").agg(F.count(F.lit(1)).cast("long").alias("n"))
    rank = F.lit(0)
    for name in ORDERED_FACTORS:
        rank = F.when(F.col("factor") == name, display_rank("stratum", rules.DISPLAY_ORDER[name])).otherwise(rank)
    return counts.select("factor", "stratum", rank.cast("int").alias("rank"), "n")


# ---------------------------------------------------------------- registered queries


def run_validate_extract(spark: SparkSession, sf_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per-file counts of raw-record problems; unplaceable current rows are written to quarantine.

    The quarantine table goes to quarantine_dir, or to a new folder under the session's
    shared work folder when none is given.
    """
    inputs = Inputs.read(spark, sf_dir)
    target = quarantine_dir or f"{run_folder(spark, 'quarantine')}/rows"
    quarantine(inputs.raw, inputs.lookups.municipalities).write.mode("overwrite").parquet(target)
    return validate(inputs.raw, inputs.lookups.municipalities)


def run_release_revision_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Last two releases of each revised state-year, compared."""
    return release_revisions(Inputs.read(spark, sf_dir).raw)


def run_quarantine_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current rows with an unreadable birth date or an unknown municipality, and the reason."""
    inputs = Inputs.read(spark, sf_dir)
    return quarantine(inputs.raw, inputs.lookups.municipalities)


def run_late_records_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each state-year's current records received a year or more after birth."""
    return late_records(Inputs.read(spark, sf_dir).raw)


def run_mother_age_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Births whose repaired mother's birth date disagrees with the recorded age."""
    return mother_age_conflicts(Inputs.read(spark, sf_dir).births(with_entry=True))


def run_anomaly_code_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly births carrying each individual diagnosis code."""
    return anomaly_code_counts(Inputs.read(spark, sf_dir).births())


def run_approx_weight_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate birth-weight quartiles per year and state."""
    return weight_quartiles(Inputs.read(spark, sf_dir).births())


def run_approx_distinct_municipalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct residence municipalities per year and state."""
    return distinct_municipalities(Inputs.read(spark, sf_dir).births())


def run_classify_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every state-year overall rate under the four class scales."""
    inputs = Inputs.read(spark, sf_dir)
    return classified_rates(state_rates(inputs.births(), inputs))


def run_pivot_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cases and non-cases per year and state as columns."""
    return pivot_outcome(Inputs.read(spark, sf_dir).births())


def run_ordered_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Display rank and births of every report stratum."""
    return ordered_levels(Inputs.read(spark, sf_dir).births())
