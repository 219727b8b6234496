"""Single cleaning steps exposed as tables, for inspection and for checking each rule alone.

Each step reads the current raw rows (latest release of every state-year, copies once) and
returns one row per raw record, identified by (source_file, contador), with the columns that
step derives next to the raw text it derives them from. The fact table applies the same column
builders in one projection; these views only select a slice of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat import rules
from natalstat.functions import (
    age_band,
    anomaly_flag,
    apgar_band,
    education_group,
    flag_agrees,
    gestation_group,
    losses_band,
    multiplicity,
    normalise_codes,
    parse_registry_date,
    piece_count,
    plurality_group,
    priority_group,
    repair_menstrual_date,
    repair_mother_birth_date,
    sex_group,
    to_int,
    weight_band,
)
from natalstat.operators.lookup import (
    attach_municipality,
    attach_occupation_hierarchy,
    attach_occupation_name,
    decode_codes,
    dedupe_occupation_names,
    occupation_hierarchy,
    state_match,
)
from natalstat.plans.births import newborn_race, raw, raw_named
from natalstat.plans.context import Inputs
from natalstat.sources.extracts import current_rows

ID = ["source_file", "contador"]


def identified(current: DataFrame) -> DataFrame:
    """Current raw rows under internal names, with the record number as an integer."""
    return raw_named(current).withColumn("contador", to_int(F.col(raw("CONTADOR"))))


def current_release_table(raw_rows: DataFrame) -> DataFrame:
    """Latest release of each state-year, each record once, columns as landed."""
    return current_rows(raw_rows).select(*raw_rows.columns)


def decoded(current: DataFrame, inputs: Inputs) -> DataFrame:
    df = identified(current)
    df = decode_codes(df, inputs.lookups, {c.lower(): (raw(c), book) for c, book in rules.CORE_CODED.items()})
    df = attach_occupation_name(df, inputs.lookups, raw_col=raw("CODOCUPMAE"))
    return df.select(*ID, *[c.lower() for c in rules.CORE_CODED], "codocupmae")


def secondary_decoded(current: DataFrame, inputs: Inputs) -> DataFrame:
    df = decode_codes(identified(current), inputs.lookups, {c.lower(): (raw(c), c) for c in rules.SECONDARY_CODED})
    return df.select(*ID, *[c.lower() for c in rules.SECONDARY_CODED])


def cast_integers(current: DataFrame) -> DataFrame:
    return identified(current).select(*ID, *[to_int(F.col(raw(c))).alias(c.lower()) for c in rules.INTEGER_COLUMNS])


def parsed_dates(current: DataFrame) -> DataFrame:
    df = identified(current).select(*ID, *[parse_registry_date(F.col(raw(c))).alias(c.lower()) for c in rules.DATE_COLUMNS])
    return df.withColumn("ano_nasc", F.year("dtnasc"))


def repaired_mother_birth_date(current: DataFrame) -> DataFrame:
    c = F.col(raw("DTNASCMAE"))
    return identified(current).select(
        *ID, c.alias("dtnascmae_raw"), parse_registry_date(c).alias("parsed"), repair_mother_birth_date(c).alias("dtnascmae")
    )


def repaired_menstrual_date(current: DataFrame) -> DataFrame:
    c = F.col(raw("DTULTMENST"))
    return identified(current).select(
        *ID, c.alias("dtultmenst_raw"), parse_registry_date(c).alias("parsed"), repair_menstrual_date(c).alias("dtultmenst")
    )


def split_codes(current: DataFrame) -> DataFrame:
    c = F.col(raw("CODANOMAL"))
    df = identified(current).select(*ID, c.alias("codanomal_raw"), normalise_codes(c).alias("codanomal"))
    return df.withColumn("n_codes", F.when(F.col("codanomal").isNotNull(), piece_count("codanomal")))


def anomaly_flags(current: DataFrame) -> DataFrame:
    df = identified(current).select(
        *ID, F.col(raw("IDANOMAL")).alias("idanomal_raw"), anomaly_flag(F.col(raw("CODANOMAL"))).alias("idanomal")
    )
    return df.withColumn("agrees", flag_agrees("idanomal_raw", "idanomal"))


def multiplicities(current: DataFrame) -> DataFrame:
    df = identified(current).select(*ID, normalise_codes(F.col(raw("CODANOMAL"))).alias("codanomal"))
    return df.withColumn("anomal_categ", multiplicity("codanomal"))


def priority_groups(current: DataFrame) -> DataFrame:
    df = identified(current).select(*ID, normalise_codes(F.col(raw("CODANOMAL"))).alias("codanomal"))
    return df.withColumn("anomal_prioritarias", priority_group("codanomal"))


def municipality_of_residence(current: DataFrame, inputs: Inputs) -> DataFrame:
    df = identified(current).withColumn("codmunres", to_int(F.col(raw("CODMUNRES"))))
    df = attach_municipality(df, inputs.lookups)
    return df.select(*ID, "codmunres", "mun_res_uf", "mun_res_lat", "mun_res_area")


def newborn_races(current: DataFrame, inputs: Inputs) -> DataFrame:
    df = newborn_race(identified(current), inputs.lookups)
    return df.select(*ID, F.col(raw("RACACORN")).alias("racacorn"), F.col(raw("RACACOR_RN")).alias("racacor_rn"), "race_rn")


def bands(births: DataFrame) -> DataFrame:
    return births.select(
        "entry", age_band().alias("age_band"), losses_band().alias("losses_band"),
        apgar_band().alias("apgar_band"), weight_band().alias("weight_band"),
    )


def regrouped(births: DataFrame) -> DataFrame:
    return births.select(
        "entry", education_group().alias("education_group"), gestation_group().alias("gestation_group"),
        plurality_group().alias("plurality_group"), sex_group().alias("sex_group"),
    )


def state_names(inputs: Inputs) -> DataFrame:
    """Each registry state name with the shape table's spelling of it (null when none)."""
    names = inputs.lookups.municipalities.select("mun_res_uf").distinct()
    return state_match(names, inputs.lookups.states, keep=["name_state"], lookups=inputs.lookups)


def state_regions(inputs: Inputs) -> DataFrame:
    names = inputs.lookups.municipalities.select("mun_res_uf").distinct()
    return state_match(names, inputs.lookups.states, keep=["name_region"], lookups=inputs.lookups)


# ---------------------------------------------------------------- registered queries


def _on_current(step, with_inputs: bool = False):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        inputs = Inputs.read(spark, sf_dir)
        current = inputs.current()
        return step(current, inputs) if with_inputs else step(current)

    run.__doc__ = step.__doc__
    return run


run_decode_registry = _on_current(decoded, with_inputs=True)
run_codebook_recode = _on_current(secondary_decoded, with_inputs=True)
run_cast_columns = _on_current(cast_integers)
run_parse_dates = _on_current(parsed_dates)
run_repair_mother_birth_date = _on_current(repaired_mother_birth_date)
run_repair_menstrual_date = _on_current(repaired_menstrual_date)
run_split_diagnosis_codes = _on_current(split_codes)
run_anomaly_flag = _on_current(anomaly_flags)
run_anomaly_multiplicity = _on_current(multiplicities)
run_priority_group = _on_current(priority_groups)
run_join_municipality = _on_current(municipality_of_residence, with_inputs=True)
run_recode_newborn_race = _on_current(newborn_races, with_inputs=True)


def run_current_release_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest release of every state-year, each re-sent record once."""
    return current_release_table(Inputs.read(spark, sf_dir).raw)


def run_clean_births(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The clean fact table of live births, one row per birth, keyed by entry."""
    return Inputs.read(spark, sf_dir).births(with_entry=True)


def run_surrogate_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entry numbers 1..N of the current records."""
    return Inputs.read(spark, sf_dir).births(with_entry=True).select("source_file", "contador", "entry")


def run_band_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report bands of mother's age, fetal losses, Apgar and birth weight per birth."""
    return bands(Inputs.read(spark, sf_dir).births(with_entry=True))


def run_regroup_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report groups of schooling, gestation, plurality and sex per birth."""
    return regrouped(Inputs.read(spark, sf_dir).births(with_entry=True))


def run_join_occupation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mother's occupation hierarchy per birth, through the occupation name."""
    inputs = Inputs.read(spark, sf_dir)
    b = inputs.births(with_entry=True)
    out = attach_occupation_hierarchy(b.select("entry", "codocupmae"), inputs.lookups)
    return out.select("entry", "codocupmae", "major_group", "subgroup", "major_label", "subgroup_label")


def run_dedupe_occupation_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One occupation row per name, the lowest code winning."""
    return dedupe_occupation_names(Inputs.read(spark, sf_dir).lookups.occupations).select("nome", "cod")


def run_occupation_hierarchy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every occupation with its major group and subgroup labels."""
    lookups = Inputs.read(spark, sf_dir).lookups
    return occupation_hierarchy(lookups.occupations, lookups.occupation_groups, lookups)


def run_harmonise_state_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registry state names matched to the shape table's spellings."""
    return state_names(Inputs.read(spark, sf_dir)).select("mun_res_uf", "name_state")


def run_state_to_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Macro-region of each registry state name."""
    return state_regions(Inputs.read(spark, sf_dir)).select("mun_res_uf", "name_region")


def run_state_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State shapes with name and region."""
    return Inputs.read(spark, sf_dir).table("states").select("name_state", "name_region", "geom")
