"""National series, map layers and the state-by-year matrix.

Every report aggregates the fact table once, with partial aggregation before the shuffle,
and joins lookups (regions, shapes) only to the aggregated rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat import rules
from natalstat.functions import classify
from natalstat.operators.lookup import state_match
from natalstat.operators.rates import distinct_values_grid, factor_counts, incidence, null_safe_join, pivot_years, rate_table
from natalstat.plans.context import Inputs
from natalstat.plans.strata import Stratum, strata, with_stratum
from natalstat.session import reliable_checkpoint, run_folder, stored

RATE_COLUMNS = ["ano_nasc", "stratum", "cases", "non_cases", "incidencia"]
MAP_COLUMNS = ["ano_nasc", "mun_res_uf", "stratum", "cases", "non_cases", "incidencia", "incidencia_categ", "geom"]


# ---------------------------------------------------------------- case counts


def cases_by_multiplicity(births: DataFrame) -> DataFrame:
    """Yearly isolated, multiple and all-anomaly case counts, in one pass."""
    cats = F.array(
        F.when(F.col("anomal_categ").isin(rules.ISOLATED, rules.MULTIPLE), F.col("anomal_categ")),
        F.when(F.col("idanomal") == rules.CASE, F.lit(rules.ALL_ANOMALIES)),
    )
    return (
        births.select("ano_nasc", F.explode(F.filter(cats, lambda x: x.isNotNull())).alias("category"))
        .groupBy("ano_nasc", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def cases_priority_vs_other(births: DataFrame) -> DataFrame:
    g = F.col("anomal_prioritarias")
    category = F.when(g == rules.OTHER_ANOMALIES, F.lit("Outras anomalias")).otherwise(F.lit("Anomalias prioritárias"))
    return births.where(g.isNotNull()).groupBy("ano_nasc", category.alias("category")).agg(F.count(F.lit(1)).alias("n"))


def cases_by_priority_group(births: DataFrame) -> DataFrame:
    g = F.col("anomal_prioritarias")
    return (
        births.where(g.isNotNull() & (g != rules.OTHER_ANOMALIES))
        .groupBy("ano_nasc", "anomal_prioritarias")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# ---------------------------------------------------------------- national rates


def stratum_rates(births: DataFrame, stratum: Stratum, absent: str = "null") -> DataFrame:
    """Yearly rate per stratum value kept by the report."""
    return rate_table(with_stratum(births, stratum), ["ano_nasc", "stratum"], absent=absent).select(*RATE_COLUMNS)


def priority_counts(births: DataFrame) -> DataFrame:
    """Births per year, priority group and outcome: a small table, kept because cases and unaffected births both come from it."""
    return reliable_checkpoint(births.groupBy("ano_nasc", "anomal_prioritarias", "idanomal").agg(F.count(F.lit(1)).alias("n")))


def rate_by_priority_group(births: DataFrame) -> DataFrame:
    """National rate of each priority group against all unaffected births of the year."""
    counts = priority_counts(births)
    g = F.col("anomal_prioritarias")
    cases = counts.where(g.isin(*rules.PRIORITY_LABELS)).groupBy("ano_nasc", "anomal_prioritarias").agg(
        F.sum("n").cast("long").alias("cases")
    )
    unaffected = counts.where(F.col("idanomal") == rules.NON_CASE).groupBy("ano_nasc").agg(
        F.sum("n").cast("long").alias("unaffected")
    )
    out = null_safe_join(cases, unaffected, ["ano_nasc"]).withColumn("unaffected", F.coalesce("unaffected", F.lit(0)).cast("long"))
    out = out.withColumn("incidencia", incidence("cases", "unaffected", absent="zero"))
    return out.select("ano_nasc", "anomal_prioritarias", "cases", "unaffected", "incidencia")


def state_rates(births: DataFrame, inputs: Inputs) -> DataFrame:
    rates = rate_table(births.where(F.col("mun_res_uf").isNotNull()), ["ano_nasc", "mun_res_uf"])
    tagged = state_match(rates, inputs.lookups.states, keep=["name_region"], lookups=inputs.lookups)
    return tagged.select("ano_nasc", "mun_res_uf", "name_region", "cases", "non_cases", "incidencia")


def region_rates(births: DataFrame, inputs: Inputs) -> DataFrame:
    """Rates per macro-region, from per-state counts (states without a region are left out)."""
    per_state = births.groupBy("ano_nasc", "mun_res_uf").agg(
        F.count_if(F.col("idanomal") == rules.CASE).alias("c"),
        F.count_if(F.col("idanomal") == rules.NON_CASE).alias("o"),
    ).where(F.col("mun_res_uf").isNotNull())
    tagged = state_match(per_state, inputs.lookups.states, keep=["name_region"], lookups=inputs.lookups)
    out = tagged.where(F.col("name_region").isNotNull()).groupBy("ano_nasc", "name_region").agg(
        F.sum("c").cast("long").alias("cases"), F.sum("o").cast("long").alias("non_cases")
    )
    return out.withColumn("incidencia", incidence("cases", "non_cases"))


def state_year_matrix(births: DataFrame) -> DataFrame:
    kept = births.where(F.col("mun_res_uf").isNotNull() & F.col("ano_nasc").isNotNull())
    rates = reliable_checkpoint(rate_table(kept, ["mun_res_uf", "ano_nasc"]))  # small, and read twice: its years become columns
    return pivot_years(rates, "mun_res_uf", "ano_nasc", "incidencia")


# ---------------------------------------------------------------- map layers


def attach_geometry(layer: DataFrame, inputs: Inputs) -> DataFrame:
    """Shapes by folded state name, joined after aggregation (one row per state and stratum)."""
    return state_match(layer, inputs.lookups.states, keep=["geom"], lookups=inputs.lookups)


@dataclass(frozen=True)
class Layer:
    """A map layer: its factor (none for all births), class scale, and what it does with undefined rates and null states."""

    kind: str | None
    scale: tuple
    fill: bool = True
    zero_label: str | None = rules.NO_DATA
    year: int = rules.MAP_YEAR
    drop_null_state: bool = False

    @property
    def stratum(self) -> Stratum | None:
        return strata(self.kind, "map") if self.kind else None

    def keep(self) -> Column:
        """Which rows with a stratum the layer shows."""
        shown = self.stratum.keep() if self.stratum else F.lit(True)
        return shown & F.col("mun_res_uf").isNotNull() if self.drop_null_state else shown

    def classed(self, rates: DataFrame) -> DataFrame:
        """Rates with 0 for undefined ones where the layer wants that, and their class."""
        filled = rates.withColumn("incidencia", F.coalesce("incidencia", F.lit(0.0))) if self.fill else rates
        return filled.withColumn("incidencia_categ", classify("incidencia", self.scale, self.zero_label))


LAYERS = {
    "map_overall": Layer(None, rules.OVERALL_SCALE, fill=False, zero_label=None, drop_null_state=True),
    "map_maternal_age": Layer("age", rules.FACTOR_SCALE),
    "map_education": Layer("education_label", rules.EDUCATION_SCALE, zero_label=None),
    "map_fetal_losses": Layer("losses", rules.FACTOR_SCALE),
    "map_occupation": Layer("occupation", rules.OVERALL_SCALE, fill=False, zero_label=None),
    "map_prenatal_visits": Layer("visits", rules.OVERALL_SCALE, fill=False, zero_label=None, drop_null_state=True),
    "map_gestation": Layer("gestation", rules.FACTOR_SCALE),
    "map_plurality": Layer("plurality", rules.FACTOR_SCALE),
    "map_delivery": Layer("delivery", rules.FACTOR_SCALE),
    "map_sex": Layer("sex", rules.FACTOR_SCALE),
    "map_apgar": Layer("apgar", rules.FACTOR_SCALE, year=2016),
    "map_birth_weight": Layer("weight", rules.FACTOR_SCALE),
}


def map_layer(births: DataFrame, inputs: Inputs, layer: Layer, year: int) -> DataFrame:
    """Rate per state (and stratum) for one year, classed on a scale, with geometry."""
    stratum = layer.stratum.expr if layer.stratum else F.lit(None).cast("string")
    kept = births.where(F.col("ano_nasc") == year).withColumn("stratum", stratum).where(layer.keep())
    rates = layer.classed(rate_table(kept, ["mun_res_uf", "stratum"])).withColumn("ano_nasc", F.lit(year).cast("int"))
    return attach_geometry(rates, inputs).select(*MAP_COLUMNS)


def priority_grid(counts: DataFrame, absent: str) -> DataFrame:
    """Priority-group cases and unaffected births per year and state on the full grid.

    counts has one row per year, state and stratum (the priority group, null for unaffected births). The grid is
    every seen year × every seen state (nulls included) × the eight groups; only counts are joined to it.
    """
    keys = ["ano_nasc", "mun_res_uf"]
    grid = distinct_values_grid(counts, keys, extra=("stratum", rules.PRIORITY_LABELS))
    cases = counts.where(F.col("stratum").isin(*rules.PRIORITY_LABELS)).select(*keys, "stratum", "cases")
    unaffected = counts.groupBy(*keys).agg(F.sum("non_cases").alias("unaffected"))
    out = null_safe_join(null_safe_join(grid, cases, [*keys, "stratum"]), unaffected, keys)
    out = out.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("cases", "unaffected")})
    return out.withColumn("incidencia", incidence("cases", "unaffected", absent=absent))


def priority_grid_rates(births: DataFrame, absent: str) -> DataFrame:
    """The grid of priority groups for the births, which are counted once."""
    counts = factor_counts(births, {"priority": F.col("anomal_prioritarias")})
    return priority_grid(reliable_checkpoint(counts), absent)


PRIORITY_LAYER = Layer(None, rules.PRIORITY_SCALE)


def map_priority_layer(births: DataFrame, inputs: Inputs, year: int = rules.MAP_YEAR) -> DataFrame:
    rates = PRIORITY_LAYER.classed(priority_grid_rates(births, absent="fill").where(F.col("ano_nasc") == year))
    return attach_geometry(rates, inputs).select(
        "ano_nasc", "mun_res_uf", "stratum", "cases", "unaffected", "incidencia", "incidencia_categ", "geom"
    )


# ---------------------------------------------------------------- registered queries


def _national(kind: str, absent: str = "null", occupation: bool = False):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        inputs = Inputs.read(spark, sf_dir)
        return stratum_rates(inputs.births(occupation=occupation), strata(kind, "national"), absent)

    return run


def _map(name: str):
    layer = LAYERS[name]

    def run(spark: SparkSession, sf_dir: str, year: int = layer.year) -> DataFrame:
        inputs = Inputs.read(spark, sf_dir)
        return map_layer(inputs.births(occupation=layer.kind == "occupation", year=year), inputs, layer, year)

    return run


def run_cases_by_multiplicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly counts of isolated, multiple and all congenital anomaly cases."""
    return cases_by_multiplicity(Inputs.read(spark, sf_dir).births())


def run_cases_priority_vs_other(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly counts of priority versus other anomaly cases."""
    return cases_priority_vs_other(Inputs.read(spark, sf_dir).births())


def run_cases_by_priority_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly case counts for each of the eight priority groups."""
    return cases_by_priority_group(Inputs.read(spark, sf_dir).births())


def run_rate_by_state_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly anomaly rate per state of residence, tagged with its region."""
    inputs = Inputs.read(spark, sf_dir)
    return state_rates(inputs.births(), inputs)


def run_rate_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly anomaly rate per macro-region."""
    inputs = Inputs.read(spark, sf_dir)
    return region_rates(inputs.births(), inputs)


def run_rate_by_priority_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National yearly rate of each priority group against unaffected births."""
    return rate_by_priority_group(Inputs.read(spark, sf_dir).births())


def run_rate_state_year_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State by year matrix of anomaly rates."""
    return state_year_matrix(Inputs.read(spark, sf_dir).births())


def run_rate_by_farm_subgroup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly rate by subgroup for mothers in agricultural occupations (major group 6)."""
    b = Inputs.read(spark, sf_dir).births(occupation=True)
    kept = b.where((F.col("major_group") == "6") & F.col("subgroup_label").isNotNull())
    return rate_table(kept, ["ano_nasc", F.col("subgroup_label").alias("stratum")], absent="zero").select(*RATE_COLUMNS)


run_rate_by_maternal_age = _national("age")
run_rate_by_occupation = _national("occupation", occupation=True)
run_rate_by_education = _national("education_group")
run_rate_by_fetal_losses = _national("losses")
run_rate_by_prenatal_visits = _national("visits")
run_rate_by_gestation = _national("gestation")
run_rate_by_plurality = _national("plurality")
run_rate_by_delivery = _national("delivery")
run_rate_by_sex = _national("sex")
run_rate_by_apgar = _national("apgar")
run_rate_by_birth_weight = _national("weight")
run_rate_by_maternal_race = _national("maternal_race")
run_rate_by_newborn_race = _national("newborn_race")


def run_map_overall(spark: SparkSession, sf_dir: str, year: int = rules.MAP_YEAR) -> DataFrame:
    """Map layer of the overall anomaly rate per state for one year."""
    inputs = Inputs.read(spark, sf_dir)
    return map_layer(inputs.births(year=year), inputs, LAYERS["map_overall"], year).drop("stratum")


def run_map_priority_group(spark: SparkSession, sf_dir: str, year: int = rules.MAP_YEAR) -> DataFrame:
    """Map layer of priority-group rates per state for one year, on a completed grid."""
    inputs = Inputs.read(spark, sf_dir)
    return map_priority_layer(inputs.births(), inputs, year)


run_map_maternal_age = _map("map_maternal_age")
run_map_education = _map("map_education")
run_map_fetal_losses = _map("map_fetal_losses")
run_map_occupation = _map("map_occupation")
run_map_prenatal_visits = _map("map_prenatal_visits")
run_map_gestation = _map("map_gestation")
run_map_plurality = _map("map_plurality")
run_map_delivery = _map("map_delivery")
run_map_sex = _map("map_sex")
run_map_apgar = _map("map_apgar")
run_map_birth_weight = _map("map_birth_weight")


def municipality_rates(births: DataFrame, inputs: Inputs) -> DataFrame:
    """Yearly rate per municipality of residence, with its name and state.

    Births are aggregated per (year, municipality) first, with partial aggregation before the
    shuffle, so the capital holding a large share of the births adds one row per task; names
    are joined to the aggregated rows only.
    """
    kept = births.where(F.col("codmunres").isNotNull())
    rates = rate_table(kept, ["ano_nasc", "codmunres"])
    names = inputs.lookups.municipalities.groupBy(F.col("codmunres").alias("_cod")).agg(
        F.min("mun_res_nome").alias("mun_res_nome"), F.min("mun_res_uf").alias("mun_res_uf")
    )
    out = rates.join(names, rates["codmunres"] == names["_cod"], "left").drop("_cod")
    return out.select("ano_nasc", "codmunres", "mun_res_nome", "mun_res_uf", "cases", "non_cases", "incidencia")


def run_rate_by_municipality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly anomaly rate per municipality of residence."""
    inputs = Inputs.read(spark, sf_dir)
    return municipality_rates(inputs.births(), inputs)


EXPORT_COLUMNS = ["layer", *MAP_COLUMNS]


def export_maps(births: DataFrame, inputs: Inputs, folder: str) -> DataFrame:
    """Write every map layer for every birth year to a folder of its own below folder, and return them together.

    The births, with the mother's occupation, are counted once for all layers and years. Each layer then follows
    from these counts with its own scale and rules, as it does for a single year.
    """
    factors = {name: layer.stratum.expr if layer.stratum else F.lit(None).cast("string") for name, layer in LAYERS.items()}
    counts = stored(factor_counts(births, {**factors, "map_priority_group": F.col("anomal_prioritarias")}), "map-counts")
    of = lambda name: counts.where(F.col("factor") == name).drop("factor")
    grid = priority_grid(of("map_priority_group"), absent="fill").withColumnRenamed("unaffected", "non_cases")
    layers = {"map_priority_group": PRIORITY_LAYER.classed(grid)}
    for name, layer in LAYERS.items():
        layers[name] = layer.classed(of(name).where(layer.keep()).withColumn("incidencia", incidence("cases", "non_cases")))
    columns = [c for c in MAP_COLUMNS if c != "geom"]
    rows = reduce(DataFrame.unionByName, [rates.select(F.lit(name).alias("layer"), *columns) for name, rates in layers.items()])
    found = attach_geometry(rows.where(F.col("ano_nasc").isNotNull()), inputs).select(*EXPORT_COLUMNS)
    found.write.partitionBy("layer").parquet(folder)
    return inputs.spark.read.schema(found.schema).parquet(folder).select(*EXPORT_COLUMNS)


def run_map_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every map layer for every birth year, each layer written to its own folder."""
    inputs = Inputs.read(spark, sf_dir)
    return export_maps(inputs.births(occupation=True), inputs, run_folder(spark, "maps"))
