"""The clean fact table of live births, built from the raw extract rows.

The whole cleaning is one lazy plan: a broadcast semi-join keeps the current releases, one
shuffle removes re-sent copies, and every other step is a projection or a lookup join that
the optimizer drops when a report does not read its columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat import rules
from natalstat.functions import (
    anomaly_flag,
    multiplicity,
    normalise_codes,
    parse_registry_date,
    priority_group,
    repair_menstrual_date,
    repair_mother_birth_date,
    strip_ws,
    to_int,
)
from natalstat.operators.keys import add_surrogate_key
from natalstat.operators.lookup import attach_municipality, attach_occupation_name, decode_codes
from natalstat.sources.extracts import (
    RECORD_KEY,
    current_release_filter,
    current_rows,
    first_copies,
    with_record_blocks,
)
from natalstat.sources.tables import Lookups, read_extract

# Raw text columns passed through unchanged, under lower-case names.
PASS_THROUGH = ["LOCNASC", "ESTCIVMAE", "HORANASC", "NUMEROLOTE", "NATURALMAE", "CODUFNATU", "CODPAISRES"]

# Columns of the fact table, in order.
FACT_COLUMNS = [
    "entry", "source_file", "contador", "published_at", "ano_nasc",
    "dtnasc", "dtnascmae", "dtultmenst", "dtcadastro", "dtrecebim", "dtdeclarac",
    "codanomal", "idanomal", "anomal_categ", "anomal_prioritarias",
    "idademae", "qtdfilvivo", "qtdfilmort", "apgar1", "apgar5", "peso",
    "locnasc", "estcivmae", "escmae", "gestacao", "gravidez", "parto", "consultas", "sexo",
    "racacor", "racacormae", "racacorn", "racacor_rn", "race_rn",
    "codocupmae", "codmunres", "codmunnasc", "mun_res_uf", "mun_res_lat", "mun_res_area",
    "qtdgestant", "qtdpartnor", "qtdpartces", "idadepai", "semagestac", "consprenat", "mesprenat",
    "tprobson", "kotelchuck", "escmae2010", "seriescmae",
    *[c.lower() for c in rules.SECONDARY_CODED],
    "horanasc", "numerolote", "naturalmae", "codufnatu", "codpaisres",
]


def raw(name: str) -> str:
    """Internal name of a raw column inside the cleaning plan (raw names are upper case,
    and Spark resolves names case-insensitively, so raw and clean columns must differ)."""
    return f"raw_{name.lower()}"


def newborn_race(df: DataFrame, lookups: Lookups) -> DataFrame:
    """race_rn: the RACACOR label of the lower valid code among RACACORN and RACACOR_RN.

    'não informado' when neither column holds a valid code.
    """
    valid = lookups.codebook.where(F.col("column_name") == "RACACOR").groupBy(F.col("code").alias("_rc")).agg(
        F.min("label").alias("_rl")
    )
    a, b = strip_ws(F.col(raw("RACACORN"))), strip_ws(F.col(raw("RACACOR_RN")))
    out = df
    for code, alias in ((a, "_ra"), (b, "_rb")):
        side = valid.select(F.col("_rc").alias(f"{alias}_c"), F.col("_rl").alias(f"{alias}_l"))
        out = out.join(side, code == side[f"{alias}_c"], "left")
    ca, cb = F.col("_ra_c"), F.col("_rb_c")
    a_first = F.coalesce(to_int(ca) < to_int(cb), ca < cb)
    pick_a = ca.isNotNull() & (cb.isNull() | (ca == cb) | a_first)
    label = F.when(pick_a, F.col("_ra_l")).when(cb.isNotNull(), F.col("_rb_l")).otherwise(F.lit(rules.NOT_INFORMED))
    return out.withColumn("race_rn", label).drop("_ra_c", "_ra_l", "_rb_c", "_rb_l")


def raw_named(current: DataFrame) -> DataFrame:
    """Raw columns under their internal names; release and helper columns stay as they are."""
    upper = {c.upper() for c in rules.RAW_COLUMNS}
    return current.select(*[F.col(c).alias(raw(c)) if c.upper() in upper else F.col(c) for c in current.columns])


def clean(current: DataFrame, lookups: Lookups) -> DataFrame:
    """Derive every fact column from current raw rows (no surrogate key).

    All columns that need no lookup are derived side by side, not from each other, so that Spark can evaluate
    them in one projection, of small methods (see priority_group).
    """
    def r(name: str):
        return F.col(raw(name))

    born, codes = parse_registry_date(r("DTNASC")), normalise_codes(r("CODANOMAL"))
    cols = {
        "contador": to_int(r("CONTADOR")),
        **{c.lower(): to_int(r(c)) for c in rules.INTEGER_COLUMNS},
        "dtnasc": born,
        "ano_nasc": F.year(born),
        "dtcadastro": parse_registry_date(r("DTCADASTRO")),
        "dtrecebim": parse_registry_date(r("DTRECEBIM")),
        "dtdeclarac": parse_registry_date(r("DTDECLARAC")),
        "dtnascmae": repair_mother_birth_date(r("DTNASCMAE")),
        "dtultmenst": repair_menstrual_date(r("DTULTMENST")),
        "codanomal": codes,
        "anomal_categ": multiplicity(codes),
        "anomal_prioritarias": priority_group(codes),
        "idanomal": anomaly_flag(r("CODANOMAL")),
        **{c.lower(): r(c) for c in PASS_THROUGH},
    }
    df = raw_named(current).withColumns(cols)
    df = decode_codes(df, lookups, {c.lower(): (raw(c), book) for c, book in rules.CORE_CODED.items()})
    df = decode_codes(df, lookups, {c.lower(): (raw(c), c) for c in rules.SECONDARY_CODED})
    df = newborn_race(df, lookups)
    df = attach_occupation_name(df, lookups, raw_col=raw("CODOCUPMAE"))
    df = attach_municipality(df, lookups)
    return df


def raw_birth_year() -> Column:
    """Birth year of a raw row, as the fact table derives ano_nasc from the DTNASC text.

    Copies of a record are whole-row copies, so a condition on it can be applied to raw rows
    before the deduplication without changing which births remain.
    """
    return F.year(parse_registry_date(F.col("DTNASC")))


def births(raw: DataFrame, lookups: Lookups, with_entry: bool = True, keep: Column | None = None,
           releases: DataFrame | None = None) -> DataFrame:
    """The fact table: one row per current record, with the columns of FACT_COLUMNS.

    The only full shuffle is the deduplication, partitioned on (source_file, record block)
    and sorted in record order; with the key, the per-block numbering and the block counts
    run on that same partitioning and order, so they add no exchange and no sort.

    keep, a condition on the raw columns, restricts the current rows before deduplication
    (the latest releases are still chosen among all rows); entry then numbers the kept rows.
    releases: see current_release_filter.
    """
    current = current_release_filter(raw, releases)
    if keep is not None:
        current = current.where(keep)
    if not with_entry:
        rows = first_copies(with_record_blocks(current)).drop("_contador", "_block")
        return clean(rows, lookups).select(*[c for c in FACT_COLUMNS if c != "entry"])
    cur = first_copies(with_record_blocks(current))
    keyed = add_surrogate_key(cur, "source_file", ["_contador", "CONTADOR"], "_block", partitioned=True)
    return clean(keyed, lookups).select(*FACT_COLUMNS)


def read_births(spark: SparkSession, base: str, with_entry: bool = True, lookups: Lookups | None = None) -> DataFrame:
    """Fact table built from the tables under base."""
    lookups = lookups or Lookups.read(spark, base)
    return births(read_extract(spark, base), lookups, with_entry=with_entry)


__all__ = ["FACT_COLUMNS", "RECORD_KEY", "births", "clean", "read_births"]
