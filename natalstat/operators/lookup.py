"""Lookup joins against the small dimension tables.

Every lookup side is first reduced to one row per key with an aggregate. That makes the key
provably unique, so a left join never multiplies rows, and it lets the optimizer drop the
join entirely from any plan that does not read the looked-up columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat.functions.text import fold_name, strip_ws, to_int
from natalstat.sources.tables import Lookups


def _left_lookup(df: DataFrame, key: Column, side: DataFrame, side_key: str, drop: list[str]) -> DataFrame:
    return df.join(side, key == side[side_key], "left").drop(*drop)


def decode_codes(df: DataFrame, lookups: Lookups, mapping: dict[str, tuple[str, str]]) -> DataFrame:
    """Add codebook labels of coded raw columns.

    mapping is output column -> (raw column, codebook column_name). Codes match the trimmed
    raw text exactly ('01' is not '1'); an unlisted code, blank or null gives null.

    The codebook lists the codes of a form. It is read once and applied as constant maps inside the
    projection, so that no column needs a join.
    """
    books = lookups.code_labels()

    def label(raw_col: str, book: str) -> Column:
        pairs = [F.lit(x) for code in sorted(books.get(book, {}).items()) for x in code]
        return F.try_element_at(F.create_map(*pairs), strip_ws(F.col(raw_col))) if pairs else F.lit(None).cast("string")

    return df.withColumns({target: label(raw_col, book) for target, (raw_col, book) in mapping.items()})


def attach_occupation_name(df: DataFrame, lookups: Lookups, raw_col: str = "CODOCUPMAE", target: str = "codocupmae") -> DataFrame:
    """The occupation name whose code equals the trimmed raw code, else null."""
    side = lookups.occupations.groupBy(F.col("cod").alias("_occ_cod")).agg(F.min("nome").alias(target))
    return _left_lookup(df, strip_ws(F.col(raw_col)), side, "_occ_cod", ["_occ_cod"])


def attach_municipality(df: DataFrame, lookups: Lookups, code_col: str = "codmunres") -> DataFrame:
    """State name, latitude and area of the municipality of residence; null when unknown."""
    side = lookups.municipalities.groupBy(F.col("codmunres").alias("_mun_cod")).agg(
        F.min("mun_res_uf").alias("mun_res_uf"),
        F.min("mun_res_lat").alias("mun_res_lat"),
        F.min("mun_res_area").alias("mun_res_area"),
    )
    return _left_lookup(df, F.col(code_col), side, "_mun_cod", ["_mun_cod"])


def dedupe_occupation_names(occupations: DataFrame) -> DataFrame:
    """One row per occupation name, the lowest code (in text order) winning."""
    return occupations.groupBy("nome").agg(F.min("cod").alias("cod"))


def occupation_hierarchy(occupations: DataFrame, groups: DataFrame, lookups: Lookups | None = None) -> DataFrame:
    """Each occupation with its major group (first character) and subgroup (first two)."""
    def level(n: int, alias: str) -> DataFrame:
        side = groups.where(F.col("level") == n).groupBy(F.col("prefix").alias(f"_p{n}")).agg(
            F.min("label").alias(alias)
        )
        return side

    occ = occupations.withColumns({"major_group": F.substring("cod", 1, 1), "subgroup": F.substring("cod", 1, 2)})
    occ = occ.join(level(1, "major_label"), F.col("major_group") == F.col("_p1"), "left").drop("_p1")
    occ = occ.join(level(2, "subgroup_label"), F.col("subgroup") == F.col("_p2"), "left").drop("_p2")
    return occ.select("cod", "nome", "major_group", "subgroup", "major_label", "subgroup_label")


def attach_occupation_hierarchy(df: DataFrame, lookups: Lookups, name_col: str = "codocupmae") -> DataFrame:
    """Major group, subgroup and labels through the mother's occupation name.

    The name is matched to one code per name (lowest code wins) and labelled from it.
    """
    per_name = dedupe_occupation_names(lookups.occupations)
    hier = occupation_hierarchy(per_name.select("cod", "nome"), lookups.occupation_groups, lookups)
    side = hier.groupBy(F.col("nome").alias("_occ_nome")).agg(
        F.min("major_group").alias("major_group"),
        F.min("subgroup").alias("subgroup"),
        F.min("major_label").alias("major_label"),
        F.min("subgroup_label").alias("subgroup_label"),
    )
    return _left_lookup(df, F.col(name_col), side, "_occ_nome", ["_occ_nome"])


def state_match(names: DataFrame, states: DataFrame, name_col: str = "mun_res_uf", keep: list[str] | None = None,
                lookups: Lookups | None = None) -> DataFrame:
    """Attach states columns by name, both sides lower-cased and stripped of accents.

    Registry spellings ('Amazonas', 'Rio de Janeiro') meet the shape table's ('Amazônas',
    'Rio De Janeiro'); the registry spelling is what stays in name_col.
    """
    keep = keep or ["name_state"]
    side = states.groupBy(fold_name("name_state").alias("_folded")).agg(
        *[F.min(c).alias(c) for c in keep]
    )
    return names.join(side, fold_name(F.col(name_col)) == side["_folded"], "left").drop("_folded")

