"""Column builders: pure expressions that stay inside whole-stage code generation."""

from natalstat.functions.bands import (
    FLAG_COLUMNS,
    age_band,
    apgar_band,
    binary_flags,
    classify,
    display_rank,
    education_group,
    gestation_group,
    losses_band,
    plurality_group,
    regroup,
    sex_group,
    weight_band,
)
from natalstat.functions.codes import (
    anomaly_flag,
    flag_agrees,
    multiplicity,
    normalise_codes,
    piece_count,
    priority_group,
)
from natalstat.functions.dates import (
    parse_registry_date,
    repair_menstrual_date,
    repair_mother_birth_date,
    whole_years_between,
)
from natalstat.functions.stats import binomial_upper_tail, chi2_sf
from natalstat.functions.text import blank_to_null, fold_name, strip_ws, to_int

__all__ = [
    "FLAG_COLUMNS", "age_band", "anomaly_flag", "apgar_band", "binary_flags", "binomial_upper_tail", "blank_to_null",
    "chi2_sf", "classify", "display_rank", "education_group", "flag_agrees", "fold_name",
    "gestation_group", "losses_band", "multiplicity", "normalise_codes", "parse_registry_date",
    "piece_count", "plurality_group", "priority_group", "regroup", "repair_menstrual_date",
    "repair_mother_birth_date", "sex_group", "strip_ws", "to_int", "weight_band",
    "whole_years_between",
]
