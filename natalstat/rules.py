"""Rule tables of the birth registry: vocabularies, code lists, bands and class scales.

These are the values the reports depend on. Callers may pass their own versions to the
operators that use them; the defaults below are the registry's conventions.
"""

from __future__ import annotations

# Raw columns of a landed extract, in the publisher's order (upper case, all text).
RAW_COLUMNS = [
    "CONTADOR", "CODMUNNASC", "LOCNASC", "IDADEMAE", "ESTCIVMAE", "ESCMAE", "CODOCUPMAE",
    "QTDFILVIVO", "QTDFILMORT", "CODMUNRES", "GESTACAO", "GRAVIDEZ", "PARTO", "CONSULTAS",
    "DTNASC", "HORANASC", "SEXO", "APGAR1", "APGAR5", "RACACOR", "PESO", "IDANOMAL",
    "DTCADASTRO", "CODANOMAL", "NUMEROLOTE", "DTRECEBIM", "DTNASCMAE", "RACACORMAE",
    "QTDGESTANT", "QTDPARTNOR", "QTDPARTCES", "IDADEPAI", "DTULTMENST", "SEMAGESTAC",
    "TPMETESTIM", "CONSPRENAT", "MESPRENAT", "TPAPRESENT", "STTRABPART", "STCESPARTO",
    "TPNASCASSI", "TPFUNCRESP", "TPDOCRESP", "DTDECLARAC", "ESCMAEAGR1", "STDNEPIDEM",
    "STDNNOVA", "CODPAISRES", "TPROBSON", "PARIDADE", "KOTELCHUCK", "CODUFNATU",
    "NATURALMAE", "ESCMAE2010", "SERIESCMAE", "RACACORN", "RACACOR_RN",
]

# Release metadata carried by every raw row.
RELEASE_COLUMNS = ["source_file", "published_at"]

# Raw columns read as integers (sentinels such as 99 and 9999 stay numbers).
INTEGER_COLUMNS = [
    "CODMUNNASC", "CODMUNRES", "IDADEMAE", "QTDFILVIVO", "QTDFILMORT", "APGAR1", "APGAR5",
    "PESO", "QTDGESTANT", "QTDPARTNOR", "QTDPARTCES", "IDADEPAI", "SEMAGESTAC", "CONSPRENAT",
    "MESPRENAT", "TPROBSON", "KOTELCHUCK", "ESCMAE2010", "SERIESCMAE",
]

# Raw date columns, published as ddMMyyyy text.
DATE_COLUMNS = ["DTNASC", "DTCADASTRO", "DTRECEBIM", "DTDECLARAC", "DTNASCMAE", "DTULTMENST"]

# Core coded fields decoded with the codebook: output column -> codebook column_name.
CORE_CODED = {
    "ESCMAE": "ESCMAE",
    "CONSULTAS": "CONSULTAS",
    "GESTACAO": "GESTACAO",
    "GRAVIDEZ": "GRAVIDEZ",
    "PARTO": "PARTO",
    "SEXO": "SEXO",
    "RACACOR": "RACACOR",
    "RACACORMAE": "RACACORMAE",
    "RACACORN": "RACACOR",
    "RACACOR_RN": "RACACOR",
}

# Secondary codebooks: method, presentation, labour, caesarean before labour, assistance,
# responsible document and function, schooling group, epidemiological and new-form flags, parity.
SECONDARY_CODED = [
    "TPMETESTIM", "TPAPRESENT", "STTRABPART", "STCESPARTO", "TPNASCASSI", "TPDOCRESP",
    "TPFUNCRESP", "ESCMAEAGR1", "STDNEPIDEM", "STDNNOVA", "PARIDADE",
]

# Labels of the anomaly outcome.
CASE = "sim"
NON_CASE = "não"

# Priority anomaly groups in order of precedence, with their ICD-10 codes (exact match).
PRIORITY_GROUPS = [
    ("defeitos_tubo_neural", ["Q000", "Q001", "Q002", "Q010", "Q050"]),
    ("microcefalia", ["Q020"]),
    ("cardiopatias_congenitas", ["Q200", "Q210", "Q220", "Q230", "Q240", "Q250", "Q260", "Q270", "Q280"]),
    ("fendas_orais", ["Q350", "Q360", "Q370"]),
    ("defeitos_orgaos_genitais", ["Q540", "Q560"]),
    ("defeitos_membros", ["Q660", "Q690", "Q710", "Q720", "Q730", "Q743"]),
    ("defeitos_parede_abdominal", ["Q792", "Q793"]),
    ("sindorme_down", ["Q900"]),
]
OTHER_ANOMALIES = "outras_anomalias"
PRIORITY_LABELS = [name for name, _ in PRIORITY_GROUPS]
PRIORITY_CODES = sorted({code for _, codes in PRIORITY_GROUPS for code in codes})

# Multiplicity labels.
ISOLATED = "isolada"
MULTIPLE = "múltipla"
NO_ANOMALY = "sem_anomalia"
ALL_ANOMALIES = "anomalias congênitas"

# Labels for missing values used by the reports.
NOT_INFORMED = "não informado"
IGNORED = "Ignorado"
NO_DATA = "Sem informação"

# Numeric bands: (upper bound exclusive or None, label), checked in order; null gets the last label.
AGE_BANDS = [(18, "menor de 18"), (35, "de 18 a 34"), (None, "maior ou igual a 35")]
LOSSES_BANDS = [(1, "Nenhum"), (2, "1"), (None, "≥2")]
APGAR_BANDS = [(7, "menor que 7"), (None, "maior ou igual a 7")]
WEIGHT_BANDS = [(2500, "menor que 2500"), (None, "maior ou igual a 2500")]

# Regrouping of labels: target group -> source labels.
EDUCATION_GROUPS = {
    "Nenhum": ["Nenhum", "nenhum", "Nenhuma"],
    "1 a 3 anos": ["1 a 3 anos"],
    "4 a 7 anos": ["4 a 7 anos"],
    "8 a 11 anos": ["8 a 11 anos"],
    "12 ou mais": ["12 ou mais"],
    "Ignorado": ["Ignorado"],
}
GESTATION_GROUPS = {
    "Menor que 37 semanas": ["Menos de 22 semanas", "22 a 27 semanas", "28 a 31 semanas"],
    "37 a 41 semanas": ["37 a 41 semanas"],
    "42 semanas ou mais": ["42 semanas ou mais"],
}
PLURALITY_GROUPS = {
    "Única": ["Única", "única"],
    "Dupla": ["Dupla"],
    "Tripla e mais": ["Tripla e mais"],
}
SEX_GROUPS = {"Feminino": ["Feminino"], "Masculino": ["Masculino"]}

# Display order of report strata; unlisted values rank 0.
DISPLAY_ORDER = {
    "age_band": ["menor de 18", "de 18 a 34", "maior ou igual a 35"],
    "losses_band": ["Ignorado", "Nenhum", "1", "≥2"],
    "education_group": ["Nenhum", "1 a 3 anos", "4 a 7 anos", "8 a 11 anos", "12 ou mais", "Ignorado"],
    "gestation_group": ["Menor que 37 semanas", "37 a 41 semanas", "42 semanas ou mais"],
    "sex_group": ["Feminino", "Masculino"],
}

# Class scales for rates per 100,000, intervals open below and closed above: (cuts, labels).
# A scale with n cuts has n + 1 labels; the last label covers everything above the last cut.
OVERALL_SCALE = ([500, 1000, 1500, 2000], ["< 500", "500-1000", "1000-1500", "1500-2000", "> 2000"])
PRIORITY_SCALE = ([0.00001, 20, 40, 60, 80], [NO_DATA, "< 20", "20-40", "40-60", "60-80", "> 80"])
EDUCATION_SCALE = ([500, 1000, 2000, 3000, 4000], ["<500", "500-1000", "1000-2000", "2000-3000", "3000-4000", ">4000"])
FACTOR_SCALE = (
    [0.00001, 1000, 5000, 10000, 20000, 30000, 40000],
    [NO_DATA, "0-1000", "1000-5000", "5000-10000", "10000-20000", "20000-30000", "30000-40000", ">40000"],
)

# Binary risk flags: 1 for the risk value, 0 for the reference value, null otherwise.
FLAG_ORDER = [
    "idanomal", "idademae", "escmae", "qtdfilmort", "consultas", "gestacao", "gravidez",
    "parto", "sexo", "apgar5", "peso",
]
FLAG_LABEL_RULES = {
    "idanomal": (["sim"], ["não"]),
    "escmae": (["Nenhum", "1 a 3 anos"], ["4 a 7 anos", "8 a 11 anos", "12 ou mais"]),
    "consultas": (["4 a 6 vezes", "7 ou mais vezes"], ["Nenhuma", "1 a 3 vezes"]),
    "gestacao": (
        ["Menos de 22 semanas", "22 a 27 semanas", "28 a 31 semanas", "42 semanas ou mais"],
        ["37 a 41 semanas"],
    ),
    "gravidez": (["Dupla", "Tripla e mais"], ["Única"]),
    "parto": (["Cesáreo"], ["Vaginal"]),
    "sexo": (["Masculino"], ["Feminino"]),
}

# Default reporting year of the map layers.
MAP_YEAR = 2023
