"""SQL statements of what some queries return, written for DuckDB over the same tables.

Each statement reads the tables registered as views under their own names (birth_extract,
codebook, municipalities, occupations, occupation_groups, states). Tests run them and
compare their rows with the Spark query of the same name.
"""

from __future__ import annotations

from natalstat import rules

# Raw columns in landed order, for statements that list them.
_RAW = ", ".join(f'"{c}"' for c in rules.RAW_COLUMNS)
_RAW_LOWER = ", ".join(f'"{c}" AS "{c.lower()}"' for c in rules.RAW_COLUMNS)

# Current release rows: latest published_at per (state, year) token of source_file, copies once.
CURRENT_RELEASE_ROWS = f"""
WITH t AS (
  SELECT *, split_part(source_file, '_', 2) AS st, split_part(source_file, '_', 3) AS yr FROM birth_extract
), latest AS (
  SELECT st, yr, max(published_at) AS mp FROM t GROUP BY st, yr
)
SELECT DISTINCT source_file, published_at, {_RAW}
FROM t JOIN latest ON t.st IS NOT DISTINCT FROM latest.st AND t.yr IS NOT DISTINCT FROM latest.yr
WHERE t.published_at = latest.mp
"""

# Raw rows as landed, names in lower case.
INGEST_EXTRACTS = f"""
SELECT source_file, published_at, {_RAW_LOWER} FROM birth_extract
"""

# Whole number of a trimmed text, else null.
_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"

# Integer casts of the numeric raw columns of the current rows.
CAST_COLUMNS = """
WITH cur AS ({current})
SELECT source_file, {contador} AS contador, {cols} FROM cur
""".format(
    current=CURRENT_RELEASE_ROWS,
    contador=_INT.format(c='"CONTADOR"'),
    cols=", ".join(
        _INT.format(c=f'"{c}"') + f' AS "{c.lower()}"'
        for c in ["CODMUNNASC", "CODMUNRES", "IDADEMAE", "QTDFILVIVO", "QTDFILMORT", "APGAR1", "APGAR5", "PESO",
                  "QTDGESTANT", "QTDPARTNOR", "QTDPARTCES", "IDADEPAI", "SEMAGESTAC", "CONSPRENAT", "MESPRENAT",
                  "TPROBSON", "KOTELCHUCK", "ESCMAE2010", "SERIESCMAE"]
    ),
)

# Derived anomaly flag of the current rows, and its agreement with the recorded one.
ANOMALY_FLAG = """
WITH cur AS ({current})
SELECT source_file, {contador} AS contador, "IDANOMAL" AS idanomal_raw,
       CASE WHEN "CODANOMAL" IS NULL THEN 'não' ELSE 'sim' END AS idanomal,
       COALESCE(("IDANOMAL" = '1' AND "CODANOMAL" IS NOT NULL) OR ("IDANOMAL" = '2' AND "CODANOMAL" IS NULL), false)
         AS agrees
FROM cur
""".format(current=CURRENT_RELEASE_ROWS, contador=_INT.format(c='"CONTADOR"'))

# Residence municipality of the current rows.
JOIN_MUNICIPALITY = """
WITH cur AS ({current}),
c AS (SELECT source_file, {contador} AS contador, {code} AS codmunres FROM cur)
SELECT c.source_file, c.contador, c.codmunres, m.mun_res_uf, m.mun_res_lat, m.mun_res_area
FROM c LEFT JOIN municipalities m ON c.codmunres = m.codmunres
""".format(current=CURRENT_RELEASE_ROWS, contador=_INT.format(c='"CONTADOR"'), code=_INT.format(c='"CODMUNRES"'))

# One occupation row per name, the lowest code winning.
DEDUPE_OCCUPATION_NAMES = """
SELECT nome, min(cod) AS cod FROM occupations GROUP BY nome
"""

# Every occupation with its major group and subgroup labels.
OCCUPATION_HIERARCHY = """
SELECT o.cod, o.nome, substr(o.cod, 1, 1) AS major_group, substr(o.cod, 1, 2) AS subgroup,
       g1.label AS major_label, g2.label AS subgroup_label
FROM occupations o
LEFT JOIN occupation_groups g1 ON g1.level = 1 AND g1.prefix = substr(o.cod, 1, 1)
LEFT JOIN occupation_groups g2 ON g2.level = 2 AND g2.prefix = substr(o.cod, 1, 2)
"""

# Registry state names matched to the shape table's spelling (lower case, no accents).
HARMONISE_STATE_NAMES = """
SELECT u.mun_res_uf, s.name_state
FROM (SELECT DISTINCT mun_res_uf FROM municipalities) u
LEFT JOIN states s ON strip_accents(lower(u.mun_res_uf)) = strip_accents(lower(s.name_state))
"""

# Macro-region of each registry state name.
STATE_TO_REGION = """
SELECT u.mun_res_uf, s.name_region
FROM (SELECT DISTINCT mun_res_uf FROM municipalities) u
LEFT JOIN states s ON strip_accents(lower(u.mun_res_uf)) = strip_accents(lower(s.name_state))
"""

# State shapes: name, region and geometry.
STATE_DIMENSION = """
SELECT name_state, name_region, geom FROM states
"""

# The last two releases of every state-year with more than one, compared.
RELEASE_REVISION_SUMMARY = """
WITH d AS (
  SELECT DISTINCT source_file, published_at, "CONTADOR", "CODANOMAL" FROM birth_extract
), r AS (
  SELECT split_part(source_file, '_', 2) AS state, TRY_CAST(split_part(source_file, '_', 3) AS INTEGER) AS year,
         published_at, count(*) AS n_rows, count("CODANOMAL") AS n_cases
  FROM d GROUP BY 1, 2, 3
), k AS (
  SELECT *, dense_rank() OVER (PARTITION BY state, year ORDER BY published_at DESC) AS rk FROM r
)
SELECT e.state, e.year, e.published_at AS earlier, l.published_at AS latest,
       e.n_rows AS earlier_rows, l.n_rows AS latest_rows, e.n_cases AS earlier_cases, l.n_cases AS latest_cases,
       l.n_rows - e.n_rows AS added
FROM k e JOIN k l ON e.state IS NOT DISTINCT FROM l.state AND e.year IS NOT DISTINCT FROM l.year
WHERE e.rk = 2 AND l.rk = 1
"""



def _date(c: str) -> str:
    """Date from ddMMyyyy text, a lost leading zero restored; anything else gives null."""
    t = f"CASE WHEN length(trim({c})) <= 8 THEN lpad(trim({c}), 8, '0') ELSE trim({c}) END"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') AND TRY_CAST(substr({t}, 5, 4) AS INTEGER) BETWEEN 1 AND 9999 "
        f"THEN CAST(try_strptime({t}, '%d%m%Y') AS DATE) END"
    )


# Per state-year of the current rows: records, undated ones, and those received a whole year
# or more after birth, with their share of the dated records.
LATE_RECORDS_BY_STATE = """
WITH cur AS ({current}), d AS (
  SELECT split_part(source_file, '_', 2) AS state, TRY_CAST(split_part(source_file, '_', 3) AS INTEGER) AS year,
         {born} AS born, {received} AS rec
  FROM cur
), f AS (
  SELECT state, year, born IS NOT NULL AND rec IS NOT NULL AS dated,
         born <= rec AND year(rec) - year(born)
           - CASE WHEN month(rec) < month(born) OR (month(rec) = month(born) AND day(rec) < day(born)) THEN 1 ELSE 0 END
           >= 1 AS is_late
  FROM d
), g AS (
  SELECT state, year, count(*) AS records, count_if(dated) AS n_dated, count_if(dated AND is_late) AS late
  FROM f GROUP BY state, year
)
SELECT state, year, records, records - n_dated AS undated, late,
       CASE WHEN n_dated > 0 THEN late / n_dated END AS late_share
FROM g
""".format(current=CURRENT_RELEASE_ROWS, born=_date('"DTNASC"'), received=_date('"DTRECEBIM"'))

# Current rows with an unreadable birth date or a municipality code missing from municipalities.
QUARANTINE_ROWS = """
WITH cur AS ({current}), k AS (SELECT DISTINCT codmunres FROM municipalities), c AS (
  SELECT cur.source_file, cur.published_at, cur."CONTADOR", cur."DTNASC", cur."CODMUNRES",
         {born} IS NULL AS bad_date, k.codmunres IS NULL AS unknown
  FROM cur LEFT JOIN k ON {code} = k.codmunres
)
SELECT source_file, published_at, "CONTADOR", "DTNASC", "CODMUNRES",
       concat_ws(';', CASE WHEN bad_date THEN 'bad_birth_date' END, CASE WHEN unknown THEN 'unknown_municipality' END)
         AS reason
FROM c WHERE bad_date OR unknown
""".format(current=CURRENT_RELEASE_ROWS, born=_date('cur."DTNASC"'), code=_INT.format(c='cur."CODMUNRES"'))


def reference_sql() -> dict[str, str]:
    """Query name -> SQL statement of its result."""
    return {
        "current_release_rows": CURRENT_RELEASE_ROWS,
        "ingest_extracts": INGEST_EXTRACTS,
        "cast_columns": CAST_COLUMNS,
        "anomaly_flag": ANOMALY_FLAG,
        "join_municipality": JOIN_MUNICIPALITY,
        "dedupe_occupation_names": DEDUPE_OCCUPATION_NAMES,
        "occupation_hierarchy": OCCUPATION_HIERARCHY,
        "harmonise_state_names": HARMONISE_STATE_NAMES,
        "state_to_region": STATE_TO_REGION,
        "state_dimension": STATE_DIMENSION,
        "release_revision_summary": RELEASE_REVISION_SUMMARY,
        "late_records_by_state": LATE_RECORDS_BY_STATE,
        "quarantine_rows": QUARANTINE_ROWS,
    }
