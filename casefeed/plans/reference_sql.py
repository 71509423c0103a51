"""Building blocks of the reference SQL (DuckDB dialect) that states what several jobs return.

The reference SQL is a test of the Spark jobs: it computes the same result
the slow, obvious way (one row per cell, windows over cells) over the same
tables registered as views under their names. The text fragments here are
shared by the SQL constants that sit beside each job.
"""

from __future__ import annotations

MISSING = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A')"


def tok(col: str) -> str:
    """A text identifier with missing-value tokens as NULL."""
    return f"(CASE WHEN {col} IN {MISSING} THEN NULL ELSE {col} END)"


def clean_prov(col: str) -> str:
    return f"coalesce({tok(col)}, 'Not defined')"


def clean_country(col: str) -> str:
    return f"(CASE WHEN {tok(col)} = ' Azerbaijan' THEN 'Azerbaijan' ELSE {tok(col)} END)"


def _ymd(y: str, m: str, d: str) -> str:
    return f"try_cast(printf('%04d-%02d-%02d', CAST({y} AS INTEGER), CAST({m} AS INTEGER), CAST({d} AS INTEGER)) AS DATE)"


def _form(col: str, pattern: str, y: int, m: int, d: int, century: bool = False) -> str:
    year = f"regexp_extract({col}, '{pattern}', {y})"
    if century:
        year = f"(2000 + CAST({year} AS INTEGER))"
    return (
        f"(CASE WHEN regexp_full_match({col}, '{pattern}') THEN "
        f"{_ymd(year, f'regexp_extract({col}, {chr(39)}{pattern}{chr(39)}, {m})', f'regexp_extract({col}, {chr(39)}{pattern}{chr(39)}, {d})')} END)"
    )


def report_date(col: str) -> str:
    return (
        f"coalesce({_form(col, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})', 3, 1, 2, century=True)}, "
        f"{_form(col, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3, 1, 2)}, "
        f"{_form(col, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1, 2, 3)})"
    )


def header_day(col: str) -> str:
    return _form(col, "d_([0-9]{4})_([0-9]{2})_([0-9]{2})", 1, 2, 3)


def panel_date(col: str) -> str:
    return f"coalesce({header_day(col)}, {report_date(col)})"


def day_count(table: str) -> str:
    return f"(SELECT count(*) - 4 FROM information_schema.columns WHERE table_name = '{table}')"


def cells(table: str, pos: str = "loc_id") -> str:
    """Every cell of a wide table: pos, identifiers, header, day_pos and value."""
    return f"""(SELECT u.*, h.day_pos FROM (
        FROM (SELECT row_number() OVER () - 1 AS {pos}, * FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS(* EXCLUDE ({pos}, province_state, country_region, lat, lon))))
    ) u JOIN (
        SELECT column_name AS header, CAST(ordinal_position - 5 AS INTEGER) AS day_pos
        FROM information_schema.columns WHERE table_name = '{table}' AND ordinal_position > 4
    ) h USING (header))"""


def rows(table: str, pos: str = "row_pos") -> str:
    return f"(SELECT row_number() OVER () - 1 AS {pos}, province_state, country_region, lat, lon FROM {table})"


def panel_cte() -> str:
    """CTEs ending in `panel`: the daily panel rows with totals, increments and Key."""
    return f"""
    c AS (SELECT * FROM {cells('confirmed_wide')}),
    d AS (SELECT * FROM {cells('deaths_wide', 'd_row')}),
    cz AS (SELECT loc_id * {day_count('confirmed_wide')} + day_pos AS cell, * FROM c),
    dz AS (SELECT d_row * {day_count('deaths_wide')} + day_pos AS cell, value AS dv FROM d),
    z AS (
        SELECT coalesce(cz.cell, dz.cell) AS cell, cz.loc_id, cz.province_state, cz.country_region, cz.lat, cz.lon,
               cz.header, cz.day_pos, cz.value AS cv, dz.dv
        FROM cz FULL JOIN dz ON cz.cell = dz.cell
    ),
    zc AS (
        SELECT *, {clean_prov('province_state')} AS p, {clean_country('country_region')} AS co,
               {panel_date('header')} AS dt
        FROM z
    ),
    r AS (
        SELECT rec_row, rec_row * {day_count('recovered_wide')} + day_pos AS rec_cell,
               {clean_prov('province_state')} AS p, {clean_country('country_region')} AS co, lat, lon,
               {panel_date('header')} AS dt, value AS rv
        FROM {cells('recovered_wide', 'rec_row')}
    ),
    j AS (
        SELECT zc.*, r.rec_row, r.rec_cell, r.rv FROM zc LEFT JOIN r
        ON zc.p IS NOT DISTINCT FROM r.p AND zc.co IS NOT DISTINCT FROM r.co AND zc.lat IS NOT DISTINCT FROM r.lat
           AND zc.lon IS NOT DISTINCT FROM r.lon AND zc.dt IS NOT DISTINCT FROM r.dt
    ),
    panel AS (
        SELECT *,
            CASE WHEN loc_id IS NOT NULL AND co IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
                 THEN cv - lag(cv) OVER g END AS d_c,
            CASE WHEN loc_id IS NOT NULL AND co IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
                 THEN dv - lag(dv) OVER g END AS d_d,
            CASE WHEN loc_id IS NOT NULL AND co IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
                 THEN rv - lag(rv) OVER g END AS d_r,
            row_number() OVER (ORDER BY cell, rec_cell NULLS FIRST) - 1 AS "Key"
        FROM j
        WINDOW g AS (PARTITION BY loc_id ORDER BY cell, rec_cell NULLS FIRST)
    )"""


PANEL_SELECT = """p AS "Province/State", co AS "Country", lat AS latitude, lon AS longitude, dt AS "Date",
    loc_id, "Key", coalesce(d_c, cv) AS "Confirmed", coalesce(d_d, dv) AS "Deaths", coalesce(d_r, rv) AS "Recovered\""""
