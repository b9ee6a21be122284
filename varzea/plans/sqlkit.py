"""Snippets for the reference SQL that restates each job in plain SQL.

The jobs themselves run on Spark; the SQL constants built from these snippets
state the same results for an independent SQL engine (DuckDB), so the tests
can compare the two over the same tables.
"""

from __future__ import annotations

WS = r"[ \t\n\r\f\v]"


def T(x: str) -> str:
    """Trimmed text."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def BLANK_NULL(x: str) -> str:
    return f"nullif({T(x)}, '')"


def FID(x: str) -> str:
    """Facility id: trimmed, zero-padded to 7 when shorter."""
    t = T(x)
    return f"(CASE WHEN length({t}) < 7 THEN lpad({t}, 7, '0') ELSE {t} END)"


def NUM(x: str) -> str:
    """Trimmed text read as a number, 0 when blank, null or unreadable."""
    t = T(x)
    pat = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"coalesce(CASE WHEN regexp_full_match({t}, '{pat}') THEN TRY_CAST({t} AS DOUBLE) END, 0.0)"


def DATE8(x: str) -> str:
    """yyyyMMdd text to a date, null when invalid."""
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END)"


def MONTH6(x: str) -> str:
    """'YYYY-MM' from the first six characters of trimmed text, when valid."""
    s = f"substr({T(x)}, 1, 6)"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}(0[1-9]|1[0-2])') "
        f"THEN substr({s}, 1, 4) || '-' || substr({s}, 5, 2) END)"
    )


def SEASON_OF_MONTH(m: str) -> str:
    return (
        f"(CASE WHEN {m} BETWEEN 7 AND 11 THEN 'Vazante' "
        f"WHEN {m} BETWEEN 1 AND 12 THEN 'Cheia' ELSE 'Indeterminado' END)"
    )


def SEASON_OF_KEY(k: str) -> str:
    return SEASON_OF_MONTH(f"TRY_CAST(substr({k}, 6, 2) AS INTEGER)")


def LATIN1(x: str) -> str:
    """ISO-8859-1 bytes to text, one character per byte."""
    return (
        f"array_to_string(list_transform(range(octet_length({x})), "
        f"lambda i: chr(('0x' || substr(hex({x}), 2 * i + 1, 2))::INTEGER)), '')"
    )


MONTH_INDEX = "(CAST(substr({k}, 1, 4) AS INTEGER) * 12 + CAST(substr({k}, 6, 2) AS INTEGER) - 1)"


def month_index(k: str) -> str:
    return MONTH_INDEX.format(k=k)


# The cleaned tables as common table expressions, restated in SQL:
# mun (municipality dimension), fdim (facility dimension), beds (bed totals),
# diag / proc (dictionaries), adm (admissions fact with COMPETENCIA),
# prod (production fact), adm_m / prod_m (facility-month aggregates),
# combined (aligned facts with dimensions, before the name gate),
# gold (monitoring table).
SILVER_CTES = f"""
mun_raw AS (
  SELECT {BLANK_NULL('CO_MUNICIP')} AS CODUFMUN, {BLANK_NULL('DS_NOME')} AS NO_MUNICIPIO FROM municipalities
),
mun AS (
  SELECT CODUFMUN, NO_MUNICIPIO, substr(CODUFMUN, 1, 2) AS CODUF FROM mun_raw
  WHERE CODUFMUN IS NOT NULL AND NO_MUNICIPIO IS NOT NULL
),
fac0 AS (
  SELECT {FID('CNES')} AS CNES, {T('CODUFMUN')} AS CODUFMUN, {T('TP_UNID')} AS TP_UNID,
         {T('TPGESTAO')} AS TPGESTAO, {T('COD_CEP')} AS COD_CEP, {T('LATITUDE')} AS LATITUDE,
         {T('LONGITUDE')} AS LONGITUDE
  FROM facilities
),
fac1 AS (
  SELECT *, row_number() OVER (PARTITION BY CNES ORDER BY
      coalesce(CODUFMUN, chr(65535)), coalesce(TP_UNID, chr(65535)), coalesce(TPGESTAO, chr(65535)),
      coalesce(COD_CEP, chr(65535)), coalesce(LATITUDE, chr(65535)), coalesce(LONGITUDE, chr(65535))) AS rn
  FROM fac0 WHERE starts_with(CODUFMUN, '13')
),
beds AS (
  SELECT {FID('CNES')} AS CNES, sum({NUM('QT_EXIST')}) AS QT_EXIST, sum({NUM('QT_SUS')}) AS QT_SUS,
         count(*) AS n_rows
  FROM facility_beds GROUP BY 1
),
names AS (
  SELECT {FID('CNES')} AS CNES, min({T('FANTASIA')}) AS NO_ESTABELECIMENTO FROM facility_names GROUP BY 1
),
fdim AS (
  SELECT f.CNES, f.CODUFMUN, f.TP_UNID, f.TPGESTAO, f.COD_CEP, f.LATITUDE, f.LONGITUDE,
         n.NO_ESTABELECIMENTO,
         coalesce(b.QT_EXIST, 0.0) AS QT_EXIST, coalesce(b.QT_SUS, 0.0) AS QT_SUS,
         coalesce(f.TP_UNID = '73', false) AS IS_UBS_FLUVIAL,
         CASE WHEN f.TPGESTAO IN ('M', 'E') AND coalesce(b.QT_SUS, 0.0) = 0 THEN coalesce(b.QT_EXIST, 0.0)
              ELSE coalesce(b.QT_SUS, 0.0) END AS CAPACIDADE_REAL_SUS
  FROM fac1 f LEFT JOIN beds b ON f.CNES = b.CNES LEFT JOIN names n ON f.CNES = n.CNES
  WHERE f.rn = 1
),
diag_lines AS (
  SELECT line_no, {LATIN1('line')} AS txt FROM diagnosis_codes
),
diag AS (
  SELECT upper({T('substr(txt, 1, 4)')}) AS DIAG_PRINC, arg_min({T('substr(txt, 5, 100)')}, line_no) AS DESC_DIAG
  FROM diag_lines WHERE upper({T('substr(txt, 1, 4)')}) <> '' GROUP BY 1
),
proc_lines AS (
  SELECT line_no, {LATIN1('line')} AS txt FROM procedure_codes
),
proc AS (
  SELECT {T('substr(txt, 1, 10)')} AS PROC_ID, arg_max({T('substr(txt, 11, 250)')}, line_no) AS NO_PROCEDIMENTO
  FROM proc_lines
  WHERE {T('substr(txt, 1, 10)')} IN ('0301010110', '0301100039', '0214010015', '0214010058', '0214010074',
                                     '0301010064', '0301010030', '0101030010', '0301060037', '0202020452')
  GROUP BY 1
),
adm0 AS (
  SELECT N_AIH, {FID('CNES')} AS CNES, MUNIC_RES, upper({T('DIAG_PRINC')}) AS DIAG_PRINC,
         {DATE8('DT_INTER')} AS DT_INTER, {DATE8('DT_SAIDA')} AS DT_SAIDA, ANO_CMPT, MES_CMPT,
         coalesce(starts_with({T('MUNIC_RES')}, '13'), false) AS resident
  FROM admissions
),
adm AS (
  SELECT a.N_AIH, a.CNES, a.MUNIC_RES, a.DIAG_PRINC,
         coalesce(d.DESC_DIAG, 'Diagnóstico não identificado') AS DESC_DIAG,
         a.DT_INTER, a.DT_SAIDA, {SEASON_OF_MONTH('month(a.DT_INTER)')} AS ESTACAO_AMAZONICA,
         CAST(coalesce(greatest(date_diff('day', a.DT_INTER, a.DT_SAIDA), 0), 0) AS INTEGER) AS TEMPO_PERMANENCIA,
         a.ANO_CMPT, a.MES_CMPT, strftime(a.DT_INTER, '%Y-%m') AS COMPETENCIA
  FROM adm0 a LEFT JOIN diag d ON a.DIAG_PRINC = d.DIAG_PRINC
  WHERE a.resident AND a.DT_INTER IS NOT NULL
),
prod0 AS (
  SELECT {FID('CODUNI')} AS CNES, UFMUN, coalesce({MONTH6('DT_ATEND')}, {MONTH6('CMP')}) AS COMPETENCIA,
         {T('PROC_ID')} AS PROC_ID, CIDPRI, {NUM('QT_APROV')} AS QT_APROV, VL_APROV
  FROM outpatient_production
),
prod AS (
  SELECT p.CNES, p.UFMUN, p.COMPETENCIA, {SEASON_OF_KEY('p.COMPETENCIA')} AS ESTACAO_AMAZONICA, p.PROC_ID,
         c.NO_PROCEDIMENTO, p.CIDPRI, p.QT_APROV, p.VL_APROV
  FROM prod0 p JOIN proc c ON p.PROC_ID = c.PROC_ID
  WHERE p.COMPETENCIA IS NOT NULL
)"""

GOLD_CTES = f"""
adm_lab AS (
  SELECT CNES, COMPETENCIA, DESC_DIAG, count(*) AS n,
         count(*) FILTER (WHERE starts_with(DIAG_PRINC, 'A0')) AS wn
  FROM adm GROUP BY 1, 2, 3
),
adm_rank AS (
  SELECT *, row_number() OVER (PARTITION BY CNES, COMPETENCIA ORDER BY n DESC, DESC_DIAG) AS r,
         CASE WHEN wn > 0 THEN row_number() OVER (PARTITION BY CNES, COMPETENCIA
              ORDER BY CASE WHEN wn > 0 THEN 0 ELSE 1 END, wn DESC, DESC_DIAG) END AS wr
  FROM adm_lab
),
adm_prio AS (
  SELECT CNES, COMPETENCIA, count(*) AS TOTAL_INTERNACOES,
         count(*) FILTER (WHERE starts_with(DIAG_PRINC, 'A0')) AS INTERNACOES_HIDRICAS,
         avg(TEMPO_PERMANENCIA) AS PERMANENCIA_MEDIA,
         min(CASE WHEN starts_with(DIAG_PRINC, 'A00') THEN 1 WHEN starts_with(DIAG_PRINC, 'B50') THEN 2
                  WHEN starts_with(DIAG_PRINC, 'B51') THEN 3 WHEN starts_with(DIAG_PRINC, 'A27') THEN 4
                  WHEN starts_with(DIAG_PRINC, 'A01') THEN 5 END) AS prio
  FROM adm GROUP BY 1, 2
),
adm_m AS (
  SELECT p.CNES, p.COMPETENCIA, {SEASON_OF_KEY('p.COMPETENCIA')} AS ESTACAO_AMAZONICA,
         p.TOTAL_INTERNACOES, p.INTERNACOES_HIDRICAS, p.PERMANENCIA_MEDIA,
         r1.DESC_DIAG AS DIAGNOSTICO_PREDOMINANTE, w1.DESC_DIAG AS DOENCA_HIDRICA_PREDOMINANTE,
         CASE WHEN p.prio IS NOT NULL THEN 'ALERT: Case(s) of ' ||
                   ['Cólera', 'Malária por Plasmodium falciparum', 'Malária por Plasmodium vivax',
                    'Leptospirose', 'Febre Tifoide'][p.prio]
              WHEN r2.DESC_DIAG IS NOT NULL THEN 'Emergentes: ' || r2.DESC_DIAG
              ELSE 'Estável' END AS SINAIS_FRACOS
  FROM adm_prio p
  LEFT JOIN adm_rank r1 ON r1.CNES IS NOT DISTINCT FROM p.CNES AND r1.COMPETENCIA = p.COMPETENCIA AND r1.r = 1
  LEFT JOIN adm_rank r2 ON r2.CNES IS NOT DISTINCT FROM p.CNES AND r2.COMPETENCIA = p.COMPETENCIA AND r2.r = 2
  LEFT JOIN adm_rank w1 ON w1.CNES IS NOT DISTINCT FROM p.CNES AND w1.COMPETENCIA = p.COMPETENCIA AND w1.wr = 1
),
prod_lab AS (
  SELECT CNES, COMPETENCIA, NO_PROCEDIMENTO, count(*) AS n FROM prod GROUP BY 1, 2, 3
),
prod_rank AS (
  SELECT *, row_number() OVER (PARTITION BY CNES, COMPETENCIA ORDER BY n DESC, NO_PROCEDIMENTO) AS r
  FROM prod_lab
),
prod_m AS (
  SELECT p.CNES, p.COMPETENCIA, {SEASON_OF_KEY('p.COMPETENCIA')} AS ESTACAO_AMAZONICA,
         p.TOTAL_PRODUCAO_AP, r.NO_PROCEDIMENTO AS PROCEDIMENTO_AP_PREDOMINANTE, p.n_rows
  FROM (SELECT CNES, COMPETENCIA, sum(QT_APROV) AS TOTAL_PRODUCAO_AP, count(*) AS n_rows FROM prod GROUP BY 1, 2) p
  LEFT JOIN prod_rank r ON r.CNES IS NOT DISTINCT FROM p.CNES AND r.COMPETENCIA = p.COMPETENCIA AND r.r = 1
),
aligned AS (
  SELECT coalesce(a.CNES, p.CNES) AS CNES, coalesce(a.COMPETENCIA, p.COMPETENCIA) AS COMPETENCIA,
         coalesce(a.TOTAL_INTERNACOES, 0) AS TOTAL_INTERNACOES, a.DIAGNOSTICO_PREDOMINANTE,
         coalesce(a.SINAIS_FRACOS, 'Estável') AS SINAIS_FRACOS,
         coalesce(a.INTERNACOES_HIDRICAS, 0) AS INTERNACOES_HIDRICAS, a.DOENCA_HIDRICA_PREDOMINANTE,
         coalesce(p.TOTAL_PRODUCAO_AP, 0.0) AS TOTAL_PRODUCAO_AP, p.PROCEDIMENTO_AP_PREDOMINANTE,
         a.PERMANENCIA_MEDIA
  FROM adm_m a FULL OUTER JOIN prod_m p ON a.CNES = p.CNES AND a.COMPETENCIA = p.COMPETENCIA
),
combined AS (
  SELECT x.*, f.CODUFMUN, f.TP_UNID, f.TPGESTAO, f.COD_CEP, f.NO_ESTABELECIMENTO, f.QT_EXIST, f.QT_SUS,
         f.IS_UBS_FLUVIAL, f.CAPACIDADE_REAL_SUS, m.NO_MUNICIPIO
  FROM aligned x LEFT JOIN fdim f ON x.CNES = f.CNES LEFT JOIN mun m ON f.CODUFMUN = m.CODUFMUN
),
gold0 AS (
  SELECT *, CASE WHEN CAPACIDADE_REAL_SUS > 0 THEN TOTAL_INTERNACOES / CAPACIDADE_REAL_SUS ELSE 0.0 END
            AS TAXA_OCUPACAO_ESTIMADA
  FROM combined WHERE NO_MUNICIPIO IS NOT NULL AND NO_ESTABELECIMENTO IS NOT NULL
),
gold AS (
  SELECT COMPETENCIA, {SEASON_OF_KEY('COMPETENCIA')} AS ESTACAO_AMAZONICA, NO_MUNICIPIO, NO_ESTABELECIMENTO,
         TOTAL_INTERNACOES, DIAGNOSTICO_PREDOMINANTE, SINAIS_FRACOS, INTERNACOES_HIDRICAS,
         DOENCA_HIDRICA_PREDOMINANTE, TOTAL_PRODUCAO_AP, PROCEDIMENTO_AP_PREDOMINANTE,
         CASE WHEN TAXA_OCUPACAO_ESTIMADA > 1.5 THEN 'Critical' WHEN TAXA_OCUPACAO_ESTIMADA > 0.8 THEN 'High'
              WHEN TOTAL_PRODUCAO_AP > 0 THEN 'Normal' ELSE 'Indetermined' END AS STATUS_PRESSAO,
         IS_UBS_FLUVIAL, CAPACIDADE_REAL_SUS, CNES, PERMANENCIA_MEDIA, CODUFMUN, TP_UNID, TPGESTAO, COD_CEP,
         QT_EXIST, QT_SUS, TAXA_OCUPACAO_ESTIMADA
  FROM gold0
)"""


def with_silver(body: str) -> str:
    """A query over the cleaned tables: ``body`` may add CTEs (starting with a
    comma) before its final SELECT."""
    return "WITH" + SILVER_CTES + body


def with_gold(body: str) -> str:
    """A query over the cleaned tables and the monitoring table ``gold``."""
    return "WITH" + SILVER_CTES + "," + GOLD_CTES + body
