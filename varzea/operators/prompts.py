"""Prompt text for one monitoring row, compiled into Spark expressions.

The wording is a template of literal sections supplied by the caller; the
default below is the monitor's own. Each section is a ``concat`` of literal
text and columns with placeholders for absent labels, so rendering stays on
the JVM and runs in the same stage as the look-back window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from varzea import profile as P
from varzea.functions import trimmed

PLACEHOLDER = "não informado"


def txt(c: Column | str) -> Column:
    """Column as text, with the placeholder when absent."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(PLACEHOLDER))


def whole(c: Column | str) -> Column:
    """A volume truncated to an integer, as text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("long").cast("string"), F.lit(PLACEHOLDER))


@dataclass(frozen=True)
class Template:
    """Literal texts of the nine prompt sections and of the rule notes."""

    role: str = (
        "Você é um especialista em vigilância epidemiológica e gestão de serviços de saúde "
        "na Amazônia, atento ao ciclo das águas e ao acesso fluvial."
    )
    scenario: str = "CENÁRIO"
    history: str = "HISTÓRICO RECENTE (dois meses monitorados anteriores)"
    first_record: str = "Primeiro registro da unidade; não há meses anteriores."
    anomalies: str = "ANOMALIAS DETECTADAS"
    no_anomaly: str = "Nenhuma anomalia detectada no histórico recente."
    short_history: str = "Histórico insuficiente para detectar anomalias."
    current: str = "MÊS ATUAL"
    capacity: str = "CAPACIDADE"
    boat_note: str = (
        "Unidade fluvial (barco): a taxa de ocupação de leitos não se aplica; avalie a logística "
        "de itinerância."
    )
    inconclusive_note: str = "Dados de capacidade inconclusivos para esta unidade e mês."
    status_note: str = "Situação de pressão sobre leitos: "
    epidemiology: str = "EPIDEMIOLOGIA"
    prevention_text: str = "Sem diagnóstico predominante; foco em prevenção e atenção básica ("
    task: str = "TAREFA"
    hospital_task: str = "Avalie a pressão hospitalar causada por "
    primary_task: str = "Avalie a oferta de atenção primária, com destaque para "
    answer: str = "FORMATO DA RESPOSTA"
    environmental_alert: str = (
        "Alerta ambiental: vazante com doenças de veiculação hídrica; risco de água imprópria "
        "e isolamento de comunidades."
    )
    low_water_note: str = "Período de vazante: rios baixos dificultam o acesso e o transporte."
    flood_note: str = "Período de cheia: rios altos ampliam a navegação e as áreas alagadas."


DEFAULT_TEMPLATE = Template()

ESCALATION_TERMS = ("pico de produção", "pico de internações", "queda abrupta")


def season_note(season: Column, waterborne: Column, disease: Column, t: Template = DEFAULT_TEMPLATE) -> Column:
    """Seasonal context: environmental alert, low water or flood."""
    d = F.lower(disease)
    alarm = F.lit(False)
    for word in ("diarréia", "gastroenterite", "cólera"):
        alarm = alarm | F.coalesce(d.contains(word), F.lit(False))
    return F.when(
        season == P.LOW_WATER,
        F.when((waterborne > 0) | alarm, F.lit(t.environmental_alert)).otherwise(F.lit(t.low_water_note)),
    ).otherwise(F.lit(t.flood_note))


def capacity_note(status: Column, mobile: Column, t: Template = DEFAULT_TEMPLATE) -> Column:
    return (
        F.when(mobile, F.lit(t.boat_note))
        .when(status == P.INDETERMINED, F.lit(t.inconclusive_note))
        .otherwise(F.concat(F.lit(t.status_note), txt(status), F.lit(".")))
    )


def demand_profile(diagnosis: Column, procedure: Column, t: Template = DEFAULT_TEMPLATE) -> Column:
    d = F.lower(trimmed(diagnosis))
    prevention = d.isNull() | d.isin("nan", "n/a", "none", "")
    return F.when(prevention, F.concat(F.lit(t.prevention_text), txt(procedure), F.lit(")."))).otherwise(
        F.concat(F.lit("Diagnóstico predominante: "), diagnosis, F.lit("."))
    )


def analysis_task(admissions: Column, diagnosis: Column, procedure: Column, season: Column,
                  t: Template = DEFAULT_TEMPLATE) -> Column:
    hospital = (admissions > 0) & diagnosis.isNotNull()
    return F.when(
        hospital, F.concat(F.lit(t.hospital_task), diagnosis, F.lit(" no período de "), txt(season), F.lit("."))
    ).otherwise(F.concat(F.lit(t.primary_task), txt(procedure), F.lit(" no período de "), txt(season), F.lit(".")))


def history_text(history: str, t: Template = DEFAULT_TEMPLATE) -> Column:
    """One line per history row, oldest first; a first-record text when empty."""
    lines = F.transform(
        F.col(history),
        lambda h: F.concat(
            F.lit("- "), txt(h["COMPETENCIA"]), F.lit(" ("), txt(h["ESTACAO_AMAZONICA"]), F.lit("): "),
            whole(h["TOTAL_INTERNACOES"]), F.lit(" internações, diagnóstico "), txt(h["DIAGNOSTICO_PREDOMINANTE"]),
            F.lit(", sinal "), txt(h["SINAIS_FRACOS"]), F.lit(", produção "), whole(h["TOTAL_PRODUCAO_AP"]),
        ),
    )
    return F.when(F.size(F.col(history)) > 0, F.array_join(lines, "\n")).otherwise(F.lit(t.first_record))


def alert_text(history: str, prod_peak: str, adm_peak: str, is_drop: str, current: str, mean: str,
               t: Template = DEFAULT_TEMPLATE) -> Column:
    """Production peak, admission peak and drop, in that order; or no anomaly;
    or too little history."""
    pp = F.col(prod_peak)
    ap = F.col(adm_peak)
    parts = F.concat_ws(
        "\n",
        F.when(pp.isNotNull(), F.concat(
            F.lit("- Pico de produção em "), txt(pp["COMPETENCIA"]), F.lit(": "), whole(pp["TOTAL_PRODUCAO_AP"]),
            F.lit(" procedimentos ("), txt(pp["PROCEDIMENTO_AP_PREDOMINANTE"]), F.lit(")."))),
        F.when(ap.isNotNull(), F.concat(
            F.lit("- Pico de internações em "), txt(ap["COMPETENCIA"]), F.lit(": "), whole(ap["TOTAL_INTERNACOES"]),
            F.lit(" internações ("), txt(ap["DIAGNOSTICO_PREDOMINANTE"]), F.lit(")."))),
        F.when(F.col(is_drop), F.concat(
            F.lit("- Queda abrupta de produção: "), whole(current), F.lit(" no mês contra média de "),
            whole(mean), F.lit(" nos meses anteriores."))),
    )
    return (
        F.when(F.size(F.col(history)) == 0, F.lit(t.short_history))
        .when(parts != "", parts)
        .otherwise(F.lit(t.no_anomaly))
    )


def answer_format(t: Template = DEFAULT_TEMPLATE) -> str:
    levels = ", ".join(P.ALERT_LEVELS)
    strategies = ", ".join(P.STRATEGIES)
    terms = ", ".join(ESCALATION_TERMS)
    return (
        "Responda somente com um objeto JSON com as chaves: \"analise_situacional\" (texto), "
        "\"recomendacoes_prioritarias\" (lista de textos), \"nivel_alerta\" (um de: " + levels + ") e "
        "\"estrategia_logistica\" (um de: " + strategies + "). Eleve o nível de alerta quando houver "
        + terms + "."
    )


def render_prompt(t: Template = DEFAULT_TEMPLATE) -> Column:
    """The nine-section prompt of a look-back row (monitoring columns plus
    ``_hist``, ``_prod_peak``, ``_adm_peak``, ``is_drop`` and
    ``hist_mean_production``)."""
    c = F.col
    sections = [
        F.lit(t.role),
        F.concat(F.lit(t.scenario + "\n"), F.lit("Unidade "), txt("NO_ESTABELECIMENTO"), F.lit(" (CNES "),
                 txt("CNES"), F.lit("), município "), txt("NO_MUNICIPIO"), F.lit(". "),
                 season_note(c("ESTACAO_AMAZONICA"), c("INTERNACOES_HIDRICAS"), c("DOENCA_HIDRICA_PREDOMINANTE"), t)),
        F.concat(F.lit(t.history + "\n"), history_text("_hist", t)),
        F.concat(F.lit(t.anomalies + "\n"),
                 alert_text("_hist", "_prod_peak", "_adm_peak", "is_drop", "TOTAL_PRODUCAO_AP",
                            "hist_mean_production", t)),
        F.concat(F.lit(t.current + "\n"), F.lit("Mês "), txt("COMPETENCIA"), F.lit(", estação "),
                 txt("ESTACAO_AMAZONICA"), F.lit(": "), whole("TOTAL_INTERNACOES"), F.lit(" internações ("),
                 whole("INTERNACOES_HIDRICAS"), F.lit(" de veiculação hídrica), produção ambulatorial de "),
                 whole("TOTAL_PRODUCAO_AP"), F.lit(", situação "), txt("STATUS_PRESSAO"), F.lit(", ocupação estimada "),
                 txt(F.format_number(c("TAXA_OCUPACAO_ESTIMADA"), 2)), F.lit(".")),
        F.concat(F.lit(t.capacity + "\n"), F.lit("Leitos SUS efetivos: "), whole("CAPACIDADE_REAL_SUS"),
                 F.lit(". "), capacity_note(c("STATUS_PRESSAO"), c("IS_UBS_FLUVIAL"), t)),
        F.concat(F.lit(t.epidemiology + "\n"),
                 demand_profile(c("DIAGNOSTICO_PREDOMINANTE"), c("PROCEDIMENTO_AP_PREDOMINANTE"), t),
                 F.lit(" Sinais fracos: "), txt("SINAIS_FRACOS"), F.lit(". Doença hídrica predominante: "),
                 txt("DOENCA_HIDRICA_PREDOMINANTE"), F.lit(".")),
        F.concat(F.lit(t.task + "\n"), analysis_task(c("TOTAL_INTERNACOES"), c("DIAGNOSTICO_PREDOMINANTE"),
                                                     c("PROCEDIMENTO_AP_PREDOMINANTE"), c("ESTACAO_AMAZONICA"), t)),
        F.concat(F.lit(t.answer + "\n"), F.lit(answer_format(t))),
    ]
    return F.concat_ws("\n\n", *sections)


def prompt_id(*keys: str) -> Column:
    """Stable id of a row key: SHA-256 of the key fields, the same on every run."""
    return F.sha2(F.concat_ws("|", *[F.col(k) for k in keys]), 256)
