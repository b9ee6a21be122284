"""Domain defaults of the territorial health monitor.

Every operator takes its thresholds and code lists as parameters; this module
holds the values used for the monitored state so that one object carries them
through a whole run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Ten primary-care marker procedures tracked in outpatient production, in the
# order of the national list: prenatal visit, blood pressure, capillary glucose,
# rapid HIV test, rapid syphilis test, doctor's visit, other professional's
# visit, home visit, urgent primary care, malaria test.
MARKER_PROCEDURES = (
    "0301010110",
    "0301100039",
    "0214010015",
    "0214010058",
    "0214010074",
    "0301010064",
    "0301010030",
    "0101030010",
    "0301060037",
    "0202020452",
)

# Procedure code of the malaria test among the markers.
MALARIA_TEST = "0202020452"

# Sentinel diseases by ICD-10 prefix, in alert priority order, with the name
# printed in the weak-signal column.
SENTINELS = (
    ("A00", "Cólera"),
    ("B50", "Malária por Plasmodium falciparum"),
    ("B51", "Malária por Plasmodium vivax"),
    ("A27", "Leptospirose"),
    ("A01", "Febre Tifoide"),
)

# ICD-10 prefixes of malaria diagnoses.
MALARIA_PREFIXES = ("B50", "B51")

# Season labels: low water (July to November), flood (other months), unknown.
LOW_WATER = "Vazante"
FLOOD = "Cheia"
UNKNOWN_SEASON = "Indeterminado"
LOW_WATER_MONTHS = (7, 8, 9, 10, 11)

# Bed-pressure status labels, first match wins.
CRITICAL = "Critical"
HIGH = "High"
NORMAL = "Normal"
INDETERMINED = "Indetermined"

# Weak-signal texts.
STABLE_SIGNAL = "Estável"
SENTINEL_SIGNAL_PREFIX = "ALERT: Case(s) of "
EMERGING_SIGNAL_PREFIX = "Emergentes: "

# Label of an admission whose diagnosis code is missing from the dictionary.
UNKNOWN_DIAGNOSIS = "Diagnóstico não identificado"

# Dashboard vocabularies: alert levels and logistic strategies the model is
# asked for, and the class given to anything else.
ALERT_LEVELS = ("Alto", "Médio", "Baixo")
DEFAULT_ALERT_CLASS = "Baixo"
STRATEGIES = ("Itinerância", "Tratamento Local", "Remoção")
DEFAULT_STRATEGY_CLASS = "Padrão"

# Portuguese month abbreviations, January first, for month labels.
MONTH_ABBREVIATIONS = (
    "Jan", "Fev", "Mar", "Abr", "Mai", "Jun",
    "Jul", "Ago", "Set", "Out", "Nov", "Dez",
)


@dataclass(frozen=True)
class Profile:
    """All tunable defaults of one monitoring run."""

    state_prefix: str = "13"
    mobile_unit_types: tuple[str, ...] = ("73",)
    full_capacity_management: tuple[str, ...] = ("M", "E")
    markers: tuple[str, ...] = MARKER_PROCEDURES
    sentinels: tuple[tuple[str, str], ...] = SENTINELS
    waterborne_prefixes: tuple[str, ...] = ("A0",)
    low_water_months: tuple[int, ...] = LOW_WATER_MONTHS
    critical_rate: float = 1.5
    high_rate: float = 0.8
    history_rows: int = 2
    peak_ratio: float = 1.5
    production_peak_floor: float = 50.0
    admission_peak_floor: float = 5.0
    drop_ratio: float = 0.5
    drop_min_baseline: float = 50.0
    zscore_threshold: float = -1.5
    late_months: int = 2
    model: str = "medical-assistant"
    temperature: float = 0.2
    max_output_tokens: int = 1024
    top_p: float = 0.95
    extra: dict = field(default_factory=dict)


DEFAULT = Profile()
