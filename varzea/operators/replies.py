"""Recovery of structured assessments from raw language-model replies.

A reply is trimmed, one leading code fence (with or without ``json``) and a
trailing one are dropped, and the rest is parsed as one JSON object; failing
that, the span from its first ``{`` to its last ``}`` is tried; failing that,
the reply is kept whole as raw text. JSON follows the standard grammar with
``NaN`` accepted and the last of repeated keys winning; single quotes and
trailing content fail. Spark's JSON functions accept single quotes and
trailing text and reject repeated keys, so the decision runs in an
Arrow-batched pandas UDF around the standard-library parser, one batch of
replies at a time.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varzea import profile as P
from varzea.functions import period_label

ASSESSMENT_FIELDS = ("analise_situacional", "recomendacoes_prioritarias", "nivel_alerta", "estrategia_logistica")

RECOVERED_TYPE = T.StructType(
    [
        T.StructField("outcome", T.StringType()),
        T.StructField("analise_situacional", T.StringType()),
        T.StructField("recomendacoes_prioritarias", T.ArrayType(T.StringType())),
        T.StructField("nivel_alerta", T.StringType()),
        T.StructField("estrategia_logistica", T.StringType()),
    ]
)


def strip_fences(text: str) -> str:
    """Trim, drop a leading ```json (else ```) and a trailing ```, trim."""
    t = text.strip()
    if t.startswith("```json"):
        t = t[len("```json"):]
    elif t.startswith("```"):
        t = t[3:]
    if t.endswith("```"):
        t = t[:-3]
    return t.strip()


def _one_object(text: str):
    # Only text is taken from a reply, so whole numbers may be of any length.
    # Nesting too deep to parse counts as no object.
    try:
        value = json.loads(text, parse_int=float)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _text(v):
    """A text field; half of a cut-off character pair becomes U+FFFD."""
    return re.sub("[\ud800-\udfff]", "\ufffd", v) if isinstance(v, str) else None


def _text_list(v):
    if isinstance(v, list) and all(x is None or isinstance(x, str) for x in v):
        return [_text(x) for x in v]
    return None


def recover_one(reply: str | None) -> tuple:
    """``(outcome, four fields)`` for one reply; ``outcome`` is ``direct``,
    ``braces`` or ``raw`` (null for a null reply)."""
    if reply is None:
        return (None, None, None, None, None)
    rest = strip_fences(reply)
    obj = _one_object(rest)
    outcome = "direct"
    if obj is None:
        start, end = rest.find("{"), rest.rfind("}")
        if start != -1 and end > start:
            obj = _one_object(rest[start:end + 1])
        outcome = "braces"
    if obj is None:
        return ("raw", None, None, None, None)
    return (
        outcome,
        _text(obj.get("analise_situacional")),
        _text_list(obj.get("recomendacoes_prioritarias")),
        _text(obj.get("nivel_alerta")),
        _text(obj.get("estrategia_logistica")),
    )


@F.pandas_udf(RECOVERED_TYPE)
def _recover(replies: pd.Series) -> pd.DataFrame:
    rows = [recover_one(r) for r in replies]
    return pd.DataFrame(rows, columns=[f.name for f in RECOVERED_TYPE.fields])


def recover_json(reply: Column | str) -> Column:
    """Struct ``(outcome, analise_situacional, recomendacoes_prioritarias,
    nivel_alerta, estrategia_logistica)`` recovered from a reply column."""
    return _recover(F.col(reply) if isinstance(reply, str) else reply)


def alert_class(level: Column) -> Column:
    """The level when it is one of the expected ones, else the default class."""
    return F.when(level.isin(*P.ALERT_LEVELS), level).otherwise(F.lit(P.DEFAULT_ALERT_CLASS))


def strategy_class(strategy: Column) -> Column:
    return F.when(strategy.isin(*P.STRATEGIES), strategy).otherwise(F.lit(P.DEFAULT_STRATEGY_CLASS))


def month_label(competence: Column) -> Column:
    return period_label(competence)


def unit_kind(is_fluvial: Column) -> Column:
    return F.when(is_fluvial, F.lit("UBS Fluvial")).otherwise(F.lit("Unidade Terrestre"))
