"""Domain rules as column expressions: season, stay, capacity, pressure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from varzea import profile as P
from varzea.functions.codes import _col, month_of_key, trimmed


def season_of_month(month: Column | str, low_months=P.LOW_WATER_MONTHS) -> Column:
    """River season of a month number: low water in ``low_months``, flood in any
    other month from 1 to 12, unknown otherwise (null, 0, 13)."""
    m = _col(month)
    return (
        F.when(m.isin(*low_months), F.lit(P.LOW_WATER))
        .when(m.between(1, 12), F.lit(P.FLOOD))
        .otherwise(F.lit(P.UNKNOWN_SEASON))
    )


def season_of_key(key: Column | str, low_months=P.LOW_WATER_MONTHS) -> Column:
    """River season of a ``YYYY-MM`` month key."""
    return season_of_month(month_of_key(key), low_months)


def length_of_stay(admitted: Column | str, discharged: Column | str) -> Column:
    """Whole days from admission to discharge; negative or missing gives 0."""
    return F.coalesce(
        F.greatest(F.datediff(_col(discharged), _col(admitted)), F.lit(0)), F.lit(0)
    ).cast("int")


def is_mobile_unit(unit_type: Column | str, codes=("73",)) -> Column:
    """Boat-clinic flag from the trimmed unit type; null type is false."""
    return F.coalesce(trimmed(unit_type).isin(*codes), F.lit(False))


def is_waterborne(diagnosis: Column | str, prefixes=("A0",)) -> Column:
    """Water-borne diagnosis flag (ICD-10 A00-A09); null is false."""
    d = _col(diagnosis)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | d.startswith(p)
    return F.coalesce(cond, F.lit(False))


def sentinel_priority(diagnosis: Column | str, sentinels=P.SENTINELS) -> Column:
    """1-based rank of the first sentinel prefix of a diagnosis code, else null."""
    d = _col(diagnosis)
    expr = None
    for rank, (prefix, _name) in enumerate(sentinels, start=1):
        expr = (F.when if expr is None else expr.when)(d.startswith(prefix), F.lit(rank))
    return expr


def sentinel_prefix(diagnosis: Column | str, sentinels=P.SENTINELS) -> Column:
    """The first sentinel prefix, of any length, of a diagnosis code, else null."""
    d = _col(diagnosis)
    return F.coalesce(*[F.when(d.startswith(prefix), F.lit(prefix)) for prefix, _name in sentinels])


def effective_capacity(
    management: Column | str,
    existing: Column | str,
    public: Column | str,
    full_capacity_management=("M", "E"),
) -> Column:
    """All existing beds when a municipal or state unit reports no public beds,
    otherwise the public beds."""
    pub = _col(public)
    return F.when(
        trimmed(management).isin(*full_capacity_management) & (pub == 0), _col(existing)
    ).otherwise(pub)


def occupancy_rate(admissions: Column | str, capacity: Column | str) -> Column:
    """Admissions per effective bed (not bed-days); 0 unless capacity > 0."""
    cap = _col(capacity)
    return F.when(cap > 0, F.try_divide(_col(admissions).cast("double"), cap)).otherwise(
        F.lit(0.0)
    )


def pressure_status(
    rate: Column | str, production: Column | str, critical: float = 1.5, high: float = 0.8
) -> Column:
    """Bed-pressure status, first match: critical, high, normal (some
    production), else indetermined."""
    r = _col(rate)
    return (
        F.when(r > critical, F.lit(P.CRITICAL))
        .when(r > high, F.lit(P.HIGH))
        .when(_col(production) > 0, F.lit(P.NORMAL))
        .otherwise(F.lit(P.INDETERMINED))
    )
