"""Time-zone and calendar helpers.

Organizations store a free-text zone name.  Only exact IANA names are honoured
(case matters); anything else, the empty string included, means UTC.  The set
of names is the IANA database shipped with Python, a fixed list of a few
hundred entries that is inlined into the plan as an ``IN`` set.
"""

from __future__ import annotations

import datetime as _dt
import zoneinfo

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IANA_ZONES: tuple[str, ...] = tuple(
    sorted(z for z in zoneinfo.available_timezones() if z not in ("localtime", "Factory"))
)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_zone(tz: str | Column) -> Column:
    """The zone name when it is an exact IANA name, else ``UTC``."""
    tz = _c(tz)
    return F.when(tz.isin(*IANA_ZONES), tz).otherwise(F.lit("UTC"))


def local_wallclock(ts: str | Column, zone: str | Column) -> Column:
    """UTC instant -> wall-clock timestamp in ``zone`` (zone must be valid)."""
    return F.from_utc_timestamp(_c(ts), _c(zone))


def local_date(ts: str | Column, zone: str | Column) -> Column:
    return F.to_date(local_wallclock(ts, zone))


def utc_offset_seconds(ts: str | Column, zone: str | Column) -> Column:
    """The zone's UTC offset at the instant, in seconds."""
    return F.unix_timestamp(local_wallclock(ts, zone)) - F.unix_timestamp(_c(ts))


def parse_iso_utc(text: str | Column) -> Column:
    """ISO-8601 text (``Z``, an offset, or a space for ``T``) -> UTC timestamp, NULL otherwise."""
    t = F.trim(_c(text))
    shaped = t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
    return F.when(shaped, F.try_to_timestamp(F.regexp_replace(t, " ", "T")))


def daylight_changes(zone: str, year: int) -> list[tuple[int, bool]]:
    """Whether daylight saving is in effect when a UTC year begins, and each instant (in seconds) at which that changes in it."""
    info = zoneinfo.ZoneInfo(zone)

    def saving(second: int) -> bool:
        return bool(_dt.datetime.fromtimestamp(second, info).dst())

    begin, end = (int(_dt.datetime(y, 1, 1, tzinfo=_dt.timezone.utc).timestamp()) for y in (year, year + 1))
    out = [(begin, saving(begin))]
    for low in range(begin, end, 7 * 86400):
        high = min(low + 7 * 86400, end - 1)
        if saving(high) != out[-1][1]:
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if saving(middle) != out[-1][1] else (middle, high)
            out.append((high, not out[-1][1]))
    return out


def daylight_rules(zones: DataFrame, first: int = 1970, last: int = 2069) -> DataFrame:
    """``zone``, ``year`` and ``changes`` for the distinct zones of a column ``zone``, to look up with :func:`is_daylight`.

    Offsets alone don't tell daylight saving from a change of the standard time.  The
    table has one row per zone and year, so it is small whatever it is joined to.
    """
    @F.pandas_udf("array<struct<at:long,saving:boolean>>")
    def changes(zone: pd.Series, year: pd.Series) -> pd.Series:
        return pd.Series([[{"at": at, "saving": on} for at, on in daylight_changes(z, int(y))] for z, y in zip(zone, year)])

    years = zones.select("zone").distinct().select("zone", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    return years.select("zone", "year", changes("zone", "year").alias("changes"))


def is_daylight(ts: str | Column, changes: str | Column = "changes") -> Column:
    """Whether daylight saving is in effect at the instant, by its zone's and year's changes (false without any)."""
    second = F.unix_timestamp(_c(ts))
    last = F.element_at(F.filter(_c(changes), lambda c: c["at"] <= second), -1)
    return F.coalesce(last["saving"], F.lit(False))
