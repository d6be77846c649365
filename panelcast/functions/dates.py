"""Date parsing and calendar-part expressions.

All parsers are strict: a value that fits none of the given formats, or is not
a real date, becomes NULL. Formats are never guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# French month names as written in the feast calendars, January to December.
FRENCH_MONTHS = ["Janvier", "Février", "Mars", "Avril", "Mai", "Juin", "Juillet",
                 "Août", "Septembre", "Octobre", "Novembre", "Décembre"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, *formats: str, strip: str = "trim") -> Column:
    """First successful parse of ``c`` among ``formats``.

    ``strip='trim'`` trims outer spaces, ``'all'`` removes every space first.
    """
    text = _col(c)
    text = F.regexp_replace(text, r"\s", "") if strip == "all" else F.trim(text)
    parsed = [F.try_to_date(text, fmt) for fmt in (formats or ("yyyy-MM-dd",))]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def parse_worded_date(day_text: Column | str, month_year_text: Column | str,
                      months: list[str] = FRENCH_MONTHS) -> Column:
    """Date from a weekday-and-day word (``lundi 4``) and a month-year text (``Août 2016``).

    The year is the first run of four digits, the month the leading capitalised
    word looked up exactly among ``months`` (case and accents matter), the day
    the last two characters of ``day_text``, trimmed.
    """
    my = _col(month_year_text)
    year = F.regexp_extract(my, r"(\d{4})", 1)
    word = F.regexp_extract(my, r"^(\p{Lu}\p{L}*)", 1)
    lookup = F.create_map(*[x for i, m in enumerate(months)
                            for x in (F.lit(m), F.lit(i + 1))])
    month = F.try_element_at(lookup, word)
    day = F.trim(F.right(_col(day_text), F.lit(2)))
    ok = (year != "") & month.isNotNull() & day.rlike(r"^\d{1,2}$")
    text = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def weekday_monday0(d: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(d)


def weekday_sunday0(d: Column) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return F.dayofweek(d) - 1


def calendar_part_columns(d: Column | str) -> dict[str, Column]:
    """Named calendar attributes of date ``d``."""
    d = _col(d)
    day = F.dayofmonth(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": day,
        "weekday": weekday_monday0(d),
        "day_of_year": F.dayofyear(d),
        "quarter": F.quarter(d),
        "is_month_start": day == 1,
        "is_month_end": d == F.last_day(d),
        "iso_week": F.weekofyear(d),
        "week_of_month": (F.floor((day - 1) / 7) + 1).cast("int"),
    }
