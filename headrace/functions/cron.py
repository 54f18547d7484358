"""Compute the next fire time for a DataFrame of five-field cron schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headrace.functions.columns import with_column_evaluated_once, sql_text
from headrace.functions.times import MICROS_PER_MINUTE

# Cron fields in order, with their inclusive (min, max) bounds. Sunday is weekday 0.
_FIELD_RANGES = {
    "minutes": (0, 59),
    "hours": (0, 23),
    "days": (1, 31),
    "months": (1, 12),
    "weekdays": (0, 6),
}
_TERM_PATTERN = r"\A(\d+|(\*|\d+-\d+)(/\d+)?)\z"

# The rarest valid date, 29 February, can be up to eight years away.
_MAX_LOOKAHEAD_MONTHS = 96

_DAY_AND_TIME_SQL = """
    struct(date_from_unix_date(CAST(floor(_minute / 1440) AS INT)) AS day,
           pmod(_minute, 1440) DIV 60 AS hour,
           pmod(_minute, 60) AS minute)
"""

_NEXT_TIME_TODAY_SQL = """
    coalesce(
        CASE WHEN array_contains(_cron.hours, _from.hour)
             THEN _from.hour * 60 + array_min(filter(_cron.minutes, m -> m >= _from.minute)) END,
        array_min(filter(_cron.hours, h -> h > _from.hour)) * 60 + array_min(_cron.minutes))
"""

# Take two candidate months, since all matching days in the first may already have passed.
_NEXT_MATCHING_MONTHS_SQL = f"""
    slice(filter(transform(sequence(0, {_MAX_LOOKAHEAD_MONTHS}), n -> add_months(trunc(_from.day, 'MM'), n)),
                 m -> array_contains(_cron.months, month(m))
                      AND (_cron.either_day OR array_min(_cron.days) <= day(last_day(m)))), 1, 2)
"""

_IS_FIRE_DAY_SQL = """
    d -> (d > _from.day OR d = _from.day AND _later_today IS NOT NULL)
         AND CAST(array_contains(_cron.days, day(d)) AS INT)
             + CAST(array_contains(_cron.weekdays, dayofweek(d) - 1) AS INT) >= IF(_cron.either_day, 1, 2)
         AND array_contains(_cron.months, month(d))
"""

# Fast path: most schedules fire within a week, which avoids the month-by-month search.
_NEXT_FIRE_DAY_SQL = f"""
    coalesce(
        array_min(filter(transform(sequence(0, 7), n -> date_add(_from.day, n)), {_IS_FIRE_DAY_SQL})),
        array_min(filter(flatten(transform({_NEXT_MATCHING_MONTHS_SQL}, m -> transform(sequence(0, 30), n -> date_add(m, n)))),
                         {_IS_FIRE_DAY_SQL})))
"""

_FIRE_TIME_SQL = """
    timestamp_seconds(unix_date(_day) * 86400L
        + 60 * IF(_day = _from.day, _later_today, array_min(_cron.hours) * 60 + array_min(_cron.minutes)))
"""


def _allowed_values_sql(field: str, min_value: int, max_value: int) -> str:
    """Expand a cron field into an array of its allowed values, or null if any term is malformed."""
    range_sql = "substring_index(term, '/', 1)"
    start = f"IF({range_sql} = '*', {min_value}, try_cast(substring_index({range_sql}, '-', 1) AS BIGINT))"
    end = f"IF({range_sql} = '*', {max_value}, try_cast(substring_index({range_sql}, '-', -1) AS BIGINT))"
    step = (
        "IF(contains(term, '/'), try_cast(substring_index(term, '/', -1) AS BIGINT), 1)"
    )
    is_valid = f"term RLIKE {sql_text(_TERM_PATTERN)} AND {start} >= {min_value} AND {start} <= {end} AND {end} <= {max_value}"
    values = (
        f"CASE WHEN {is_valid} AND {step} > 0 THEN sequence({start}, {end}, {step}) END"
    )
    return f"flatten(transform(split({field}, ','), term -> {values}))"


def _parse_cron_sql(fields: str) -> str:
    """Parse `fields` into a struct of allowed values, with `either_day` set if only one day field needs to match."""
    allowed_values = [
        f"{_allowed_values_sql(f'{fields}[{i}]', *_FIELD_RANGES[name])} AS {name}"
        for i, name in enumerate(_FIELD_RANGES)
    ]
    either_day = f"{fields}[2] != '*' AND {fields}[4] != '*' AS either_day"
    return f"CASE WHEN size({fields}) = {len(_FIELD_RANGES)} THEN struct({', '.join(allowed_values)}, {either_day}) END"


def with_next_fire_time(
    df: DataFrame, schedule_sql: str, after_sql: str, output_col: str
) -> DataFrame:
    """Add the first UTC minute that matches `schedule_sql` and is strictly after the timestamp `after_sql`.

    Each field is a comma-separated list of `*`, numbers and ascending ranges; `*` and ranges accept a `/step`. If
    neither day-of-month nor day-of-week is `*`, a day only needs to match one of them. The result is null if the
    schedule is malformed or specifies an impossible date.
    """
    temp_columns = {
        "_fields": f"split(trim({schedule_sql}), ' +')",
        "_cron": _parse_cron_sql("_fields"),
        "_micros": f"unix_micros({after_sql})",
        "_minute": f"(_micros - pmod(_micros, {MICROS_PER_MINUTE})) DIV {MICROS_PER_MINUTE} + 1",
        "_from": _DAY_AND_TIME_SQL,
        "_later_today": _NEXT_TIME_TODAY_SQL,
        "_day": _NEXT_FIRE_DAY_SQL,
    }
    for col_name, value_sql in temp_columns.items():
        df = with_column_evaluated_once(df, col_name, value_sql)
    return df.withColumn(output_col, expr(_FIRE_TIME_SQL)).drop(*temp_columns)
