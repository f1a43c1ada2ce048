"""Market calendar: local time, trading sessions, holidays and collection hours.

The market runs on a fixed UTC offset with no daylight saving.  Local fields are computed by
shifting the UTC instant, so the session time zone must be UTC (see `quotelake.configure`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKET_UTC_OFFSET = "+07:00"

# Closures observed every year regardless of the holiday table, as month-day text.
FIXED_HOLIDAYS_MMDD = ["01-01", "04-30", "05-01", "09-02"]

# Trading sessions the board shows, as local minute-of-day ranges with both end minutes included:
# 09:00-11:30 and 13:00-15:00.
TRADING_SESSIONS = [(9 * 60, 11 * 60 + 30), (13 * 60, 15 * 60)]

# Hours in which the collector polls: from 09:00 up to, not including, 15:00, lunch included.
COLLECTION_OPEN_HOUR = 9
COLLECTION_CLOSE_HOUR = 15


def local_time(ts: Column, offset: str = MARKET_UTC_OFFSET) -> Column:
    """The market's wall-clock time of a UTC instant."""
    return F.from_utc_timestamp(ts, offset)


def local_date(ts: Column, offset: str = MARKET_UTC_OFFSET) -> Column:
    """The market-local calendar date of a UTC instant."""
    return F.to_date(local_time(ts, offset))


def in_local_dates(ts: Column, start: str, end: str, offset: str = MARKET_UTC_OFFSET) -> Column:
    """Whether an instant lies on the market-local dates start..end, as a plain range of `ts` that a
    scan can prune by."""
    first = F.to_utc_timestamp(F.lit(start).cast("timestamp"), offset)
    after = F.to_utc_timestamp(F.date_add(F.lit(end).cast("date"), 1).cast("timestamp"), offset)
    return (ts >= first) & (ts < after)


def date_key(ts: Column, offset: str = MARKET_UTC_OFFSET) -> Column:
    """The market-local date as an integer yyyyMMdd, the date dimension's key."""
    d = local_date(ts, offset)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday (`weekday` counts Monday as 0)."""
    return F.weekday(d) >= 5


def is_fixed_holiday(d: Column) -> Column:
    return F.date_format(d, "MM-dd").isin(FIXED_HOLIDAYS_MMDD)


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct listed closure dates.  One row per calendar date, so always small enough to broadcast."""
    return F.broadcast(
        holidays.where(F.col("holiday_date").isNotNull())
        .select(F.col("holiday_date").alias("_holiday_date"))
        .distinct()
    )


def with_holiday_flag(df: DataFrame, date_col: str, holidays: DataFrame, out: str = "_is_holiday") -> DataFrame:
    """Add a boolean: the date is a listed closure or a fixed yearly holiday."""
    listed = holiday_dates(holidays).withColumn("_listed", F.lit(True))
    joined = df.join(listed, F.col(date_col) == F.col("_holiday_date"), "left")
    return joined.withColumn(
        out, F.coalesce(F.col("_listed"), F.lit(False)) | is_fixed_holiday(F.col(date_col))
    ).drop("_holiday_date", "_listed")


def minute_of_day(local: Column) -> Column:
    return F.hour(local) * 60 + F.minute(local)


def in_trading_session(local: Column) -> Column:
    m = minute_of_day(local)
    cond = F.lit(False)
    for start, end in TRADING_SESSIONS:
        cond = cond | m.between(start, end)
    return cond


def market_status(df: DataFrame, ts_col: str, holidays: DataFrame, out: str = "status") -> DataFrame:
    """Label each row's instant: 'holiday', 'weekend', 'trading' or 'off_hours', first match wins."""
    local = local_time(F.col(ts_col))
    flagged = with_holiday_flag(df.withColumn("_local_date", F.to_date(local)), "_local_date", holidays)
    status = (
        F.when(F.col("_is_holiday"), F.lit("holiday"))
        .when(is_weekend(F.col("_local_date")), F.lit("weekend"))
        .when(in_trading_session(local), F.lit("trading"))
        .otherwise(F.lit("off_hours"))
    )
    return flagged.withColumn(out, status).drop("_local_date", "_is_holiday")


def status_at(as_of: str, holidays: DataFrame) -> Column:
    """The market status of one instant as a column; whether its date is a listed holiday is a
    scalar subquery over the holiday table, evaluated once."""
    local = local_time(F.to_timestamp(F.lit(as_of)))
    day = F.to_date(local)
    listed = holidays.where(F.col("holiday_date") == day).agg(F.count(F.lit(1)) > 0).scalar()
    return (
        F.when(listed | is_fixed_holiday(day), F.lit("holiday"))
        .when(is_weekend(day), F.lit("weekend"))
        .when(in_trading_session(local), F.lit("trading"))
        .otherwise(F.lit("off_hours"))
    )


def in_collection_hours(df: DataFrame, ts_col: str, holidays: DataFrame) -> DataFrame:
    """Keep rows polled inside the collector's calendar: local weekdays, 09:00 <= t < 15:00, no holiday."""
    local = local_time(F.col(ts_col))
    flagged = with_holiday_flag(df.withColumn("_local_date", F.to_date(local)), "_local_date", holidays)
    hour = F.hour(local)
    keep = (
        ~F.col("_is_holiday")
        & ~is_weekend(F.col("_local_date"))
        & (hour >= COLLECTION_OPEN_HOUR)
        & (hour < COLLECTION_CLOSE_HOUR)
    )
    return flagged.where(keep).drop("_local_date", "_is_holiday")
