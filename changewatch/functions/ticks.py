"""Sliding-window arithmetic on timestamps, independent of the session time zone.

A tick is the end of a window. The windows match those of Spark's ``window`` function, which duplicates every
row into each of its windows. Computing a row's first and last tick lets jobs aggregate before exploding.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def epoch_ms(dt: datetime) -> int:
    """Return ``instant`` in epoch milliseconds; an instant without a zone is taken as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime.fromtimestamp(0, UTC)) // timedelta(milliseconds=1)


def at(ts_ms: int) -> Column:
    """Return epoch milliseconds as a timestamp literal."""
    return F.timestamp_millis(F.lit(ts_ms))


def add_millis(ts: Column, offset_ms: int | Column) -> Column:
    """Return the instant ``by_ms`` milliseconds after ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + offset_ms * 1000)


def floor_to_step(
    ts_ms: Column, step_ms: int | Column, phase_ms: int | Column = 0
) -> Column:
    """Round ``ts_ms`` down to the nearest ``phase_ms + n * step_ms``."""
    return ts_ms - F.pmod(ts_ms - phase_ms, F.lit(step_ms))


def period_start(ts: Column, period_ms: int) -> Column:
    """Return the start of the epoch-aligned period containing ``ts``."""
    return F.timestamp_millis(floor_to_step(F.unix_millis(ts), period_ms))


def period_end(ts: Column, period_ms: int) -> Column:
    """Return the exclusive end of the epoch-aligned period containing ``ts``."""
    return F.timestamp_millis(floor_to_step(F.unix_millis(ts), period_ms) + period_ms)


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / DAY_MS).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.floor(F.pmod(F.unix_millis(ts), F.lit(DAY_MS)) / HOUR_MS).cast("int")


@dataclass(frozen=True)
class SlidingWindow:
    """Windows ``[tick - window_ms, tick)`` with ticks at ``phase_ms`` plus multiples of ``slide_ms``.

    The defaults match the threshold monitor: a ten-second window that slides every five seconds.
    """

    window_ms: int = 10_000
    slide_ms: int = 5_000
    phase_ms: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.window_ms:
            raise ValueError(
                f"need 0 < slide_ms <= window_ms, got {self.slide_ms} and {self.window_ms}"
            )

    def closed_tick_ms(self, ts_ms: int) -> int:
        """Return the latest tick at or before ``ts_ms``. Its window is closed: no later row can fall into it."""
        return ts_ms - (ts_ms - self.phase_ms) % self.slide_ms

    def first_tick(self, ts: Column) -> Column:
        """Return the earliest tick whose window contains ``ts``."""
        return self._tick_at_or_before(F.unix_millis(ts) + self.slide_ms)

    def last_tick(self, ts: Column) -> Column:
        """Return the latest tick whose window contains ``ts``."""
        return self._tick_at_or_before(F.unix_millis(ts) + self.window_ms)

    def ticks_holding(self, ts: Column) -> Column:
        """Return an array of all ticks whose window contains ``ts``."""
        return self.ticks_between(self.first_tick(ts), self.last_tick(ts))

    def ticks_between(self, first: Column, last: Column, stride: int = 1) -> Column:
        """Return an array of every ``stride``-th tick from ``first`` through ``last``."""
        step = F.lit(timedelta(milliseconds=self.slide_ms * stride))
        if self.slide_ms * stride < DAY_MS:
            return F.sequence(first, last, step)
        # Use epoch milliseconds, since day intervals would follow the session time zone's daylight saving changes.
        ticks_ms = F.sequence(
            F.unix_millis(first), F.unix_millis(last), F.lit(self.slide_ms * stride)
        )
        return F.transform(ticks_ms, F.timestamp_millis)

    def slides_between(self, first: Column, last: Column) -> Column:
        """Return the number of slide intervals between ticks ``first`` and ``last``."""
        return F.call_function(
            "div", F.unix_millis(last) - F.unix_millis(first), F.lit(self.slide_ms)
        )

    def _tick_at_or_before(self, ts_ms: Column) -> Column:
        return F.timestamp_millis(floor_to_step(ts_ms, self.slide_ms, self.phase_ms))


WATCH_WINDOW = SlidingWindow()
