"""The run clock: one start time shared by every table a run writes.

Audit columns (``created_at``, ``updated_at``) hold the run's start as wall-clock time in
a configured zone, without a zone attached; ``dwh_loaded_at`` holds the same start as an
instant. Both are taken once on the Spark driver and passed as literals, so every row of
every table in one run carries exactly the same value, independent of the session's
time zone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Jakarta"


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass(frozen=True)
class RunClock:
    """Start instant of a run and the zone its wall-clock audit columns use."""

    started_at: dt.datetime = field(default_factory=_utc_now)
    zone: str = DEFAULT_ZONE

    def __post_init__(self):
        if self.started_at.tzinfo is None:
            raise ValueError("started_at must carry a time zone")

    def local_wall_time(self) -> dt.datetime:
        """The start as naive wall-clock time in ``zone``."""
        return self.started_at.astimezone(ZoneInfo(self.zone)).replace(tzinfo=None)

    def local_now(self) -> Column:
        """``timestamp_ntz`` literal: the start as wall-clock time in ``zone``."""
        return F.lit(self.local_wall_time().isoformat(sep=" ")).cast("timestamp_ntz")

    def load_instant(self) -> Column:
        """``timestamp`` literal: the start as an instant."""
        utc = self.started_at.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return F.lit(utc.isoformat(sep=" ") + "Z").cast("timestamp")
