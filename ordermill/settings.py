"""Configuration shared across jobs."""

from dataclasses import dataclass
from datetime import date

# Start date of the daily schedule. The CLI passes today's date instead.
FIRST_INGESTION_DATE = date(2024, 3, 21)


@dataclass(frozen=True)
class BusinessRules:
    """Rules for classifying late shipments, undelivered orders and holiday orders.

    Attributes:
        holiday_year: the year covered by the holiday report.
        as_of: the reference date for calculating the age of an open order.
        late_after_days: an undelivered shipment is late if dispatch took at least this many days.
        undelivered_after_days: the age at which an undispatched order counts as undelivered.
        calendar_holiday_flag: populate the best-product report's ``is_public_holiday`` from the
            calendar's holidays. By default the column keeps its legacy, inverted meaning:
            false on a non-working day and true otherwise.
    """

    holiday_year: int = 2021
    as_of: date = date(2022, 9, 5)
    late_after_days: int = 6
    undelivered_after_days: int = 15
    calendar_holiday_flag: bool = False


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger options for streaming jobs.

    Attributes:
        files_per_batch: the maximum number of files per micro-batch. Defaults to all new files.
        watch_every: keep running and poll for new files at this interval, such as ``5 minutes``.
            By default the job stops once all available files are processed.
    """

    files_per_batch: int | None = None
    watch_every: str | None = None


DEFAULT_RULES = BusinessRules()
DEFAULT_STREAM_OPTIONS = Pace()
