"""Expressions for the seven-day resolution SLA and the train/test split."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

RESOLUTION_SLA = timedelta(days=7)
SECONDS_PER_DAY = 86_400


def is_closed() -> Column:
    """Return whether ``closed_at`` is set. ``status`` is ignored because the two are known to be inconsistent."""
    return F.col("closed_at").isNotNull()


def exceeds_sla(timestamp: Column) -> Column:
    """Return whether ``timestamp`` is more than seven days after ``opened_at``, at microsecond precision."""
    return timestamp > F.col("opened_at") + F.lit(RESOLUTION_SLA)


def is_delayed() -> Column:
    """Return whether a closed request breached the SLA, or null if it is still open."""
    return exceeds_sla(F.col("closed_at"))


def resolved() -> Column:
    """Return the label: 1 if closed within the SLA, 0 if closed late, null if still open."""
    return (~is_delayed()).cast("int")


def days_to_close() -> Column:
    """Return fractional wall-clock days from opening to closing. Negative durations in the source are preserved."""
    return (F.col("closed_at") - F.col("opened_at")).cast("decimal(18,6)").cast(
        "double"
    ) / SECONDS_PER_DAY


@dataclass(frozen=True)
class SplitYears:
    """A temporal train/test split: train on one year and evaluate on a later one."""

    train: int = 2023
    test: int = 2024

    def __post_init__(self) -> None:
        if self.test <= self.train:
            raise ValueError(
                f"The test year {self.test} must come after the training year {self.train}."
            )

    @property
    def first_day(self) -> date:
        return date(self.train, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.test, 12, 31)

    def is_train(self) -> Column:
        """Match closed requests opened in the training year."""
        return _closed_and_opened_in(self.train)

    def is_test(self) -> Column:
        """Match closed requests opened in the test year."""
        return _closed_and_opened_in(self.test)

    def is_after_training(self) -> Column:
        """Match requests opened after the training year, whether open or closed."""
        return F.col("opened_at") >= midnight(date(self.train + 1, 1, 1))

    def split(self) -> Column:
        """Return the split for a request: ``train``, ``test`` or null."""
        return F.when(self.is_train(), "train").when(self.is_test(), "test")

    def split_of_day(self, day: Column) -> Column:
        """Return the split for a date: ``train``, ``test`` or null."""
        return F.when(F.year(day) == self.train, "train").when(
            F.year(day) == self.test, "test"
        )


STUDY_YEARS = SplitYears()


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day).cast("timestamp_ntz")


def opened_between(start: date, end: date) -> Column:
    """Match requests opened in ``[start, end)``. Compares ``opened_at`` directly to allow predicate pushdown."""
    return (F.col("opened_at") >= midnight(start)) & (
        F.col("opened_at") < midnight(end)
    )


def _closed_and_opened_in(year: int) -> Column:
    return is_closed() & opened_between(date(year, 1, 1), date(year + 1, 1, 1))
