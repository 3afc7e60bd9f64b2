"""Report parameters and their defaults for the standard reports."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions.events import IMPORTED_SOURCES
from clickloom.functions.money import PRICE_ENDINGS

CONTROL = "CONTROL"
TEST = "TEST"
BOTH = "BOTH"


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before it starts on {self.start}"
            )

    @property
    def start_key(self) -> int:
        return int(f"{self.start:%Y%m%d}")

    @property
    def end_key(self) -> int:
        return int(f"{self.end:%Y%m%d}")

    def has_key(self, date_key_col: str) -> Column:
        """Build a range filter on a ``yyyymmdd`` column, using literals for predicate pushdown."""
        return F.col(date_key_col).between(self.start_key, self.end_key)

    def has_date(self, date_col: str) -> Column:
        return F.col(date_col).between(self.start, self.end)


@dataclass(frozen=True)
class Experiment:
    """The date range and hit tags of an A/B test.

    A tag that has the prefix but matches neither arm marks an unknown arm. Hits from
    ``excluded_sources`` do not count as exposures.
    """

    period: Period
    tag_prefix: str
    control_tag: str
    test_tag: str
    excluded_sources: tuple[int, ...] = IMPORTED_SOURCES

    @classmethod
    def named(cls, name: str, period: Period) -> "Experiment":
        """Create an experiment with the conventional ``<name>Control`` and ``<name>Test`` tags."""
        return cls(period, name, f"{name}Control", f"{name}Test")


@dataclass(frozen=True)
class Grid:
    """The layout of the first results page."""

    slots: int = 30
    columns: int = 3

    def __post_init__(self) -> None:
        if self.slots < 1 or self.columns < 1:
            raise ValueError("a grid needs at least one slot and one column")


# Default experiment, season and page layout for the standard reports.
AVAILABILITY_TEST = Experiment.named(
    "SkuAvailability", Period(date(2020, 10, 6), date(2020, 10, 21))
)
WINTER_SEASON = Period(date(2019, 12, 29), date(2020, 3, 8))
FIRST_PAGE = Grid()
FIRST_ATTENDANCE_YEAR = 2019


@dataclass(frozen=True)
class ReportSettings:
    """Configuration options for the three reports.

    ``visitor_key`` derives a hit's key from its ``visitor_id`` and must match the function used to
    key the other tables. If it is omitted, the stored key is used.
    """

    experiment: Experiment = AVAILABILITY_TEST
    visitor_key: Callable[[Column], Column] | None = None
    period: Period = WINTER_SEASON
    price_endings: Mapping[str, str] = field(default_factory=PRICE_ENDINGS.copy)
    first_attendance_year: int = FIRST_ATTENDANCE_YEAR
