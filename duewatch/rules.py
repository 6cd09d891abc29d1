"""Business rules and parameters shared across jobs."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

# Codes used by the source accounting system for the overdue status and the customer profile.
OVERDUE_STATUS = "ATRASADO"
CUSTOMER_PROFILE = "CLIENTE"

FIRST_DUE_DATE = date(2018, 1, 1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the unit used for all time arithmetic."""
    return duration // timedelta(microseconds=1)


def to_epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch, treating naive values as UTC."""
    return to_micros(timestamp - datetime(1970, 1, 1, tzinfo=timestamp.tzinfo and UTC))


@dataclass(frozen=True)
class OverdueRule:
    """Criteria for overdue receivables: matching `status` and due from `first_due` to `as_of`."""

    as_of: date
    first_due: date = FIRST_DUE_DATE
    status: str = OVERDUE_STATUS

    def __post_init__(self) -> None:
        if self.as_of < self.first_due:
            raise ValueError(
                f"as_of {self.as_of} lies before first_due {self.first_due}"
            )


@dataclass(frozen=True)
class Pacing:
    """Debounce and cooldown settings for refreshes triggered by change events.

    A refresh waits until no event has arrived for `debounce`, and starts no sooner than
    `cooldown` after the company's previous refresh. A zero cooldown gives a plain debounce.
    """

    debounce: timedelta = timedelta(seconds=10)
    cooldown: timedelta = timedelta(seconds=60)

    def __post_init__(self) -> None:
        if self.debounce <= timedelta(0) or self.cooldown < timedelta(0):
            raise ValueError(
                "the debounce must be positive and the cooldown not negative"
            )

    @property
    def longest_wait(self) -> timedelta:
        """Maximum delay between a refresh trigger and the last event it covers."""
        return max(self.debounce, self.cooldown)

    @property
    def reset_gap(self) -> timedelta:
        """Inactivity gap beyond which earlier events cannot affect later refresh triggers."""
        return max(self.debounce, 2 * self.cooldown - self.debounce)

    def without_cooldown(self) -> "Pacing":
        """Return a copy with the same debounce and no cooldown."""
        return Pacing(self.debounce, timedelta(0))


DEFAULT_PACING = Pacing()
