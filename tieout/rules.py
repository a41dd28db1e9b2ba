"""Business rules for a reconciliation run."""

from dataclasses import dataclass
from datetime import date, timedelta

MONDAY = 0


@dataclass(frozen=True)
class Rules:
    """Scope filters and run date for a reconciliation. The library never reads the system clock.

    Attributes:
        run_date: Date of the run. A security is live if it matures after this date.
        own_account_suffix: Suffix added to the firm's participant number to form its own custody
            account number.
        fund_share_type: Instrument type of fund shares, which are reconciled elsewhere.
        government_type_marks: Substrings of a type name that identify a government bond.
        excluded_codes: Generic codes shared by government bonds in the books.
        excluded_book_types: Types whose live instruments are excluded from the book side.
        fund_groups: Processing groups that identify funds in the books.
        active_status: Status code of an active client.
    """

    run_date: date
    own_account_suffix: str = "003"
    fund_share_type: str = "CFF"
    government_type_marks: tuple[str, ...] = ("LFT", "NTN", "LTN")
    excluded_codes: tuple[str, ...] = ("760199", "210100", "100000")
    excluded_book_types: tuple[str, ...] = ("CDCA",)
    fund_groups: tuple[int, ...] = (7, 8, 14, 15, 23)
    active_status: int = 1

    @property
    def business_date(self) -> date:
        """The date to reconcile: the day before the run, or Friday on Mondays. Ignores holidays."""
        return self.run_date - timedelta(
            days=3 if self.run_date.weekday() == MONDAY else 1
        )


# Default for named queries when the caller passes no rules. Scheduled jobs pass their own.
DEFAULT_RULES = Rules(run_date=date(2023, 3, 27))
