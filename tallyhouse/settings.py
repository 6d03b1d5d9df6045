"""Business constants and default run parameters."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from types import MappingProxyType

# Reports only include bills created strictly after this timestamp.
CUTOFF = datetime(2022, 10, 1, tzinfo=timezone.utc)

# Default run date for folder queries.
DEFAULT_RUN_DATE = date(2025, 12, 15)

# Time of the last full snapshot of the company table; the change log applies from this point.
COMPANY_SNAPSHOT_TIME = datetime(2025, 12, 1, tzinfo=timezone.utc)

# Codes used by the document store.
SUMMARY_BILL = "resume"
ACTIVE_COMPANY = 0
INACTIVE_ENTITY = "unactive"
CONFIRMED_ITEM = "confirmed"
CANCELLED_ITEM = "cancelled"
DELETE_OP = "delete"

# Payment method labels used in reports.
LODGED_CARD = "carte logée"
DIRECT_DEBIT = "mandat"
BANK_TRANSFER = "virement"

# Companies whose name matches this pattern are excluded from the negotiated-rates report.
EXCLUDED_NAMES = "excluded"

# Consecutive zero months required for an inactivity alert, and the lookback window length.
ALERT_THRESHOLD = 2
LOOK_BACK_MONTHS = 6

FISCAL_START_MONTH = 10

# French month names in calendar order.
MONTH_NAMES = (
    "janvier",
    "février",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "août",
    "septembre",
    "octobre",
    "novembre",
    "décembre",
)

# Mapping from the CRM's status option codes to report labels.
CRM_ACTIVE = "ACTIF"
CRM_INACTIVE = "INACTIF"
CRM_TEST = "TEST"
CRM_STATUS_LABELS = MappingProxyType(
    {
        "746": CRM_ACTIVE,
        "747": CRM_INACTIVE,
        "748": CRM_INACTIVE,
        "749": CRM_TEST,
        "750": CRM_TEST,
        "751": CRM_INACTIVE,
        "755": CRM_ACTIVE,
        "763": CRM_ACTIVE,
    }
)


@dataclass(frozen=True)
class CrmFields:
    """JSON keys of an organisation's custom fields, which are specific to each CRM account."""

    company: str = "cf_company"
    status: str = "cf_status"
    golive: str = "cf_golive"
    signature: str = "cf_signature"
    contract_end: str = "cf_end"
    award: str = "cf_award"
    account: str = "cf_account"
    churn: str = "cf_churn"


CRM_FIELDS = CrmFields()


@dataclass(frozen=True)
class Period:
    """A named date range with inclusive bounds."""

    name: str
    first_day: date
    last_day: date

    @classmethod
    def fiscal_year(cls, start_year: int) -> Period:
        """Return the fiscal year starting in ``start_year``, with a name like ``2023-2024``."""
        start_date = date(start_year, FISCAL_START_MONTH, 1)
        end_date = start_date.replace(year=start_year + 1) - timedelta(days=1)
        return cls(f"{start_year}-{start_year + 1}", start_date, end_date)

    @property
    def column(self) -> str:
        """The report column name for this period's amounts, e.g. ``fy_2023_2024``."""
        return "fy_" + re.sub(r"\W", "_", self.name)


REPORTED_PERIODS = tuple(Period.fiscal_year(year) for year in (2022, 2023, 2024))
