"""Business constants of the CRM jobs, gathered in one frozen config."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class CrmConfig:
    """Parameters shared by cleaning, features, reports and the audit.

    as_of is the reference instant for every recency measure; the day
    windows are counted back from it (activity, inactivity) or forward
    from a first purchase (service conversion).
    """

    as_of: dt.datetime = dt.datetime(2024, 6, 1)
    activity_days: int = 90
    inactive_days: int = 180
    service_days: int = 365
    phone_digits: int = 11
    top_n: int = 3
    positive_outcome: str = "interested"
    purchase_type: str = "purchase"
    service_type: str = "service"
    test_drive_type: str = "test_drive"
    audit_state: str = "SP"
    followup_delay_hours: int = 2
    redelivery_days: int = 3  # a fact delivered again arrives within so many days of its first arrival
    max_shared_records: int = 10  # an email or phone of more customer records is a placeholder
    # Customers without an email are merged into one record unless this is set.
    keep_null_emails: bool = False
    # A customer with linked interactions but no positive one gets NULL, or 0 if set.
    zero_rate_without_positive: bool = False

    @property
    def activity_cutoff(self) -> dt.datetime:
        return self.as_of - dt.timedelta(days=self.activity_days)

    @property
    def inactive_cutoff(self) -> dt.datetime:
        return self.as_of - dt.timedelta(days=self.inactive_days)


DEFAULT_CONFIG = CrmConfig()
