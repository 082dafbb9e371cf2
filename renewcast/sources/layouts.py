"""Schemas and CSV header mappings for the three exports."""

from collections.abc import Mapping
from dataclasses import dataclass

# Strings treated as null in exported files.
MISSING_MARKERS = ("", "N/A", "n/a", "NA", "#N/A", "NULL", "null", "NaN", "nan")


@dataclass(frozen=True)
class ExportLayout:
    """The schema of an export. All columns are strings; ``headings`` maps them to CSV headers."""

    kind: str
    encoding: str
    headings: Mapping[str, str]
    date_columns: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names in table order."""
        return tuple(self.headings)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} string" for name in self.headings)

    def columns_through(self, last_column: str) -> tuple[str, ...]:
        """Return the columns up to and including ``last_column``."""
        return self.columns[: self.columns.index(last_column) + 1]


DEALS = ExportLayout(
    kind="deals",
    encoding="ISO-8859-1",
    headings={
        "deal_id": "Salesforce Deal Id",
        "account_id": "Salesforce Account Id",
        "opportunity_id": "Opportunity ID",
        "deal_name": "Deal Name",
        "activated": "Account Activated",
        "membership_type": "Membership Type",
        "membership_length": "Membership Length",
        "installments": "Total # of Installments",
        **{f"area_{number}": f"Area of Practice {number}" for number in range(1, 6)},
        "created": "Created Date",
        "opt_out_start": "Auto-Renewal Opt Out Window Start",
        "opt_out_received": "Auto Renewal Opt Out Received",
        "auto_renewal_date": "Auto-Renewal Date",
        "opt_out_end": "Auto-Renewal Opt Out Window End",
    },
    date_columns=(
        "activated",
        "created",
        "opt_out_start",
        "opt_out_received",
        "auto_renewal_date",
        "opt_out_end",
    ),
)

OPPORTUNITIES = ExportLayout(
    kind="opportunities",
    encoding="ISO-8859-1",
    headings={
        "contact_id": "Salesforce Contact Id",
        "account_id": "Salesforce Account Id",
        "created": "Created Date",
        "stage": "Stage",
        "lead_source": "Lead Source",
        "review_set": "Case Review Set",
        "review_completed": "Case Review Completed",
        "meeting_set": "Enrollment Meeting Set",
        "order_date": "Order Date",
        "disposition_date": "Opportunity Disposition Date",
        "meeting_completed": "Enrollment Meeting Completed",
        "meeting_time": "Enrollment Meeting Date and Time",
        "n_opportunities": "Number of Opportunities",
        "opportunity_id": "Opportunity ID",
    },
    date_columns=(
        "created",
        "review_set",
        "review_completed",
        "meeting_set",
        "order_date",
        "disposition_date",
        "meeting_completed",
        "meeting_time",
    ),
)

ACTIVITY = ExportLayout(
    kind="activity",
    encoding="UTF-8",
    headings={
        "account_id": "Matched Attorney Settings Salesforce Account Id",
        "login_name": "Matched Attorneys Login Name",
        "matched": "Matched Attorneys Matched Date",
        "cases_matched": "Case Matched Count",
        "has_login": "Has Login",
        "avg_responders": "Responses Avg Attys per Responded Case",
        "engaged_or_hired": "Responses Count of Cases with Engaged or Hired Response",
        "responses": "Responses Response Count",
        "calendar_responses": "Responses Responses with Atty Calendaring Usage",
        "cases_viewed": "Matched Attorneys Viewed Cases",
        "avg_response_hours": "Responses Avg Time to Respond In Hours",
        "engaged": "Responses Cases with Engaged Response Count",
    },
    date_columns=("matched",),
)

LAYOUTS = (DEALS, OPPORTUNITIES, ACTIVITY)
