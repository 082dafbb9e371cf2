"""Domain constants: statuses, categories, usage metrics and model columns."""

import re

# Membership period statuses. STATUS_CHURNED means the grace period has ended.
STATUS_RENEWED = "Renewal"
STATUS_CHURNED = "expired, with 3 months grace period"
STATUS_IN_GRACE = "expired"
STATUS_ACTIVE = "active"
OPEN_STATUSES = (STATUS_IN_GRACE, STATUS_ACTIVE)

# Class labels and their display text in the churn report.
CHURN_LABEL = 0
RENEW_LABEL = 1
LABELS = (CHURN_LABEL, RENEW_LABEL)
CHURN_VERDICT = "possible churn"
RENEW_VERDICT = "Most likely to renew/upgrade"

# Placeholders entered by sales staff when a deal has no type or no standard term.
NO_VALUE = "no value"
TERM_PLACEHOLDERS = ("Other (see Description)", "Other (see Deal Notes)", NO_VALUE)

# Term bands: (feature column, label, inclusive upper bound in months).
TERM_BANDS = (
    ("term_under_1y", "Less than 1 year", 12),
    ("term_1_2y", "1-2 years", 18),
    ("term_2_3y", "2-3 years", 36),
    ("term_3_5y", "3-5 years", 60),
)

# Opportunity stages, and the sales funnel ordered from first contact to sale.
STAGE_WON = "Deal"
STAGE_LOST = "No Deal"
STAGE_PROSPECT = "Prospect or Lead"
STAGE_CREATED = "Opportunity Created"
STAGE_REVIEW_SET = "Case Review Set"
STAGE_REVIEW_COMPLETED = "Case Review Completed"
STAGE_MEETING_SET = "Enrollment Meeting Set"
STAGE_UNKNOWN = "Please Check"
FUNNEL_STAGES = (
    STAGE_CREATED,
    STAGE_REVIEW_SET,
    STAGE_REVIEW_COMPLETED,
    STAGE_MEETING_SET,
    STAGE_WON,
)

# Lead sources used as count features, spelled exactly as in the sales system.
LEAD_SOURCES = (
    "AMRM Hand-off",
    "APPT. SETTER",
    "AUTO RENEWAL",
    "CAMPAIGN",
    "Closer Initiated",
    "Corp Email Lead",
    "EARLY RENEWAL",
    "FINANCING LEAD",
    "HOTLEAD-Calendly",
    "HOTLEAD-LMWebForm",
    "HOTLEAD-LinkedIn-LGF",
    "HOTLEAD-email",
    "HOTLEAD-other",
    "HOTLEAD-phone",
    "Hot Transfer",
    "MM REFERRAL",
    "Newsletter Lead",
    "RENEWAL",
    "Refer a Colleague",
    "Revived Hotlead",
    "SAVE",
    "SELF GEN",
    "Social Media Engagement",
    "UPGRADE",
)
DEFAULT_LEAD_SOURCE = "SELF GEN"

# Usage metrics. Those with "avg" in their name are averaged per period; the rest are summed.
MEASURES = (
    "cases_matched",
    "has_login",
    "avg_responders",
    "engaged_or_hired",
    "responses",
    "calendar_responses",
    "cases_viewed",
    "avg_response_hours",
    "engaged",
)
AVERAGED_MEASURES = tuple(name for name in MEASURES if "avg" in name)


def make_category_column_name(prefix: str, category: str) -> str:
    """Build a category's count column name: ``APPT. SETTER`` becomes ``src_appt_setter``."""
    return f"{prefix}_{re.sub('[^a-z0-9]+', '_', category.lower())}"


TERM_COLUMNS = {column: label for column, label, _ in TERM_BANDS}
SOURCE_COLUMNS = {
    make_category_column_name("src", source): source for source in LEAD_SOURCES
}
STAGE_COLUMNS = {
    make_category_column_name("stage", stage): stage for stage in FUNNEL_STAGES
}
SALES_COLUMNS = (*SOURCE_COLUMNS, *STAGE_COLUMNS, "oppty_count")

PERIOD_KEY = ("account_id", "period_no")
PERIOD_COLUMNS = (*PERIOD_KEY, "start_ts", "end_ts", "status")
PERIOD_SCHEMA = "account_id string, period_no int, start_ts timestamp_ntz, end_ts timestamp_ntz, status string"
NUMERIC_COLUMNS = (*TERM_COLUMNS, *SALES_COLUMNS, *MEASURES)
FEATURE_TABLE_COLUMNS = (*PERIOD_COLUMNS, *NUMERIC_COLUMNS)

# Numeric columns excluded from the model because they violate the regression assumptions.
EXCLUDED_COLUMNS = (
    "term_under_1y",
    "oppty_count",
    "cases_viewed",
    "avg_response_hours",
    "engaged",
)
FEATURES = tuple(name for name in NUMERIC_COLUMNS if name not in EXCLUDED_COLUMNS)
