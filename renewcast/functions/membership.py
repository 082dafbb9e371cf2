"""Column expressions for membership terms, statuses and outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewcast import catalog
from renewcast.functions.dates import plus_months
from renewcast.functions.text import map_values


def is_placeholder(membership_length: Column) -> Column:
    """Return whether the membership length is a placeholder value; false for null."""
    return membership_length.isNotNull() & membership_length.isin(
        *catalog.TERM_PLACEHOLDERS
    )


def term_text(membership_length: Column, installments: Column) -> Column:
    """Return the raw membership length, or the monthly installment count if it is a placeholder."""
    return F.when(is_placeholder(membership_length), installments).otherwise(
        membership_length
    )


def term_band(term_months: Column) -> Column:
    """Return the band label for a term, or null if it exceeds the longest band."""
    bands = (
        F.when(term_months <= max_months, label)
        for _, label, max_months in catalog.TERM_BANDS
    )
    return F.coalesce(*bands)


def expiry_status(end_ts: Column, as_of: Column, grace_months: int) -> Column:
    """Return the status at ``as_of`` of a membership with no subsequent deal."""
    return (
        F.when(end_ts > as_of, catalog.STATUS_ACTIVE)
        .when(end_ts > plus_months(as_of, -grace_months), catalog.STATUS_IN_GRACE)
        .otherwise(catalog.STATUS_CHURNED)
    )


def successor_status(next_type: Column) -> Column:
    """Derive a period's status from the type of the next deal.

    Upgrades, downgrades and all other types count as renewals, unless the type is itself a
    status value, in which case it is returned unchanged.
    """
    is_status_value = next_type.isin(catalog.STATUS_CHURNED, *catalog.OPEN_STATUSES)
    return F.when(is_status_value, next_type).otherwise(catalog.STATUS_RENEWED)


def outcome_label(status: Column) -> Column:
    """Return 1 for a renewed period, 0 for a churned one, or null if the outcome is pending."""
    labels = {
        catalog.STATUS_CHURNED: catalog.CHURN_LABEL,
        catalog.STATUS_RENEWED: catalog.RENEW_LABEL,
    }
    return map_values(status, labels)
