"""Clean the deal export and sequence each account's deals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.catalog import NO_VALUE
from renewcast.functions.cells import parse_date, parse_term_months
from renewcast.functions.dates import plus_months
from renewcast.functions.membership import term_text
from renewcast.functions.missing import count_present, missing_ratio
from renewcast.functions.text import contains_any_case
from renewcast.operators.columns import with_columns_computed_once
from renewcast.operators.joins import lookup_join
from renewcast.operators.ordered import NextRow, nulls_last, position, scan_groups
from renewcast.operators.skew import hot_keys_of_each
from renewcast.sources.layouts import DEALS

AREA_COLUMNS = tuple(name for name in DEALS.columns if name.startswith("area_"))

# A deal is incomplete when more than this fraction of its checked columns is null.
MAX_MISSING_RATIO = 0.15
CHECKED_COLUMNS = tuple(
    name for name in DEALS.columns_through("area_1") if name != "deal_name"
)


def is_footer() -> Column:
    """Check whether a raw row belongs to the export's report footer."""
    return F.col("opportunity_id").isNull()


def deal_term_text() -> Column:
    """Return the unparsed term of a raw deal."""
    return term_text(F.col("membership_length"), F.col("installments"))


def area_type(area_count: Column) -> Column:
    """Return ``Multiple`` for more than one legal practice area, otherwise ``single``."""
    return F.when(area_count > 1, "Multiple").otherwise("single")


def term_end_time() -> Column:
    """Return the timestamp at which a cleaned deal's term ends."""
    return plus_months(F.col("activated"), F.col("term_months"))


def _is_waitlisted() -> Column:
    return F.col("activated").isNull() & contains_any_case(
        F.col("deal_name"), "waitlist"
    )


def filter_deals_as_of(deals: DataFrame, as_of: Column) -> DataFrame:
    """Filter raw deals so that cleaning yields exactly the cleaned deals activated by ``as_of``.

    Waitlist rows are kept despite having no date, so that rows sharing their IDs are still rejected.
    """
    return deals.filter(_is_waitlisted() | (parse_date(F.col("activated")) <= as_of))


def _detect_hot_deal_keys(deals: DataFrame, key: str) -> Column | None:
    """Detect hot deal IDs or account IDs; both are computed in a single scan."""
    by_deal, by_account = hot_keys_of_each(deals, ("deal_id",), ("account_id",))
    return by_deal if key == "deal_id" else by_account


def validate_deals(deals: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Add ``term_months`` and the first rejection ``reason``, if any, to each raw deal.

    Here and below, ``accounts`` is an optional table of distinct ``account_id`` values to process.
    Pre-filtering the deals is not equivalent: a waitlisted deal rejects every row with the same
    deal ID across all accounts, and null IDs are treated as equal.
    """
    waitlisted_ids = (
        deals.filter(~is_footer() & _is_waitlisted()).select("deal_id").distinct()
    )
    selected_deals = deals
    if accounts is not None:
        selected_deals = lookup_join(
            deals,
            accounts,
            ["account_id"],
            "left_semi",
            _detect_hot_deal_keys(deals, "account_id"),
        )
    # Compute the waitlist flag before the join to avoid shuffling the long notes in deal_name.
    parsed = with_columns_computed_once(
        selected_deals,
        {
            "term_months": parse_term_months(deal_term_text()),
            "_waits": _is_waitlisted(),
        },
    )
    waitlist_flags = waitlisted_ids.withColumn("_id_waits", F.lit(True))
    flagged = lookup_join(
        parsed, waitlist_flags, ["deal_id"], hot=_detect_hot_deal_keys(deals, "deal_id")
    )
    reason = (
        F.when(is_footer(), "footer")
        .when(F.col("_waits"), "waitlist")
        .when(F.col("_id_waits"), "waitlist id")
        .when(missing_ratio(CHECKED_COLUMNS) > MAX_MISSING_RATIO, "incomplete")
        .when(F.col("term_months").isNull(), "no term")
        .when(F.col("account_id").isNull(), "no account")
    )
    return flagged.select(*deals.columns, "term_months", reason.alias("reason"))


def get_accepted_deals(
    deals: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """Return the raw deals that pass validation, with their ``term_months``."""
    return (
        validate_deals(deals, accounts).filter(F.col("reason").isNull()).drop("reason")
    )


def get_rejected_deals(deals: DataFrame) -> DataFrame:
    """Return the raw deals that fail validation, with the rejection ``reason``."""
    return validate_deals(deals).filter(F.col("reason").isNotNull()).drop("term_months")


def clean_deals(deals: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Return the accepted deals with typed columns. Unparseable activation dates become null."""
    parsed = with_columns_computed_once(
        get_accepted_deals(deals, accounts),
        {"activated": parse_date(F.col("activated"))},
    )
    area_count = count_present(AREA_COLUMNS)
    return parsed.select(
        "deal_id",
        "account_id",
        "opportunity_id",
        "activated",
        F.coalesce("membership_type", F.lit(NO_VALUE)).alias("membership_type"),
        "term_months",
        area_count.alias("area_count"),
        area_type(area_count).alias("area_type"),
    )


def get_ordered_deals(deals: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Clean the deals and number them within each account using :func:`add_deal_sequence`."""
    return add_deal_sequence(
        clean_deals(deals, accounts), _detect_hot_deal_keys(deals, "account_id")
    )


def add_deal_sequence(
    cleaned_deals: DataFrame, hot_accounts: Column | None
) -> DataFrame:
    """Number each account's deals by activation date, nulls last, and add the next deal's fields.

    Adds ``deal_no``, ``next_activated``, ``next_type`` and ``next_term_months``.
    """
    cleaned_deals = cleaned_deals.drop("opportunity_id", "area_count", "area_type")
    next_deal = F.struct(
        F.col("activated").alias("next_activated"),
        F.col("membership_type").alias("next_type"),
        F.col("term_months").alias("next_term_months"),
    )
    sequenced = scan_groups(
        cleaned_deals,
        group=["account_id"],
        order=[
            *nulls_last("activated"),
            *nulls_last("deal_id"),
            "term_months",
            "membership_type",
        ],
        hot=hot_accounts,
        deal_no=position(),
        following=NextRow(next_deal),
    )
    return sequenced.select(
        *cleaned_deals.columns, F.col("deal_no").cast("int"), "following.*"
    )


def build_deal_history(deals: DataFrame) -> DataFrame:
    """Return each account's deal sequence with the signed gap in days from term end to next deal."""
    return get_ordered_deals(deals).select(
        "account_id",
        "deal_no",
        "deal_id",
        "activated",
        "membership_type",
        "term_months",
        "next_type",
        "next_activated",
        term_end_time().alias("due_ts"),
        F.datediff("next_activated", term_end_time()).alias("gap_days"),
    )
