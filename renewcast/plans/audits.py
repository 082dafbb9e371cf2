"""Data quality audits of the raw exports: nulls, parse failures, unexpected values and skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.catalog import MEASURES
from renewcast.functions.cells import (
    detect_date_format,
    parse_date,
    read_number,
    read_stripped_number,
    parse_term_months,
)
from renewcast.functions.membership import is_placeholder
from renewcast.functions.missing import missing_column_names, missing_ratio
from renewcast.operators.columns import union_by_name
from renewcast.operators.frequencies import find_heavy_hitters, compute_value_counts
from renewcast.plans import deals as deal_rules
from renewcast.plans import opportunities as opportunity_rules
from renewcast.sources.layouts import LAYOUTS
from renewcast.sources.tables import Exports

CATEGORY_COLUMNS = {
    "deals": ("membership_type", "membership_length", "area_1"),
    "opportunities": ("stage", "lead_source"),
    "activity": ("account_id",),
}


def _with_table_name(exports: Exports, table: str) -> DataFrame:
    return getattr(exports, table).withColumn("table_name", F.lit(table))


def _unpivot_exports(
    exports: Exports, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot the given columns of each table into ``table_name``, ``column_name`` and ``value``."""
    return union_by_name(
        _with_table_name(exports, table).unpivot(
            "table_name", list(columns), "column_name", "value"
        )
        for table, columns in columns_by_table.items()
    )


def profile_missing_patterns(exports: Exports) -> DataFrame:
    """Count deal and opportunity rows by the pattern of nulls in their checked columns."""
    columns_by_table = {
        "deals": deal_rules.CHECKED_COLUMNS,
        "opportunities": opportunity_rules.CHECKED_COLUMNS,
    }
    patterns = union_by_name(
        _with_table_name(exports, table).select(
            "table_name",
            missing_column_names(columns).alias("null_columns"),
            missing_ratio(columns).alias("missing_ratio"),
        )
        for table, columns in columns_by_table.items()
    ).withColumn("within_limit", F.col("missing_ratio") <= deal_rules.MAX_MISSING_RATIO)
    return patterns.groupBy(*patterns.columns).agg(F.count("*").alias("n_rows"))


def profile_date_formats(exports: Exports) -> DataFrame:
    """Report the value count and date range for each format in every date column."""
    unpivoted = _unpivot_exports(
        exports, {layout.kind: layout.date_columns for layout in LAYOUTS}
    )
    date_format = detect_date_format(F.col("value"), F.col("parsed")).alias("form")
    return (
        unpivoted.withColumn("parsed", parse_date(F.col("value")))
        .groupBy("table_name", "column_name", date_format)
        .agg(
            F.count("*").alias("n_cells"),
            F.min("parsed").alias("earliest"),
            F.max("parsed").alias("latest"),
        )
    )


def profile_term_formats(deals: DataFrame) -> DataFrame:
    """Count each raw term, with its parsed value and whether it came from the installment count."""
    grouped = deals.filter(~deal_rules.is_footer()).groupBy(
        is_placeholder(F.col("membership_length")).alias("used_installments"),
        deal_rules.deal_term_text().alias("term_text"),
    )
    months = parse_term_months(F.col("term_text")).alias("term_months")
    term_counts = grouped.agg(F.count("*").alias("n_rows"))
    return term_counts.select("used_installments", "term_text", months, "n_rows")


def profile_number_formats(activity: DataFrame) -> DataFrame:
    """Count each raw measure value and compare parsing with and without stripping punctuation."""
    text = F.coalesce("raw_text", F.lit("0"))
    return (
        activity.unpivot([], list(MEASURES), "measure", "raw_text")
        .groupBy("measure", "raw_text")
        .agg(F.count("*").alias("n_cells"))
        .withColumn("number_value", read_number(text))
        .withColumn("stripped_value", read_stripped_number(text))
        .withColumn(
            "differs", ~F.col("number_value").eqNullSafe(F.col("stripped_value"))
        )
    )


def profile_categories(exports: Exports) -> DataFrame:
    """Compute the count, share and rank of each value in the exports' categorical columns."""
    unpivoted = _unpivot_exports(exports, CATEGORY_COLUMNS)
    return compute_value_counts(unpivoted, "value", group=["table_name", "column_name"])


def find_heavy_hitter_accounts(exports: Exports, min_share: float = 0.002) -> DataFrame:
    """Find accounts with at least ``min_share`` of an export's rows."""
    return union_by_name(
        find_heavy_hitters(df, "account_id", min_share).select(
            F.lit(table).alias("table_name"),
            "account_id",
            F.col("n_rows").alias("estimated_rows"),
            F.col("total_rows").alias("table_rows"),
        )
        for table, df in exports._asdict().items()
    )


def detect_category_drift(
    periods: DataFrame, closed_opportunities: DataFrame, column_sheet: DataFrame
) -> DataFrame:
    """Compare the observed feature categories with those expected by the column sheet.

    ``verdict`` is ``ok``, ``missing`` (not in the data) or ``unexpected`` (not in the sheet).
    """
    sales = closed_opportunities.selectExpr(
        "lead_source AS src", "dropoff_stage AS stage"
    )
    terms = periods.selectExpr("term_band AS term").dropna()
    observed = (
        df.unpivot([], df.columns, "family", "category").withColumn(
            "listed", F.lit(False)
        )
        for df in (sales, terms)
    )
    expected = column_sheet.select(
        F.regexp_extract("column_name", r"\A(src|stage|term)_", 1).alias("family"),
        F.col("title").alias("category"),
        F.lit(True).alias("listed"),
    ).filter(F.col("family") != "")
    n_rows = F.count_if(~F.col("listed"))
    status = (
        F.when(n_rows == 0, "missing")
        .when(F.max("listed"), "ok")
        .otherwise("unexpected")
    )
    return (
        union_by_name([*observed, expected])
        .groupBy("family", "category")
        .agg(status.alias("verdict"), n_rows.alias("n_rows"))
    )


def find_same_day_deals(cleaned_deals: DataFrame) -> DataFrame:
    """Find days when an account started multiple cleaned deals, producing zero-length periods."""
    types = F.array_join(F.sort_array(F.collect_set("membership_type")), "|")
    return (
        cleaned_deals.dropna(subset="activated")
        .groupBy("account_id", F.col("activated").cast("date").alias("start_day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("deal_id").alias("n_deal_ids"),
            types.alias("membership_types"),
            F.min("term_months").alias("min_term"),
            F.max("term_months").alias("max_term"),
        )
        .filter(F.col("n_rows") > 1)
    )
