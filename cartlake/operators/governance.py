"""PII masking, access auditing and the governance summary."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    left,
    lit,
    right,
)

from cartlake.functions.dates import timestamp_literal
from cartlake.functions.text import full_name
from cartlake.operators.changes import filter_log_by_action
from cartlake.operators.quality import OPEN
from cartlake.operators.tables import union_by_name

# Placeholders for the masked parts of a customer's contact details.
EMAIL_MASK = "***@***.com"
PHONE_MASK = "***-***-"
ADDRESS_MASK = "*** Masked Address ***"


def mask_customers(customers: DataFrame) -> DataFrame:
    """Mask contact details, except the first three email and last four phone number characters."""
    return customers.select(
        "customer_id",
        "first_name",
        "last_name",
        full_name().alias("full_name"),
        concat(left("email", lit(3)), lit(EMAIL_MASK)).alias("email"),
        concat(lit(PHONE_MASK), right("phone_number", lit(4))).alias("phone_number"),
        lit(ADDRESS_MASK).alias("address"),
        "registration_date",
    )


def extract_access_events(log: DataFrame) -> DataFrame:
    """Return the deduplicated database login and query events."""
    return (
        filter_log_by_action(log, "Query", "Connect")
        .select(
            "event_id",
            col("event_time").alias("timestamp"),
            col("user_host").alias("user_and_host"),
            "action",
            col("payload").alias("query_executed"),
        )
        .distinct()
    )


def build_access_audit(
    log: DataFrame, run_time: datetime, lookback_days: int = 1
) -> DataFrame:
    """Return the database login and query events in the lookback window, newest first."""
    recent_events = extract_access_events(log).filter(
        col("timestamp") > timestamp_literal(run_time - timedelta(days=lookback_days))
    )
    return recent_events.orderBy(desc("timestamp"), desc("event_id"))


def governance_summary(
    lineage: DataFrame, issues: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row of lineage, open issue and customer counts, with the latest log timestamps."""
    metrics = union_by_name(
        [
            lineage.agg(
                count("*").alias("total_lineage_records"),
                F.max("transfer_date").alias("last_data_transfer"),
            ),
            issues.agg(
                count_if(col("status") == OPEN).alias("open_data_quality_issues"),
                F.max("detected_at").alias("last_quality_issue_detected"),
            ),
            customers.agg(
                count_distinct("customer_id").alias("total_customers_tracked")
            ),
        ]
    )
    columns = (
        "total_lineage_records",
        "open_data_quality_issues",
        "total_customers_tracked",
        "last_data_transfer",
        "last_quality_issue_detected",
    )
    return metrics.agg(*(F.max(name).alias(name) for name in columns))
