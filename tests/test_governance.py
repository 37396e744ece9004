"""Tests for PII masking, the data quality log and role-based extracts."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartlake.operators.feeds import REVIEWS
from cartlake.operators.governance import mask_customers
from cartlake.plans import documents, governance
from cartlake.plans.lineage import LINEAGE_TABLE
from cartlake.queries import RUN_TIME
from cartlake.queries.governance import QUALITY_LOG_SQL
from cartlake.schemas import SHOP_TABLES
from cartlake.sources.files import FileSystemClient
from cartlake.sources.published import publish
from cartlake.sources.shop import Inputs
from cartlake.sources.store import Store
from cartlake.streaming.sync import capture_changes, sync_changes
from tests.comparison import assert_matches_sql, assert_same_rows, rows


def test_masks_email_and_phone_number(rows_of):
    # Synthetic contact details.
    contacts = [("user42@example.com", "555-010-0042"), ("a", None)]
    masked_df = mask_customers(
        rows_of("shop_customers", "email phone_number", *contacts)
    )
    assert rows(masked_df, "email", "phone_number") == [
        ("a***@***.com", None),
        ("use***@***.com", "***-***-0042"),
    ]


def test_repeated_quality_scan_logs_no_duplicate_issues(odd_shop, store):
    governance.log_quality_issues(odd_shop, store, RUN_TIME)
    issues_df = governance.log_quality_issues(
        odd_shop, store, RUN_TIME + timedelta(days=1)
    )
    assert_matches_sql(issues_df, QUALITY_LOG_SQL, odd_shop)


def test_restricted_roles_cannot_read_unmasked_customers():
    for role in ("marketing", "finance", "public"):
        assert "shop_customers" not in governance.READ_POLICY[role]


def test_role_folders_contain_only_permitted_datasets(spark, odd_shop, store):
    policy = {
        "marketing": ["mask_customers"],
        "operations": [LINEAGE_TABLE, "shop_customers"],
    }
    reduced_shop = Store.scratch(spark).adopt(odd_shop, "shop_customers")
    reduced_shop["shop_customers"].delete(
        odd_shop.customers.filter("customer_id = 0"), "customer_id"
    )
    for shop in (odd_shop, reduced_shop):
        governance.publish_role_extracts(shop, store, RUN_TIME, spark.range(3), policy)
    assert {name: store.within(name).names() for name in store.names()} == policy
    marketing_df = spark.read.parquet(
        f"{store.folder}/marketing", recursiveFileLookup=True
    )
    assert_same_rows(
        marketing_df, mask_customers(odd_shop.customers.filter("customer_id <> 0"))
    )

    stricter_policy = {**policy, "operations": [LINEAGE_TABLE]}
    with pytest.raises(
        governance.PolicyViolation, match="operations holds shop_customers"
    ):
        governance.publish_role_extracts(
            odd_shop, store, RUN_TIME, policy=stricter_policy
        )


def test_all_role_extracts_use_zstd_compression(odd_shop, store):
    policy = dict.fromkeys(("finance", "marketing"), ["shop_orders"])
    governance.publish_role_extracts(odd_shop, store, RUN_TIME, policy=policy)
    for role in policy:
        footers = map(pq.read_metadata, Path(store.folder, role).rglob("part-*"))
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }


def test_unknown_dataset_in_policy_raises(odd_shop, store):
    with pytest.raises(ValueError, match="shop_order"):
        governance.publish_role_extracts(
            odd_shop, store, RUN_TIME, policy={"a": ["shop_order"]}
        )


def test_unmanaged_folders_are_not_overwritten_or_deleted(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        publish(spark, tmp_path, spark.range(1).write.parquet)
    assert not FileSystemClient(spark).discard(str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_change_propagates_to_queue_document_and_governance_views(
    spark, odd_shop, rows_of, store
):
    store.adopt(odd_shop, *SHOP_TABLES, "app_log")
    for _ in range(2):
        governance.register_governance_views(store)
    assert spark.table("governance_summary").first().total_lineage_records == 0

    documents.migrate_documents(store, store, RUN_TIME)
    columns = "seq entity op customer_id new_email"
    inputs = Inputs(spark, f"{store.folder}/_in")
    change_df = rows_of(
        "row_changes", columns, (1, "customer", "U", 0, "new@example.invalid")
    )
    change_df.write.parquet(inputs.path("row_changes"))
    sync_changes(inputs.stream("row_changes"), store).awaitTermination()
    assert rows(store.read("customer_sync_queue"), "queue_id", "sync_status") == [
        (1, "COMPLETED")
    ]
    profile = store.read("customer_profiles").filter("customer_id_sql = 0").first()
    assert profile.email == "new@example.invalid"

    login_event = (-1, datetime.now(UTC).replace(tzinfo=None), "Connect")
    store["app_log"].append(
        rows_of("app_log", "event_id event_time action", login_event)
    )
    assert spark.sql("SELECT * FROM access_audit WHERE event_id = -1").count() == 1
    assert spark.table("governance_summary").first().total_lineage_records == 3
