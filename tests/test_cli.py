"""End-to-end CLI tests that run commands in sequence on one store, as a deployment would."""

import pytest

from cartlake import cli
from cartlake.operators.changes import apply_changes
from cartlake.schemas import PRODUCT
from cartlake.sources.scratch import new_scratch_path
from cartlake.sources.shop import Inputs
from tests.comparison import rows


@pytest.fixture
def run(spark, data_root, store, tmp_path, capsys):
    def run_command(command, *args):
        paths_by_flag = {
            "--inputs": data_root / "sf0.001",
            "--store": store.folder,
            "--feeds": tmp_path / "in",
            "--target": tmp_path / command,
        }
        options = [
            f"{flag}={paths_by_flag[flag]}"
            for flag in cli.COMMANDS[command][1]
            if flag in paths_by_flag
        ]
        cli.main([command, *args, *options])
        return capsys.readouterr().out

    return run_command


def test_lists_and_runs_queries(run):
    assert "total_revenue: The revenue of all order items." in run("queries")
    assert "total_orders" in run("query", "orders_in_month")


def test_csv_ingestion_to_reports_and_search(run, tmp_path):
    # Synthetic feed data; the first line of each file is its header.
    feeds = {
        "categories": "1,Kitchen",
        "suppliers": "1,Acme,",
        "customers": "1,Ann,Lee,,2024-1-1,Oldtown,AA,01234",
        "products": "1,Kettle,30,1,1",
        "orders": "1,1,3/7/24,999",
        "order_items": "1,1,1,2,21.25",
        "reviews": "1,1,1,5,Boils fast,2024-3-9",
    }
    (tmp_path / "in").mkdir()
    for name, line in feeds.items():
        (tmp_path / "in" / f"{name}.csv").write_text(f"header\n{line}\n")

    run("load")
    assert "Success" in run("migrate")
    assert "42.50" in run("rebuild", "--run-time=2026-03-15T12:00")
    assert "March" in run("sql", "SELECT * FROM monthly_revenue(2024)")
    run("embed", "reviews")
    assert "Boils fast" in run("search", "reviews", "the best at boiling")
    assert "Missing Value" in run("quality")
    run("archive", "--run-time=2026-03-15T12:00")
    assert "42.50" in run("sql", "SELECT * FROM orders_archive")
    assert "/shop_orders/data/" in run("compact", "shop_orders")


def test_jobs_share_a_store_without_losing_rows(spark, data_root, run, store):
    commands = (
        "adopt derive warehouse migrate maintain refresh-sales edit-products drain"
    )
    for command in commands.split():
        run(command)
    snapshot = Inputs(spark, data_root / "sf0.001")
    assert store.orders.count() == snapshot.orders.count()
    expected_products_df = apply_changes(
        snapshot.products, snapshot.read("row_changes"), PRODUCT
    )
    assert rows(store.products, "product_id", "price") == rows(
        expected_products_df, "product_id", "price"
    )
    assert store.reviews.filter("partition_name IS NULL").isEmpty()


def test_indexed_search_matches_exact_search_with_trained_encoder(run, store, tmp_path):
    run("adopt")
    run("train")
    run("embed", "products", "--learned", "--reset")
    run("index", "--learned")
    indexed_output = run(
        "search", "products", "long treks", "--learned", f"--index={tmp_path / 'index'}"
    )
    exact_output = run("search", "products", "long treks", "--learned")
    indexed_top_id, exact_top_id = (
        int(output.splitlines()[3].split("|")[3])
        for output in (indexed_output, exact_output)
    )
    assert indexed_top_id == exact_top_id
    assert (
        "long treks"
        in store.products.filter(f"product_id = {indexed_top_id}")
        .first()
        .product_description
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (new_scratch_path(spark, "rows") for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
