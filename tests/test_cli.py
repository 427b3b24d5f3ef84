"""End-to-end tests that chain CLI commands as a user would."""

from decimal import Decimal

import pytest

from lapsewatch.cli import main
from lapsewatch.plans.features import PURCHASE_TABLE, FeatureStore
from lapsewatch.sources.stored import StoredTable
from lapsewatch.sources.tables import ShopTables
from tests.support import (
    index_by_customer,
    write_raw_delivery,
    rows,
    write_raw_files,
    write_shop_tables,
)


@pytest.fixture
def run(spark, small_data_dir, output_dir):
    def run_command(command: str) -> None:
        args = command.split()
        input_args = (
            [] if args[0] in ("train", "score") else ["--data-dir", small_data_dir]
        )
        main([*args, *input_args, "--output-dir", output_dir])

    return run_command


@pytest.fixture
def stored(spark, output_dir):
    return lambda table_name: StoredTable(spark, f"{output_dir}/{table_name}").read()


def test_pipeline_from_features_to_scores(
    run, stored, small_data_dir, output_dir, caplog
):
    run("features --as-of 2017-01-01 --corrected")
    run("experiment --corrected --model tree --balance")
    run("train --corrected --missing zero")
    run("score")
    assert "confusion_matrix" in caplog.text
    assert 0 < stored("experiments/tree_balanced").count() < stored("scores").count()
    assert stored("scores").count() == stored("session_features").count()

    dir_args = ["--data-dir", output_dir, "--output-dir", output_dir]
    main(["query", "train_test_split", "--corrected", *dir_args])
    holdout = stored("queries/train_test_split").filter("subset = 'test'")
    assert holdout.count() == stored("experiments/tree_balanced").count()

    run(f"deliver --delivery-dir {small_data_dir} --name first")
    assert stored("delivery_scores").dropna().count() == stored("scores").count()


@pytest.mark.parametrize(
    ("command", "name"), [("query", "lift_deciles"), ("stream", "delivery")]
)
def test_help_lists_choices_with_descriptions(capsys, command, name):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert f"\n{name}\n    " in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "output"),
    [
        ("check --folders receipts websessions --file-pattern 000000*", "quarantine"),
        ("load --folders receipts --max-rejected-share 0.2", "loaded/receipt_lines"),
        ("merge-accounts", "customer_accounts"),
        ("refresh --batch 0", "purchase_features"),
        ("snapshots --dates 2016-06-01", "feature_snapshots"),
        ("stream model-monitor", "model_monitor"),
        ("stream order-features", "order_features"),
    ],
)
def test_command_writes_output_table(run, stored, line, output):
    run(line)
    assert not stored(output).isEmpty()


def test_query_uses_as_of_date(spark, small_data_dir, run, stored):
    run("query customer_age --as-of 2020-05-05")
    accounts = ShopTables(spark, small_data_dir).accounts
    ages = stored("queries/customer_age").join(accounts, "customer_id")
    assert ages.dropna().selectExpr("age + year_of_birth").distinct().collect() == [
        (2020,)
    ]


def test_features_support_custom_file_pattern_for_direct_and_staged_loads(
    spark, tmp_path
):
    lines = {
        "customer": "7\t2\tF\tGB\t2016-01-01\tNA\t1",
        "websessions": "7" + "\tNA" * 15,
    }
    raw_dir = write_raw_files(
        tmp_path / "raw",
        (
            {"folder": name, "file_name": "a.tsv", "line_text": text}
            for name, text in lines.items()
        ),
    )
    direct_dir = str(tmp_path / "direct")
    staged_dir = str(tmp_path / "staged")
    raw_args = ["--data-dir", raw_dir, "--file-pattern", "*.tsv", "--null-token", "NA"]
    feature_args = ["features", "--tables", "session_features"]
    main([*feature_args, "--from-files", *raw_args, "--output-dir", direct_dir])
    main(["load", "--folders", *lines, *raw_args, "--output-dir", staged_dir])
    main([*feature_args, "--data-dir", staged_dir, "--output-dir", staged_dir])
    for result_dir in (direct_dir, staged_dir):
        features = StoredTable(spark, f"{result_dir}/session_features").read()
        assert index_by_customer(features, "session_count") == {7: 1}


@pytest.fixture
def with_spend(spark, tmp_path_factory, output_dir):
    """Return a command runner for a two-account dataset with the given spend per customer."""

    def run_command(command: str, spend: dict[int, int]) -> FeatureStore:
        accounts = rows("customer_id year_of_birth", (1, 1980), (2, 1980))
        receipts = rows(
            "customer_id price",
            *((customer, Decimal(n)) for customer, n in spend.items()),
        )
        shop_dir = tmp_path_factory.mktemp("shop")
        write_shop_tables(shop_dir, customer_accounts=accounts, receipt_lines=receipts)
        main(
            [*command.split(), "--data-dir", str(shop_dir), "--output-dir", output_dir]
        )
        return FeatureStore(spark, output_dir)

    return run_command


def test_incremental_batch_does_not_overwrite_full_build(with_spend):
    store = with_spend("features", {1: 100, 2: 50})
    for command in (
        "refresh --batch 0",
        "refresh --batch 1",
        "stream session-features",
    ):
        with pytest.raises(FileExistsError):
            with_spend(command, {1: 5})
    assert index_by_customer(store.table(PURCHASE_TABLE).read(), "sum_orders") == {
        1: 100,
        2: 50,
    }


def test_later_batches_reuse_initial_settings_and_refresh_export(
    with_spend, output_dir
):
    with_spend("refresh --batch 0 --as-of 2017-01-01 --corrected", {1: 100, 2: 50})
    main(["export", "--tables", PURCHASE_TABLE, "--output-dir", output_dir])
    for conflicting_option in ("--as-of 2018-01-01", "--no-corrected"):
        with pytest.raises(ValueError, match="was built with"):
            with_spend(f"refresh --batch 1 {conflicting_option}", {1: 5})
    exported = with_spend("refresh --batch 1", {1: 5}).read_export(PURCHASE_TABLE)
    actual = index_by_customer(exported, "sum_orders", "age", "corrected_sum_returns")
    assert actual == {1: (105, 37, 0), 2: (50, 37, 0)}


def test_pipeline_loads_and_merges_raw_files_into_features(
    spark, tmp_path, stored, output_dir
):
    first_dir = write_raw_delivery(
        tmp_path / "first",
        customer=["7|1|||||", "8|1|||||"],
        receipts=["7|||||||20"],
        returns=[""],
    )
    second_dir = write_raw_delivery(
        tmp_path / "second", customer=["7|2|||||", "9|1|||||"]
    )
    for command, input_dir in [
        ("load --folders customer receipts returns", first_dir),
        ("merge-accounts", second_dir),
        (f"features --tables {PURCHASE_TABLE}", output_dir),
    ]:
        main([*command.split(), "--data-dir", input_dir, "--output-dir", output_dir])
    actual = index_by_customer(stored(PURCHASE_TABLE), "churn_label", "sum_orders")
    assert actual == {7: (2, 20), 8: (1, None), 9: (1, None)}

    main(["infer", f"{second_dir}/customer", "--output-dir", output_dir])
    assert stored("undeclared/table-customer").count() == 2
