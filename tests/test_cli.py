"""End-to-end tests for the command-line interface."""

from __future__ import annotations

from tests.support import item, order, collect_sorted_rows, write_extracts, write_file
from tillhouse.cli import main
from tillhouse.schemas import ORDER_ITEMS, ORDER_REVIEWS

TABLES = {
    "orders": [order("o1")],
    "order_items": [item("o1"), item("o2", price="5")],
    "order_payments": [("o1", 1, "voucher", 1, "11"), ("o2", 1, "wallet", 1, "6")],
    "customers": [("c1", "u1", 7, "Alba", "AA")],
    "products": [("p1", "toys")],
    "order_updates": [(*order("o2", "2017-04-01"), "2017-04-01")],
    "customer_updates": [("c1", "u1", 8, "Bruma", "BB", "2018-01-01")],
}


def test_full_csv_load_then_incremental_updates(spark, warehouse, tmp_path, capsys):
    source_dir = write_extracts(tmp_path / "extracts", TABLES, "csv")
    root = warehouse.root.path
    main(["refresh", source_dir, root, "--calendar", "2017-01-01", "2017-12-31"])
    main(["check", root, "--strict"])
    main(["publish", root])
    assert warehouse.read("gold.dim_time").count() == 365
    capsys.readouterr()
    main(["table", "answers.top_cities", root])
    main(["audit", root])
    main(["sql", "SELECT upper(product_category_name) FROM gold_dim_product", root])
    stdout = capsys.readouterr().out
    assert "alba" in stdout and "publish_answers" in stdout and "TOYS" in stdout
    assert collect_sorted_rows(warehouse.read("dashboard.kpi_summary")) == [
        (10, 1, 10.0)
    ]

    main(["merge-orders", source_dir, root])
    merged_df = warehouse.read("gold.fact_sales").drop("dwh_create_date")
    keys = collect_sorted_rows(
        merged_df, "order_id", "customer_key", "product_key", "payment_key"
    )
    assert keys == [("o1", 1, 1, 1), ("o2", 1, 1, 2)]
    main(["rebuild-gold", root])
    assert collect_sorted_rows(
        warehouse.read("gold.fact_sales"), *merged_df.columns
    ) == collect_sorted_rows(merged_df)

    main(["merge-customers", source_dir, root])
    assert collect_sorted_rows(
        warehouse.read("gold.dim_customer_history"), "customer_city"
    ) == [("alba",), ("bruma",)]

    write_file(tmp_path / "reviews" / "a.csv", ORDER_REVIEWS, [("r1", "o1", 5)])
    main(["append-reviews", str(tmp_path / "reviews"), root])
    main(["compact", "silver.order_reviews", root])
    assert collect_sorted_rows(
        warehouse.read("silver.order_reviews"), "source_file"
    ) == [("a.csv",)]

    write_file(
        tmp_path / "inbox" / "order_items" / "a.csv", ORDER_ITEMS, TABLES["order_items"]
    )
    main(["stream", "daily-sales", str(tmp_path / "inbox"), root])
    assert collect_sorted_rows(warehouse.read("live.daily_sales"), "total_revenue") == [
        (5,),
        (10,),
    ]


def test_query_command_writes_parquet_output(spark, extracts, tmp_path):
    main(
        [
            "query",
            "monthly_revenue",
            extracts(**TABLES),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (2017, 3, 10, 1)
    ]
