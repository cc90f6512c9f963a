"""Reports that reconcile source row counts and amounts with the gold layer."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame

from tillhouse import schemas
from tillhouse.functions.dates import UNKNOWN_DATE_KEY
from tillhouse.functions.numbers import money
from tillhouse.layers.facts import SALE_ITEM_REJECT_RULES, SALE_ORDER_REJECT_RULES
from tillhouse.layers.silver import SilverLayer, clean_order_items
from tillhouse.operators.columns import project, summarize, union_all
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.screening import any_null, reject_reason_expr
from tillhouse.sources.warehouse import Warehouse, quarantine_of

# Each foreign key is (child source, child column, parent source) and references the parent's first column.
SOURCE_FOREIGN_KEYS = {
    "item_order": (schemas.ORDER_ITEMS, "order_id", schemas.ORDERS),
    "payment_order": (schemas.ORDER_PAYMENTS, "order_id", schemas.ORDERS),
    "review_order": (schemas.ORDER_REVIEWS, "order_id", schemas.ORDERS),
    "item_product": (schemas.ORDER_ITEMS, "product_id", schemas.PRODUCTS),
    "item_seller": (schemas.ORDER_ITEMS, "seller_id", schemas.SELLERS),
    "order_customer": (schemas.ORDERS, "customer_id", schemas.CUSTOMERS),
    "customer_zip": (
        schemas.CUSTOMERS,
        "customer_zip_code_prefix",
        schemas.GEOLOCATION,
    ),
}


def find_orphan_keys(silver: SilverLayer) -> DataFrame:
    """Return each foreign key value in the cleaned sources that has no parent, with its child row count.

    All foreign keys share one aggregation, so a source with several of them is cleaned only once.
    """
    fk_exprs_by_child = defaultdict(list)
    for name, (child, column, parent) in SOURCE_FOREIGN_KEYS.items():
        fk_exprs_by_child[child].append(f"'{name}', '{parent.name}', string({column})")
    child_keys_df = union_all(
        silver.table(child).selectExpr(
            f"stack({len(fk_exprs)}, {', '.join(fk_exprs)}) AS (link_name, parent, value)"
        )
        for child, fk_exprs in fk_exprs_by_child.items()
    )
    parent_keys_df = union_all(
        project(
            silver.bronze(parent),
            parent=f"'{parent.name}'",
            value=f"string({parent.columns[0]})",
        )
        for parent in dict.fromkeys(
            parent for _, _, parent in SOURCE_FOREIGN_KEYS.values()
        )
    )
    count_exprs = {
        name: f"count_if(link_name = '{name}')" for name in SOURCE_FOREIGN_KEYS
    }
    all_keys_df = child_keys_df.unionByName(
        parent_keys_df, allowMissingColumns=True
    ).filter("value IS NOT NULL")
    key_counts_df = summarize(
        all_keys_df,
        "parent",
        "value",
        is_present="bool_or(link_name IS NULL)",
        **count_exprs,
    )
    orphans_df = key_counts_df.filter("NOT is_present").unpivot(
        "value", list(SOURCE_FOREIGN_KEYS), "link_name", "child_rows"
    )
    return orphans_df.filter("child_rows > 0").selectExpr(
        "link_name", "value AS missing_value", "child_rows"
    )


def reconcile_revenue(bronze_items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Count the typed order lines and sum their prices by first reject reason, or 'loaded' if in the sales fact.

    A single aggregation per line key yields both the deduplicated line and the count and sum of all rows with that
    key, so the totals for the dropped duplicates are derived by subtraction.
    """
    key = schemas.ORDER_ITEMS.key
    non_key_columns = [
        column for column in bronze_items_df.columns if column not in key
    ]
    grouped_df = summarize(
        bronze_items_df,
        *key,
        line=f"max(struct({', '.join(non_key_columns)}))",
        copies="count(*)",
        all_prices="sum(price)",
    )
    lines_df = clean_order_items(
        project(
            grouped_df, *key, "line.*", "copies", "all_prices", typed_price="line.price"
        )
    )
    order_reasons_df = project(
        orders_df,
        "order_id",
        known="true",
        order_fault=reject_reason_expr(SALE_ORDER_REJECT_RULES),
    )
    joined_df = join_skewed(lines_df, order_reasons_df, "order_id", "left")

    key_reject_reason = reject_reason_expr(
        {"null_key": any_null(*key), "unknown_order": any_null("known")}
    )
    deduped_outcome = f"coalesce({key_reject_reason}, order_fault, {reject_reason_expr(SALE_ITEM_REJECT_RULES)}, 'loaded')"
    duplicate_outcome = f"IF({any_null(*key)}, 'null_key', 'repeated_key')"
    outcomes_df = joined_df.selectExpr(f"""stack(2,
            {deduped_outcome}, 1L, {money("typed_price")},
            {duplicate_outcome}, copies - 1, {money("all_prices - coalesce(typed_price, 0)")}
        ) AS (outcome, lines, amount)""")
    agg_exprs = {
        "line_count": "sum(lines)",
        "price_total": money("coalesce(sum(amount), 0)"),
    }
    return summarize(outcomes_df.filter("lines > 0"), "outcome", **agg_exprs)


def reconcile_order_payments(
    orders_df: DataFrame, items_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Return the orders with no lines, no payments, or payments that differ from their item prices plus freight."""
    due_df = summarize(
        items_df, "order_id", due="sum(coalesce(price, 0) + coalesce(freight_value, 0))"
    )
    paid_df = summarize(payments_df, "order_id", paid="sum(coalesce(payment_value, 0))")
    mismatch_rules = {
        "no_items": any_null("due"),
        "no_payment": any_null("paid"),
        "overpaid": "paid > due",
        "underpaid": "paid < due",
    }
    return project(
        orders_df.select("order_id")
        .join(due_df, "order_id", "left")
        .join(paid_df, "order_id", "left"),
        "order_id",
        amount_due=money("coalesce(due, 0)"),
        amount_paid=money("coalesce(paid, 0)"),
        difference=money("coalesce(paid, 0) - coalesce(due, 0)"),
        finding=reject_reason_expr(mismatch_rules),
    ).filter("finding IS NOT NULL")


def summarize_facts_by_order(warehouse: Warehouse) -> DataFrame:
    """Aggregate the four fact tables to one row per order, including its count of quarantined rows."""
    gold = warehouse.snapshot()
    header_columns = (
        "order_status",
        "customer_key",
        "purchase_time_key",
        "time_to_approve_hours",
    )
    shipment_columns = ("total_freight_value", "delivery_time_days")
    columns_by_table = {
        "gold.fact_order_header": header_columns,
        "gold.fact_geolocation": shipment_columns,
        "gold.fact_sales": ("price", "payment_key", "order_delivered_time_key"),
        "gold.fact_order_reviews": ("customer_key AS reviewer_key",),
    }
    fact_dfs = [
        gold.read(table).selectExpr("order_id", *columns)
        for table, columns in columns_by_table.items()
    ]
    rejected_dfs = [
        gold.read(quarantine_of(table)).select("order_id", "reject_reason")
        for table in columns_by_table
    ]
    return summarize(
        union_all(fact_dfs + rejected_dfs),
        "order_id",
        **{name: f"max({name})" for name in (*header_columns, *shipment_columns)},
        sale_lines="count(price)",
        paid_lines="count(payment_key)",
        delivered_lines=f"count_if(order_delivered_time_key <> {UNKNOWN_DATE_KEY})",
        revenue=money("coalesce(sum(price), 0)"),
        review_rows="count(reviewer_key)",
        review_customer_key="max(reviewer_key)",
        rejected_rows="count(reject_reason)",
    )
