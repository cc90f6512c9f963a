"""Jobs that save answers as tables for reporting tools."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.analytics import (
    baskets,
    customers,
    dashboard,
    geography,
    logistics,
    orders,
    products,
    revenue,
    sellers,
)
from tillhouse.analytics.mart import Mart, StoredMart
from tillhouse.operators.columns import project, summarize, union_all
from tillhouse.plans.run import LoadRun
from tillhouse.sources.warehouse import Counts, Warehouse

Question = Callable[[Mart], DataFrame]

BUSINESS_QUESTIONS: tuple[Question, ...] = (
    revenue.monthly_revenue,
    geography.customers_by_state,
    products.top_categories,
    orders.payment_type_usage,
    geography.freight_by_state,
    products.lowest_rated_products,
    customers.customer_loyalty,
    products.product_revenue_concentration,
    orders.canceled_by_payment_type,
    orders.orders_by_hour,
    baskets.basket_pairs,
    sellers.risky_sellers,
    revenue.revenue_growth_mom,
    customers.top_percent_customers,
    products.dead_inventory,
    revenue.average_ticket,
    geography.top_cities,
    products.freight_ratio,
    revenue.weekend_vs_weekday,
    geography.city_pareto,
)
# Each figure of the dashboard, with the column whose sum controls its table.
DASHBOARD_MEASURES: dict[Question, str] = {
    revenue.kpi_summary: "total_revenue",
    revenue.monthly_revenue: "monthly_revenue",
    products.top_categories: "category_revenue",
    geography.sales_by_state: "revenue",
    revenue.revenue_growth_yoy: "prior_year_revenue",
    revenue.revenue_mtd: "mtd_revenue",
    logistics.logistics_summary: "total_orders",
}
DASHBOARD_CUBE = "dashboard.sales_cube"


def _publish(run: LoadRun, layer: str, questions: Iterable[Question]) -> None:
    job = f"publish_{layer}"
    with run.audited(job):
        mart = StoredMart(run.warehouse)

        def save(table: str, question: Question) -> Counts:
            return run.warehouse.replace(table, question(mart))

        tables = {f"{layer}.{question.__name__}": question for question in questions}
        run.steps(
            job,
            {
                table: partial(save, table, question)
                for table, question in tables.items()
            },
        )


def publish_business_answers(run: LoadRun) -> None:
    """Answer every business question from the stored gold layer into a table ``answers.<question>``."""
    _publish(run, "answers", BUSINESS_QUESTIONS)


def publish_dashboard_measures(run: LoadRun) -> None:
    """Save the dashboard's headline figures, trends and maps from the stored gold layer as ``dashboard.<measure>``."""
    _publish(run, "dashboard", DASHBOARD_MEASURES)


def answers_report(run: LoadRun) -> DataFrame:
    """The number of rows saved for each question."""
    return project(
        run.tables_done("publish_answers"), question="table_name", row_count="row_count"
    )


def measures_report(warehouse: Warehouse) -> DataFrame:
    """The rows and the control total of each saved dashboard table, to reconcile a reporting tool with."""
    return union_all(
        summarize(
            warehouse.read(f"dashboard.{measure.__name__}"),
            measure=f"'{measure.__name__}'",
            row_count="count(*)",
            control_total=f"CAST(coalesce(sum({column}), 0) AS decimal(30,2))",
        )
        for measure, column in DASHBOARD_MEASURES.items()
    )


def publish_dashboard_cube(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Replace the dashboard's extract and return it."""
    warehouse.replace(DASHBOARD_CUBE, dashboard.sales_cube(mart))
    return warehouse.read(DASHBOARD_CUBE)
