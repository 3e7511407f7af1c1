"""From arriving CSV exports to the reports that the dashboard shows first.

``process_exports`` lands a folder of CSV files as untyped text and publishes
the processed table at a fixed place. ``startup_reports`` reads that table;
it never touches the exports.

The table is a folder of numbered versions. A run writes the next version, and
readers take the newest one whose write was completed. So a run replaces the
table in one step, and one that stops half-way leaves the old table readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import metrics, reports
from tillroll.operators.enrichment import coerce_types
from tillroll.plans.processing import process_transactions, published_transactions
from tillroll.sources import landing
from tillroll.sources.tables import latest_version, write_next_version


def process_exports(spark: SparkSession, exports: str, warehouse: str) -> None:
    """Land the CSV files of the folder ``exports`` in ``warehouse``/raw and publish ``warehouse``/processed."""
    landing.land_raw(landing.read_raw_csv(spark, exports), f"{warehouse}/raw")
    typed = coerce_types(landing.read_raw_zone(spark, f"{warehouse}/raw"))
    processed = f"{warehouse}/processed"
    write_next_version(process_transactions(typed), processed, latest_version(spark, processed))


def stored_transactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """The processed table as last published in ``warehouse``."""
    return published_transactions(spark, f"{warehouse}/processed")


def startup_reports(sales: DataFrame) -> DataFrame:
    """The dashboard's start-up reports as one table: ``report, customer_id, item, value``.

    ``item`` is what a row is about (a customer, product, city, month, main
    category or key figure) and ``value`` its figure. Cities with sales have none.
    """

    def rows(report: str, df: DataFrame, item: str, value: str | None, customer: str | None = None) -> DataFrame:
        return df.select(
            F.lit(report).alias("report"),
            (F.col(customer) if customer else F.lit(None)).cast("long").alias("customer_id"),
            F.col(item).alias("item"),
            (F.col(value) if value else F.lit(None)).cast("double").alias("value"),
        )

    kpis = metrics.sales_kpis(sales)
    figures = F.explode(F.array(*(F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in kpis.columns)))
    tables = [
        rows("top_customers", reports.top_customers(sales), "customer_name", "total_spent", "customer_id"),
        rows("top_products", reports.top_products(sales), "product_name", "total_quantity"),
        rows("top_cities", reports.top_cities(sales), "city", "total_spent"),
        rows("most_purchased_products", reports.top_products(sales, n=100), "product_name", "total_quantity"),
        rows("monthly_revenue", reports.monthly_revenue(sales), "month", "total_revenue"),
        rows("least_purchased_products", reports.least_purchased_products(sales), "product_name", "total_quantity"),
        rows("main_category_revenue", reports.main_category_revenue(sales), "main_category", "revenue"),
        rows("cities_with_sales", metrics.cities_with_sales(sales), "city", None),
        rows("sales_kpis", kpis.select(figures.alias("figure")).select("figure.*"), "item", "value"),
    ]
    result = tables[0]
    for table in tables[1:]:
        result = result.unionByName(table)
    return result
