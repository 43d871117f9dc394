"""The quality report against counts computed directly with DuckDB."""

from shoplens.operators.quality import row_checks, source_quality_report
from shoplens.sources.tables import load_sources
from tests.conftest import data_dir, duck


def test_quality_report_counts(spark):
    path = data_dir("odd")
    got = {(r.table_name, r.check_name): r.failing_rows for r in source_quality_report(load_sources(spark, path)).collect()}
    con = duck(path)
    def one(sql):
        return con.execute(sql).fetchone()[0]

    assert got[("shop_orders", "null_customer_id")] == one("SELECT COUNT(*) FROM shop_orders WHERE customer_id IS NULL")
    assert got[("shop_orders", "repeated_rows")] == one(
        "SELECT (SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders))")
    assert got[("shop_customers", "repeated_keys")] == one(
        "SELECT COUNT(*) FROM shop_customers WHERE customer_id IN (SELECT customer_id FROM "
        "(SELECT DISTINCT * FROM shop_customers) GROUP BY customer_id HAVING COUNT(*) >= 2)")
    assert got[("shop_orders", "orphan_customer")] == one(
        "SELECT COUNT(*) FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN "
        "(SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)")
    assert got[("stock_levels", "orphan_product")] == one(
        "SELECT COUNT(*) FROM stock_levels WHERE product_id NOT IN (SELECT product_id FROM shop_products)")
    assert got[("order_returns", "orphan_order")] == one(
        "SELECT COUNT(*) FROM order_returns WHERE order_id NOT IN (SELECT order_id FROM shop_orders)")
    assert got[("order_returns", "return_before_order")] == one(
        "SELECT COUNT(*) FROM order_returns r WHERE EXISTS (SELECT 1 FROM shop_orders o "
        "WHERE o.order_id = r.order_id AND r.return_date < o.order_date)")
    assert len([k for k in got if k[1].startswith("null_")]) == 10 + 6 + 7 + 6 + 5 + 6


def test_rows_that_differ_only_by_the_place_of_a_null_are_distinct(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, None, "a"), (2, "ab", "c"), (3, "a", "bc"), (None, None, None)]
    found = row_checks("t", spark.createDataFrame(rows, "id int, x string, y string"), "id").collect()
    assert {r.check_name: r.failing_rows for r in found} == {
        "null_id": 1, "null_x": 3, "null_y": 2, "repeated_rows": 1, "repeated_keys": 3,
    }
