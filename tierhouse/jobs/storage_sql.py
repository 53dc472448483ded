"""DuckDB SQL equivalents of the storage jobs."""

from tierhouse.jobs.shared_sql import union_for_each

SILVER_ROWS = "SELECT * FROM silver_subscribers"
BRONZE_ROWS = "SELECT * FROM bronze_subscribers"


def _table_sizes_sql(layer: str, *tables: str) -> str:
    template = f"SELECT '{layer}', '#', (SELECT count(*)::INT FROM (DESCRIBE #)), count(*) FROM #"
    return union_for_each(template, tables)


TABLE_SIZES = f"""
SELECT 'raw' AS layer, '' AS table_name, NULL::INT AS column_count, NULL::BIGINT AS row_count
UNION ALL {_table_sizes_sql("bronze", "bronze_subscribers")}
UNION ALL {_table_sizes_sql("silver", "silver_subscribers")}
UNION ALL {_table_sizes_sql("gold", "served_contracts", "served_services", "served_payments")}"""
