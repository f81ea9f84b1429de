"""Statements the JDBC publisher sends; checked as text, since no database runs here."""

from haulmart.operators.warehouse import CONTRACTS
from haulmart.sources.jdbc import create_table_sql, merge_sql


def test_create_table_has_types_and_primary_key():
    sql = create_table_sql(CONTRACTS["route_summary"])
    assert sql.startswith("CREATE TABLE IF NOT EXISTS gold_route_summary (")
    assert "material_group VARCHAR(50)" in sql
    assert "total_distance_m BIGINT" in sql
    assert "avg_hauling_distance_m DECIMAL(10,2)" in sql
    assert sql.endswith("PRIMARY KEY (operation_date, loading_area, dumping_area, material_group))")


def test_merge_updates_only_the_measures():
    contract = CONTRACTS["equipment_performance"]
    sql = merge_sql(contract, "stage_x")
    assert "ON (t.operation_date = s.operation_date AND t.excavator_code = s.excavator_code)" in sql
    update = sql.split("WHEN MATCHED THEN UPDATE SET ")[1].split(" WHEN NOT MATCHED")[0]
    assert "excavator_model" not in update
    assert update.count("=") == 4
    pg = merge_sql(contract, "stage_x", dialect="postgres")
    assert "ON CONFLICT (operation_date, excavator_code) DO UPDATE SET" in pg
    assert "excavator_model = EXCLUDED" not in pg
