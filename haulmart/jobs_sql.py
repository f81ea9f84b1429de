"""Expected-result SQL for the jobs, in DuckDB's dialect.

Each constant states, over the input tables registered as views under their
own names, what one job returns. The test suite runs the job on Spark and the
SQL on DuckDB and compares the results. The statements are written directly
from the rules of each job, not from the Spark code.

Two dialect notes. Rounding to the warehouse's DECIMAL(10,2) goes through the
shortest decimal text of the double first, because that is the value Spark
rounds half away from zero. DuckDB's ``trim(x, ' ')`` removes spaces only, as
Spark's ``trim`` does.
"""

from __future__ import annotations

from haulmart.operators.warehouse import BIGINT_LIMIT, CONTRACTS, DECIMAL_LIMIT, TableContract
from haulmart.schema import NORMALIZED_COLUMNS, TRIP_COLUMNS


def _stripped(column: str) -> str:
    return rf"regexp_replace({column}, '^\s+|\s+$', '', 'g')"


def _date_of(column: str) -> str:
    t = _stripped(column)
    return (
        "CASE"
        rf" WHEN regexp_matches({t}, '^\d{{4}}-\d{{2}}-\d{{2}}([ T]\d{{1,2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?)?$')"
        f" THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE)"
        rf" WHEN regexp_matches({t}, '^\d{{1,5}}$')"
        f" THEN DATE '1899-12-30' + CAST({t} AS INTEGER)"
        " END"
    )


def _timestamp_of(column: str) -> str:
    t = _stripped(column)
    clock = rf"regexp_extract({t}, '^(\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?)', 1)"
    return (
        "CASE"
        rf" WHEN regexp_matches({t}, '^\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?$')"
        f" THEN TRY_CAST(replace({clock}, 'T', ' ') AS TIMESTAMP)"
        rf" WHEN regexp_matches({t}, '^\d{{4}}-\d{{2}}-\d{{2}}$')"
        f" THEN CAST(TRY_CAST({t} AS DATE) AS TIMESTAMP)"
        " END"
    )


_VALID = "NOT coalesce(production_volume_bcm < 0, false)"
_RAW_COLUMNS = ", ".join(TRIP_COLUMNS)


def _filled_columns() -> str:
    return ", ".join(
        "coalesce(driver_name, 'UNKNOWN') AS driver_name" if c == "driver_name" else c
        for c in TRIP_COLUMNS
    )


def _normalized_columns() -> str:
    return ", ".join(
        f"upper(trim({c}, ' ')) AS {c}" if c in NORMALIZED_COLUMNS else c for c in TRIP_COLUMNS
    )


def _silver_columns() -> str:
    out = []
    for c in TRIP_COLUMNS:
        if c == "operation_date":
            out.append(f"{_date_of(c)} AS {c}")
        elif c == "sample_updated_at":
            out.append(f"{_timestamp_of(c)} AS {c}")
        elif c == "driver_name":
            out.append("coalesce(driver_name, 'UNKNOWN') AS driver_name")
        elif c in NORMALIZED_COLUMNS:
            out.append(f"upper(trim({c}, ' ')) AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


# Distinct raw rows passing the volume rule, and silver built from them.
_SILVER_CTES = (
    f"kept AS (SELECT DISTINCT {_RAW_COLUMNS} FROM haul_trips WHERE {_VALID}), "
    f"silver AS (SELECT {_silver_columns()} FROM kept)"
)

_MART_SELECTS = {
    "shift_production": (
        "SELECT operation_date, work_shift, material_group,"
        " sum(production_volume_bcm) AS total_volume_bcm, count(*) AS total_trips,"
        " avg(production_volume_bcm) AS avg_volume_per_trip,"
        " sum(hauling_distance_m) AS total_distance_m"
        " FROM silver GROUP BY operation_date, work_shift, material_group"
    ),
    "daily_production": (
        "SELECT operation_date, material_group,"
        " sum(production_volume_bcm) AS total_volume_bcm, count(*) AS total_trips,"
        " avg(production_volume_bcm) AS avg_volume_per_trip,"
        " sum(hauling_distance_m) AS total_distance_m"
        " FROM silver GROUP BY operation_date, material_group"
    ),
    "equipment_performance": (
        "SELECT operation_date, excavator_code, excavator_model,"
        " sum(production_volume_bcm) AS total_volume_bcm, count(*) AS total_trips,"
        " avg(production_volume_bcm) AS avg_volume_per_trip,"
        " count(DISTINCT truck_code) AS total_trucks_used"
        " FROM silver GROUP BY operation_date, excavator_code, excavator_model"
    ),
    "route_summary": (
        "SELECT operation_date, loading_area, dumping_area, material_group,"
        " sum(production_volume_bcm) AS total_volume_bcm, count(*) AS total_trips,"
        " avg(hauling_distance_m) AS avg_hauling_distance_m,"
        " sum(hauling_distance_m) AS total_distance_m"
        " FROM silver GROUP BY operation_date, loading_area, dumping_area, material_group"
    ),
    "supervisor_performance": (
        "SELECT operation_date, supervisor_name,"
        " sum(production_volume_bcm) AS total_volume_bcm, count(*) AS total_trips,"
        " count(DISTINCT excavator_code) AS total_excavators,"
        " count(DISTINCT truck_code) AS total_trucks"
        " FROM silver GROUP BY operation_date, supervisor_name"
    ),
}

_MART_CTES = _SILVER_CTES + "".join(f", {name} AS ({sql})" for name, sql in _MART_SELECTS.items())


def _rounded(column: str, places: int) -> str:
    return f"round(CAST(CAST({column} AS VARCHAR) AS DECIMAL(38,18)), {places})"


def _typed(contract: TableContract) -> str:
    out = []
    for rule in contract.columns:
        if rule.kind == "decimal":
            out.append(f"CAST({_rounded(rule.name, 2)} AS DECIMAL(10,2)) AS {rule.name}")
        elif rule.kind == "int":
            out.append(f"CAST({rule.name} AS INTEGER) AS {rule.name}")
        elif rule.kind == "whole":
            out.append(f"CAST({_rounded(rule.name, 0)} AS BIGINT) AS {rule.name}")
        else:
            out.append(rule.name)
    return ", ".join(out)


def _breaks(contract: TableContract) -> list[tuple[str, str, str]]:
    """(rule, column, SQL condition) of each row-level constraint."""
    out = [("null_key", k, f"{k} IS NULL") for k in contract.key]
    for rule in contract.columns:
        if rule.kind == "text" and rule.width:
            out.append(("too_long", rule.name, f"length({rule.name}) > {rule.width}"))
        elif rule.kind == "decimal":
            out.append(("out_of_range", rule.name, f"abs({_rounded(rule.name, 2)}) > {DECIMAL_LIMIT}"))
        elif rule.kind == "int":
            out.append(("out_of_range", rule.name, f"{rule.name} > 2147483647"))
        elif rule.kind == "whole":
            out.append(("out_of_range", rule.name, f"abs({_rounded(rule.name, 0)}) >= {BIGINT_LIMIT!r}"))
    return out


def _key_count(contract: TableContract) -> str:
    return f"count(*) OVER (PARTITION BY {', '.join(contract.key)})"


def _conformed(contract: TableContract) -> str:
    ok = " AND ".join(f"NOT coalesce({cond}, false)" for _, _, cond in _breaks(contract))
    counted = f"SELECT *, {_key_count(contract)} AS _key_rows FROM {contract.mart}"
    return f"SELECT {_typed(contract)} FROM ({counted}) WHERE {ok} AND _key_rows = 1"


def _key_text(contract: TableContract) -> str:
    rest = [k for k in contract.key if k != "operation_date"]
    parts = ", ".join(f"coalesce(CAST({k} AS VARCHAR), '\\N')" for k in rest)
    return f"concat_ws('|', {parts})" if rest else "''"


def _violations(contract: TableContract) -> str:
    selects = [
        f"SELECT '{contract.table}' AS table_name, '{rule}' AS rule, '{col}' AS column_name,"
        f" operation_date, {_key_text(contract)} AS key_text FROM {contract.mart} WHERE {cond}"
        for rule, col, cond in _breaks(contract)
    ]
    selects.append(
        f"SELECT '{contract.table}', 'duplicate_key', CAST(NULL AS VARCHAR), operation_date,"
        f" {_key_text(contract)} FROM {contract.mart} QUALIFY {_key_count(contract)} > 1"
    )
    return " UNION ALL ".join(selects)


_CONFORM_CTES = _MART_CTES + "".join(
    f", conform_{name} AS ({_conformed(CONTRACTS[name])})" for name in _MART_SELECTS
)


def _upserted(mart: str, target: str) -> str:
    contract = CONTRACTS[mart]
    first = contract.key[0]
    on = " AND ".join(f"t.{k} = s.{k}" for k in contract.key)
    cols = []
    for rule in contract.columns:
        c = rule.name
        if c in contract.key:
            cols.append(f"coalesce(t.{c}, s.{c}) AS {c}")
        elif c in contract.update_columns:
            cols.append(f"CASE WHEN s.{first} IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}")
        else:
            cols.append(f"CASE WHEN t.{first} IS NOT NULL THEN t.{c} ELSE s.{c} END AS {c}")
    return (
        f"SELECT {', '.join(cols)} FROM {target} t"
        f" FULL OUTER JOIN conform_{mart} s ON {on}"
    )


DEDUP_EXACT_SQL = f"SELECT DISTINCT {_RAW_COLUMNS} FROM haul_trips"

FILL_DEFAULTS_SQL = f"SELECT {_filled_columns()} FROM haul_trips"

FLAG_VALIDITY_SQL = f"SELECT {_RAW_COLUMNS}, {_VALID} AS is_valid FROM haul_trips"

SPLIT_REJECTS_SQL = f"SELECT {_RAW_COLUMNS} FROM haul_trips WHERE {_VALID}"

REJECTED_TRIPS_SQL = (
    f"SELECT {_filled_columns()} FROM"
    f" (SELECT DISTINCT {_RAW_COLUMNS} FROM haul_trips WHERE production_volume_bcm < 0)"
)

NORMALIZE_STRINGS_SQL = f"SELECT {_normalized_columns()} FROM haul_trips"

PARSE_OPERATION_DATE_SQL = (
    f"SELECT operation_date AS operation_date_text, {_date_of('operation_date')} AS operation_date"
    " FROM haul_trips"
)

PARSE_SAMPLE_TIMESTAMP_SQL = (
    "SELECT sample_updated_at AS sample_updated_at_text,"
    f" {_timestamp_of('sample_updated_at')} AS sample_updated_at FROM haul_trips"
)

SILVER_TRIPS_SQL = f"WITH {_SILVER_CTES} SELECT * FROM silver"

DUPLICATE_TRIP_GROUPS_SQL = (
    f"SELECT {_RAW_COLUMNS}, count(*) AS copies FROM haul_trips"
    f" GROUP BY {_RAW_COLUMNS} HAVING count(*) > 1"
)

SHIFT_PRODUCTION_SQL = f"WITH {_MART_CTES} SELECT * FROM shift_production"
DAILY_PRODUCTION_SQL = f"WITH {_MART_CTES} SELECT * FROM daily_production"
EQUIPMENT_PERFORMANCE_SQL = f"WITH {_MART_CTES} SELECT * FROM equipment_performance"
ROUTE_SUMMARY_SQL = f"WITH {_MART_CTES} SELECT * FROM route_summary"
SUPERVISOR_PERFORMANCE_SQL = f"WITH {_MART_CTES} SELECT * FROM supervisor_performance"

STAGE_ROW_COUNTS_SQL = (
    f"WITH {_MART_CTES}, "
    f"dedup AS (SELECT DISTINCT {_RAW_COLUMNS} FROM haul_trips) "
    "SELECT 'read' AS stage, count(*) AS rows FROM haul_trips"
    " UNION ALL SELECT 'deduplicated', count(*) FROM dedup"
    " UNION ALL SELECT 'rejected', count(*) FROM dedup WHERE production_volume_bcm < 0"
    " UNION ALL SELECT 'silver', count(*) FROM silver"
    + "".join(f" UNION ALL SELECT '{m}', count(*) FROM {m}" for m in _MART_SELECTS)
)

MART_RECONCILIATION_SQL = (
    f"WITH {_MART_CTES}, "
    "base AS (SELECT count(*) AS silver_rows, sum(production_volume_bcm) AS silver_volume FROM silver), "
    "per_mart AS ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS mart, CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS mart_trips,"
        f" sum(total_volume_bcm) AS mart_volume FROM {m}"
        for m in _MART_SELECTS
    )
    + ") SELECT mart, silver_rows, mart_trips, silver_volume, mart_volume,"
    " mart_trips = silver_rows AND coalesce(abs(mart_volume - silver_volume)"
    " <= 1e-9 * greatest(abs(silver_volume), abs(mart_volume)),"
    " mart_volume IS NULL AND silver_volume IS NULL) AS matches"
    " FROM per_mart, base"
)

NEAR_DUPLICATE_TRIPS_SQL = (
    f"WITH {_SILVER_CTES} SELECT {_RAW_COLUMNS}, count(*) AS copies FROM silver"
    f" GROUP BY {_RAW_COLUMNS} HAVING count(*) > 1"
)

DATE_PARSE_FAILURES_SQL = (
    f"WITH {_SILVER_CTES} SELECT operation_date AS operation_date_text, count(*) AS trips"
    f" FROM kept WHERE ({_date_of('operation_date')}) IS NULL GROUP BY operation_date"
)

EQUIPMENT_MODEL_CONFLICTS_SQL = (
    f"WITH {_SILVER_CTES} SELECT operation_date, excavator_code,"
    " list_sort(list(excavator_model) FILTER (WHERE excavator_model IS NOT NULL)) AS models,"
    " count(*) AS model_count"
    " FROM (SELECT DISTINCT operation_date, excavator_code, excavator_model FROM silver)"
    " GROUP BY operation_date, excavator_code HAVING count(*) > 1"
)

EXCAVATOR_DAY_SUMMARY_SQL = (
    f"WITH {_SILVER_CTES}, "
    "per AS (SELECT operation_date, excavator_code, count(*) AS trips,"
    " count(*) FILTER (WHERE work_shift = 'DAY') AS day_trips,"
    " count(*) FILTER (WHERE work_shift = 'NIGHT') AS night_trips,"
    " sum(production_volume_bcm) AS volume_bcm FROM silver GROUP BY operation_date, excavator_code), "
    "day AS (SELECT operation_date, sum(production_volume_bcm) AS day_volume FROM silver GROUP BY operation_date) "
    "SELECT per.operation_date, excavator_code, trips, day_trips, night_trips, volume_bcm,"
    " CASE WHEN day_volume <> 0 THEN volume_bcm / day_volume END AS share"
    " FROM per LEFT JOIN day ON per.operation_date IS NOT DISTINCT FROM day.operation_date"
)

FLEET_PERIOD_REPORT_SQL = (
    f"WITH {_SILVER_CTES} "
    "SELECT period, CAST(date_trunc(period, operation_date) AS DATE) AS period_start, supervisor_name,"
    " sum(production_volume_bcm) AS total_volume_bcm, count(*) AS total_trips,"
    " count(DISTINCT excavator_code) AS total_excavators, count(DISTINCT truck_code) AS total_trucks"
    " FROM silver, (VALUES ('month'), ('quarter'), ('year')) AS p(period)"
    " WHERE operation_date IS NOT NULL GROUP BY ALL"
)

EXCAVATOR_MODEL_AS_OF_SQL = (
    f"WITH {_SILVER_CTES}, "
    "named AS (SELECT * FROM silver WHERE operation_date IS NOT NULL AND excavator_code IS NOT NULL), "
    "days AS (SELECT DISTINCT operation_date, excavator_code FROM named), "
    "votes AS (SELECT d.operation_date, d.excavator_code, n.excavator_model, count(*) AS n FROM days d JOIN named n"
    " ON n.excavator_code = d.excavator_code AND n.excavator_model IS NOT NULL"
    " AND n.operation_date BETWEEN d.operation_date - 27 AND d.operation_date GROUP BY ALL), "
    "chosen AS (SELECT * FROM votes"
    " QUALIFY row_number() OVER (PARTITION BY operation_date, excavator_code ORDER BY n DESC, excavator_model) = 1) "
    "SELECT n.operation_date, n.excavator_code, c.excavator_model, count(*) AS trips,"
    " count(*) FILTER (WHERE n.excavator_model IS DISTINCT FROM c.excavator_model) AS corrected_trips"
    " FROM named n LEFT JOIN chosen c USING (operation_date, excavator_code) GROUP BY 1, 2, 3"
)

SAMPLING_BACKLOG_SQL = (
    f"WITH {_SILVER_CTES} "
    "SELECT CAST(date_trunc('month', operation_date) AS DATE) AS month, material_code, count(*) AS trips,"
    " count(*) FILTER (WHERE sampling_status = 'PENDING') AS pending_trips,"
    " sum(production_volume_bcm) FILTER (WHERE sampling_status = 'PENDING') AS pending_volume_bcm,"
    " count(*) FILTER (WHERE sampling_status = 'SAMPLED') AS sampled_trips,"
    " avg((epoch_us(CAST(sample_updated_at AS TIMESTAMP)) - epoch_us(CAST(operation_date AS TIMESTAMP))) / 86400000000.0)"
    " FILTER (WHERE sampling_status = 'SAMPLED') AS avg_days_to_sample FROM silver GROUP BY 1, 2"
)

VOLUME_OUTLIER_TRIPS_SQL = (
    f"WITH {_SILVER_CTES}, "
    "pos AS (SELECT * FROM silver WHERE production_volume_bcm > 0), "
    "med AS (SELECT truck_category, median(production_volume_bcm) AS m FROM pos GROUP BY truck_category), "
    "mad AS (SELECT p.truck_category, median(abs(p.production_volume_bcm - med.m)) AS d"
    " FROM pos p JOIN med ON p.truck_category IS NOT DISTINCT FROM med.truck_category"
    " GROUP BY p.truck_category) "
    "SELECT p.operation_date, p.truck_category, p.truck_code, p.excavator_code,"
    " p.production_volume_bcm, med.m AS class_median FROM pos p"
    " JOIN med ON p.truck_category IS NOT DISTINCT FROM med.truck_category"
    " JOIN mad ON p.truck_category IS NOT DISTINCT FROM mad.truck_category"
    " WHERE mad.d > 0 AND abs(p.production_volume_bcm - med.m) > 10 * mad.d"
)

CONFORM_SHIFT_PRODUCTION_SQL = f"WITH {_CONFORM_CTES} SELECT * FROM conform_shift_production"
CONFORM_DAILY_PRODUCTION_SQL = f"WITH {_CONFORM_CTES} SELECT * FROM conform_daily_production"
CONFORM_EQUIPMENT_PERFORMANCE_SQL = f"WITH {_CONFORM_CTES} SELECT * FROM conform_equipment_performance"
CONFORM_ROUTE_SUMMARY_SQL = f"WITH {_CONFORM_CTES} SELECT * FROM conform_route_summary"
CONFORM_SUPERVISOR_PERFORMANCE_SQL = f"WITH {_CONFORM_CTES} SELECT * FROM conform_supervisor_performance"

CONTRACT_VIOLATIONS_SQL = (
    f"WITH {_MART_CTES} SELECT DISTINCT * FROM ("
    + " UNION ALL ".join(_violations(CONTRACTS[m]) for m in _MART_SELECTS)
    + ")"
)

KEYED_UPSERT_SQL = (
    f"WITH {_CONFORM_CTES} "
    + _upserted("equipment_performance", "dwh_equipment_performance")
)

UPSERT_ROUTE_SUMMARY_SQL = f"WITH {_CONFORM_CTES} " + _upserted("route_summary", "dwh_route_summary")

WAREHOUSE_CHANGE_PREVIEW_SQL = (
    f"WITH {_CONFORM_CTES} SELECT coalesce(t.operation_date, s.operation_date) AS operation_date,"
    " coalesce(t.excavator_code, s.excavator_code) AS excavator_code,"
    " CASE WHEN t.operation_date IS NULL THEN 'insert'"
    " WHEN s.operation_date IS NULL THEN 'keep'"
    " WHEN t.total_volume_bcm IS DISTINCT FROM s.total_volume_bcm"
    " OR t.total_trips IS DISTINCT FROM s.total_trips"
    " OR t.avg_volume_per_trip IS DISTINCT FROM s.avg_volume_per_trip"
    " OR t.total_trucks_used IS DISTINCT FROM s.total_trucks_used THEN 'update'"
    " ELSE 'unchanged' END AS change"
    " FROM dwh_equipment_performance t FULL OUTER JOIN conform_equipment_performance s"
    " ON t.operation_date = s.operation_date AND t.excavator_code = s.excavator_code"
)


def _load_row(mart: str, target: str | None) -> str:
    contract = CONTRACTS[mart]
    before = f"(SELECT count(*) FROM {target})" if target else "0"
    after = (
        f"(SELECT count(*) FROM ({_upserted(mart, target)}))"
        if target
        else f"(SELECT count(*) FROM conform_{mart})"
    )
    return (
        f"SELECT '{contract.table}' AS table_name, CAST({before} AS BIGINT) AS rows_before,"
        f" CAST((SELECT count(*) FROM conform_{mart}) AS BIGINT) AS rows_loaded,"
        f" CAST((SELECT count(*) FROM {mart}) - (SELECT count(*) FROM conform_{mart}) AS BIGINT)"
        f" AS rows_quarantined, CAST({after} AS BIGINT) AS rows_after"
    )


LOAD_WAREHOUSE_SQL = f"WITH {_CONFORM_CTES} " + " UNION ALL ".join(
    _load_row(m, {"equipment_performance": "dwh_equipment_performance", "route_summary": "dwh_route_summary"}.get(m))
    for m in _MART_SELECTS
)

TRANSFORM_GOLD_SQL = f"WITH {_MART_CTES} " + " UNION ALL ".join(
    f"SELECT '{m}' AS mart, count(*) AS rows, CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS total_trips,"
    f" sum(total_volume_bcm) AS total_volume_bcm FROM {m}"
    for m in _MART_SELECTS
)

BRONZE_SNAPSHOT_SQL = f"SELECT {_RAW_COLUMNS} FROM haul_trips"

EXCAVATOR_MODEL_HISTORY_SQL = (
    f"WITH {_SILVER_CTES} SELECT excavator_code, excavator_model, min(operation_date) AS first_date,"
    " max(operation_date) AS last_date, count(*) AS trips FROM silver"
    " GROUP BY excavator_code, excavator_model"
)

AREA_VOLUME_BALANCE_SQL = (
    f"WITH {_SILVER_CTES}, dated AS (SELECT * FROM silver WHERE operation_date IS NOT NULL"
    " AND production_volume_bcm IS NOT NULL), moved AS ("
    "SELECT dumping_area AS area, operation_date, production_volume_bcm AS received, 0.0::DOUBLE AS removed FROM dated"
    " UNION ALL SELECT loading_area, operation_date, 0.0::DOUBLE, production_volume_bcm FROM dated),"
    " daily AS (SELECT area, operation_date, sum(received) AS received_bcm, sum(removed) AS removed_bcm"
    " FROM moved WHERE area IS NOT NULL GROUP BY ALL)"
    " SELECT *, sum(received_bcm - removed_bcm) OVER (PARTITION BY area ORDER BY operation_date) AS balance_bcm FROM daily"
)
