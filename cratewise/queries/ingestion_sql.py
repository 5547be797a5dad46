"""DuckDB reference SQL for the ingestion queries. CSV ingestion is tested against Python's ``csv`` module instead."""

from cratewise.columns import SOURCE_FIELDS
from cratewise.queries.cleaning_sql import (
    SOURCE_FIELDS_SQL,
    clean_rows_sql,
    parse_period_sql,
)
from cratewise.queries.warehouse_sql import MARTS, with_clean_cte


def _classify_responses_sql(responses_table: str) -> str:
    return f"""
    SELECT *, CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
                   WHEN records IS NULL OR len([r FOR r IN records IF json_type(r) = 'OBJECT']) < len(records)
                       THEN 'malformed'
                   WHEN (body -> '$.error')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}')
                       THEN 'error_payload'
                   ELSE 'ok' END AS outcome
    FROM (SELECT *, try_cast(body_text AS JSON) AS body,
                 CASE json_type(body) WHEN 'OBJECT' THEN [body] WHEN 'ARRAY' THEN body -> '$[*]' END AS records
          FROM (SELECT DISTINCT * FROM {responses_table}))
    """


REPLY_AUDIT = f"""
SELECT reply_id, request_id, outcome, if(outcome = 'ok', len(records), 0)::INT AS record_count,
       bool_or(outcome = 'ok') OVER (PARTITION BY request_id) AS request_served
FROM ({_classify_responses_sql("sales_replies")})
"""

EXTRACTED_SALES = f"""
SELECT request_id, record_no::INT AS record_no, {", ".join(f"record ->> '{name}' AS {name}" for name in SOURCE_FIELDS)}
FROM (SELECT request_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
      FROM (SELECT * FROM ({_classify_responses_sql("sales_replies")}) WHERE outcome = 'ok' AND request_year >= 2018
            QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, reply_id DESC) = 1))
"""

COLUMN_METADATA = f"""
SELECT record ->> 'name' AS name, record ->> 'fieldName' AS field_name, record ->> 'dataTypeName' AS data_type,
       record ->> 'description' AS description,
       CASE WHEN json_type(record, '$.position') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'position' AS INT) END AS position
FROM (SELECT unnest(records) AS record
      FROM (SELECT * FROM ({_classify_responses_sql("metadata_replies")}) WHERE outcome = 'ok'
            ORDER BY fetched_at DESC, reply_id DESC LIMIT 1))
"""

MART_FROM_REPLIES = with_clean_cte(
    MARTS["mart.dm_ml_sales"],
    clean_rows_sql(
        f"(SELECT [request_id, record_no] AS row_id, * FROM ({EXTRACTED_SALES}))"
    ),
)

PERIOD_COVERAGE = f"""
SELECT period_date, year(period_date)::INT AS calendar_year, month(period_date)::INT AS cal_month_num,
       1 AS available_period, count(*) AS raw_rows
FROM ({parse_period_sql("sales_raw")}) WHERE year(period_date) >= 2018 GROUP BY period_date
"""

PERIOD_SAMPLE = f"""
SELECT row_id, period_date,
       row_number() OVER (PARTITION BY period_date
                          ORDER BY supplier NULLS LAST, item_type NULLS LAST, item_code NULLS LAST, row_id
                         )::INT AS sample_rank,
       {SOURCE_FIELDS_SQL}
FROM ({parse_period_sql("sales_raw")}) WHERE year(period_date) >= 2018 QUALIFY sample_rank <= 1500
"""
