"""DuckDB SQL queries for supplier features and sales tier profiles."""

from cratewise.learning.segments import CLUSTER_INPUTS
from cratewise.queries.series_sql import snap_to_zero_sql
from cratewise.queries.warehouse_sql import (
    PRODUCT_COUNT_SQL,
    SALES_AGGREGATES_SQL,
    with_clean_cte,
)

_CHANNEL_SHARE_DENOMINATOR = (
    "(abs(retail_sales) + abs(warehouse_sales) + abs(retail_transfers) + 1)"
)

SUPPLIER_BASE_FEATURES = with_clean_cte(f"""
    SELECT *, warehouse_sales / {_CHANNEL_SHARE_DENOMINATOR} AS warehouse_share, retail_transfers / {_CHANNEL_SHARE_DENOMINATOR} AS transfer_share,
           negative_rows / source_rows AS negative_sales_share,
           retail_sales / active_months AS avg_retail_sales_per_month, products_count / source_rows AS product_variety,
           ln(1 + greatest(retail_sales, 0)) AS log_retail_sales,
           ln(1 + greatest(warehouse_sales, 0)) AS log_warehouse_sales,
           ln(1 + greatest(retail_transfers, 0)) AS log_retail_transfers
    FROM (SELECT supplier, {SALES_AGGREGATES_SQL}, {PRODUCT_COUNT_SQL}, count(DISTINCT period_date) AS active_months,
                 count(*) FILTER (rtl_sales < 0) AS negative_rows
          FROM clean GROUP BY 1)
    """)

ITEM_TYPE_SHARES = with_clean_cte(r"""
    WITH top_types AS (
        SELECT item_type,
               row_number() OVER (ORDER BY abs(round(fsum(rtl_sales), 6)) DESC, item_type)::INT AS type_place,
               'share_' || coalesce(nullif(regexp_replace(translate(lower(item_type), ' -', '__'),
                                                          '[^\p{L}\p{N}_]', '', 'g'), ''), 'unknown') AS name
        FROM clean GROUP BY item_type QUALIFY type_place <= 6),
    named AS (
        SELECT item_type, type_place,
               concat_ws('_', name, nullif(row_number() OVER (PARTITION BY name ORDER BY item_type), 1)) AS feature
        FROM top_types),
    wanted AS (
        SELECT supplier, net, unnest((SELECT list(named) FROM named), recursive := true)
        FROM (SELECT supplier, round(fsum(rtl_sales), 6) AS net FROM clean GROUP BY 1))
    SELECT supplier, item_type, type_place, feature, coalesce(sold / nullif(abs(net), 0), 0) AS share
    FROM wanted
    LEFT JOIN (SELECT supplier, item_type, round(fsum(rtl_sales), 6) AS sold FROM clean GROUP BY 1, 2)
        USING (supplier, item_type)
    """)

SUPPLIER_FEATURE_MATRIX = f"""
SELECT supplier, feature, {snap_to_zero_sql("value")} AS value, {snap_to_zero_sql("z")} AS z_score
FROM (SELECT *, CASE WHEN min(value) OVER f = max(value) OVER f THEN 0
                     ELSE (value - avg(value) OVER f) / stddev_pop(value) OVER f END AS z
      FROM (SELECT supplier, feature, value
            FROM (UNPIVOT ({SUPPLIER_BASE_FEATURES}) ON {", ".join(CLUSTER_INPUTS)} INTO NAME feature VALUE value)
            UNION ALL SELECT supplier, feature, share FROM ({ITEM_TYPE_SHARES}))
      WINDOW f AS (PARTITION BY feature))
"""

SALES_TIER_PROFILES = f"""
SELECT *, 'Segment ' || cluster_id || ': ' || segment_name AS segment_label,
       CASE segment_name WHEN 'large_multi_category' THEN 'prioritise in stock planning'
                         WHEN 'warehouse_channel' THEN 'watch warehouse load'
                         WHEN 'niche' THEN 'review the range item by item'
                         ELSE 'monitor as usual' END AS business_recommendation
FROM (SELECT *, CASE WHEN retail_sales >= median(retail_sales) OVER ()
                          AND products_count_mean >= median(products_count_mean) OVER () THEN 'large_multi_category'
                     WHEN warehouse_share_mean >= median(warehouse_share_mean) OVER () THEN 'warehouse_channel'
                     WHEN products_count_mean < median(products_count_mean) OVER () THEN 'niche'
                     ELSE 'stable_mid' END AS segment_name
      FROM (SELECT cluster_id::INT AS cluster_id, count(*) AS supplier_count, fsum(retail_sales) AS retail_sales,
                   fsum(warehouse_sales) AS warehouse_sales, fsum(retail_transfers) AS retail_transfers,
                   sum(source_rows)::BIGINT AS source_rows, avg(products_count) AS products_count_mean,
                   avg(active_months) AS active_months_mean, avg(warehouse_share) AS warehouse_share_mean,
                   avg(transfer_share) AS transfer_share_mean, avg(negative_sales_share) AS negative_sales_share_mean,
                   avg(avg_retail_sales_per_month) AS avg_retail_sales_per_month_mean
            FROM (SELECT *, 4 * (row_number() OVER (ORDER BY retail_sales DESC, supplier) - 1) // count(*) OVER ()
                            AS cluster_id
                  FROM ({SUPPLIER_BASE_FEATURES}))
            GROUP BY cluster_id))
"""
