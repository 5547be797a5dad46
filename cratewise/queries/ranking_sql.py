"""DuckDB reference SQL for the model-free feature scores."""

from cratewise.queries.forecasting_sql import slots
from cratewise.queries.series_sql import (
    SUPPLIER_SERIES_FEATURES,
    TOP_SUPPLIER_FEATURES,
    pearson_sql,
)


def _average_rank_sql(expr: str) -> str:
    rounded = f"round({expr}, 8)"
    return f"rank() OVER (PARTITION BY slot ORDER BY {rounded}) + (count(*) OVER (PARTITION BY slot, {rounded}) - 1) / 2"


# Each scoring query reads from a relation named train, which has one row per training row and feature slot.
_PEARSON = f"SELECT feature, {pearson_sql('value', 'target')} AS score FROM train WHERE slot = feature GROUP BY 1"
_SPEARMAN = f"""
SELECT feature, {pearson_sql("x", "y")} AS score
FROM (SELECT feature, {_average_rank_sql("value")} AS x, {_average_rank_sql("target")} AS y FROM train WHERE slot = feature)
GROUP BY 1
"""
_F_REGRESSION = f"""
SELECT slot, feature, CASE WHEN n < 3 THEN 0 WHEN abs(r * r - 1) <= 1e-12 THEN 1.7976931348623157e308
                           ELSE r * r / (1 - r * r) * (n - 2) END AS score
FROM (SELECT slot, feature, {pearson_sql("value", "target")} AS r, count(*) AS n FROM train GROUP BY 1, 2)
"""


def _with_train_cte(query: str, features_sql: str = TOP_SUPPLIER_FEATURES) -> str:
    return f"WITH train AS MATERIALIZED (SELECT * FROM ({slots(features_sql)}) WHERE split = 'train') {query}"


PEARSON_SCORES = _with_train_cte(_PEARSON)
SPEARMAN_SCORES = _with_train_cte(_SPEARMAN)
F_REGRESSION_SCORES = _with_train_cte(_F_REGRESSION)


def _quantile_bin_sql(expr: str) -> str:
    """Return SQL for a value's quantile bin: how many of the 16 cut points precede its first sorted position."""
    smaller_count = f"(rank() OVER (PARTITION BY slot ORDER BY round({expr}, 8)) - 1)"
    return f"least(16, ceil(16 * {smaller_count} / (count(*) OVER (PARTITION BY slot) - 1)))"


BINNED_MUTUAL_INFO_SCORES = _with_train_cte(
    f"""
    SELECT slot, feature, greatest(0, ln(2) * (entropy(x) + entropy(y) - entropy(100 * x + y))) AS score
    FROM (SELECT slot, feature, {_quantile_bin_sql("value")} AS x, {_quantile_bin_sql("target")} AS y FROM train) GROUP BY 1, 2
    """,
    SUPPLIER_SERIES_FEATURES,
)


def _normalize_scores_sql(scores_sql: str, alias: str) -> str:
    return f"""(SELECT feature, max(abs(score)) / nullif(max(max(abs(score))) OVER (), 0) AS {alias}
                FROM ({scores_sql}) GROUP BY 1)"""


SUPPLIER_SERIES_RANKING = _with_train_cte(
    f"""
    SELECT *, (pearson + spearman + f_regression) / 3 AS total_score,
           row_number() OVER (ORDER BY round(total_score, 9) DESC, feature)::INT AS place
    FROM (SELECT feature, coalesce(p, 0) AS pearson, coalesce(s, 0) AS spearman, coalesce(f, 0) AS f_regression
          FROM {_normalize_scores_sql(_F_REGRESSION, "f")}
          LEFT JOIN {_normalize_scores_sql(_PEARSON, "p")} USING (feature)
          LEFT JOIN {_normalize_scores_sql(_SPEARMAN, "s")} USING (feature))
    """,
    SUPPLIER_SERIES_FEATURES,
)
