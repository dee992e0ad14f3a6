"""DuckDB SQL equivalents of the plans in ``features``."""

from cyclespark.plans.shared_sql import (
    PANEL_CTE,
    STORED_OBSERVATIONS_CTE,
    TARGETS_CTE,
    scaled_integer_sql,
)

MONTHLY_PANEL = f"WITH {STORED_OBSERVATIONS_CTE}, {PANEL_CTE} SELECT * FROM panel"

FORWARD_TARGETS = f"WITH {STORED_OBSERVATIONS_CTE}, {TARGETS_CTE} SELECT * FROM targets"

DERIVE_WARNING_SIGNAL = f"""
WITH {STORED_OBSERVATIONS_CTE}, {PANEL_CTE},
months AS (
    SELECT
        economy_id, obs_date, {scaled_integer_sql("max(value) FILTER (indicator_code = 'JOBLESS')")} AS rate,
        max(value) FILTER (indicator_code = 'TRIGGER') AS published_value
    FROM panel GROUP BY ALL
),
totals AS (
    SELECT *, rate + lag(rate) OVER in_time + lag(rate, 2) OVER in_time AS total
    FROM months WINDOW in_time AS (PARTITION BY economy_id ORDER BY obs_date)
),
rises AS (
    SELECT *, if(count(total) OVER earlier = 12, total - min(total) OVER earlier, NULL) AS rise
    FROM totals WINDOW earlier AS (
        PARTITION BY economy_id ORDER BY obs_date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
    )
)
SELECT
    economy_id, obs_date,
    CAST(CAST(sign(rise) * ((abs(rise) + 1) // 3) AS DECIMAL(20,0)) * 0.0001 AS DECIMAL(15,4))
        AS derived_value,
    CAST(coalesce(derived_value >= 0.5, false) AS INT) AS derived_flag, published_value,
    (derived_value >= 0.5) = (published_value >= 0.5) AS flags_agree
FROM rises
"""

CLASS_BALANCE = f"""
SELECT
    economy_id, label, count(*) FILTER (class = 1) AS positives,
    count(*) FILTER (class = 0) AS negatives, count(*) - count(class) AS unlabelled,
    avg(class) AS positive_rate
FROM (
    SELECT
        economy_id, unnest(['flag', 'target_h3', 'target_h6', 'target_h12']) AS label,
        unnest([flag, target_h3, target_h6, target_h12]) AS class
    FROM ({FORWARD_TARGETS})
)
GROUP BY ALL
"""

# In a class-balanced univariate model, the slope has the sign of the difference in class means.
# Only that sign affects the score ranking, so screening can be expressed in SQL without fitting.
SCREEN_INDICATORS = f"""
WITH {STORED_OBSERVATIONS_CTE}, {TARGETS_CTE},
cells AS (
    SELECT
        economy_id, indicator_code, obs_date, {scaled_integer_sql("value")} AS x, unnest([3, 6, 12]) AS horizon,
        unnest([target_h3, target_h6, target_h12]) AS y
    FROM panel JOIN targets USING (economy_id, obs_date)
    WHERE indicator_code NOT IN ('JOBLESS', 'TRIGGER', 'REGIME')
),
numbered AS (
    SELECT *, row_number() OVER (pair ORDER BY obs_date) AS place, count(*) OVER pair AS n
    FROM cells WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW pair AS (PARTITION BY economy_id, indicator_code, horizon)
),
folded AS (
    SELECT *, n - (5 - fold) * (n // 6) AS cut
    FROM (SELECT *, unnest(range(5)) AS fold FROM numbered WHERE n >= 6)
),
directions AS (
    SELECT
        economy_id, indicator_code, horizon, fold,
        sign(sum(x * y) * sum(1 - y) - sum(x * (1 - y)) * sum(y)) AS direction
    FROM folded WHERE place <= cut GROUP BY ALL HAVING min(y) < max(y)
),
tested AS (
    SELECT *, avg(y) OVER (
        PARTITION BY economy_id, indicator_code, horizon, fold ORDER BY direction * x DESC
    ) AS hit_rate
    FROM folded JOIN directions USING (economy_id, indicator_code, horizon, fold)
    WHERE place > cut AND place <= cut + n // 6
),
scores AS (
    SELECT economy_id, indicator_code, horizon, coalesce(avg(hit_rate) FILTER (y = 1), 0) AS pr_auc
    FROM tested GROUP BY economy_id, indicator_code, horizon, fold
),
summaries AS (
    SELECT
        economy_id, indicator_code, horizon, avg(pr_auc) AS mean_pr_auc,
        stddev_pop(pr_auc) AS std_pr_auc, min(pr_auc) AS min_pr_auc,
        avg(pr_auc) - min(pr_auc) AS stability_gap
    FROM scores GROUP BY ALL HAVING count(*) = 5
)
SELECT *
FROM (SELECT economy_id, indicator_code, horizon, count(x + y) AS n_rows FROM cells GROUP BY ALL)
LEFT JOIN summaries USING (economy_id, indicator_code, horizon)
"""

SCREENING_LEADERS = f"""
SELECT
    economy_id, horizon,
    CAST(row_number() OVER (contest ORDER BY round(mean_pr_auc, 9) DESC, indicator_code) AS INT)
        AS score_rank,
    indicator_code, mean_pr_auc, min_pr_auc, stability_gap,
    CAST(row_number() OVER (contest ORDER BY round(stability_gap, 9), indicator_code) AS INT)
        AS stability_rank
FROM ({SCREEN_INDICATORS}) WHERE mean_pr_auc IS NOT NULL
WINDOW contest AS (PARTITION BY economy_id, horizon)
QUALIFY score_rank <= 5
"""

POOLED_SIGNAL_QUALITY = f"""
WITH {STORED_OBSERVATIONS_CTE}, {TARGETS_CTE},
ranked AS (
    SELECT
        indicator_code, target_h6 AS y,
        avg(target_h6) OVER (code ORDER BY value DESC) AS precision_high,
        avg(target_h6) OVER (code ORDER BY value) AS precision_low,
        (rank() OVER (code ORDER BY value) + count(*) OVER (code ORDER BY value)) / 2 AS mid_rank
    FROM panel JOIN targets USING (economy_id, obs_date)
    WHERE indicator_code NOT IN ('JOBLESS', 'TRIGGER', 'REGIME')
        AND value IS NOT NULL AND target_h6 IS NOT NULL
    WINDOW code AS (PARTITION BY indicator_code)
)
SELECT
    indicator_code, count(*) AS months, count(*) FILTER (y = 1) AS positives,
    coalesce(avg(precision_high) FILTER (y = 1), 0) AS pr_auc_high,
    coalesce(avg(precision_low) FILTER (y = 1), 0) AS pr_auc_low,
    (avg(mid_rank) FILTER (y = 1) - (sum(y) + 1) / 2) / nullif(sum(1 - y), 0) AS roc_auc
FROM ranked GROUP BY indicator_code
"""

MODEL_INPUT = f"""
WITH {STORED_OBSERVATIONS_CTE}, {TARGETS_CTE},
wide AS (
    SELECT
        economy_id, obs_date,
        CAST(max(value) FILTER (indicator_code = 'CREDIT') AS DOUBLE) AS credit,
        CAST(max(value) FILTER (indicator_code = 'ACTIVITY') AS DOUBLE) AS activity,
        CAST(max(value) FILTER (indicator_code = 'CLAIMS') AS DOUBLE) AS claims,
        CAST(count(*) FILTER (indicator_code = 'TERM2Y' AND value < 0) AS INT) AS is_inverted,
        CAST(max(value) FILTER (indicator_code = 'PAYROLL') AS DOUBLE) AS payroll,
        CAST(max(value) FILTER (indicator_code = 'INDUSTRY') AS DOUBLE) AS industry,
        max(target_h6) AS target
    FROM panel JOIN targets USING (economy_id, obs_date) GROUP BY ALL
)
SELECT * FROM wide WHERE COLUMNS(*) IS NOT NULL
"""

TARGET_RATE_BY_INVERSION = f"""
SELECT
    economy_id, is_inverted, count(*) AS months, count(*) FILTER (target = 1) AS positives,
    avg(target) AS target_rate
FROM ({MODEL_INPUT}) GROUP BY ALL
"""

FOLD_REPORT = f"""
WITH numbered AS (
    SELECT
        *, row_number() OVER (PARTITION BY economy_id ORDER BY obs_date) AS place,
        count(*) OVER (PARTITION BY economy_id) AS n
    FROM ({MODEL_INPUT})
),
folded AS (
    SELECT *, place > n - (5 - fold) * (n // 6) AS is_test
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM numbered WHERE n >= 6)
    WHERE place <= n - (4 - fold) * (n // 6)
)
SELECT
    economy_id, fold, count(*) FILTER (NOT is_test) AS train_rows,
    count(*) FILTER (NOT is_test AND target = 1) AS train_positives,
    count(*) FILTER (is_test) AS test_rows,
    count(*) FILTER (is_test AND target = 1) AS test_positives,
    min(obs_date) FILTER (is_test) AS test_start, max(obs_date) AS test_end
FROM folded GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH {STORED_OBSERVATIONS_CTE}, {PANEL_CTE},
pairs AS (
    SELECT
        economy_id, s.indicator_code, f.indicator_code AS feature, {scaled_integer_sql("s.value")} AS x,
        {scaled_integer_sql("f.value")} AS y
    FROM panel s JOIN panel f USING (economy_id, obs_date)
    WHERE f.indicator_code IN ('CREDIT', 'ACTIVITY', 'CLAIMS', 'INDUSTRY')
        AND f.indicator_code <> s.indicator_code AND s.value IS NOT NULL AND f.value IS NOT NULL
)
SELECT
    economy_id, indicator_code, feature, count(*) AS months,
    (count(*) * sum(x * y) - sum(x) * sum(y))
        / sqrt(nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0))
        / sqrt(nullif(count(*) * sum(y * y) - sum(y) * sum(y), 0)) AS correlation
FROM pairs GROUP BY ALL
"""
