"""DuckDB reference queries for evaluating predictions and attributions from externally trained models."""

from tallywave.plans.inputs_sql import nan_to_null_sql

_SCORED = f"""
WITH scored AS (
    SELECT model_name, state_fips, {nan_to_null_sql("sample_weight")} AS w, (y_true = 1)::INT AS y,
        y_prob AS p, (y_prob >= 0.5)::INT AS guess
    FROM model_scores WHERE {nan_to_null_sql("y_prob")} IS NOT NULL
),
points AS (
    SELECT model_name, row_number() OVER down AS point_no, p AS threshold,
        (sum(sum(y)) OVER down)::BIGINT AS tp, (sum(sum(1 - y)) OVER down)::BIGINT AS fp,
        sum(sum(y)) OVER whole AS positives, sum(sum(1 - y)) OVER whole AS negatives
    FROM scored GROUP BY model_name, p
    WINDOW whole AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY p DESC)
)"""

COMPARE_SCORED_MODELS = f"""{_SCORED}
SELECT model_name, count(*) AS n_rows,
    (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc,
    avg(precision_here) FILTER (y = 1) AS average_precision,
    coalesce(2 * sum(y * guess) / nullif(sum(y + guess), 0), 0) AS f1,
    avg((p - y) ** 2) AS brier, avg((y = guess)::INT) AS accuracy
FROM (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
        avg(y) OVER (PARTITION BY model_name ORDER BY p DESC) AS precision_here
    FROM scored WINDOW up AS (PARTITION BY model_name ORDER BY p)
)
GROUP BY ALL"""

ROC_CURVE = f"""{_SCORED}
SELECT model_name, point_no, threshold, tp AS n_true_pos, fp AS n_false_pos,
    tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM (SELECT * FROM points UNION SELECT model_name, 0, NULL, 0, 0, positives, negatives FROM points)"""

PRECISION_RECALL_CURVE = f"""{_SCORED}
SELECT model_name, point_no, threshold, tp + fp AS n_predicted, tp / (tp + fp) AS precision_value,
    tp / nullif(positives, 0) AS recall_value, positives / (positives + negatives) AS baseline
FROM points"""

WEIGHTED_METRICS_BY_STATE = f"""{_SCORED}
SELECT model_name, state_fips, count(*) AS n_rows,
    sum(w * y * beaten) / nullif(sum(w * y) * sum(w * (1 - y)), 0) AS auc,
    sum(w * (p - y) ** 2) / sum(w) AS brier, sum(w * (y = guess)::INT) / sum(w) AS accuracy
FROM (
    SELECT *, sum(w * (1 - y)) OVER (PARTITION BY model_name, state_fips ORDER BY p)
        - sum(w * (1 - y)) OVER (PARTITION BY model_name, state_fips, p) / 2 AS beaten
    FROM scored WHERE w > 0 AND state_fips IS NOT NULL
)
GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""{_SCORED},
classes AS (
    SELECT model_name, if(c = 1, 'high', 'low') AS class_name, count(*) FILTER (y = c) AS support,
        coalesce(avg((y = c)::INT) FILTER (guess = c), 0) AS precision_value,
        coalesce(avg((guess = c)::INT) FILTER (y = c), 0) AS recall_value,
        coalesce(2 * precision_value * recall_value / nullif(precision_value + recall_value, 0), 0) AS f1
    FROM (SELECT *, unnest([0, 1]) AS c FROM scored) GROUP BY model_name, c
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', sum(support)::BIGINT, avg(precision_value), avg(recall_value), avg(f1)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(support)::BIGINT, sum(support * precision_value) / sum(support),
    sum(support * recall_value) / sum(support), sum(support * f1) / sum(support)
FROM classes GROUP BY model_name"""

CALIBRATION_CURVE = f"""{_SCORED}
SELECT model_name,
    CASE WHEN p <= 0.2 THEN 1 WHEN p <= 0.4 THEN 2 WHEN p <= 0.6 THEN 3 WHEN p <= 0.8 THEN 4 ELSE 5 END AS bin_no,
    count(*) AS n_rows, avg(p) AS mean_predicted, avg(y) AS observed_rate
FROM scored GROUP BY ALL"""

MEAN_ABS_ATTRIBUTION = f"""
SELECT model_name, feature, count(*) AS n_rows, avg(abs(phi)) AS mean_abs_phi,
    (row_number() OVER (PARTITION BY model_name ORDER BY round(avg(abs(phi)), 9) DESC, feature))::INT AS rank_no
FROM attributions WHERE {nan_to_null_sql("phi")} IS NOT NULL GROUP BY model_name, feature"""

CONSENSUS_RANKING = f"""
WITH means AS (
    SELECT parent_feature, model_name, feature, avg(abs(phi)) AS size
    FROM attributions WHERE {nan_to_null_sql("phi")} IS NOT NULL AND parent_feature IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT DISTINCT parent_feature, unnest((SELECT list(DISTINCT model_name) FROM means)) AS model_name FROM means
),
summed AS (
    SELECT parent_feature, model_name, coalesce(sum(size), 0) AS importance
    FROM pairs LEFT JOIN means USING (parent_feature, model_name) GROUP BY ALL
),
placed AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY importance DESC) AS place FROM summed),
ranks AS (
    SELECT parent_feature, model_name, importance,
        floor(avg(place) OVER (PARTITION BY model_name, round(importance, 9)))::INT AS model_rank,
        coalesce(importance / nullif(max(importance) OVER (PARTITION BY model_name), 0), 0) AS scaled_importance
    FROM placed
)
SELECT *, (dense_rank() OVER (ORDER BY mean_rank, parent_feature))::INT AS consensus_no,
    consensus_no <= 10 AS is_top_ten
FROM (SELECT *, avg(model_rank) OVER (PARTITION BY parent_feature) AS mean_rank FROM ranks)"""
