"""DuckDB SQL queries for scoring and gain importance of the stored tree ensembles."""

from tallywave.plans.inputs_sql import FEATURES, MODEL_ROWS, unpivot_sql

SCORE_SAVED_TREES = f"""{MODEL_ROWS},
answers AS MATERIALIZED (SELECT respondent_id, {unpivot_sql(FEATURES, "feature")} FROM study),
reached AS (
    WITH RECURSIVE walk AS (
        SELECT respondent_id, model_name, tree_no, node_no FROM study, tree_nodes WHERE node_no = 0
        UNION ALL
        SELECT respondent_id, model_name, tree_no, if(coalesce(x <= threshold, null_left), left_no, right_no)
        FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) JOIN answers USING (respondent_id, feature)
    )
    SELECT * FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) WHERE left_no = -1
)
SELECT respondent_id, prev_health_high AS y_true, avg(leaf_value) FILTER (model_name = 'forest') AS forest_prob,
    1 / (1 + exp(-sum(leaf_value) FILTER (model_name = 'boosted'))) AS boosted_prob,
    (round(forest_prob, 9) >= 0.5)::INT AS forest_pred, (round(boosted_prob, 9) >= 0.5)::INT AS boosted_pred
FROM reached JOIN study USING (respondent_id) GROUP BY respondent_id, y_true"""

TREE_GAIN_IMPORTANCE = """
SELECT *, (row_number() OVER (PARTITION BY model_name ORDER BY round(importance, 9) DESC, feature))::INT AS rank_no
FROM (
    SELECT model_name, feature, count(*) AS n_splits, avg(gain) AS mean_gain,
        avg(gain) / sum(avg(gain)) OVER (PARTITION BY model_name) AS importance
    FROM tree_nodes WHERE left_no <> -1 GROUP BY model_name, feature
)
QUALIFY rank_no <= 15"""
