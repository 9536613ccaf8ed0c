"""DuckDB SQL reference implementations of the evaluation reports."""

from regulars.plans.features_sql import LABELS, finite_or_null

OUTCOME_COUNTS = """
    count(*) FILTER (is_returning_customer = 1 AND predicted_class = 1) AS tp,
    count(*) FILTER (is_returning_customer = 0 AND predicted_class = 1) AS fp,
    count(*) FILTER (is_returning_customer = 1 AND predicted_class = 0) AS fn,
    count(*) FILTER (is_returning_customer = 0 AND predicted_class = 0) AS tn"""
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"

_FROM_LABELLED_PREDICTIONS = f"FROM past_predictions JOIN {LABELS} USING (customer_id)"
_LABELLED_PREDICTIONS = (
    f"({_FROM_LABELLED_PREDICTIONS} WHERE predicted_class IN (0, 1))"
)
_LATEST_PREDICTIONS = f"""(
    FROM {_LABELLED_PREDICTIONS}
    QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY model_name, customer_id))"""
_LABELLED_SCORES = f"""(
    SELECT model_name, prediction_id, score, is_returning_customer AS label
    {_FROM_LABELLED_PREDICTIONS} WHERE isfinite(score) AND score BETWEEN 0 AND 1)"""
_BUYERS = f"""(
    SELECT customer_id, coalesce(mode(city_id ORDER BY city_id), 0) AS city_id,
           round(coalesce(sum({finite_or_null("amount_paid")}), 0), 2) AS spend
    FROM food_orders WHERE is_failed = 0 GROUP BY customer_id)"""

BINARY_F1 = f"SELECT model_name, {OUTCOME_COUNTS}, {F1} AS f1 FROM {_LABELLED_PREDICTIONS} GROUP BY model_name"

CONFUSION_MATRIX = " UNION ALL ".join(
    f"""
    SELECT model_name, {actual} AS actual_class, {predicted} AS predicted_class,
           count(*) FILTER (
               is_returning_customer = {actual} AND pairs.predicted_class = {predicted}) AS pairs
    FROM {_LABELLED_PREDICTIONS} AS pairs GROUP BY model_name"""
    for actual in (0, 1)
    for predicted in (0, 1)
)

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT model_name, class, count(*) FILTER (is_returning_customer = class) AS support,
               count(*) FILTER (predicted_class = class) AS predicted,
               count(*) FILTER (is_returning_customer = class AND predicted_class = class)
                   AS correct,
               coalesce(correct / nullif(predicted, 0), 0) AS p,
               coalesce(correct / nullif(support, 0), 0) AS r,
               2 * correct / (support + predicted) AS f
        FROM (SELECT *, unnest([0, 1]) AS class FROM {_LABELLED_PREDICTIONS})
        GROUP BY model_name, class HAVING support + predicted > 0
    )
    SELECT model_name, class::VARCHAR AS row_name, p AS "precision", r AS recall, f AS f1, support
    FROM classes
    UNION ALL
    SELECT model_name, 'accuracy', sum(correct) / sum(support), sum(correct) / sum(support),
           sum(correct) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY model_name
    UNION ALL
    SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
    FROM classes GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted avg', sum(p * support) / sum(support),
           sum(r * support) / sum(support), sum(f * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY model_name"""

F1_BY_SEGMENT = f"""
    SELECT model_name, coalesce(city_id, 0) AS city_id, {OUTCOME_COUNTS}, {F1} AS f1
    FROM {_LABELLED_PREDICTIONS} LEFT JOIN {_BUYERS} USING (customer_id) GROUP BY 1, 2"""

MODEL_RANKING = f"""
    SELECT model_name, count(*) AS scored_days, avg(f1) AS mean_f1, stddev_pop(f1) AS stddev_f1,
           row_number() OVER (ORDER BY round(avg(f1), 9) DESC, model_name)::INT AS model_rank
    FROM (
        SELECT model_name, {OUTCOME_COUNTS}, {F1} AS f1
        FROM {_LABELLED_PREDICTIONS} GROUP BY model_name, make_timestamp(epoch_us(scored_at))::DATE
    ) GROUP BY model_name"""

# Each model's F1 over its latest prediction per customer, without the confidence interval.
LATEST_F1 = f"""
    SELECT model_name, count(*) AS customers, {OUTCOME_COUNTS}, {F1} AS f1
    FROM {_LATEST_PREDICTIONS} GROUP BY model_name"""

CHAMPION_CHALLENGE = f"""
    SELECT challenger.model_name, best.model_name AS champion, count(*) AS customers,
           count(*) FILTER (challenger.predicted_class = is_returning_customer
                            AND best.predicted_class <> is_returning_customer) AS wins,
           count(*) FILTER (challenger.predicted_class <> is_returning_customer
                            AND best.predicted_class = is_returning_customer) AS losses,
           (wins - losses) / nullif(sqrt(wins + losses), 0) AS z_score
    FROM {_LATEST_PREDICTIONS} AS challenger JOIN {_LATEST_PREDICTIONS} AS best USING (customer_id, is_returning_customer)
    WHERE best.model_name = (SELECT model_name FROM ({MODEL_RANKING}) WHERE model_rank = 1)
        AND challenger.model_name <> best.model_name
    GROUP BY 1, 2"""

THRESHOLD_SWEEP = f"""
    SELECT *, row_number() OVER (
        PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
    FROM (
        SELECT model_name, threshold, tp, fp, tp / (tp + fp) AS "precision",
               coalesce(tp / nullif(positives, 0), 0) AS recall,
               2 * tp / (tp + fp + positives) AS f1
        FROM (
            SELECT DISTINCT model_name, score AS threshold,
                   (sum(label) OVER at_or_above)::BIGINT AS tp,
                   (sum(1 - label) OVER at_or_above)::BIGINT AS fp,
                   sum(label) OVER (PARTITION BY model_name) AS positives
            FROM {_LABELLED_SCORES} WINDOW at_or_above AS (PARTITION BY model_name ORDER BY score DESC)))"""

RANKING_QUALITY = f"""
    SELECT model_name, count(*) AS pairs, sum(label)::BIGINT AS positives,
           (sum(mid_rank * label) - positives * (positives + 1) / 2)
               / nullif(positives * (pairs - positives), 0) AS roc_auc,
           avg(share_above) FILTER (label = 1) AS average_precision,
           avg((score - label) ** 2) AS brier
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
               avg(label) OVER (PARTITION BY model_name ORDER BY score DESC) AS share_above
        FROM {_LABELLED_SCORES} WINDOW rising AS (PARTITION BY model_name ORDER BY score)
    ) GROUP BY model_name"""

CALIBRATION_AND_LIFT = f"""
    SELECT *, return_rate * sum(pairs) OVER model / nullif(sum(returners) OVER model, 0) AS lift,
           sum(returners) OVER (model ORDER BY decile) / nullif(sum(returners) OVER model, 0)
               AS captured
    FROM (
        SELECT model_name, (10 * i // n + 1)::INT AS decile, count(*) AS pairs,
               sum(label)::BIGINT AS returners, avg(score) AS mean_score, avg(label) AS return_rate
        FROM (
            SELECT *, count(*) OVER (PARTITION BY model_name) AS n,
                   row_number() OVER (
                       PARTITION BY model_name ORDER BY score DESC, prediction_id) - 1 AS i
            FROM {_LABELLED_SCORES}
        ) GROUP BY ALL
    ) WINDOW model AS (PARTITION BY model_name)"""

WINBACK_TARGETS = f"""
    SELECT customer_id, city_id,
           row_number() OVER (
               PARTITION BY city_id ORDER BY spend DESC, customer_id)::INT AS city_rank,
           spend, prediction_id
    FROM {_BUYERS} JOIN (
        FROM past_predictions WHERE predicted_class IN (0, 1)
        QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY customer_id)
    ) USING (customer_id)
    WHERE predicted_class = 0 QUALIFY city_rank <= 100"""
