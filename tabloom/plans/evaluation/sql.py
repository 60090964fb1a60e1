"""What the jobs on stored predictions return, stated independently in DuckDB SQL. The tests compare the two."""

from tabloom.plans.passengers.sql import MEASURES, PASSENGERS
from tabloom.sources.schemas import BASE_MODELS

MODELS = ", ".join(BASE_MODELS)

PREDICTIONS = f"""
WITH predictions AS (
    SELECT *, price - prediction AS residual
    FROM (SELECT base_oof.*, price FROM base_oof JOIN vehicles_train USING (id))
    UNPIVOT INCLUDE NULLS (prediction FOR model_name IN ({MODELS}))
)
"""

REGRESSION_METRICS = f"""{PREDICTIONS}
SELECT run_version, model_name, count(*) AS listings, avg(residual ** 2) AS mse, sqrt(mse) AS rmse,
       avg(abs(residual)) AS mae, 1 - mse / nullif(var_pop(price), 0) AS r2,
       covar_pop(prediction, price) / nullif(var_pop(price), 0) AS slope,
       avg(prediction) - slope * avg(price) AS intercept, min(price) AS min_price, max(price) AS max_price
FROM predictions WHERE prediction IS NOT NULL GROUP BY 1, 2
"""

FOLD_SCORE_SUMMARY = f"""{PREDICTIONS}, folds AS (
    SELECT run_version, model_name, fold, count(*) AS listings, sqrt(avg(residual ** 2)) AS fold_rmse
    FROM predictions WHERE prediction IS NOT NULL GROUP BY ALL
), summary AS (
    SELECT *, avg(fold_rmse) OVER w AS mean_rmse, stddev_pop(fold_rmse) OVER w AS std_rmse,
           sqrt(sum(listings * fold_rmse ** 2) OVER w / sum(listings) OVER w) AS pooled_rmse
    FROM folds WINDOW w AS (PARTITION BY run_version, model_name)
)
SELECT *, dense_rank() OVER (PARTITION BY run_version ORDER BY round(mean_rmse, 6), model_name)::INT AS place
FROM summary
"""

BEST_MODEL_RESIDUALS = f"""{PREDICTIONS}, winners AS (
    SELECT run_version, model_name, avg(residual ** 2) AS mse FROM predictions GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY run_version ORDER BY mse NULLS LAST, list_position({list(BASE_MODELS)}, model_name)) = 1
)
SELECT run_version, id, if(mse IS NULL, NULL, model_name) AS model_name, price AS true_price,
       prediction AS predicted_price, residual
FROM predictions JOIN winners USING (run_version, model_name)
"""

BASE_PREDICTION_STORE = f"""
SELECT * FROM (
    SELECT 'oof' AS split, base_oof.*, price FROM base_oof LEFT JOIN vehicles_train USING (id)
    UNION ALL BY NAME SELECT 'test' AS split, * FROM base_test)
QUALIFY run_version = max(run_version) OVER ()
"""

CALLS = """
WITH calls AS (
    SELECT run_no, run_date, model_name, true_transport AS truth, predicted_transport AS called,
           coalesce(score, predicted_transport::INT) AS p
    FROM (SELECT DISTINCT * FROM passenger_runs)
)
"""

CONFUSION = """count(*) FILTER (truth AND called) AS tp, count(*) FILTER (NOT truth AND called) AS fp,
    count(*) FILTER (NOT truth AND NOT called) AS tn, count(*) FILTER (truth AND NOT called) AS fn,
    avg((truth = called)::INT) AS accuracy"""

CLASSIFIER_METRICS = f"""{CALLS}, ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_no, model_name ORDER BY p)
              + (count(*) OVER (PARTITION BY run_no, model_name, p) - 1) / 2 AS mean_rank
    FROM calls
), scored AS (
    SELECT run_no, model_name, {CONFUSION},
           avg(-ln(least(greatest(if(truth, p, 1 - p), 1e-15), 1))) AS log_loss,
           (sum(mean_rank) FILTER (truth) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auroc
    FROM ranked GROUP BY 1, 2
)
SELECT *, auroc IS NOT NULL
          AND row_number() OVER (PARTITION BY run_no ORDER BY auroc DESC NULLS LAST, model_name) = 1 AS is_best
FROM scored
"""

CLASSIFIER_ROC_CURVES = f"""{CALLS}, steps AS (
    SELECT run_no, model_name, p, count(*) FILTER (truth) AS pos, count(*) FILTER (NOT truth) AS neg
    FROM calls GROUP BY ALL
    UNION ALL SELECT DISTINCT run_no, model_name, NULL, 0, 0 FROM calls
)
SELECT run_no, model_name, row_number() OVER upto - 1 AS point_no, p AS threshold,
       sum(pos) OVER upto::BIGINT AS tp, sum(neg) OVER upto::BIGINT AS fp,
       tp / nullif(sum(pos) OVER whole, 0) AS tpr, fp / nullif(sum(neg) OVER whole, 0) AS fpr
FROM steps
WINDOW whole AS (PARTITION BY run_no, model_name), upto AS (PARTITION BY run_no, model_name ORDER BY p DESC NULLS FIRST)
"""

DATED_RUN_STORE = f"""{CALLS}
SELECT run_date, model_name, run_no, count(*) AS passengers, count(*) FILTER (truth != called) AS wrong
FROM calls GROUP BY 1, 2, 3 QUALIFY run_no = max(run_no) OVER (PARTITION BY run_date, model_name)
"""

COMPARED = (*MEASURES, "cryo_sleep", "true_transport", "predicted_transport")

_COHORTS = f"""{PASSENGERS}, cells AS (
    SELECT * FROM (
        SELECT model_name, passenger_id, if(true_transport = predicted_transport, 'right', 'wrong') AS cohort,
               {", ".join(f"{name}::DOUBLE AS {name}" for name in COMPARED)}
        FROM (SELECT DISTINCT * FROM passenger_runs WHERE run_no = (SELECT max(run_no) FROM passenger_runs))
        JOIN logged USING (passenger_id))
    UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(COMPARED)}))
)
"""

ERROR_COHORT_CORRELATIONS = f"""{_COHORTS}
SELECT model_name, cohort, a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS passengers,
       nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells a JOIN cells b USING (model_name, cohort, passenger_id) GROUP BY ALL
"""

PASSENGER_ERROR_REPORT = f"""{_COHORTS}, scales AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS std
    FROM (UNPIVOT logged ON {", ".join(MEASURES)} INTO NAME feature VALUE x) GROUP BY 1
), gaps AS (
    SELECT model_name, feature, avg(z) FILTER (cohort = 'wrong') AS mean_wrong,
           avg(z) FILTER (cohort = 'right') AS mean_right, mean_wrong - mean_right AS gap
    FROM (SELECT *, CASE WHEN std IS NULL THEN x WHEN std = 0 THEN x * 0 ELSE (x - mean) / std END AS z
          FROM cells LEFT JOIN scales USING (feature))
    GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY round(abs(gap), 9) DESC NULLS LAST, feature)::INT AS place
FROM gaps
"""
