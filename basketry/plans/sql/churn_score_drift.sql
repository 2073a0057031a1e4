-- Customers per scoring run and score band, with the change of each band's share.
WITH scores AS (SELECT DISTINCT * FROM churn_scores),
banded AS (
    SELECT run_date, CASE WHEN churn_probability >= 0 AND churn_probability <= 1
                          THEN least(CAST(floor(churn_probability * 10) AS INT), 9) ELSE -1 END AS band
    FROM scores
),
runs AS (SELECT run_date, COUNT(*) AS n FROM scores GROUP BY 1),
filled AS (
    SELECT r.run_date, CAST(b.band AS INT) AS band, COUNT(s.band) AS customer_count, COUNT(s.band) / any_value(r.n) AS share
    FROM runs r CROSS JOIN range(-1, 10) b(band)
    LEFT JOIN banded s ON s.run_date = r.run_date AND s.band = b.band
    GROUP BY 1, 2
)
SELECT *, share - lag(share) OVER (PARTITION BY band ORDER BY run_date) AS share_change FROM filled
