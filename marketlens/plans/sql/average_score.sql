WITH agg AS (SELECT sum(review_score)::HUGEINT AS s, count(review_score)::HUGEINT AS n FROM master)
SELECT CASE WHEN n = 0 THEN NULL ELSE ((200 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_review_score FROM agg
