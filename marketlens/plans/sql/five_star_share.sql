WITH agg AS (SELECT count_if(review_score = 5)::HUGEINT AS f, count(*)::HUGEINT AS n FROM master)
SELECT CASE WHEN n = 0 THEN NULL ELSE ((200 * 100 * f + n) // (2 * n))::DOUBLE / 100 END AS five_star_pct FROM agg
