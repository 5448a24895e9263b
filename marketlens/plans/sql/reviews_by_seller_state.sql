SELECT seller_state, count(review_score)::BIGINT AS scored_rows FROM master WHERE seller_state IS NOT NULL GROUP BY 1
