-- The words of review titles and messages, with the scores of the reviews that hold them.
WITH texts AS (
    SELECT DISTINCT review_id, order_id, review_score,
        nfc_normalize(lower(concat_ws(chr(10), review_comment_title, review_comment_message))) AS text
    FROM reviews
),
words AS (
    SELECT review_score, unnest(list_distinct(regexp_extract_all(text, '\p{L}[\p{L}\p{M}]*'))) AS word FROM texts
)
SELECT word, count(*) AS reviews,
    count(*) FILTER (review_score = 1) AS one_star_reviews,
    count(*) FILTER (review_score = 5) AS five_star_reviews,
    avg(review_score) AS avg_review_score
FROM words GROUP BY word
