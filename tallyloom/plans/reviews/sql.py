"""Reference DuckDB queries over the input tables, used to validate the text analytics Spark jobs."""

from tallyloom.plans.sql_fragments import (
    WHITESPACE_CHARS,
    normalize_label_sql,
    table_with_nan_as_null,
)

_TERM_PATTERN = r"'[\p{L}\p{N}_]{2,}'"
_WORD_PATTERN = f"'[^{WHITESPACE_CHARS}]+'"
_REVIEWS_CTE = "WITH distinct_reviews AS (SELECT DISTINCT * FROM reviews)"

WORD_FREQUENCIES = f"""{_REVIEWS_CTE}
SELECT coalesce(lemma, word) AS term, count(*) AS n_occurrences, count(DISTINCT review_id) AS n_reviews
FROM (
    SELECT review_id, unnest(regexp_extract_all(replace(lower(body), '.', ''), {_WORD_PATTERN})) AS word FROM distinct_reviews
)
LEFT JOIN lexicon USING (word) WHERE is_stop IS NOT TRUE GROUP BY 1"""

BAG_OF_WORDS = f"""
SELECT doc_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, count(*) AS n_occurrences
FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), {_TERM_PATTERN})) AS term FROM documents) GROUP BY doc_id, term"""

NAIVE_BAYES = f"""{_REVIEWS_CTE},
tokens AS (SELECT review_id, liked, unnest(regexp_extract_all(lower(body), {_TERM_PATTERN})) AS term FROM distinct_reviews),
model AS (
    SELECT term, ln((in1 + 1) / sum(in1 + 1) OVER ()) - ln((in0 + 1) / sum(in0 + 1) OVER ()) AS evidence
    FROM (
        SELECT term, count(*) FILTER (liked = 0) AS in0, count(*) FILTER (liked = 1) AS in1
        FROM tokens WHERE liked IS NOT NULL GROUP BY 1
    )
),
prior AS (
    SELECT ln(nullif(count(*) FILTER (liked = 1), 0) / nullif(count(*) FILTER (liked = 0), 0)) AS odds
    FROM distinct_reviews
)
SELECT review_id, liked, odds + coalesce(evidence, 0) AS log_odds, (log_odds > 1e-9)::INT AS predicted
FROM prior, distinct_reviews
LEFT JOIN (
    SELECT review_id, sum(evidence) AS evidence FROM tokens JOIN model USING (term) GROUP BY 1
) USING (review_id)"""

_SENTIMENT_CTE = rf"""{_REVIEWS_CTE},
tokens AS (
    SELECT review_id, unnest(runs) AS word, generate_subscripts(runs, 1) AS place
    FROM (SELECT review_id, regexp_extract_all(lower(body), '\p{{L}}+') AS runs FROM distinct_reviews)
),
scores AS (
    SELECT review_id, greatest(-1, least(1, polarity * coalesce(lag(intensity) OVER text, 1))) * CASE
        WHEN lag(is_negator) OVER text OR (lag(is_negator, 2) OVER text AND lag(intensity) OVER text IS NOT NULL)
        THEN -0.5 ELSE 1 END AS score
    FROM tokens LEFT JOIN {table_with_nan_as_null("lexicon", "polarity", "intensity")} USING (word)
    WINDOW text AS (PARTITION BY review_id ORDER BY place) QUALIFY polarity IS NOT NULL
),
sentiment AS (
    SELECT review_id, order_id, count(score) AS n_scored, coalesce(avg(score), 0) AS polarity
    FROM distinct_reviews LEFT JOIN scores USING (review_id) GROUP BY 1, 2
)"""

SENTIMENT = f"{_SENTIMENT_CTE} SELECT review_id, n_scored, polarity FROM sentiment"

PRODUCT_SENTIMENT = f"""{_SENTIMENT_CTE}
SELECT product, count(*) AS n_reviews, count(*) FILTER (polarity > 1e-9) AS n_positive,
    count(*) FILTER (polarity < -1e-9) AS n_negative, avg(polarity) AS mean_polarity,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
FROM sentiment JOIN (
    SELECT order_id, {normalize_label_sql("product")} AS product, rating FROM retail_orders
    QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id)
) USING (order_id)
WHERE product IS NOT NULL GROUP BY 1"""

MARKOV_TRANSITIONS = f"""{_REVIEWS_CTE},
words AS (
    SELECT *, count(*) FILTER (word[-1] IN ('.', '!', '?')) OVER (
        PARTITION BY review_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS sentence
    FROM (
        SELECT review_id, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS place
        FROM (SELECT review_id, regexp_extract_all(body, {_WORD_PATTERN}) AS pieces FROM distinct_reviews)
    )
),
runs AS (
    SELECT lag(word, 2, '') OVER text AS word1, lag(word, 1, '') OVER text AS word2, word AS next_word
    FROM (SELECT * FROM words UNION ALL SELECT review_id, '', max(place) + 1, sentence FROM words GROUP BY 1, 4)
    WINDOW text AS (PARTITION BY review_id, sentence ORDER BY place)
)
SELECT *, count(*) AS n_occurrences, count(*) / sum(count(*)) OVER (PARTITION BY word1, word2) AS probability
FROM runs GROUP BY word1, word2, next_word"""
