SELECT movie_id, movie_category, count(*) OVER movie AS categories,
    CAST(sum(count(*)) OVER movie AS BIGINT) AS events,
    count(*) / sum(count(*)) OVER movie AS agreement
FROM interaction_log
WHERE movie_id IS NOT NULL AND movie_category IS NOT NULL
GROUP BY movie_id, movie_category
WINDOW movie AS (PARTITION BY movie_id)
QUALIFY row_number() OVER (movie ORDER BY count(*) DESC, movie_category) = 1
