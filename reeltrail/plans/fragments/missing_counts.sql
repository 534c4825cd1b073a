count(*) - count(user_id) AS user_id,
count(*) - count(movie_id) AS movie_id,
count(*) - count(${event_time}) AS timestamp,
count(*) - count(event_type) AS event_type,
count(*) - count(page) AS page,
count(*) - count(movie_category) AS movie_category,
count(*) - count(utm_source) AS utm_source,
count(*) - count(utm_medium) AS utm_medium,
count(*) - count(utm_campaign) AS utm_campaign,
count(*) - count(utm_content) AS utm_content
