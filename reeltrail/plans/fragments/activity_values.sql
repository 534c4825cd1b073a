-- The ten activity columns of the JSON text "object", as a landing gives them back.
nullif(object ->> 'user_id', '') AS user_id,
nullif(object ->> 'movie_id', '') AS movie_id,
nullif(object ->> 'timestamp', '') AS timestamp,
nullif(object ->> 'event_type', '') AS event_type,
nullif(object ->> 'page', '') AS page,
nullif(object ->> 'movie_category', '') AS movie_category,
nullif(object ->> 'utm_source', '') AS utm_source,
nullif(object ->> 'utm_medium', '') AS utm_medium,
nullif(object ->> 'utm_campaign', '') AS utm_campaign,
nullif(object ->> 'utm_content', '') AS utm_content
