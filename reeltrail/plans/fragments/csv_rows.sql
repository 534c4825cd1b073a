-- The column "body" as a list of records, each a list of cells.
list_transform(
    regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+'),
    lambda record: list_transform(
        regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1),
        lambda cell: CASE WHEN starts_with(cell, '"')
            THEN replace(substr(cell, 2, length(cell) - 2), '""', '"') ELSE cell END))
