SELECT *, format('mensagens_v{}_pt{}.csv', count(*) OVER (PARTITION BY part), part) AS file_name
FROM (
    SELECT
        row_id, phone, name, row_number() OVER (ORDER BY row_id) AS position,
        ceil(position / ceil(count(*) OVER () / 10))::INTEGER AS part
    FROM applicants
)
