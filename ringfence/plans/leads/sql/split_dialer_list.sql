SELECT *, format('{}_V{}_pt{}.csv', sheet, count(*) OVER (PARTITION BY sheet, part), part) AS file_name
FROM (
    SELECT row_id, sheet, position, ceil(position / ceil(size / greatest(size // 400, 1)))::BIGINT AS part
    FROM (
        SELECT row_id, sheet, row_number() OVER (PARTITION BY sheet ORDER BY row_id) AS position, count(*) OVER (PARTITION BY sheet) AS size
        FROM leads
        WHERE sheet IN ('base_inativa', 'base_ATIVA', 'base_carrinho')
    )
)
