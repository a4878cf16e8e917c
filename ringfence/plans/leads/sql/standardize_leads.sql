-- uses: classify_cart_area
SELECT * FROM (
    SELECT row_id, sheet, name, email, phone_1 AS phone, product AS program, area, type, copy FROM leads WHERE sheet = 'base_inativa'
    UNION ALL
    SELECT row_id, sheet, name, email, phone, program, area, NULL, copy FROM leads WHERE sheet = 'base_ATIVA'
    UNION ALL
    SELECT row_id, sheet, nome, email, celular, programa, carts.area, NULL, copy FROM leads JOIN classify_cart_area carts USING (row_id)
)
WHERE coalesce(name, email, phone, program, copy) IS NOT NULL
