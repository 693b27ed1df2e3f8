-- Every data line of the nine delivered sources, with its fields and what is wrong with it or its file.
WITH layouts(source_name, names, kinds) AS (
    VALUES
        ('payments', ['payment_id', 'order_id', NULL, 'payment_amount', NULL], ['id', 'id', 'text', 'price', 'text']),
        ('deliveries', ['delivery_id', 'order_id', 'provider_id'], ['id', 'id', 'id', 'text', 'text', 'text']),
        ('inventory', ['inventory_id', 'store_id', 'product_id', 'stock_level'], ['id', 'id', 'id', 'int', 'text']),
        ('product_suppliers', ['product_id', 'supplier_id', 'supply_price'], ['id', 'id', 'price']),
        ('brands', ['brand_id'], ['id', 'text']),
        ('departments', ['department_id'], ['id', 'text']),
        ('suppliers', ['supplier_id'], ['id', 'text', 'text', 'text']),
        ('delivery_providers', ['provider_id'], ['id', 'text', 'text']),
        ('data_quality_report', [NULL, 'row_count'], ['text', 'id'])
),
split AS (
    SELECT *, list_transform(string_split(line_text, ','), lambda field: nullif(field, '')) AS fields
    FROM csv_lines JOIN layouts USING (source_name)
    WHERE line_no > 1
),
checked AS (
    SELECT *, list_position(list_transform(kinds, lambda kind, place: CASE kind
        WHEN 'id' THEN regexp_full_match(fields[place], '-?[0-9]{1,18}')
        WHEN 'int' THEN regexp_full_match(fields[place], '-?[0-9]{1,9}')
        WHEN 'price' THEN regexp_full_match(fields[place], '-?[0-9]{1,8}(\.[0-9]{1,2})?')
    END), false) AS bad_place
    FROM split
),
explained AS (
    SELECT file_id, line_no, source_name, line_text, extract_date, fields,
        CASE WHEN len(fields) <> len(kinds) THEN 'field_count' WHEN bad_place > 0 THEN 'bad_number' END AS reason,
        CASE WHEN len(fields) = len(kinds) THEN names[bad_place] END AS column_name
    FROM checked
)
SELECT *, count(reason) OVER (PARTITION BY file_id, source_name) > 10 AS file_refused
FROM explained
