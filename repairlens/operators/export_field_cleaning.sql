-- Clean text fields of every export row.
SELECT export_seq,
  (CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE order_id END) AS order_id,
  array_to_string(list_transform(regexp_extract_all(regexp_replace((CASE WHEN customer_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE customer_name END), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1:1]) || lower(x[2:])), '') AS customer_name,
  regexp_replace((CASE WHEN phone_number IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE phone_number END), '[^0-9]', '', 'g') AS phone_number,
  array_to_string(list_transform(regexp_extract_all(regexp_replace((CASE WHEN company_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE company_name END), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1:1]) || lower(x[2:])), '') AS company_name,
  coalesce(MAP {'computer repair': 'Computer Repair', 'mobile repair': 'Mobile Repair', 'b2b support': 'B2B Support', 'onsite visit': 'Onsite Visit'}[trim(regexp_replace(lower((CASE WHEN service_line IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE service_line END)), '[^a-z0-9]+', ' ', 'g'))], array_to_string(list_transform(regexp_extract_all(regexp_replace((CASE WHEN service_line IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE service_line END), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1:1]) || lower(x[2:])), '')) AS service_line,
  array_to_string(list_transform(regexp_extract_all(regexp_replace((CASE WHEN device_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE device_type END), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1:1]) || lower(x[2:])), '') AS device_type,
  coalesce(MAP {'delivered': 'delivered', 'ready for pickup': 'ready_for_pickup', 'ready for pick up': 'ready_for_pickup', 'in repair': 'in_repair', 'awaiting part': 'awaiting_part', 'quote rejected': 'quote_rejected', 'cancelled': 'cancelled'}[trim(regexp_replace(lower((CASE WHEN current_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE current_status END)), '[^a-z0-9]+', ' ', 'g'))], replace(trim(regexp_replace(lower((CASE WHEN current_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE current_status END)), '[^a-z0-9]+', ' ', 'g')), ' ', '_')) AS current_status,
  array_to_string(list_transform(regexp_extract_all(regexp_replace((CASE WHEN technician_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE technician_name END), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1:1]) || lower(x[2:])), '') AS technician_name,
  array_to_string(list_transform(regexp_extract_all(regexp_replace((CASE WHEN city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE city END), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1:1]) || lower(x[2:])), '') AS city
FROM service_orders_raw
