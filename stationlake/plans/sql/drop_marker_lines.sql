WITH t AS (SELECT line_no, array_to_string(list_transform(range(octet_length(raw)), lambda i: chr(('0x' || substr(hex(raw), 2 * i + 1, 2))::INTEGER)), '') AS value FROM station_lines)
SELECT line_no, value FROM t WHERE NOT contains(value, 'STATIONS_ID;') AND NOT contains(value, 'Stations_id') AND NOT contains(value, '-----------')
