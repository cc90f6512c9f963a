SELECT table_name, column_name, rule_name, count(stored_row) AS checked_rows,
       count(stored_row) FILTER (CASE rule_name WHEN 'missing' THEN value IS NULL
                                                WHEN 'too_long' THEN length(value) > max_length
                                                ELSE copies > 1 END) AS violations,
       (max(length(value)) FILTER (length(value) > max_length))::INTEGER AS longest
FROM (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, rule_name, value) AS copies
    FROM (
        SELECT *, json_extract_string(stored_row, column_name) AS value
        FROM gold_rules LEFT JOIN repaired_gold_rows USING (table_name)
    )
)
GROUP BY table_name, column_name, rule_name
