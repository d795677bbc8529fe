SELECT district_id, pay_year, coalesce(r.gross_text, '') AS gross_text,
       CASE WHEN NOT malformed THEN 'missing' WHEN is_number THEN 'too_large' ELSE 'not_a_number' END AS reason,
       count(*) AS row_count
FROM listed_rows r WHERE gross_pay IS NULL GROUP BY ALL
