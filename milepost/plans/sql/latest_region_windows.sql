SELECT (row_number() OVER (ORDER BY window_start DESC, region))::INT AS row_no, *
FROM windows
QUALIFY row_no <= 8
