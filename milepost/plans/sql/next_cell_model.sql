WITH moves AS (
    SELECT floor(from_latitude * 100)::INT AS cell_y, floor(from_longitude * 100)::INT AS cell_x,
           floor(latitude * 100)::INT AS next_y, floor(longitude * 100)::INT AS next_x,
           count(*) FILTER (event_ts < TIMESTAMP '2025-11-04') AS trained, count(*) - trained AS tested
    FROM steps
    WHERE seconds <= 600 AND (cell_y != next_y OR cell_x != next_x)
    GROUP BY cell_y, cell_x, next_y, next_x
)
SELECT cell_y, cell_x, (sum(trained) OVER leaving)::BIGINT AS train_moves, next_y, next_x,
       trained / train_moves AS probability, (sum(tested) OVER leaving)::BIGINT AS test_moves, tested AS test_hits
FROM moves
WINDOW leaving AS (PARTITION BY cell_y, cell_x)
QUALIFY trained > 0 AND row_number() OVER (leaving ORDER BY trained DESC, next_y, next_x) = 1
