SELECT reason, count(*) AS n FROM checked_backlog WHERE reason IS NOT NULL GROUP BY reason
