SELECT * FROM convoy_days
