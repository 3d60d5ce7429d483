SELECT * FROM new_pings
