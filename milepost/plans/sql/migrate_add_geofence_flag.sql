SELECT * FROM stored_positions
