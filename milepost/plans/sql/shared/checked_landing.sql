SELECT * FROM checked WHERE feed = 'landing'
