SELECT * FROM checked WHERE feed = 'backlog'
