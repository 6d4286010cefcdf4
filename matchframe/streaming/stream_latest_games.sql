SELECT {GAME: #}, fetched_at, times_seen FROM newest_games
