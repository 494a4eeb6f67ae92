"""Jobs that parse rental ad pages into validated rows in the listings table."""
