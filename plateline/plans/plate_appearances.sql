SELECT season, batter, pitcher, event_type, batter_event_flag, ab_flag, rbi_on_play
FROM plays
WHERE batter_event_flag = 'T'
