SELECT season, batter_name, pitcher_name, matchup, pa, ab, k, walk, iw, hbp, h1b, h2b, h3b, hr FROM season_stats WHERE season = 2013
UNION ALL SELECT season, batter_name, pitcher_name, matchup, pa, ab, k, walk, iw, hbp, h1b, h2b, h3b, hr FROM season_stats WHERE season = 2014
UNION ALL SELECT season, batter_name, pitcher_name, matchup, pa, ab, k, walk, iw, hbp, h1b, h2b, h3b, hr FROM season_stats WHERE season = 2015
