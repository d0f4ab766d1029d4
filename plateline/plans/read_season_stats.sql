SELECT season, batter_name, pitcher_name, matchup, pa, ab, k, walk, iw, hbp, h1b, h2b, h3b, hr FROM season_stats WHERE season IN (2013, 2014, 2015)
