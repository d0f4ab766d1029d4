"""Head-to-head baseball statistics on Spark.

Turns play-by-play files and a player roster into per-season counters for
every batter-pitcher matchup, keeps them current from a topic of submitted
plate appearances, and reports season lines, totals and batting averages for
any number of matchups at once.
"""
