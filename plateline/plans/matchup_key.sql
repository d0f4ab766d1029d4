SELECT post_id, batter || pitcher AS matchup FROM form_posts
