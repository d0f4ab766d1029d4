-- levenshtein() counts bytes, so each character of a pair becomes one byte: its place among the pair's characters.
WITH typed AS (
    SELECT batter AS typed_name FROM form_posts UNION SELECT pitcher FROM form_posts
    UNION SELECT batter FROM stat_requests UNION SELECT pitcher FROM stat_requests
), roster AS (
    SELECT DISTINCT first_name || ' ' || last_name AS roster_name FROM players
), pairs AS (
    SELECT typed_name, roster_name, lower(trim(regexp_replace(typed_name, ' +', ' ', 'g'), ' ')) AS t,
           lower(trim(regexp_replace(roster_name, ' +', ' ', 'g'), ' ')) AS r
    FROM typed JOIN roster ON typed_name IS NOT NULL AND roster_name IS NOT NULL
), letters AS (
    -- A character has four bytes at most, so names two characters apart are at most eight bytes apart.
    SELECT *, list_distinct(string_split(t || r, '')) AS known
    FROM pairs WHERE abs(length(t) - length(r)) <= 2 AND levenshtein(t, r) <= 8
), counted AS (
    SELECT typed_name, roster_name, levenshtein(
        array_to_string(list_transform(string_split(t, ''), lambda c: chr(list_position(known, c)::INT)), ''),
        array_to_string(list_transform(string_split(r, ''), lambda c: chr(list_position(known, c)::INT)), '')
    )::INT AS distance
    FROM letters
)
SELECT typed_name, roster_name, distance FROM counted WHERE distance <= 2
