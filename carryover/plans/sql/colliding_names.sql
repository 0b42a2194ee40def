WITH
-- include: migration_views
, keyed AS (
  SELECT 'music_genre' AS table_name, GenreId AS id,
         lower(regexp_replace(Name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS name_key
  FROM src_genre WHERE Name IS NOT NULL
  UNION ALL
  SELECT 'music_artist', ArtistId, lower(regexp_replace(Name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
  FROM src_artist WHERE Name IS NOT NULL)
SELECT table_name, name_key, list_sort(list(DISTINCT id)) AS ids, count(DISTINCT id) AS copies
FROM keyed GROUP BY table_name, name_key HAVING count(DISTINCT id) >= 2
