WITH
-- include: migration_views
SELECT TrackId, Name, GenreId, UnitPrice, ArtistId FROM kept_track
