WITH
-- include: migration_views
SELECT old_key, new_key FROM category_map
