WITH
-- include: migration_views
SELECT CategoryID, CategoryName FROM new_categories
