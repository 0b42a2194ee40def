"""Migration plans: the table migrations, reports, checks and publishing."""
