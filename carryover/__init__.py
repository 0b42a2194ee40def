"""carryover: merge one relational database into another on Spark.

Reads a source database and the rows already in a target with a different
schema, reshapes the source rows to the target's columns, gives them new keys
that do not collide with existing ones, rewrites self, foreign and composite
references to those keys, checks the result and publishes all tables together.
"""

__version__ = "0.1.0"
