"""Table operators shared by the models: reshaping, dedup, joins, scoring and checks."""
