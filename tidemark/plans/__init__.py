"""Jobs over a table root: each function takes (spark, root) and returns the job's result DataFrame."""
