"""Column expressions shared by the jobs (URLs, times, prices, ids) and the HTML field extractors."""
