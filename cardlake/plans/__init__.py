"""Table pipelines (bronze, silver, gold, star schema), reports and the jobs that run them."""
