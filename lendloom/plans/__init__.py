"""The bronze, silver and gold layers, and the jobs that keep them up to date."""
