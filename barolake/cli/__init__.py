"""Command-line interface with one command per job, for manual or scheduled runs."""
