"""Weather reports built from Silver and Gold."""
