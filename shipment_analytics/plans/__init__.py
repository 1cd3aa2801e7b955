"""Ready-made jobs: each takes a session and a data folder holding the
project's tables and returns its result as a DataFrame."""
