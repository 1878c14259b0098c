"""Jobs: each reads the tables of a data folder, composes operators and returns a DataFrame."""
