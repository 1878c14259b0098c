"""Column expressions shared by the jobs: label mapping, numeric cleanup, text formatting."""
