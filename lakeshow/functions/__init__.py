"""Column expressions shared by the jobs: date validity, path keys, rounding and text cleaning."""
