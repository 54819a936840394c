"""The analyses, as functions from landing rows to result DataFrames."""
