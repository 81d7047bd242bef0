"""Jobs and reports built from the operators; each takes (spark, folder)."""
