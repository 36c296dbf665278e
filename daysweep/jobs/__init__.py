"""Jobs that modify stored data. Each validates its row counts first and is safe to rerun."""
