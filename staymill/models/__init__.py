"""Statistical models of ratings, delisting risk, host segments and supply."""
