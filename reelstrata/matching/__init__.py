"""Match quality checks and record linkage between the catalogue and the ratings provider."""
