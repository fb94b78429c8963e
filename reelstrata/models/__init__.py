"""Models that impute missing catalogue values and group similar films."""
