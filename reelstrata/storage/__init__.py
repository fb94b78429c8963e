"""Storage for the bronze, silver and gold catalog tables, and scratch space in the cluster's shared folder."""
