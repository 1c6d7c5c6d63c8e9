"""Jobs that cluster postal areas by venue mix and describe the clusters."""
