"""Jobs that derive the rent of districts and postal areas."""
