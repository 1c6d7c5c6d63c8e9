"""Jobs that locate postal areas and map them to districts."""
