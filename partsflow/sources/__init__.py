"""Reading exports and writing tables."""
