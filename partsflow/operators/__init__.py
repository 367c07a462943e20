"""Generic DataFrame transforms, independent of the retail tables."""
