"""Writers for the lake, JSON Lines landings and relational tables."""
