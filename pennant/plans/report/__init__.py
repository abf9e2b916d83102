"""Report datasets, computed per league. Within a league, teams are identified by exact name."""
