"""Reports on innings, players, teams, venues and the source feed."""
