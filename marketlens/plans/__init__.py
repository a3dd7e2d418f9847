"""Plans: wire operators into layers and expose one job per published query."""
