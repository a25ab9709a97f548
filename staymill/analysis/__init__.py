"""Market analyses of neighbourhoods, stays, hosts, and their trends over time."""
