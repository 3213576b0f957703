"""DataFrame-to-DataFrame operators: catalog, census, observations, quality, geography, estimates."""
