"""DataFrame -> DataFrame transformations: cleaning, weather, zones, marts, star, reports, events."""
