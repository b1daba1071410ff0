"""Models trained on posts and their sightings."""
