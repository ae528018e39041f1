"""DataFrame transformations that build the feature table from raw inputs."""
