"""DataFrame-to-DataFrame transformations that do not read files, the system clock or the environment."""
