"""DataFrame transformations for feed, device and air-quality analytics."""
