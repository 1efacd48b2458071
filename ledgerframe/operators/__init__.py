"""DataFrame transformations that neither publish output nor modify the session configuration."""
