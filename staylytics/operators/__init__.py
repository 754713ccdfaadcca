"""DataFrame transformations. They never read the system clock, loop over properties or publish output."""
