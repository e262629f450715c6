"""DataFrame transformations: the trip models and the reusable operators they are built on."""
