"""Channel, audience and model analytics, implemented as DataFrame transformations."""
