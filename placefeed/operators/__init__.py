"""DataFrame transformations shared by the batch plans and streaming jobs."""
