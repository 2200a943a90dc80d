"""DataFrame-to-DataFrame transformations: facts, dimensions, marts and reports."""
