"""DataFrame transformations for the retail model. Nothing in this package writes a table."""
