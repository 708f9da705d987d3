"""DataFrame transformations that preserve amounts as exact decimals."""
