"""DataFrame operators: geometry, rasterising, tile joins, pyramid and scales."""
