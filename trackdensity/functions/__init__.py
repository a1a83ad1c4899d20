"""Column expressions: projection, pixel grids, tiles, tile keys and palettes."""
