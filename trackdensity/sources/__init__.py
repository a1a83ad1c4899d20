"""Track and raster sources and sinks: decoding, stores and image writers."""
