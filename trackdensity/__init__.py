"""trackdensity: traffic-density rasters and tile pyramids from vessel tracks, on Spark.

Subpackages:

* ``functions``: column expressions for projection, pixel grids, tiles, tile keys and palettes;
* ``sources``: track readers (raw WKB Parquet, GeoParquet, GeoPackage), WKB decoding and
  encoding, stored raster cells, the pixel store and the image writers;
* ``operators``: geometry, rasterising, tile joins, the pyramid and colour scales;
* ``plans``: table-level jobs taking ``(spark, data_dir)`` and the end-to-end stages;
* ``streaming``: file-stream preprocessing and running count rasters.
"""

__version__ = "0.1.0"
