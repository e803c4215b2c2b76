"""Column expressions that flag images for rendering work."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The assay whose images are rendered as H&E.
HE_ASSAY = "H&E"

# File names ending in one of these suffixes (case-sensitive, at the very end)
# are already OME-TIFF and need no conversion: '.ome.tif' and '.ome.tiff'.
OME_TIFF_SUFFIX = r"\.ome\.tiff?\z"


def is_he(assay: Column) -> Column:
    """True when the assay is exactly 'H&E'; NULL for a NULL assay."""
    return assay == F.lit(HE_ASSAY)


def needs_conversion(filename: Column) -> Column:
    """False when the file name ends in '.ome.tif' or '.ome.tiff', else true.

    Java's '$' would also match before a final newline, so the pattern anchors
    with '\\z'. A NULL name needs conversion.
    """
    return ~F.coalesce(filename.rlike(OME_TIFF_SUFFIX), F.lit(False))
