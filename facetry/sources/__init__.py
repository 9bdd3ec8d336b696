"""Reading dataset inputs and writing, registering and describing tables."""

from facetry.sources.readers import detect_format, read_csv_text, read_table
from facetry.sources.writers import write_parquet_zstd

__all__ = [
    "detect_format",
    "read_csv_text",
    "read_table",
    "write_parquet_zstd",
]
