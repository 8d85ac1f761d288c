"""Writers for exports to other tools and for Parquet tables whose writes are safe to retry after a failure."""
