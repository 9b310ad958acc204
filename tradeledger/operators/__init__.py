"""Set-based operators over the document tables: ``DataFrame -> DataFrame`` functions."""
