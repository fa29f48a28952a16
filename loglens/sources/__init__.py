"""Inputs and outputs: table readers, the raw text log reader, and the
text / JSON / Parquet / managed-table writers."""
