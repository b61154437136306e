"""Source tables: declared schemas, readers, landing and change scans."""

from fleetstar.sources.schemas import FILLED, REFERENCES, SCHEMAS, SOURCE_TABLES
from fleetstar.sources.tables import Sources, read_source, validate_schema

__all__ = ["FILLED", "REFERENCES", "SCHEMAS", "SOURCE_TABLES", "Sources", "read_source", "validate_schema"]
