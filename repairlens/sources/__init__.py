"""Reading the model tables and order exports, and writing results."""

from repairlens.sources.tables import MODEL_TABLES, ModelTables, read_table

__all__ = ["MODEL_TABLES", "ModelTables", "read_table"]
